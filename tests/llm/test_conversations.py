"""The repair of conversations against a search of all series of edits.  All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import conversations

SPACE = " \t\n\v\f\r"
LEGAL = re.compile("(s?(ua)+)?")


def by_search(rows):
    """Best-first search over whole repaired conversations, without states."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        if at == len(rows) and LEGAL.fullmatch("".join(r[:1] or "?" for r, _ in out)):
            break
        new = []
        if len(out) < 2 * len(rows) + 2:
            new += [(cost + 2, audit + "I", at, (*out, (role, ""))) for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            new.append((cost + 3, audit + "D", at + 1, out))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                new.append((cost + more, audit + "K", at + 1, (*out, (role, text))))
                new += [(cost + 2 + more, audit + "R", at + 1, (*out, (r, text))) for r in ("user", "assistant")]
        for way in new:
            # Leave out what no later edit can make legal.
            initials = "".join(r[:1] or "?" for r, _ in way[3])
            if any(LEGAL.fullmatch(initials + end) for end in ("", "a", "ua")):
                heapq.heappush(queue, way)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why? ", "and then", "", " \n", None, "Go on.\n", "é?", "one\vtwo"]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    out = []
    for conv in range(150):
        usual = draw.random() < 0.5
        for turn in range(draw.randint(1, 7)):
            role = ("user", "assistant")[turn % 2] if usual and draw.random() < 0.8 else draw.choice(roles)
            out.append((conv, None if draw.random() < 0.1 else turn + draw.choice([0, 0, 0, 1, 3]), role, draw.choice(texts)))
    out += out[:9] + [(None, 1, "assistant", "Hello.")]
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("batch_rows", ["10000", "3"])
def test_cheapest_repair(spark, rows, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        # The extra columns bear names that the operator uses itself.
        table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumns({"fault": F.lit("x"), "taken": F.lit(1)})
        got = {r[0]: tuple(r[1:]) for r in conversations.repair(table.repartition(5)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    conv_ids = {r[0] for r in rows}
    assert got == {c: by_search([r[1:] for r in rows if r[0] == c]) for c in conv_ids}


def test_a_long_conversation_and_an_empty_table(spark):
    ids = spark.range(60_001)
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    table = ids.select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), F.concat("id", F.lit(".")).alias("text"))
    row = conversations.repair(table).first()
    # Giving the last question an answer is cheaper than deleting it.
    assert (row.cost, row.audit) == (2, "K" * 60_001 + "I")
    assert not conversations.repair(table.where("false")).collect()


def test_one_shuffle(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    plan = conversations.repair(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
