"""Repairing the structure of conversations at the least cost.

A well-formed conversation has an optional system turn and then pairs of a user and an assistant turn.
Rows are brought together by conversation and sorted by turn, and Arrow batches of them stream through
two passes of a dynamic program.  The first goes backwards: for the rows that follow, it knows the least
cost of each state in which a conversation can be, and writes beside every row which edit each state
takes there, as one small number.  Spark then sorts the rows forwards again, which spills whatever does
not fit in memory, and the second pass follows these numbers.  What is carried from row to row, and from
batch to batch, has a fixed size, so a conversation may be of any length.

Edits are Delete, Insert, Keep and Rerole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, LEFT_TRUNCATED = 3, 2, 2, 1
NEVER = 10**6
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
WANTED = "uuau"
# What ends a conversation well in each state.
ENDS = ("", "II", "I", "")
END_COSTS = tuple(INSERT * len(e) for e in ENDS)
ROLES = {"u": "user", "a": "assistant"}
# Faults of a row; the first that applies counts.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
WHITE_SPACE = " \t\n\v\f\r"
RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


@cache
def choices(costs: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...]]:
    """Costs of the states before a row, given those after it, and the edits, next state and own cost each takes.

    Of equally cheap edits the first in the alphabet is taken.  As all edits of a state begin
    differently, or go on differently after an insertion, that makes the whole series the first one.
    """
    found = []
    for state in range(4):
        ways = [(DELETE + costs[state], "D", state, DELETE)]
        if fault < DUPLICATE:
            inserted = NEXT[state, WANTED[state]]
            for edits, at, spent in (("", state, 0), ("I", inserted, INSERT)):
                spent += LEFT_TRUNCATED * (fault == TRUNCATED)
                if (at, initial) in NEXT:
                    after = NEXT[at, initial]
                    ways.append((spent + costs[after], edits + "K", after, spent))
                after = NEXT[at, WANTED[at]]
                ways.append((spent + REROLE + costs[after], edits + "R", after, spent + REROLE))
        found.append(min(ways))
    least = min(f[0] for f in found)
    return tuple(f[0] - least for f in found), tuple(f[1:] for f in found)


# All series of edits for a row, by the number that stands for them.
_WAYS = ("D", "K", "R", "IK", "IR")


def _coded(taken: tuple[tuple[str, int, int], ...]) -> int:
    return sum(_WAYS.index(edits) * len(_WAYS) ** state for state, (edits, _, _) in enumerate(taken))


def _runs(conversations: pa.Array) -> np.ndarray:
    """Where rows of another conversation begin; -1 stands for a missing id."""
    ids = conversations.fill_null(-1).to_numpy()
    return np.concatenate([[True], ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, bool)


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``taken`` to rows that come last turn first."""
    last, costs = object(), END_COSTS
    known: dict[tuple, tuple[tuple[int, ...], int]] = {}
    for batch in batches:
        conv, initial, fault = (batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))
        taken = np.empty(len(conv), np.int16)
        for i, row in enumerate(zip(conv, initial, fault)):
            if row[0] != last:
                last, costs = row[0], END_COSTS
            key = costs, row[1], row[2]
            if key not in known:
                before, ways = choices(*key)
                known[key] = before, _coded(ways)
            costs, taken[i] = known[key]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(taken)], [*batch.schema.names, "taken"])


@dataclass
class _Conversation:
    """What is known of a conversation after some of its rows."""

    conv_id: int | None
    state: int = 0
    cost: int = 0
    audit: list[str] = field(default_factory=list)
    digest: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    rows: int = 0
    faults: list[int] = field(default_factory=lambda: [0, 0, 0, 0])
    illegal: int = 0
    before: str | None = None
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0

    def put(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.rows else ''}{role}:{text}".encode())
        self.rows += 1
        self.state = NEXT[self.state, role[:1]]

    def insert(self) -> None:
        self.put(ROLES[WANTED[self.state]], "")
        self.cost += INSERT

    def read(self, turn: int | None, role: str, text: str, initial: str, fault: int, taken: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        edits = _WAYS[taken // len(_WAYS) ** self.state % len(_WAYS)]
        self.audit.append(edits)
        if edits == "D":
            self.cost += DELETE
            return
        if edits[0] == "I":
            self.insert()
        if edits[-1] == "R":
            role = ROLES[WANTED[self.state]]
            self.cost += REROLE
        self.cost += LEFT_TRUNCATED * (fault == TRUNCATED)
        self.put(role, text)

    def result(self) -> tuple:
        end = ENDS[self.state]
        for _ in end:
            self.insert()
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        _, truncated, duplicate, blank = self.faults
        return (self.conv_id, gaps, blank, duplicate, truncated, self.illegal, self.cost, "".join(self.audit) + end, self.digest.hexdigest())


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One result per conversation, from rows that come first turn first."""
    names = [f.split()[0] for f in RESULT.split(", ")]
    types = [pa.string() if n in ("audit", "repaired_sha256") else pa.int64() for n in names]
    current = None

    def result(done: list[_Conversation]) -> pa.RecordBatch:
        columns = zip(*(c.result() for c in done))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        done = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "initial", "fault", "taken"))):
            if current is None or row[0] != current.conv_id:
                if current:
                    done.append(current)
                current = _Conversation(row[0])
            current.read(*row[1:])
        if done:
            yield result(done)
    if current:
        yield result([current])


def repair(conversations: DataFrame) -> DataFrame:
    """Find the faults of each conversation and the cheapest edits that make it well-formed.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, in any order of rows; other columns are
    ignored.  Rows are taken by turn, missing turns first, rows of one turn by role and text.  A role is
    known by its initial: system, user or assistant; any other fits nowhere.  A missing role or text is
    one space.  A row is blank (no character but white space), or a duplicate (an earlier row of the
    conversation has its role and text), or truncated (no sentence mark at its end).

    Keeping a row costs nothing, a new role (user or assistant) 2, deleting 3 and an empty inserted turn 2.
    Blank and duplicate rows must go, and truncated ones that stay cost 1.  The result has one row for each
    ``conv_id``: the number of missing turns (``gaps``), of rows by fault and of neighbours whose roles do not
    follow each other (``illegal``), the ``cost``, the edits' initials in order (``audit``; of equally cheap
    series the first in the alphabet), and the digest of the repaired turns.  An empty table gives an
    empty one; a missing ``conv_id`` is a conversation of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    # Of equal rows the one that is no duplicate comes first.
    order = ("conv_id", "turn", "role", "text", "fault")
    # Every window and sort below keeps to this one shuffle.
    rows = rows.repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    end = F.right(F.regexp_replace("text", f"[{WHITE_SPACE}]+$", ""), F.lit(1))
    fault = F.when(end == "", BLANK).when(again, DUPLICATE).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    rows = rows.withColumns({"initial": F.left("role", F.lit(1)), "fault": fault})
    backwards = rows.sortWithinPartitions(*[F.desc_nulls_last(c) for c in order])
    columns = "conv_id long, turn long, role string, text string, initial string, fault int"
    planned = backwards.mapInArrow(_plan, columns + ", taken short")
    return planned.sortWithinPartitions(*[F.asc_nulls_first(c) for c in order]).mapInArrow(_follow, RESULT)
