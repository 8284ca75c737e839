"""The n-gram join against all pairs.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from starmart.llm import set_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 2**63 - 1


def expected(rows, percent=90, words=3):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, *_ in rows:
        found = WORD.findall((text or "").translate(lower))
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    ids = [LAST if r[0] is None else r[0] for r in rows]
    smallest = {}
    for i, r in zip(ids, root):
        smallest[r] = min(i, smallest.get(r, LAST))
    return Counter((row[0], len(s), smallest[r]) for row, s, r in zip(rows, sets, root))


def found(df):
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


@pytest.fixture(scope="module")
def rows():
    """Families of texts of many sizes with few edits, a passage that most texts share, copies and odd rows."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeé中", k=draw.randint(1, 9))) for _ in range(400)]
    passage = draw.choices(words, k=25)
    texts = []
    for size in (1, 2, 3, 9, 10, 11, 12, 13, 20, 30, 45, 70, 120, 300):
        base = draw.choices(words, k=size)
        texts.append(" ".join(base))
        for _ in range(9):
            changed = list(base)
            for _ in range(draw.randint(0, 1 + size // 25)):
                at = draw.randrange(len(changed))
                changed[at : at + draw.randint(0, 1)] = draw.choices(words, k=draw.randint(0, 2))
            texts.append(" ".join(changed if draw.random() < 0.5 else changed + passage))
    texts += [None, "", " \n\t ", "x", "X", "x" * 3000, texts[40], texts[40].upper(), (texts[60] + "\n") * 4000]
    out = [(i * 3, t, f"extra {i}", i) for i, t in enumerate(texts)]
    return out + [out[5], out[77], (None, texts[60], None, None)]


@pytest.mark.parametrize("boundary", [None, 0, 25, 10**9])
def test_all_links_are_found(spark, rows, boundary):
    # The extra columns bear names that the operator uses itself.
    documents = spark.createDataFrame(rows, "doc_id long, text string, node string, n_shingles long").repartition(3)
    got = set_join.join_similar(documents, boundary=boundary)
    assert got.columns == ["doc_id", "text", "node", "n_shingles", "component_id"]
    assert found(got) == expected(rows)


@pytest.mark.parametrize("part_rows", [set_join.PART_ROWS, 8])
def test_a_large_group_of_variants_around_one_text(spark, part_rows):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for doc in range(1, 120):
        at = draw.sample(range(150), draw.randint(1, 4))
        rows.append((doc, " ".join(f"x{draw.random()}" if i in at else w for i, w in enumerate(base))))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(set_join.join_similar(documents, part_rows=part_rows)) == expected(rows)


def test_an_empty_table(spark):
    assert not set_join.join_similar(spark.createDataFrame([], "doc_id long, text string")).collect()
