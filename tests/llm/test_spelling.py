"""The grouping of spellings against a comparison of all words.  All texts are made up for the tests."""

import random
import re
from collections import Counter

from starmart.llm import spelling


def near(a, b):
    """Whether one edit parts two words that differ."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_all_pairs(texts, least_chars, least_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= least_chars and k >= least_count}
    form, count = {}, {}
    for w in n:
        others = [v for v in n if v != w and near(v, w)]
        count[w] = len(others)
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], count[w], n.get(form[w])))
    return out


def test_forms_of_words(spark):
    draw = random.Random(6)
    # Few letters, so that many words are near, also by repeated letters.
    words = ["".join(draw.choices("abÉé÷", k=draw.randint(3, 8))) for _ in range(250)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "Aaaaaab"]
    texts = [draw.choice([" ", "中", ".", "1"]).join(draw.choices(words, [1.3**-i for i in range(len(words))], k=60)) for _ in range(150)]
    texts += [" ".join(words), None, "", "x" * 4000, "x" * 4001, texts[0], "colour " * 9 + "color " * 50]
    table = spark.createDataFrame([(t, "extra", 1) for t in texts], "text string, word string, n int").repartition(4)
    for settings in ((4, 2, 2), (6, 5, 5), (1, 1, 2)):
        got = spelling.group_spellings(table, "text", *settings)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = got.collect()
        # Very long words take part, too.
        assert {tuple(r) for r in rows} == by_all_pairs(texts, *settings) and len(rows) == len({r.word for r in rows})


def test_an_empty_table(spark):
    assert not spelling.group_spellings(spark.createDataFrame([], "text string")).collect()
