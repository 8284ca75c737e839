"""The corpus operators against brute-force versions, over small rows with odd cases.

All texts, ids and addresses are made up for the tests.
"""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination, html_text, near_dedup, packing, quality_rules, substring_dedup, suffix_dedup, token_counts, toxicity, url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, shared passages, repeats, nulls, repeated rows and odd characters."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß中", k=draw.randint(1, 11))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 120))) for _ in range(50)]
    passage = " ".join(draw.choices(words, k=30))
    texts += [texts[3], texts[3], texts[7] + "\n" + passage, passage + "  " + texts[9], passage, texts[11].replace("a", "b", 1)]
    texts += [None, "", " \n\t ", "x", "x" * 700, "ab" * 300, "- " * 400, (texts[1] + "\n") * 3, "ONE two\x00three " * 20]
    out = [(i * 3, t, f"extra {i}", i) for i, t in enumerate(texts)]
    return out + [out[5], (None, texts[12], None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # The extra columns bear names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words long").repartition(3)


def ordered(rows):
    return sorted(rows, key=lambda r: 2**63 if r[0] is None else r[0])


def test_word_passages(documents, rows):
    starts, expected = {}, []
    for doc, text, *_ in ordered(rows):
        found = WORD.findall(text or "")
        for i in range(len(found) - 12):
            starts.setdefault(tuple(found[i : i + 13]), doc)
    for doc, text, *_ in rows:
        found = WORD.findall(text or "")
        gone = {j for i in range(len(found) - 12) if starts[tuple(found[i : i + 13])] != doc for j in range(i, i + 13)}
        expected.append((doc, " ".join(w for i, w in enumerate(found) if i not in gone), len(found), len(gone)))
    got = substring_dedup.remove_repeats(documents, sketch_bits=20)
    assert got.columns == ["doc_id", "text", "row", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == Counter(expected)


def test_byte_strings(documents, rows):
    first, expected = {}, []
    for doc, text, *_ in ordered(rows):
        data = (text or "").encode()
        for i in range(len(data) - 99):
            first.setdefault(data[i : i + 100], (doc, i))
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if first[data[i : i + 100]] != (doc, i):
                gone[i : i + 100] = b"\1" * 100
        left = bytes(b for b, x in zip(data, gone) if not x)
        expected.append((doc, left, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    got = suffix_dedup.remove_repeats(documents, sketch_bits=20).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == Counter(expected)


@pytest.mark.parametrize("part_rows", [near_dedup.PART_ROWS, 3])
def test_near_duplicates(documents, rows, part_rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for doc, text, *_ in rows:
        found = WORD.findall((text or "").translate(lower))
        sets.append({tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set()))
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    ids = [2**63 - 1 if r[0] is None else r[0] for r in rows]
    smallest = [min(i for i, r in zip(ids, root) if r == mine) for mine in root]
    expected = Counter((r[0], len(s), c) for r, s, c in zip(rows, sets, smallest))
    got = near_dedup.find_near_duplicates(documents, part_rows=part_rows).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    assert all(r.kept == (r.component_id == (2**63 - 1 if r.doc_id is None else r.doc_id)) for r in got)


def edges_of_a_group() -> list[tuple[int, str]]:
    """200 variants of one text, and 10 texts that are similar enough to just one variant each."""
    draw = random.Random(8)
    places = range(2, 402, 8)

    def edited(at):
        # Each edit breaks five shingles of 400.
        return " ".join(f"x{draw.random()}" if i in at else f"w{i}" for i in range(404))

    texts = [edited(draw.sample(places, 3)) for _ in range(190)]
    for _ in range(10):
        at = draw.sample(places, 11)
        texts += [edited(at[:2]), edited(at)]
    return list(enumerate(texts))


@pytest.mark.parametrize("part_rows", [near_dedup.PART_ROWS, 16])
def test_members_at_the_edge_of_a_group(spark, part_rows):
    got = near_dedup.find_near_duplicates(spark.createDataFrame(edges_of_a_group(), "doc_id long, text string"), part_rows=part_rows)
    assert {r.component_id for r in got.collect()} == {0}


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_benchmark_phrases(spark, documents, rows, block_bytes):
    items = [(1, rows[0][1]), (2, rows[52][1]), (10, "x"), (11, "One Two"), (12, "..."), (13, None), (None, rows[20][1])]
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
    phrases = defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9)) if found else []:
            phrases[tuple(found[i : i + 10])].add(item)
    expected = []
    for doc, text, *_ in rows:
        found, hit, seen = words(text), set(), set()
        for i in range(len(found)):
            for size in range(1, 11):
                here = phrases.get(tuple(found[i : i + size])) if i + size <= len(found) else None
                if here:
                    hit |= set(range(i, i + size))
                    seen |= here
        expected.append((doc, len(found), len(hit), tuple(sorted(seen - {None}))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_leaks(documents, benchmark, block_bytes=block_bytes).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got) == Counter(expected)
    assert all(r.clean_text == (r.text or "") for r in got if not r.n_hit)


def test_packing_keeps_every_id_once(documents, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for _, t, *_ in rows)
    pieces = packing.pack(documents.drop("row"), capacity=64, group=10).toPandas()
    whole = Counter()
    for _, of_doc in pieces.groupby("doc_id", dropna=False):
        # Repeated rows give equal pieces; they are told apart by how often each start occurs.
        times = int((of_doc.start == 0).sum())
        whole[b"".join(bytes(x) for x in of_doc.drop_duplicates(["start", "length"]).sort_values("start").ids)] += times if times == 1 else 0
    single = Counter({k: n for k, n in expected.items() if n})
    assert all(ids in single for ids in whole if whole[ids])
    assert pieces.length.sum() == sum(len(ids) // 4 * n for ids, n in expected.items())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        # Full sequences and powers of two need no padding.
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() in (1, 2, 4, 8, 16, 32, 64)


def test_token_ids_are_those_of_the_vocabulary_file():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(3)
    parts = ["<|endoftext|>", "<|endoftext|", "<|", "|>", " ", "\n", "  ", "word", "It's", "é", "12"]
    for _ in range(300):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert list(np.frombuffer(token_counts.tokenizer().ids(text), "<u4")) == plain.encode(text, add_special_tokens=False).ids


def test_few_words_are_remembered():
    encoder = token_counts.tokenizer()
    encoder.ids(" ".join(f"w{i}" for i in range(100_000)))
    assert len(encoder.spaced) <= 1 << 16


def test_token_counts_follow_any_edits():
    encode = token_counts.tokenizer().ids
    count = lambda text: len(encode(text)) // 4
    draw = random.Random(1)
    for _ in range(150):
        text = "".join(draw.choices(["ab", " ", "c1", "\n", "'s", "é", " word", "."], k=draw.randint(0, 120)))
        at = sorted(draw.randint(0, len(text)) for _ in range(2 * draw.randint(0, 4)))
        edits = [(a, b, draw.choice(["", " ", "new words", "x"])) for a, b in zip(at[::2], at[1::2])]
        tree = token_counts.TokenTree(text, count, leaf_chars=8)
        tree.edit(edits)
        for start, stop, new in reversed(edits):
            text = text[:start] + new + text[stop:]
        assert (tree.text, tree.total) == (text, count(text))


def test_page_text():
    html = (
        "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div>"
        "<article><h1>Head &amp; line</h1><p>A first   paragraph of some length<br>goes on here.</p><p>Be.</p><form>Name</form>"
        "<p>Another paragraph, also of some length.</p><section id=comments><p>A reader's view</p></section></article><footer>End</footer></body></html>"
    )
    assert html_text.main_text(html) == (
        "Head & line\nA first paragraph of some length goes on here.\nBe.\nAnother paragraph, also of some length."
    )
    # A menu without an end tag, a script inside a line, and a page without an article element.
    odd = "<nav><li>Menu<main><p>One <script>'</p>'</script>two, a line of text.</p><p style='display: none'>Hidden</p></main>"
    assert html_text.main_text(odd) == "One two, a line of text."
    plain = "<div id=header>Site</div><div><h1>Head</h1><p>A paragraph of some length.</p></div><div class='side-bar'>Links</div>"
    assert html_text.main_text(plain) == "Head\nA paragraph of some length."
    assert html_text.main_text("<p>") == "" and html_text.main_text("only text") == "only text"


def test_page_text_follows_the_ratio_of_text_to_tags(monkeypatch):
    # Neither tags nor names tell the links from the article here.
    links = "".join(f"<p><a href='/{i}'>Topic {i}</a></p>" for i in range(12))
    body = "".join(f"<p>Paragraph {i} tells at some length what happened on that day.</p>" for i in range(6))
    html = f"<body><div class='one'>{links}</div><div class='two'><h2>What happened</h2>{body}</div><div class='three'>{links}</div></body>"
    expected = "What happened\n" + "\n".join(f"Paragraph {i} tells at some length what happened on that day." for i in range(6))
    assert html_text.main_text(html) == expected
    monkeypatch.setattr(html_text.np, "convolve", lambda ratio, kernel, mode: np.ones(len(ratio) - len(kernel) + 1))
    assert html_text.main_text(html) != expected


def test_page_text_keeps_topics_and_pages_inside_a_form():
    article = "<h2 id='related-work'>Related work</h2><p>Others have written about it before.</p><section id='social-history'><p>People met there on Sundays.</p></section>"
    text = "Related work\nOthers have written about it before.\nPeople met there on Sundays."
    rest = "<div id='related-posts'><p>Read this, too</p></div><form><p>Your address</p></form>"
    assert html_text.main_text(f"<body><article>{article}{rest}</article></body>") == text
    assert html_text.main_text(f"<body><form id='page'><nav>Menu</nav><div><div>{article}</div></div></form></body>") == text


def test_pages_table(spark):
    # The extra columns bear names that the operator uses itself.
    rows = [(1, "<p>One</p>", "x", 1), (1, "<p>One</p>", "x", 1), (2, None, None, None), (3, "", "", 3), (None, "<p>" + "long " * 300_000, "y", 4)]
    table = spark.createDataFrame(rows, "page_id long, html string, text string, row int")
    got = html_text.extract_text(table)
    assert got.columns == table.columns
    assert Counter((r.page_id, r.text, r.row) for r in got.collect()) == Counter(
        [(1, "One", 1), (1, "One", 1), (2, "", None), (3, "", 3), (None, "long " * 299_999 + "long", 4)]
    )
    assert not html_text.extract_text(table.where("false")).collect()


def test_url_rules(spark):
    urls = ["http://a.NET/x?y", "http://example.net/en/1", "https://b.example.net/en", "http://my.org/fr/", "x.net/", None, "http://notnet/", "http://example.com/de/#a"]
    got = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in got} == {
        urls[0]: ("a.net", "/x", "net/"), urls[1]: ("example.net", "/en/1", "example.net/en/"), urls[2]: ("b.example.net", "/en", "net/"),
        urls[3]: ("my.org", "/fr/", "org/fr/"), urls[4]: ("", "", None), None: ("", "", None), urls[6]: ("notnet", "/", None),
        urls[7]: ("example.com", "/de/", "example.com/de/"),
    }
    assert all(r.verdict == url_filter.RULES[r.rule] for r in got if r.rule)


def test_quality_counts_and_bound(spark, documents, rows):
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.measure(documents).collect()}
    for doc, text, *_ in rows:
        found = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = Counter(zip(found, found[1:], found[2:]))
        repeated = {j for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for j in range(i, i + 3)}
        assert (doc, len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated)) in got
    # With no rejection among n, the bound solves (1 - p)^n = risk.
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01, abs=1e-6)
    for most, total, share in ((0, 1, 0.5), (3, 20, 0.1), (7, 9, 0.99), (15, 900, 0.02), (40, 300, 0.2), (299, 300, 0.01)):
        exact = sum(math.comb(total, k) * Fraction(share) ** k * (1 - Fraction(share)) ** (total - k) for k in range(most + 1))
        assert quality_rules.binomial_tail(most, total, share) == pytest.approx(float(exact), rel=1e-9)
    assert 0 < quality_rules.binomial_tail(190_000, 10_000_000, 0.02) < 1e-9


def test_cutoffs_reject_planted_documents_and_spare_good_ones(spark):
    draw = random.Random(7)
    # Good texts have few symbols, junk many; a stratum with few labels can prove no cutoff.
    make = lambda stratum, symbols, n: [(stratum, 100, 480, draw.choice(symbols), draw.choice([0, 0, 0, 1]), 0, 10) for _ in range(n)]
    good = make("many", [0] * 60 + [2, 9], 4000) + make("few", [0], 60) + make(None, [0], 900)
    schema = "lang string, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS)
    reached = quality_rules.choose_cutoffs(spark.createDataFrame(good, schema), "lang")
    assert set(reached) == {"many", None}
    kept = lambda rows: spark.createDataFrame(rows, schema).select(quality_rules.verdict(reached, F.col("lang")).alias("k")).toPandas().k.mean()
    assert kept(make("many", [60, 90], 500)) == 0 == kept(make(None, [60], 50)) and kept(make("few", [60], 50)) == 1
    # The guarantee holds for good texts that were not labelled.
    assert kept(make("many", [0] * 60 + [2, 9], 20_000)) >= 1 - quality_rules.MAX_FALSE_REJECTIONS


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(2)
    plain = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(200)]
    rows, labels = [(5000, None), (5001, "")], []
    for doc in range(900):
        toxic = doc % 3 == 0
        # "zorgl..." stands for an abusive word with many endings.
        words = draw.choices(plain, k=40) + (["zorgl" + "".join(draw.choices("abcdefgh", k=2)) for _ in range(2)] if toxic else [])
        rows.append((doc, " ".join(words)))
        labels.append((doc, int(toxic)))
    # The same text under ids of all folds.
    rows += [(6000 + i, rows[5][1]) for i in range(9)]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 900]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in held]) > 0.97 and all(0 <= r.score <= 1 for r in scored)
    by_text = defaultdict(set)
    for r in scored:
        by_text[r.text].add(r.score)
    assert all(len(scores) == 1 for scores in by_text.values()) and len(by_text[rows[5][1]]) == 1


def test_a_large_vocabulary_keeps_its_neutral_words(spark):
    # Made up for the test: "zorg..." stands for abusive words, among which "zorgan" is an ordinary one.
    # Some 800,000 other words speak for one class or the other; "zorgan" is as common in both.
    toxic = lambda doc: doc // 2 % 2 if doc < 1800 else int(doc >= 3000)
    rows = [(doc, " ".join(f"{doc // 2 * 2000 + i:x}q" for i in range(2000)) + f" zorg{doc}" * toxic(doc)) for doc in range(1800)]
    rows += [(doc, "zorgan") for doc in [*range(1800, 2500), *range(3000, 3600)]] + [(2500, "")]
    labels = [(doc, toxic(doc)) for doc, _ in rows if not 2400 <= doc <= 2500]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in scored.where("held_out or doc_id = 2500").drop("text").collect()}
    none = scores.pop(2500)
    # Judged by its stem it would score above 0.9; its own slight ratio moves the score a little.
    (neutral,) = {s for doc, s in scores.items() if 2400 <= doc < 2500}
    assert abs(neutral - none) < 0.1


def test_long_batches_of_texts_take_little_memory():
    # Made up for the test: 16 MB of text in one batch.
    batch = pa.record_batch({"body": ["abcde fghij klmno pqrst " * 175] * 4000, "whole": [True] * 4000})
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in toxicity._shortened([batch])) == 4000
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


def test_many_mildly_telling_words_make_a_text_toxic(spark):
    draw = random.Random(4)
    # Made up for the test: no word is more than three times as common in one class as in the other.
    words = ["".join(draw.choices("abcdefgh", k=7)) for _ in range(100)]
    toxic = lambda doc: doc % 2
    rows = [(doc, " ".join(draw.choices(words, [3 if i % 2 == toxic(doc) else 1 for i in range(100)], k=60))) for doc in range(900)]
    labels = spark.createDataFrame([(doc, toxic(doc)) for doc, _ in rows], "doc_id long, toxic int")
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("held_out").collect()
    assert np.mean([(r.score > 0.5) == toxic(r.doc_id) for r in scored]) > 0.95


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert not substring_dedup.remove_repeats(empty, sketch_bits=20).collect()
    assert not suffix_dedup.remove_repeats(empty, sketch_bits=20).collect()
    assert not near_dedup.find_near_duplicates(empty).collect()
    assert not decontamination.find_leaks(empty, spark.createDataFrame([], "item_id long, text string")).collect()
    assert not packing.pack(empty).collect()
    assert not quality_rules.measure(empty).collect()
    assert not toxicity.score(empty, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert not url_filter.judge(spark.createDataFrame([], "url string")).collect()
