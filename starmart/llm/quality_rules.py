"""Quality rules for documents, with cutoffs whose false rejections are bounded.

Fixed base rules reject texts that are very short or mostly repeat themselves.  Further measures
(how much of a text is symbols, capitals, repeated lines or repeated words, and how long its words
are) have no natural cutoff, so labelled documents choose it.  A list fixed beforehand tightens one measure's
cutoff after the other, from the loosest on.  In every stratum (a language, say) it is followed as long as an exact
binomial bound still limits the share of good documents that all cutoffs reject together.  As the first
failure ends it, trying many cutoffs costs nothing; only the strata share the risk between them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import packed, row_and, unpacked
from starmart.llm.words import Words, covered, hash_ranges, mix, slices, whole_windows, window_hashes
from starmart.operators.materialize import checkpoint
from starmart.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rejecting more than this share of the good documents of a stratum has at most the chance RISK.
MAX_FALSE_REJECTIONS = 0.02
RISK = 0.05
# Cutoffs are tried at these multiples of each measure's unit; fixed beforehand, not read off the data.
STEPS = 20
PLACES = 6 * STEPS


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and words, and capitals (long).

    Repeated lines equal an earlier line of the text and hold a word; repeated words lie in
    three-word runs found twice or more in the text; capitals are A to Z.  A null text counts as empty.
    """
    rows = packed(documents, id_column, text_column)

    def count(batches):
        for batch in slices(batches, "body"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("body"), *map(pa.array, _counts(batch.column("body")))], ["row", "body", *COUNTS]
            )

    out = rows.select("row", "body").mapInArrow(count, row_and(rows, "body string, " + ", ".join(f"{c} long" for c in COUNTS)))
    return unpacked(out, documents.columns, **{text_column: F.col("body")}, **{c: F.col(c) for c in COUNTS})


def _counts(column: pa.Array) -> list[np.ndarray]:
    words = Words(column)
    data, offsets, n = words.data[:-8], words.offsets, len(column)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    # Every byte but the second and later ones of a character counts as one character.
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = words.text_index()
    chars = np.bincount(text, lead[words.ends] - lead[words.starts], n).astype(np.int64)
    symbols = per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    capitals = per_text((data >= ord("A")) & (data <= ord("Z")))

    breaks = np.flatnonzero(data == 0x0A)
    filled = offsets[:-1] < offsets[1:]
    starts = np.union1d(offsets[:-1][filled], breaks + 1)
    starts = starts[starts < len(data)]
    line_text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[line_text + 1])
    ends = ends - ((ends > starts) & (data[ends - 1] == 0x0A))
    wordy = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_text = starts[wordy], ends[wordy], line_text[wordy]
    lines = _per_text_hash(hash_ranges(words.data, starts, ends), line_text)
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False
    dup_lines = np.bincount(line_text[again], minlength=n)

    at = whole_windows(words.first, 3)
    runs = _per_text_hash(window_hashes(words.hashes(), 3)[at], text[at])
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    repeated = np.bincount(text[covered(at[twice], 3, len(text))], minlength=n)
    return [words.counts, chars, symbols, dup_lines, repeated, capitals]


def _per_text_hash(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return hashes ^ mix(text.astype(np.uint64) + np.uint64(1))


def base_failed() -> Column:
    """Too few words, or more than half of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def measures() -> dict[str, Column]:
    """Each measure, scaled so that cutoffs lie at 1 to ``STEPS``; higher is worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    mean = F.col("word_chars") / words
    return {
        "symbols": 20 * F.col("n_symbols") / words,
        "dup_lines": 2 * F.col("n_dup_lines"),
        "repeat_words": 40 * F.col("n_repeat_words") / words,
        "capitals": 20 * F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "long_words": mean - 5,
        "short_words": 2 * (5 - mean),
    }


def place() -> Column:
    """From which place of the list of tightened cutoffs on a measured document is rejected; ``PLACES`` for never.

    The list starts with the loosest cutoff of each measure in turn, then has their next one, and so on.
    """
    found = []
    for at, column in enumerate(measures().values()):
        step = F.least(F.floor(column), F.lit(STEPS))
        found.append(F.when(step >= 1, (STEPS - step) * len(measures()) + at).otherwise(PLACES))
    return F.least(*found).cast("int")


def binomial_tail(most: int, total: int, share: float) -> float:
    """The chance of at most ``most`` hits in ``total`` draws, by a continued fraction of the incomplete beta function."""
    if most >= total or share <= 0:
        return 1.0
    if share >= 1:
        return 0.0
    a, b, x = total - most, most + 1, 1 - share
    turned = x > (a + 1) / (a + b + 2)
    if turned:
        a, b, x = b, a, share
    # Evaluated from the front, with the ratios of neighbouring numerators and denominators.
    d = 1 / ((1 - (a + b) * x / (a + 1)) or 1e-300)
    c, value, m = 1.0, d, 1
    while True:
        before = value
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / ((1 + term * d) or 1e-300)
            c = (1 + term / c) or 1e-300
            value *= c * d
        if abs(value - before) <= 1e-14 * abs(value):
            break
        m += 1
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    return 1 - front * value if turned else front * value


def upper_bound(rejected: int, total: int, risk: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a share, wrong with probability ``risk`` at most."""
    low, high = rejected / total if total else 1.0, 1.0
    for _ in range(50):
        share = (low + high) / 2
        low, high = (share, high) if binomial_tail(rejected, total, share) > risk else (low, share)
    return high


def choose_cutoffs(
    labelled: DataFrame, stratum: str, max_false: float = MAX_FALSE_REJECTIONS, risk: float = RISK
) -> dict[str | None, int]:
    """How far each stratum follows the list of cutoffs (see ``place``), from measured good documents.

    With probability 1 - ``risk`` no stratum loses more than ``max_false`` of its good documents.  A stratum in which
    not even the first cutoff is safe (it has too few labels, say) is left out and rejects nothing.
    """
    counts: dict[str | None, dict[int, int]] = {}
    for value, at, n in labelled.groupBy(stratum, place()).count().collect():
        counts.setdefault(value, {})[at] = n
    reached = {}
    for value, rejected_at in counts.items():
        good, rejected = sum(rejected_at.values()), 0
        for at in range(PLACES):
            rejected += rejected_at.get(at, 0)
            if binomial_tail(rejected, good, max_false) > risk / len(counts):
                break
            reached[value] = at
    return reached


def verdict(reached: dict[str | None, int], stratum: Column) -> Column:
    """Whether a measured document passes the base rules and all cutoffs that its stratum has reached."""
    last = F.lit(-1)
    for value, at in reached.items():
        last = F.when(stratum.eqNullSafe(F.lit(value)), at).otherwise(last)
    return ~base_failed() & (place() > last)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts, whether the base rules fail it, and whether it is kept.

    Repeated rows are judged one by one, with the same result.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    counted = checkpoint(measure(documents).drop("text"))
    cutoffs = choose_cutoffs(counted.join(good, "doc_id", "left_semi").where(~base_failed()), "lang")
    return counted.select(
        "doc_id", *COUNTS[:-1], base_failed().alias("base_failed"), verdict(cutoffs, F.col("lang")).alias("kept"), COUNTS[-1]
    )
