"""Grouping words of a corpus with their most common spelling.

Words are counted over all texts.  Two words are near if one inserted, deleted or replaced character
parts them.  To find near words without comparing all with all, every distinct beginning of a word is a
numbered node of one trie, and every distinct ending a numbered node of another, reversed one.  A word
cut at a place is then a pair of numbers.  Two words that differ in one character have the same pair if
that character is skipped in both; a word with one character more has, with it skipped, the same pair as
the other word cut there.  At most as many words share a pair as there are letters, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import mix, slices, text_array, text_bytes
from starmart.operators.materialize import checkpoint

LEAST_CHARS = 6
LEAST_COUNT = 5
# A near word is a word's form if it is at least this many times as common.
RATIO = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
# ASCII letters, and the first byte of the letters (and two signs) from U+00C0 to U+00FF in UTF-8.
_LETTERS = np.zeros(256, bool)
_LETTERS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 0xC3]] = True


class LetterRuns:
    """Maximal runs of letters up to U+00FF in a column of texts, as byte ranges of ``data``; null is empty."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        inside = _LETTERS[self.data[:-8]]
        inside[1:] |= self.data[:-9] == 0xC3
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        # Runs of neighbouring texts touch, but are two.
        begin, stop = self.offsets[:-1], self.offsets[1:]
        filled = stop > begin
        starts[begin[filled]] = inside[begin[filled]]
        ends[stop[filled] - 1] = inside[stop[filled] - 1]
        self.inside, self.starts, self.ends = inside, np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def lowered(self) -> np.ndarray:
        """The texts' bytes with A to Z lowered."""
        table = np.arange(256, dtype=np.uint8)
        table[ord("A") : ord("Z") + 1] += 32
        return table[self.data]


def count_words(
    documents: DataFrame, text_column: str = "text", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT
) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts, for words that are long and common enough."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            runs = LetterRuns(batch.column("body"))
            letters = runs.lowered()[:-8][runs.inside]
            words = text_array(letters, np.append(0, np.cumsum(runs.ends - runs.starts)))
            found = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), least_chars)))
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    body = documents.select(F.col(f"`{text_column}`").cast("string").alias("body"))
    return body.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of every word, cut there and with the next character skipped, as a pair of trie nodes.

    A node's number is a hash of the characters on its way from the root, so tasks number nodes alike.
    """
    for batch in slices(batches, "word", 1 << 20):
        words = batch.column("word").to_pylist()
        length = np.array([len(w) for w in words])
        stop = np.cumsum(length)
        characters = mix(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64))
        powers = np.cumprod(np.full(length.max(), _BASE), dtype=np.uint64)
        at = np.arange(stop[-1]) - np.repeat(stop - length, length)
        total = lambda power: np.append(np.uint64(0), np.cumsum(characters * powers[power], dtype=np.uint64))
        before, after = total(at), total(np.repeat(length, length) - 1 - at)
        for skipped in (0, 1):
            places = length + 1 - skipped
            word = np.repeat(np.arange(len(words)), places)
            start = (stop - length)[word]
            place = start + np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
            nodes = before[place] - before[start], after[stop[word]] - after[place + skipped]
            found = [batch.column("id").to_numpy()[word], np.full(len(word), skipped, np.int32), *(n.view(np.int64) for n in nodes)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "skipped", "beginning", "ending"])


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of near words: their numbers, ``id`` and ``near_id``, for distinct words with an ``id``."""
    places = checkpoint(words.select("id", "word").mapInArrow(_cut, "id long, skipped int, beginning long, ending long"))
    longer = places.where("skipped = 1").select(F.col("id").alias("near_id"), "beginning", "ending")
    both = longer.join(places, ["beginning", "ending"]).where("id <> near_id").select("id", "near_id", "skipped")
    # Two words with one character skipped in each meet both ways, a longer and a shorter word only once.
    turned = both.where("skipped = 0").select("near_id", "id")
    pairs = both.select("id", "near_id").union(turned).distinct()
    # Numbers may collide, letters do not.
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"))
    return pairs.join(words.select("id", "word"), "id").join(near, "near_id").where(F.levenshtein("word", "near", 1) == 1).select("id", "near_id")


def group_spellings(
    documents: DataFrame, text_column: str = "text", least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Each common word of the texts with its usual form.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``: the word's number of occurrences,
    its number of near words, and of these the most common (of equally common ones the first in code-point
    order) if it is at least ``ratio`` times as common as the word, else null.  ``root`` follows forms to the
    last one; it is the word itself if it has none.  Only A to Z are lowered.  Repeated rows count as often
    as they occur; null texts have no words; other columns do not matter.  Without such words the result is
    empty.
    """
    words = count_words(documents, text_column, least_chars, least_count)
    # Written once, so that the ids stay the same whenever they are read.
    words = checkpoint(words.withColumn("id", F.monotonically_increasing_id()))
    near = near_words(words).join(words.toDF("near", "near_n", "near_id"), "near_id")
    best = near.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form"))).alias("best")
    )
    found = words.join(best, "id", "left").withColumn("has_form", F.coalesce(-F.col("best.minus") >= ratio * F.col("n"), F.lit(False)))
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("has_form"), F.col("best.form")).alias("form"), F.when(F.col("has_form"), -F.col("best.minus")).alias("form_n"),
    )
    found = checkpoint(found)
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms.  Every step leads to a more common word, so chains end."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the number of forms that a step passes.
        onward = steps.toDF("root", "next")
        joined = checkpoint(steps.join(onward, "root", "left").select("word", "root", "next"))
        if joined.where("next is not null").isEmpty():
            return joined.select("word", "root")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
