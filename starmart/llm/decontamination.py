"""Finding and cutting benchmark passages in training documents.

Every shard of documents gets an FM-index, in which all phrases of the benchmark are searched
backwards at once.  Documents are never shuffled: the phrases travel to them, in blocks of bounded
size, and each block is one more narrow pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.fm_index import FMIndex
from starmart.llm.frames import packed, row_and, unpacked
from starmart.llm.words import NOT_ALPHANUMERIC, Words, slices, text_array, text_bytes, whole_windows
from starmart.sources.tables import read_table

PHRASE_WORDS = 10
# Benchmark text that is searched, and so broadcast, at a time.
BLOCK_BYTES = 1 << 24
_FOUND = "array<struct<start:int,stop:int,item:bigint>>"


@dataclass
class Phrases:
    """Distinct words of a block of items (by hash) and the items' phrases in numbers of these words."""

    vocabulary: np.ndarray
    numbers: np.ndarray
    items: np.ndarray
    has_item: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, size: int) -> Phrases:
        ids = items.column(0).combine_chunks()
        words = Words(items.column(1).combine_chunks(), NOT_ALPHANUMERIC, lower=True)
        vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        at = whole_windows(words.first, size)
        full = numbers[at[:, None] + np.arange(size)] + 2
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        rest = np.full((len(short), size), -1)
        for row, item in enumerate(short):
            rest[row, size - words.counts[item] :] = numbers[words.first[item] : words.first[item + 1]] + 2
        item = np.concatenate([words.text_index()[at], short]).astype(np.int64)
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        return cls(vocabulary, np.concatenate([full, rest]).astype(np.int64), ids.fill_null(0).to_numpy()[item], known[item])


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", size: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each text that lie in an occurrence of a benchmark phrase.

    Words are runs of digits, letters and all non-ASCII characters, with A to Z lowered.  A phrase
    is ``size`` consecutive words of an item, or all words of a shorter item.  Returns every input
    row and column, with ``clean_text`` (the text without the marked spans), ``n_words``, ``n_hit``
    (long) and ``items`` (ids of the items found, each once) added.  Null texts have no words; an
    item without an id marks words but is not listed.  Without benchmark rows nothing is marked.
    """
    rows = packed(documents, id_column, text_column)
    items = benchmark.select(F.col(item_column).cast("long"), F.col(item_text_column).cast("string")).toDF("item", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    out = rows.select("row", "body", F.lit(None).cast(_FOUND).alias("found"))
    sc = documents.sparkSession.sparkContext
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        phrases = sc.broadcast(Phrases.of(part.toArrow(), size))
        last = block == blocks - 1
        added = "clean_text string, n_words long, n_hit long, items array<bigint>" if last else f"found {_FOUND}"
        out = out.mapInArrow(_search(phrases, last), row_and(rows, f"body string, {added}"))
    added = ("clean_text", "n_words", "n_hit", "items")
    return unpacked(out, documents.columns, **{text_column: F.col("body")}, **{c: F.col(c) for c in added})


def _search(phrases: Broadcast, last: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in slices(batches, "body"):
            words = Words(batch.column("body"), NOT_ALPHANUMERIC, lower=True)
            found = _occurrences(words, phrases.value)
            old = batch.column("found")
            if old.null_count < len(old):
                flat, texts = old.flatten(), np.repeat(np.arange(len(old)), old.value_lengths().fill_null(0).to_numpy())
                begin = words.first[texts]
                ids = flat.field("item")
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                more = (begin + flat.field("start").to_numpy(), begin + flat.field("stop").to_numpy(), ids.fill_null(0).to_numpy(), known)
                found = tuple(np.concatenate(x) for x in zip(found, more))
            yield _result(batch, words, *found) if last else _carry(batch, words, *found)

    return run


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, ...]:
    """Word ranges of all phrase occurrences in a shard, with their items."""
    nothing = np.zeros(0, np.int64)
    if not len(phrases.numbers) or not len(words.starts):
        return nothing, nothing, nothing, nothing.astype(bool)
    hashes = words.hashes()
    number = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[number] == hashes
    # Words that no phrase has part the text; pieces shorter than any phrase are left out.
    text = words.text_index()
    new = np.concatenate([[True], (known[1:] != known[:-1]) | (text[1:] != text[:-1])])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(known)))
    lengths = (phrases.numbers >= 0).sum(axis=1)
    use = known[heads] & (sizes >= lengths.min())
    heads, sizes = heads[use], sizes[use]
    if not len(heads):
        return nothing, nothing, nothing, nothing.astype(bool)
    piece = np.repeat(np.arange(len(heads)), sizes)
    source = np.arange(sizes.sum()) + np.repeat(heads - (np.cumsum(sizes) - sizes), sizes)
    shard = np.ones(len(source) + len(heads) + 1, np.int64)
    shard[np.arange(len(source)) + piece] = number[source] + 2
    shard[-1] = 0
    origin = np.zeros(len(shard), np.int64)
    origin[np.arange(len(source)) + piece] = source

    index = FMIndex(shard, len(phrases.vocabulary) + 2)
    low, high = index.search(phrases.numbers)
    hits = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(hits)), hits)
    rows = np.arange(hits.sum()) + np.repeat(low - (np.cumsum(hits) - hits), hits)
    start = origin[index.locate(rows)]
    return start, start + lengths[phrase], phrases.items[phrase], phrases.has_item[phrase]


def _carry(batch, words, start, stop, item, has_item) -> pa.RecordBatch:
    text = words.text_index()[start]
    order = np.argsort(text, kind="stable")
    begin = words.first[text[order]]
    found = pa.StructArray.from_arrays(
        [pa.array((start[order] - begin).astype(np.int32)), pa.array((stop[order] - begin).astype(np.int32)), pa.array(item[order], mask=~has_item[order])],
        ["start", "stop", "item"],
    )
    offsets = np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch.column("row"), batch.column("body"), pa.ListArray.from_arrays(pa.array(offsets), found)], ["row", "body", "found"]
    )


def _result(batch, words, start, stop, item, has_item) -> pa.RecordBatch:
    n = batch.num_rows
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, stop, -1)
    hit = np.cumsum(change[:-1]) > 0
    text = words.text_index()
    # Marked neighbours make one span, cut from its first word's start to its last word's end.
    follows = hit[1:] & hit[:-1] & (text[1:] == text[:-1])
    heads = np.flatnonzero(hit & ~np.concatenate([[False], follows])[: len(hit)])
    tails = np.flatnonzero(hit & ~np.append(follows, False)[: len(hit)])
    data, offsets = text_bytes(batch.column("body"))
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.starts[heads]] += 1
    edge[words.ends[tails]] -= 1
    left = np.cumsum(edge[: len(data) - 8], dtype=np.int8) == 0
    clean = text_array(data[:-8][left], np.concatenate([[0], np.cumsum(left)])[offsets])
    pairs = np.unique(np.stack([words.text_index()[start[has_item]], item[has_item]]), axis=1) if has_item.any() else np.zeros((2, 0), np.int64)
    items = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], np.arange(n + 1)).astype(np.int32)), pa.array(pairs[1]))
    n_hit = np.bincount(text[hit], minlength=n)
    return pa.RecordBatch.from_arrays(
        [batch.column("row"), batch.column("body"), clean, pa.array(words.counts), pa.array(n_hit), items],
        ["row", "body", "clean_text", "n_words", "n_hit", "items"],
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in benchmark phrases, and which items they come from."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return find_leaks(documents, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
