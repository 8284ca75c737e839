"""Groups of documents whose sets of word n-grams are almost equal, found without missing a link.

Documents with equal sets become one node first.  All n-grams are then put in one order, rare ones
first.  Two sets that share enough of their union share an n-gram among the first few of both, and
with one more place in each also a pair of n-grams.  That gives two ways to meet:

* small sets enumerate all pairs of their first n-grams and meet in the buckets of these pairs, which
  hold hardly any other sets;
* large sets would have too many pairs, so they are listed under each of their first n-grams, and
  these inverted lists, parted by set size, are scanned.

The set size that parts small from large is chosen by cost: rows to shuffle for pairs against
comparisons in lists.  Large sets and the small ones within their reach are both in the lists.

In a bucket a bitmap of each whole set's parities gives a lower bound of what two sets differ in.  At
first only the most central set of a bucket part, and then of what it leaves over, proposes links.
Proposals are confirmed on the full sets.  Then all sets outside of a bucket's largest component
meet all its sets, so no link between two components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import sketch
from starmart.operators.components import connected_components
from starmart.llm.frames import packed, row_and, unpacked
from starmart.llm.near_dedup import shingles, whole_groups
from starmart.llm.words import mix, slices
from starmart.operators.materialize import checkpoint
from starmart.sources.tables import read_table

GRAM_WORDS = 3
PERCENT = 90
PARITY_BITS = 1024
# A bucket of more sets is compared in parts of about this many.
PART_ROWS = 2048
# Shuffling and joining a row costs about as much as this many comparisons of bitmaps.
ROW_COST = 30
# Cells that count how common n-grams are.  Fuller cells only make the order of n-grams less sharp.
COUNT_BITS = 22
_COUNT_PARTS = 16
# Inverted lists are parted by set size; each part's largest sets are at most this many times its smallest.
SIZE_STEP = 1.5
# Texts are handled in slices of about this many bytes, as their n-grams take many times as much memory.
_SLICE_BYTES = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)


def join_similar(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", gram_words: int = GRAM_WORDS,
    percent: int = PERCENT, part_rows: int = PART_ROWS, boundary: int | None = None,
) -> DataFrame:
    """Add each document's number of distinct n-grams and its group: ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets share ``percent`` (51 to 100) per cent of their union, with A to
    Z lowered; ``component_id`` is the smallest id reachable over links, the document's own included.
    A text of fewer words than an n-gram has is one n-gram.  Null texts and texts without words have an
    empty set and no links.  Every input row is returned, also rows with equal ids, which take part one by
    one; a null id counts as the largest.  An empty table gives an empty table.  ``boundary`` sets the size
    that parts small from large sets instead of choosing it.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie above 50 and not above 100")
    rows = packed(documents, id_column, text_column)
    narrow = rows.select("doc", "body")
    common = _commonness(narrow, gram_words)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", _SLICE_BYTES):
            grams, row, counts, node = _sets(batch.column("body"), gram_words)
            filled = np.flatnonzero(counts)
            size = counts[filled]
            # Rare n-grams first, in the same order everywhere.
            order = np.argsort(row * 64 + common.value[_cell(grams)], kind="stable")
            first = _first_places(size, percent) + 1
            first = np.minimum(first, size)
            ends = np.cumsum(first)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.cumsum(size) - size - (ends - first), first)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(grams[order][at].view(np.int64)))
            whole = pa.array([x.tobytes() for x in _parities(grams, size)], pa.binary())
            doc = batch.column("doc").to_numpy()[filled]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(node[filled]), pa.array(size), lists, whole], ["doc", "node", "size", "rare", "whole"]
            )

    signed = narrow.mapInArrow(sign, "doc long, node long, size long, rare array<bigint>, whole binary").groupBy("node")
    nodes = checkpoint(signed.agg(F.min("doc").alias("first"), *[F.first(c).alias(c) for c in ("size", "rare", "whole")]))
    members = _buckets(nodes, percent, part_rows, boundary)

    def links_of(proposed: DataFrame) -> DataFrame:
        """The proposed pairs that are similar enough; only their texts are shuffled."""
        ends = proposed.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return _confirmed(_texts(narrow, nodes.join(ends, "node"), gram_words), proposed, gram_words, percent)

    near = checkpoint(_central(members, nodes, percent).distinct())
    roots = checkpoint(connected_components(links_of(near)))
    apart = checkpoint(_apart(members, nodes, roots, percent, part_rows).distinct().join(near, ["a", "b"], "left_anti"))
    links = checkpoint(links_of(apart))
    if not links.isEmpty():
        roots = checkpoint(connected_components(roots.toDF("a", "b").union(links)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", _SLICE_BYTES):
            _, _, counts, node = _sets(batch.column("body"), gram_words)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node), pa.array(counts)], [*batch.schema.names, "node", "n_shingles"])

    out = rows.mapInArrow(count, row_and(rows, "doc long, body string, node long, n_shingles long"))
    known = nodes.select("node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component"))
    out = out.join(known.join(smallest, "root").select("node", "component"), "node", "left")
    return unpacked(
        out, documents.columns, **{text_column: F.col("body")}, n_shingles=F.col("n_shingles"),
        component_id=F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc")),
    )


def _sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams in the order of texts, their rows, each text's number of n-grams, and a hash of its whole set."""
    grams, row = shingles(column, words)
    counts = np.bincount(row, minlength=len(column))
    # Sums do not depend on the order, and differ for sets that differ.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams * _STEP), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return grams, row, counts, mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _first_places(size, percent: int):
    """In how many of a set's first n-grams any similar set has one too; for numbers, arrays and columns."""
    # A similar set shares at least ceil(size * percent / 100).
    return size - (size * percent + 99) // 100 + 1


def _parities(grams: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A bitmap of each set; two sets differ in at least as many n-grams as their bitmaps do in bits."""
    cells = (grams % np.uint64(PARITY_BITS)).astype(np.int64) + np.repeat(np.arange(len(size)), size) * PARITY_BITS
    odd = np.bincount(cells, minlength=len(size) * PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).reshape(len(size), -1)


def _cell(grams: np.ndarray) -> np.ndarray:
    return ((grams * _STEP) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _commonness(documents: DataFrame, gram_words: int) -> Broadcast:
    """How many documents have the n-grams of a cell, as a power of two.

    Tasks count for themselves; the counts are added up in two rounds, part by part.
    """
    size = 2**COUNT_BITS // _COUNT_PARTS

    def rows(counts: Iterable[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        part, turn, cells = zip(*counts)
        packed_cells = [pa.compress(np.ascontiguousarray(c, np.int64).tobytes(), "zstd", asbytes=True) for c in cells]
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(turn, pa.int32()), pa.array(packed_cells, pa.binary())], ["part", "turn", "cells"])

    def tally(batches):
        counts, turn = np.zeros(2**COUNT_BITS, np.int64), 0
        for batch in slices(batches, "body", _SLICE_BYTES):
            grams, _ = shingles(batch.column("body"), gram_words)
            np.add.at(counts, _cell(grams), 1)
            turn = (turn + int(grams[:1].sum() % 64)) % 64
        yield rows((part, turn, cells) for part, cells in enumerate(counts.reshape(_COUNT_PARTS, -1)))

    def add(batches):
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, turn, cells in zip(*(batch.column(c).to_pylist() for c in ("part", "turn", "cells"))):
                found = np.frombuffer(pa.decompress(cells, size * 8, "zstd"), np.int64)
                total[part, turn] = total.get((part, turn), 0) + found
        if total:
            yield rows((*key, cells) for key, cells in total.items())

    schema = "part int, turn int, cells binary"
    counts = documents.select("body").mapInArrow(tally, schema).repartition("part", "turn").mapInArrow(add, schema)
    counts = counts.withColumn("turn", F.lit(0)).repartition("part").mapInArrow(add, schema)
    common = np.zeros((_COUNT_PARTS, size), np.uint8)
    for part, _, cells in counts.toLocalIterator():
        common[part] = np.log2(np.frombuffer(pa.decompress(bytes(cells), size * 8, "zstd"), np.int64) + 1)
    return documents.sparkSession.sparkContext.broadcast(common.reshape(-1))


def _buckets(nodes: DataFrame, percent: int, part_rows: int, boundary: int | None) -> DataFrame:
    """Rows of ``bucket``, ``node`` and the bucket's number of ``parts``; sets that may be similar share a bucket."""
    reach = nodes.select("node", "size", "rare", F.expr(f"size - (size * {percent} + 99) div 100 + 1").cast("int").alias("places"))
    # Similar sets have similar sizes, so a set is listed in its own part and in those that larger similar sets may be in.
    part = lambda size: F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")
    parts = F.sequence(part(F.col("size")), part(F.expr(f"size * 100 div {percent}")))
    lists = reach.select("node", "size", "rare", "places", F.explode(parts).alias("part"))
    lists = lists.select("node", "size", "part", F.explode(F.slice("rare", F.lit(1), F.col("places"))).alias("gram"))
    lists = lists.select("node", "size", F.xxhash64("gram", "part").alias("bucket"))
    lists = checkpoint(_shared(lists))
    if boundary is None:
        boundary = _boundary(reach, lists, percent)
    small = reach.where(F.col("size") < boundary)
    pairs = F.expr("flatten(transform(rare, (x, i) -> transform(slice(rare, i + 2, size(rare)), y -> xxhash64(x, y))))")
    pairs = _shared(small.select("node", "size", F.explode(pairs).alias("bucket")))
    lists = lists.where(F.col("size") * 100 >= boundary * percent)
    return checkpoint(lists.union(pairs).select("bucket", "node", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")))


def _shared(members: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one, with the bucket's number of members as ``n``.

    Similar sets share many n-grams, so many buckets have the same members; one of them is enough.
    """
    sizes = checkpoint(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = checkpoint(sketch.among(members, "bucket", sizes.select("bucket")).join(sizes, "bucket").select("node", "size", "bucket", "n"))
    same = members.groupBy("bucket", "n").agg(F.bit_xor("node").alias("x"), F.bit_xor(F.xxhash64("node")).alias("y"))
    same = same.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"))
    return members.join(same.select("bucket"), "bucket").select("node", "size", "bucket", "n")


def _boundary(reach: DataFrame, lists: DataFrame, percent: int) -> int:
    """The set size from which on inverted lists cost less than pairs of n-grams."""
    # Sizes in steps of about a tenth: some 150 rows at most.
    step = F.floor(F.log(F.col("size")) * 10).alias("step")
    pairs = reach.groupBy(step).agg(F.max("size").alias("most"), F.sum(F.expr("size(rare) * (size(rare) - 1) / 2")).alias("pairs"))
    scans = lists.groupBy(step).agg(F.sum((F.col("n") - 1) / 2).alias("scans"))
    costs = sorted((r.most, (r.pairs or 0) * ROW_COST, r.scans or 0) for r in pairs.join(scans, "step", "left").collect())

    def cost(boundary: int) -> float:
        return sum(p for most, p, _ in costs if most < boundary) + sum(s for most, _, s in costs if most * 100 >= boundary * percent)

    return min([0, *[most + 1 for most, _, _ in costs]], key=cost)


def _may_link(left: np.ndarray, right: np.ndarray, whole: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets may be similar enough by their sizes and bitmaps; true for every similar pair."""
    differ = np.bitwise_count(whole[left] ^ whole[right]).sum(axis=1, dtype=np.int64)
    return np.maximum(differ, np.abs(size[left] - size[right])) * (100 + percent) <= (size[left] + size[right]) * (100 - percent)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return starts, np.diff(np.append(starts, len(keys)))


def _arrays(block: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Columns as arrays, and the sets' bitmaps."""
    whole = np.frombuffer(b"".join(block.column("whole").to_pylist()), np.uint64).reshape(block.num_rows, -1)
    return [*(block.column(c).to_numpy() for c in columns), whole]


def _pairs(node: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    a, b = node[left], node[right]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _by_centre(block: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Rows in the order of blocks, those next to what most of their block have in common first."""
    starts, sizes = _runs(block)
    far = np.zeros(len(block), np.int64)
    for start, size in zip(starts[sizes > 3], sizes[sizes > 3]):
        bits = whole[start : start + size]
        usual = np.packbits(2 * np.unpackbits(bits.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64) > size).view(np.uint64)
        far[start : start + size] = np.bitwise_count(bits ^ usual).sum(axis=1)
    return np.lexsort((far, block))


def _central(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links of each bucket part's most central set, then of the most central one that is left, and so on."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "block"):
            block, node, size, whole = _arrays(rows, "block", "node", "size")
            left = _by_centre(block, whole)
            while len(left):
                starts, sizes = _runs(block[left])
                lead = np.repeat(left[starts], sizes)
                near = (lead == left) | _may_link(lead, left, whole, size, percent)
                yield _pairs(node, lead[near & (lead != left)], left[near & (lead != left)])
                left = left[~near]

    block = F.xxhash64("bucket", F.pmod(F.xxhash64("bucket", "node"), "parts")).alias("block")
    blocks = members.select("node", block).join(nodes.select("node", "size", "whole"), "node")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def _apart(members: DataFrame, nodes: DataFrame, roots: DataFrame, percent: int, part_rows: int) -> DataFrame:
    """All pairs of a bucket in different components that may be similar.

    The sets outside of a bucket's largest component (``asked``) meet all its sets, part by part.
    """
    rooted = nodes.select("node", "size", "whole").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = members.join(rooted.select("node", "root"), "node")
    counts = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots"), F.sum("n").alias("n"), F.max("n").alias("most"))
    main = main.where("roots > 1").select("bucket", "main", F.ceil((F.col("n") - F.col("most")) / part_rows).cast("int").alias("asked_parts"))
    split = placed.join(main, "bucket")
    part = lambda parts: F.pmod(F.xxhash64("node", "bucket"), parts)
    grid = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    every = split.select("node", "bucket", part("parts").alias("part"), grid("asked_parts").alias("asked_part"), F.lit(0).alias("asked"))
    asked = split.where("root <> main").select("node", "bucket", grid("parts").alias("part"), part("asked_parts").alias("asked_part"), F.lit(1).alias("asked"))
    blocks = every.union(asked).select("node", "asked", F.xxhash64("bucket", "part", "asked_part").alias("block"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "block"):
            block, node, size, root, asked, whole = _arrays(rows, "block", "node", "size", "root", "asked")
            # Rows are sorted, those that are asked for last in their block.
            starts, sizes = _runs(block)
            questions = np.add.reduceat(asked, starts)
            others = np.repeat(sizes - questions, sizes)
            left, number = np.flatnonzero(asked == 0), 0
            start, count = np.repeat(starts, sizes), np.repeat(questions, sizes)
            while len(left):
                left = left[count[left] > number]
                lead = (start + others)[left] + number
                differ = root[lead] != root[left]
                a, b = lead[differ], left[differ]
                near = _may_link(a, b, whole, size, percent)
                yield _pairs(node, a[near], b[near])
                number += 1

    blocks = blocks.join(rooted, "node").repartition("block").sortWithinPartitions("block", "asked")
    return blocks.mapInArrow(compare, "a long, b long")


def _texts(documents: DataFrame, ends: DataFrame, gram_words: int) -> DataFrame:
    """One text of each of the nodes ``ends`` (and maybe of others)."""
    wanted = sketch.bitmap_of(ends.select("first"))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", _SLICE_BYTES):
            body = batch.column("body").filter(sketch.may_be_known(wanted.value, batch.column("doc")))
            yield pa.RecordBatch.from_arrays([pa.array(_sets(body, gram_words)[3]), body], ["node", "body"])

    return checkpoint(documents.mapInArrow(texts, "node long, body string").groupBy("node").agg(F.first("body").alias("body")))


def _confirmed(texts: DataFrame, proposed: DataFrame, gram_words: int, percent: int) -> DataFrame:
    """The proposed links whose full sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", _SLICE_BYTES):
            sets = [shingles(batch.column(c), gram_words) for c in ("text_a", "text_b")]
            sizes = sum(np.bincount(row, minlength=batch.num_rows) for _, row in sets)
            (first, row), (second, other) = ((h ^ mix(r.astype(np.uint64) + np.uint64(1)), r) for h, r in sets)
            both = np.bincount(row[np.isin(first, second)], minlength=batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * (sizes - both)))

    pairs = proposed.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of three-word n-grams and its group of almost equal documents."""
    return join_similar(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
