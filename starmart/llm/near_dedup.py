"""Groups of near-duplicate documents.

Documents are compared as sets of five-word shingles.  Equal sets become one node first.  MinHash
values, cut into bands, bring similar nodes into common buckets.  Each node also carries an odd
sketch: its MinHash values folded into a bitmap that holds parities, so the number of ones in two
sketches' XOR tells their similarity, most precisely where it is high.  A bucket first proposes only the links of a spanning tree of
highest estimated similarity, not all its pairs, and proposed links are confirmed on the full shingle
sets.  As an estimate may prefer a partner that is refuted, all pairs whose ends are still in
different components are compared next, the likelier ones first.  Most of them need no texts: a
bitmap of each whole set's parities gives a lower bound of what two sets differ in.

A large bucket is compared as blocks of bounded size: at first each part of it alone, dealt
differently in every band, and then every part with every other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import sketch
from starmart.operators.components import connected_components
from starmart.llm.frames import packed, row_and, unpacked
from starmart.llm.words import WHITE_SPACE, Words, mix, slices, whole_windows, window_hashes
from starmart.operators.materialize import checkpoint
from starmart.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
# A pair at the threshold shares no bucket with a probability of about 0.00006.
BANDS, BAND_VALUES = 36, 5
VALUES = BANDS * BAND_VALUES
SKETCH_BITS = 512
# Estimates this far below the threshold, about five standard errors, propose no link.
SLACK = 0.18
# Parities of a whole shingle set.
PARITY_BITS = 1024
# A bucket of more texts is compared in parts of about this many.
PART_ROWS = 2048
# Size of the bitmap that tells which texts to compare; a fuller one only lets more texts through.
_ASKED_BITS = 24
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 2**32, VALUES, dtype=np.uint32)


def shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles (hashes) of each text and the texts' rows, in the order of rows.

    A text of fewer words, but not none, is one shingle.
    """
    words = Words(column, WHITE_SPACE, lower=True)
    hashes = words.hashes()
    at = whole_windows(words.first, size)
    found, row = [window_hashes(hashes, size)[at]], [words.text_index()[at]]
    for count in range(1, size):
        short = np.flatnonzero(words.counts == count)
        found.append(mix(window_hashes(hashes, count)[words.first[short]] + np.uint64(count)) if len(short) else found[0][:0])
        row.append(short)
    hashes, row = np.concatenate(found), np.concatenate(row)
    order = np.argsort(hashes)
    order = order[np.argsort(row[order], kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], row[new]


def nodes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, their rows, each text's number of shingles and a hash of its whole set."""
    hashes, row = shingles(column)
    counts = np.bincount(row, minlength=len(column))
    # Sums do not depend on the order, and differ for sets that differ.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return hashes, row, counts, mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of sets that are not empty, given all shingles in order."""
    starts = np.cumsum(counts) - counts
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.empty((len(counts), VALUES), np.uint32)
    for i in range(VALUES):
        lowest[:, i] = np.minimum.reduceat((short ^ _MASKS[i]) * _FACTORS[i], starts)
    values = mix(lowest.astype(np.uint64) << np.uint64(16) | np.arange(VALUES, dtype=np.uint64))
    bands = mix(values.reshape(-1, BANDS, BAND_VALUES).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
    cells = (values % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(counts))[:, None] * SKETCH_BITS
    odd = np.bincount(cells.ravel(), minlength=len(counts) * SKETCH_BITS) & 1
    return bands.view(np.int64), np.packbits(odd.astype(bool)).reshape(len(counts), -1)


def parities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A bitmap of each set: whether an odd number of its shingles falls into a cell.

    Two sets differ in at least as many shingles as their bitmaps differ in bits.
    """
    cells = (hashes % np.uint64(PARITY_BITS)).astype(np.int64) + np.repeat(np.arange(len(counts)), counts) * PARITY_BITS
    odd = np.bincount(cells, minlength=len(counts) * PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).reshape(len(counts), -1)


def estimate(ones: np.ndarray) -> np.ndarray:
    """Similarity of two sets from the number of ones in their sketches' XOR."""
    return 1 + SKETCH_BITS / (4 * VALUES) * np.log(np.maximum(1 - 2 * ones / SKETCH_BITS, 1e-9))


def find_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Add each document's ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Documents are linked if their sets share ``percent`` per cent of their union, with A to Z
    lowered; ``component_id`` is the smallest id reachable over links, and the document with that id
    is kept.  Texts without words are linked with nothing.  Every input row is returned, also rows
    with equal ids, which take part one by one.  A null id counts as the largest.
    """
    rows = packed(documents, id_column, text_column)
    narrow = rows.select("doc", "body")

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            hashes, _, counts, node = nodes_of(batch.column("body"))
            filled = np.flatnonzero(counts)
            if len(filled):
                node = node[filled]
                bands, odd = signatures(hashes, counts[filled])
                whole = parities(hashes, counts[filled])
                # Equal sets of a batch need one signature.
                again = np.ones(len(filled), bool)
                again[np.unique(node, return_index=True)[1]] = False
                lists = pa.array([None if skip else x for skip, x in zip(again, bands)], pa.list_(pa.int64()))
                bits = [pa.array([None if skip else x.tobytes() for skip, x in zip(again, b)], pa.binary()) for b in (odd, whole)]
                doc = batch.column("doc").to_numpy()[filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(node), lists, *bits, pa.array(counts[filled])],
                    ["doc", "node", "bands", "odd", "whole", "size"],
                )

    signs = "doc long, node long, bands array<bigint>, odd binary, whole binary, size long"
    every = checkpoint(narrow.mapInArrow(sign, signs))
    first = every.groupBy("node").agg(F.min("doc").alias("first"))
    signed = every.where("bands is not null").groupBy("node")
    signed = checkpoint(signed.agg(*[F.first(c).alias(c) for c in ("bands", "odd", "whole", "size")]))
    members = signed.select("node", F.explode("bands").alias("bucket"))
    parts = F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), parts).where("n > 1").drop("n")
    members = members.join(shared, "bucket").withColumn("part", F.pmod(F.xxhash64("bucket", "node"), "parts"))
    members = checkpoint(members)
    lowest = percent / 100 - SLACK

    def propose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "block"):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _trees(block, lowest)], ["a", "b"])

    alone = members.select("node", F.xxhash64("bucket", "part").alias("block")).join(signed.select("node", "odd"), "node")
    alone = alone.repartition("block").sortWithinPartitions("block")
    tested = checkpoint(alone.mapInArrow(propose, "a long, b long").distinct())
    # Of a bucket in one part, every text with a possible partner is in a tree.
    ends = tested.select(F.explode(F.array("a", "b")).alias("node")).union(members.where("parts > 1").select("node"))
    texts = _texts(narrow, first, ends.distinct())
    roots = checkpoint(connected_components(_confirmed(texts, tested, percent)))
    for least in (percent / 100, lowest):
        proposed = checkpoint(_apart(members, signed, roots, least, percent).join(tested, ["a", "b"], "left_anti"))
        links = checkpoint(_confirmed(texts, proposed, percent))
        tested = tested.union(proposed)
        if not links.isEmpty():
            roots = checkpoint(connected_components(roots.toDF("a", "b").union(links)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            _, _, counts, node = nodes_of(batch.column("body"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node), pa.array(counts)], [*batch.schema.names, "node", "n_shingles"])

    out = rows.mapInArrow(count, row_and(rows, "doc long, body string, node long, n_shingles long"))
    first = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = first.groupBy("root").agg(F.min("first").alias("component"))
    component = first.join(smallest, "root").select("node", "component")
    out = out.join(component, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc"))
    return unpacked(
        out, documents.columns, **{text_column: F.col("body")}, n_shingles=F.col("n_shingles"),
        component_id=component, kept=component == F.col("doc"),
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Sorted rows in blocks that never part rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if sum(b.num_rows for b in held) >= rows and len(keys):
            stop = int(np.searchsorted(keys, held[-1].column(key)[-1].as_py(), side="right"))
            if stop < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(0, stop)]).combine_chunks().to_batches()[0]
                held, batch = [], batch.slice(stop)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _trees(block: pa.RecordBatch, lowest: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of the blocks' spanning trees that may reach the threshold."""
    node, odd, most = block.column("node").to_numpy(), _bits(block, "odd"), _most(lowest)
    starts, sizes = _runs(block.column("block").to_numpy())
    pair = starts[sizes == 2]
    near = np.bitwise_count(odd[pair] ^ odd[pair + 1]).sum(axis=1) <= most
    left, right = [pair[near]], [pair[near] + 1]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        a, b = _tree(odd, np.arange(start, start + size), most)
        left.append(a)
        right.append(b)
    left, right = node[np.concatenate(left)], node[np.concatenate(right)]
    return np.minimum(left, right), np.maximum(left, right)


def _bits(block: pa.RecordBatch, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(block.column(column).to_pylist()), np.uint64).reshape(block.num_rows, -1)


def _most(lowest: float) -> int:
    """In how many bits two odd sketches differ at most if the estimate is ``lowest`` or more."""
    return int(np.flatnonzero(estimate(np.arange(SKETCH_BITS // 2)) >= lowest)[-1])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return starts, np.diff(np.append(starts, len(keys)))


def _tree(odd: np.ndarray, at: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Prim's spanning tree by the fewest differing bits, without links of more than ``most``."""
    distance, parent = np.full(len(at), SKETCH_BITS, np.int64), np.zeros(len(at), np.int64)
    open_ = np.ones(len(at), bool)
    left, right = [], []
    new = 0
    for _ in range(len(at) - 1):
        open_[new] = False
        far = np.bitwise_count(odd[at] ^ odd[at[new]]).sum(axis=1)
        closer = open_ & (far < distance)
        distance[closer], parent[closer] = far[closer], new
        new = int(np.where(open_, distance, SKETCH_BITS + 1).argmin())
        if distance[new] <= most:
            left.append(parent[new])
            right.append(new)
    return at[np.array(left, np.int64)], at[np.array(right, np.int64)]


def _apart(members: DataFrame, signed: DataFrame, roots: DataFrame, lowest: float, percent: int) -> DataFrame:
    """All pairs of a bucket in different components whose estimate is ``lowest`` or more.

    Pairs whose whole sets surely differ too much are left out.
    """
    nodes = signed.select("node", "odd", "whole", "size").join(roots, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    rooted = members.join(nodes.select("node", "root"), "node")
    split = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    # Part i meets part j in the block (i, j); side 0 is a part that meets itself.
    blocks = members.join(split.select("bucket"), "bucket").withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    blocks = blocks.select(
        "node", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        F.signum(F.col("part") - F.col("other")).cast("int").alias("side"),
    )
    most = _most(lowest)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "block"):
            node, root, size, side = (block.column(c).to_numpy() for c in ("node", "root", "size", "side"))
            odd, whole = _bits(block, "odd"), _bits(block, "whole")
            starts, sizes = _runs(block.column("block").to_numpy())
            ends = np.repeat(starts + sizes, sizes)
            # Every row meets the next one of its block, then the next but one, and so on.
            left, step = np.arange(len(node)), 0
            while len(left):
                step += 1
                left = left[left + step < ends[left]]
                a = left[(root[left] != root[left + step]) & ((side[left] == 0) | (side[left] != side[left + step]))]
                a = a[np.bitwise_count(odd[a] ^ odd[a + step]).sum(axis=1) <= most]
                differ = np.bitwise_count(whole[a] ^ whole[a + step]).sum(axis=1, dtype=np.int64)
                a = a[differ * (100 + percent) <= (size[a] + size[a + step]) * (100 - percent)]
                if len(a):
                    found = np.minimum(node[a], node[a + step]), np.maximum(node[a], node[a + step])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    blocks = blocks.join(nodes, "node").repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(compare, "a long, b long").distinct()


def _texts(documents: DataFrame, first: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text of each of ``nodes`` (and maybe of others)."""
    # A bitmap of the documents in question keeps all other texts from being shuffled.
    ends = first.join(nodes, "node").select("first")
    asked = sketch.repeated_keys(ends, lambda b: np.repeat(mix(b.column("first").to_numpy().view(np.uint64)), 2), lambda b: b, _ASKED_BITS)

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            body = batch.column("body").filter(pa.array(sketch.may_repeat(asked.value, mix(batch.column("doc").to_numpy().view(np.uint64)))))
            yield pa.RecordBatch.from_arrays([pa.array(nodes_of(body)[3]), body], ["node", "body"])

    found = documents.mapInArrow(texts, "node long, body string").groupBy("node").agg(F.first("body").alias("body"))
    return checkpoint(found)


def _confirmed(texts: DataFrame, proposed: DataFrame, percent: int) -> DataFrame:
    """The proposed links whose full shingle sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", 1 << 22):
            sets = [shingles(batch.column(c)) for c in ("text_a", "text_b")]
            sizes = sum(np.bincount(row, minlength=batch.num_rows) for _, row in sets)
            (first, row), (second, other) = ((h ^ mix(r.astype(np.uint64) + np.uint64(1)), r) for h, r in sets)
            both = np.bincount(row[np.isin(first, second)], minlength=batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * (sizes - both)))

    pairs = proposed.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles, its group of near duplicates and whether it is kept."""
    return find_near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
