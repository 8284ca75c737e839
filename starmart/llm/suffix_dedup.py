"""Removing byte strings that the corpus already has earlier on, by suffix sorting.

Sorting the suffixes of a whole corpus in one place is impossible, and dealing them out by their
content would copy every byte a hundred times.  So each string of ``length`` bytes is assigned to
an anchor, the position of the smallest hash among the short runs inside it.  Equal strings have
equal anchors, and neighbouring strings mostly share one, so a stretch of text around an anchor
travels once for all of them.  A count-min sketch of the anchors keeps text that occurs only once
at home.  Each task then suffix-sorts the stretches it received; strings with a common prefix of
``length`` bytes lie next to each other, and all but the earliest of them are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import sketch
from starmart.llm.frames import packed, row_and, unpacked
from starmart.llm.suffix_sort import padded, same_prefix, sort_suffixes
from starmart.llm.words import hash_ranges, load64, mix, sliding, slices, text_bytes, whole_windows
from starmart.sources.tables import read_table

LENGTH = 100
_RUN = 16
_SLICE = 1 << 22
_BLOCK = 1 << 23


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    length: int = LENGTH, sketch_bits: int = sketch.BITS,
) -> DataFrame:
    """Cut each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further to the front of the same one.
    Texts are taken as UTF-8 and strings never cross documents; all are judged on the input.
    Returns every input row and column, with ``kept`` (binary; a cut may split a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (long; maximal removed runs) added.
    Rows that share an id count as versions of one document: a string at the same place in two of
    them is no repeat.  A null text has no bytes; a null id counts as the largest.
    """
    if length < 2 * _RUN:
        raise ValueError(f"length must be at least {2 * _RUN}")
    rows = packed(documents, id_column, text_column).withColumn("version", F.xxhash64("body"))
    narrow = rows.select("doc", "version", "body")

    def stretches(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Text, and of each stretch its anchor's hash, first string, number of strings and row."""
        data, offsets = text_bytes(batch.column("body"))
        at = whole_windows(offsets, length)
        if not len(at):
            return data, np.zeros(0, np.uint64), at, at, at
        eight = load64(np.concatenate([data, np.zeros(_RUN, np.uint8)]))
        hashes = mix(eight[: len(data)] * np.uint64(0x9E3779B97F4A7C15) + mix(eight[8 : len(data) + 8]))
        # Hash above, position below: of equal hashes the first position is the anchor.
        placed = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(data), dtype=np.uint64)
        anchors = (sliding(np.minimum, placed, length - _RUN + 1)[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)])
        first = np.flatnonzero(new)
        text = np.searchsorted(offsets, at[first], side="right") - 1
        return data, hashes[anchors[first]], at[first], np.diff(np.append(first, len(at))), text

    repeated = sketch.repeated_keys(narrow, lambda b: stretches(b)[1], lambda b: slices(b, "body", _SLICE), sketch_bits)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", _SLICE):
            data, keys, at, count, text = stretches(batch)
            may = sketch.may_repeat(repeated.value, keys)
            keys, at, count, text = keys[may], at[may], count[may], text[may]
            doc, version = (batch.column(c).to_numpy()[text] for c in ("doc", "version"))
            start = at - text_bytes(batch.column("body"))[1][text]
            # Equal stretches of one batch travel once, for the earliest; the others are removed.
            later = _copies(data, at, at + count + length - 1, doc, start)
            whole = data.tobytes()
            texts = [None if gone else whole[a:b] for gone, a, b in zip(later, at, at + count + length - 1)]
            yield pa.RecordBatch.from_pydict({
                "anchor": np.where(later, mix(start.astype(np.uint64)), keys).view(np.int64),
                "doc": doc, "version": version, "start": start, "strings": count, "stretch": pa.array(texts, pa.binary()),
            })

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _later_strings(block, length)

    sent = narrow.mapInArrow(send, "anchor long, doc long, version long, start long, strings long, stretch binary")
    spans = sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        resolve, "doc long, version long, start long, stop long"
    )
    removed = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", _SLICE):
            yield _cut(batch)

    out = rows.join(removed, ["doc", "version"], "left").select("row", "body", "spans")
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    out = out.mapInArrow(cut, row_and(rows, "body string, " + ", ".join(f"{k} {v}" for k, v in added.items())))
    return unpacked(out, documents.columns, **{text_column: F.col("body")}, **{c: F.col(c) for c in added})


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in blocks of about ``_BLOCK`` bytes that never part an anchor's rows."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for piece in slices([batch], "stretch", _BLOCK // 4):
            anchors = piece.column("anchor").to_numpy()
            if size >= _BLOCK and (anchors[-1] != anchors[0] or held[-1].column("anchor")[-1].as_py() != anchors[0]):
                last = held[-1].column("anchor")[-1].as_py()
                stop = int(np.searchsorted(anchors, last, side="right"))
                yield pa.Table.from_batches([*held, piece.slice(0, stop)])
                held, size, piece = [], 0, piece.slice(stop)
            if piece.num_rows:
                held.append(piece)
                size += int(text_bytes(piece.column("stretch"))[1][-1])
    if held:
        yield pa.Table.from_batches(held)


def _copies(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which byte ranges equal, as a whole, one of a smaller document or place."""
    print_ = hash_ranges(data, starts, ends)
    order = np.lexsort((place, doc, print_))
    new = np.concatenate([[True], print_[order][1:] != print_[order][:-1]])[: len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return (doc != doc[first]) | (place != place[first])


def _later_strings(block: pa.Table, length: int) -> pa.RecordBatch:
    """The spans of a block covered by strings that also start earlier."""
    block = block.sort_by([("doc", "ascending"), ("start", "ascending")]).combine_chunks()
    doc, version, start, count = (block[c].to_numpy() for c in ("doc", "version", "start", "strings"))
    stretch = block["stretch"].combine_chunks()
    data, offsets = text_bytes(stretch)
    # Copies of whole stretches are removed without sorting, as those found before the shuffle are.
    known = stretch.is_null().to_numpy(zero_copy_only=False) | _copies(data, offsets[:-1], offsets[1:], doc, start)
    whole = [doc[known], version[known], start[known], start[known] + count[known]]
    # Equal strings have the same anchor, so a stretch alone with its anchor holds no repeat.
    anchors, number = np.unique(block["anchor"].to_numpy(), return_inverse=True)
    sent = ~known & (np.bincount(number[~known], minlength=len(anchors))[number] > 1)
    doc, version, start, count = (x[sent] for x in (doc, version, start, count))
    data, offsets = text_bytes(stretch.filter(pa.array(sent)))
    # Stretches lie in the order of their documents, so a smaller position means an earlier string.
    skip = np.cumsum(count) - count
    at = np.arange(count.sum()) + np.repeat(offsets[:-1] - skip, count)
    text = padded(data[:-8], length)
    order = sort_suffixes(text, at, length)
    class_start = np.flatnonzero(~same_prefix(text, order, length))
    sizes = np.diff(np.append(class_start, len(order)))
    first = np.repeat(np.minimum.reduceat(order, class_start), sizes) if len(order) else order
    again = order != first
    later, first = order[again], first[again]
    row, source = (np.searchsorted(offsets, x, side="right") - 1 for x in (later, first))
    place, place_first = start[row] + later - offsets[row], start[source] + first - offsets[source]
    real = (doc[row] != doc[source]) | (place != place_first)
    later = np.sort(later[real])
    # Neighbouring strings of one stretch make one span.
    row = np.searchsorted(offsets, later, side="right") - 1
    new = np.concatenate([[True], (later[1:] != later[:-1] + 1) | (row[1:] != row[:-1])])[: len(later)]
    heads = np.flatnonzero(new)
    runs = np.diff(np.append(heads, len(later)))
    row = row[heads]
    begin = start[row] + later[heads] - offsets[row]
    return pa.RecordBatch.from_pydict({
        "doc": np.concatenate([doc[row], whole[0]]),
        "version": np.concatenate([version[row], whole[1]]),
        "start": np.concatenate([begin, whole[2]]),
        "stop": np.concatenate([begin + runs, whole[3]]) + length - 1,
    })


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(batch.column("body"))
    spans = batch.column("spans")
    sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    text = np.repeat(np.arange(len(spans)), sizes)
    flat = spans.flatten()
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, flat.field("start").to_numpy() + offsets[text], 1)
    np.add.at(change, flat.field("stop").to_numpy() + offsets[text], -1)
    gone = np.cumsum(change[: len(data) - 8]) > 0
    head = gone.copy()
    head[1:] &= ~gone[:-1]
    inner = offsets[:-1][offsets[:-1] < len(gone)]
    head[inner] = gone[inner]
    total = np.concatenate([[0], np.cumsum(gone)])
    heads = np.concatenate([[0], np.cumsum(head)])
    kept = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int32)
    left = pa.Array.from_buffers(pa.binary(), len(spans), [None, pa.py_buffer(kept), pa.py_buffer(data[:-8][~gone])])
    return pa.RecordBatch.from_arrays(
        [batch.column("row"), batch.column("body"), left, *(pa.array(x) for x in (np.diff(offsets), np.diff(total[offsets]), np.diff(heads[offsets])))],
        ["row", "body", "kept", "n_bytes", "n_removed", "n_spans"],
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and spans cut as repeats, and a digest of what is left."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
