"""Vectorised word splitting and hashing over whole Arrow batches of texts.

Words are maximal runs of bytes outside a separator set.  All separators are ASCII, so working on
UTF-8 bytes gives the same words as working on characters.  Nothing here loops over words in
Python; memory is a small multiple of the text passed in, which ``slices`` keeps bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of rows of about this many bytes (one longer text is taken alone).
# Words take many times their own size in working arrays, which every task of an executor has.
SLICE_BYTES = 1 << 21

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# ASCII other than digits and lower-case letters; upper-case letters are lowered first.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (with eight zero bytes after them) and where each text starts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.zeros(last - first + 8, np.uint8)
    if last > first:
        data[:-8] = np.frombuffer(column.buffers()[2], np.uint8)[first:last]
    return data, offsets - first


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def load64(data: np.ndarray) -> np.ndarray:
    """A view with the eight bytes from each position on as one little-endian number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class Words:
    """The words of a column of texts: byte ranges, and the index of each text's first word."""

    def __init__(self, column: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False):
        self.data, self.offsets = text_bytes(column)
        if lower:
            table = np.arange(256, dtype=np.uint8)
            table[ord("A") : ord("Z") + 1] += 32
            self.data = table[self.data]
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        inside = inside[self.data[:-8]]
        texts, stops = self.offsets[:-1], self.offsets[1:]
        filled = stops > texts
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        before[texts[filled]] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        after[stops[filled] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_index(self) -> np.ndarray:
        """For each word, the row of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return hash_ranges(self.data, self.starts, self.ends)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte range; ``data`` ends with eight spare bytes."""
    eight = load64(data)
    masks = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
    length = ends - starts
    out = mix(length.astype(np.uint64) * _STEP ^ (eight[starts] & masks[np.minimum(length, 8)]))
    rest = np.flatnonzero(length > 8)
    at = starts[rest] + 8
    while len(rest):
        left = ends[rest] - at
        out[rest] = mix(out[rest] * _STEP ^ (eight[at] & masks[np.minimum(left, 8)]))
        rest, at = rest[left > 8], at[left > 8] + 8
    return out


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive values, by where it starts; empty if there are too few."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = values[:n].copy()
    for i in range(1, size):
        out *= _STEP
        out += values[i : i + n]
    return mix(out)


def sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Smallest or largest (``np.minimum``, ``np.maximum``) of each ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = pick(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    shift = size - span
    if not shift:
        return values
    return pick(values[:-shift], values[shift:]) if len(values) > shift else values[:0]


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Where windows of ``size`` values lie within one text, given each text's first value."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    skip = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - skip, counts)


def covered(windows: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` values lie in a window of ``size`` that starts at one of ``windows``."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + size, -1)
    return np.cumsum(change[:-1]) > 0


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column from its bytes and offsets."""
    kind = np.int32 if offsets[-1] < 2**31 else np.int64
    build = pa.StringArray if kind is np.int32 else pa.LargeStringArray
    return build.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(kind)), pa.py_buffer(np.ascontiguousarray(data)))


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    text = words.text_index()[keep]
    # The byte after a word is a separator whenever another word of the text follows.
    more = np.zeros(len(starts), bool)
    more[:-1] = text[1:] == text[:-1]
    data = words.data.copy()
    data[ends[more]] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends + more] -= 1
    mask = np.cumsum(change[:-1], dtype=np.int8) > 0
    sizes = np.bincount(text, (ends - starts + more), len(words.first) - 1).astype(np.int64)
    return text_array(data[mask], np.concatenate([[0], np.cumsum(sizes)]))
