"""A count-min sketch that answers one question: may this key occur more than once?

Each of the sketch's rows has a cell per hash value; a cell counts 0, 1 or "2 and more" in two
bitmaps.  Tasks fill a sketch of their own, the cluster merges them part by part, and the merged
"2 and more" bitmaps are broadcast.  Their size is fixed by ``bits`` alone (``ROWS * 2**bits / 8``
bytes), whatever the input's size.  Estimates are never too low: a key counted twice always shows
as repeated; a key counted once may, the more often the fuller the sketch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starmart.llm.words import mix

ROWS = 2
BITS = 27
_PARTS = 16
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((keys * _FACTORS[row]) >> np.uint64(64 - bits)).astype(np.uint32)


def _set(bitmap: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of ``cells``, which are in ascending order."""
    if len(cells):
        at = cells >> 3
        runs = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        bitmap[at[runs]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & 7).astype(np.uint8), runs)


def _test(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0


class Sketch:
    """The part of the count that one task sees."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.more = np.zeros((2, ROWS, 2**bits // 8), np.uint8)

    def add(self, keys: np.ndarray) -> None:
        for row in range(ROWS):
            cells = np.sort(_cells(keys, row, self.bits))
            again = np.zeros(len(cells), bool)
            again[1:] = cells[1:] == cells[:-1]
            _set(self.more[row], cells[again])
            cells = cells[~again]
            _set(self.more[row], cells[_test(self.once[row], cells)])
            _set(self.once[row], cells)

    def parts(self) -> pa.RecordBatch:
        once, more = (x.reshape(ROWS * _PARTS, -1) for x in (self.once, self.more))
        return pa.RecordBatch.from_pydict(
            {"part": pa.array(range(len(once)), pa.int32())}
            | {name: pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in maps], pa.binary())
               for name, maps in (("once", once), ("more", more))}
        )


def _merge(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *maps in zip(*(batch.column(c).to_pylist() for c in ("part", "once", "more"))):
                once, more = (np.frombuffer(pa.decompress(x, size, "zstd"), np.uint8) for x in maps)
                if part not in merged:
                    merged[part] = once.copy(), more.copy()
                    continue
                had, had_more = merged[part]
                had_more |= more | (had & once)
                had |= once
        for part, (_, more) in merged.items():
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "more": pa.array([pa.compress(more.tobytes(), "zstd", asbytes=True)], pa.binary())}
            )

    return run


def repeated_keys(
    df: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], slices: Callable, bits: int = BITS
) -> Broadcast:
    """Count ``keys`` (64-bit hashes of a slice of ``df``) over the whole input; see ``may_repeat``."""

    def fill(batches):
        sketch = Sketch(bits)
        for piece in slices(batches):
            sketch.add(keys(piece))
        yield sketch.parts()

    size = 2**bits // 8 // _PARTS
    parts = df.mapInArrow(fill, "part int, once binary, more binary").repartition("part")
    more = np.zeros((ROWS * _PARTS, size), np.uint8)
    for part, found in parts.mapInArrow(_merge(size), "part int, more binary").collect():
        more[part] = np.frombuffer(pa.decompress(bytes(found), size, "zstd"), np.uint8)
    return df.sparkSession.sparkContext.broadcast(more.reshape(ROWS, -1))


def may_repeat(more: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the sketch counts more than once; no key that was added twice is missed."""
    bits = int(more.shape[1] * 8).bit_length() - 1
    out = _test(more[0], _cells(keys, 0, bits))
    for row in range(1, len(more)):
        out[out] = _test(more[row], _cells(keys[out], row, bits))
    return out


def bitmap_of(known: DataFrame) -> Broadcast:
    """A bitmap of ``known``, a single column of longs, for ``may_be_known``.

    It has about sixteen cells for each key, up to the sketch's usual size; a fuller one only lets more keys through.
    """
    bits = min(max(16, 4 + known.count().bit_length()), BITS)
    keys = lambda batch: np.repeat(mix(batch.column(0).to_numpy().view(np.uint64)), 2)
    return repeated_keys(known, keys, lambda batches: batches, bits)


def may_be_known(bitmap: np.ndarray, column: pa.Array) -> pa.Array:
    """Which longs may be in the bitmap; none that is in it is missed."""
    return pa.array(may_repeat(bitmap, mix(column.to_numpy().view(np.uint64))))


def among(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Rows whose ``column`` may be one of ``known``, to spare a join the shuffle of most others."""
    bitmap = bitmap_of(known)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(may_be_known(bitmap.value, batch.column(column)))

    return rows.mapInArrow(pick, rows.schema)
