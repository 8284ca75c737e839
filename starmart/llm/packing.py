"""Packing documents into training sequences of one length and similar attention cost.

A document longer than a sequence fills whole sequences of its own.  What is left of each document
is packed in groups, from the longest piece to the shortest, each piece into the sequence that is
cheapest so far and has room.  A group has just the room its tokens need: full sequences, and for
what is over, shorter ones with a power of two of tokens each, which batch without padding.  A piece
that fits nowhere whole is cut, so every sequence is filled.
Groups form inside a task, so packing needs no shuffle and holds one group in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.tokens import tokenizer
from starmart.llm.words import slices
from starmart.sources.tables import read_table

SEQUENCE = 1024
END = np.array([0], "<u4").tobytes()
GROUP = 4096
# A token's cost outside attention, in units of one attended token pair (about 6 x model width).
LINEAR_COST = 6 * 1024
_PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def sequence_sizes(tokens: int, capacity: int) -> np.ndarray:
    """Sizes of sequences that hold ``tokens`` exactly: full ones, then falling powers of two."""
    full, rest = divmod(tokens, capacity)
    return np.array([capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1], np.int64)


def assign(lengths: np.ndarray, capacity: int, linear: float = LINEAR_COST) -> list[tuple[int, int, int, int, int]]:
    """Deal pieces (each up to ``capacity``) to sequences of their total size, at similar cost.

    Returns (piece, start in the piece, length, sequence, offset in the sequence).
    """
    size = sequence_sizes(int(lengths.sum()), capacity)
    room, cost = size.copy(), np.zeros(len(size))
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            at = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            taken = min(left, int(room[at]))
            placed.append((int(piece), start, taken, at, int(size[at] - room[at])))
            room[at] -= taken
            cost[at] += linear * taken + taken * taken
            start, left = start + taken, left - taken
    return placed


def pack(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = SEQUENCE, group: int = GROUP, tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize documents, end each with id 0, and lay all ids into sequences of ``capacity``.

    Returns a row per piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Every id lies in exactly one piece, and a sequence's pieces leave no gap.  A sequence
    is full or holds a power of two of ids.  Each row
    is a document of its own, also if ids repeat or are null; a null text is an empty one.
    """
    narrow = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("body")).toDF("id", "body")
    schema = StructType([narrow.schema["id"], *StructType.fromDDL(_PIECE).fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_dir).ids
        sequence = TaskContext.get().partitionId() << 33
        id_type = None
        rows: list[tuple] = []
        waiting: list[tuple] = []

        def emptied() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(columns[1:]))]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        def settle() -> None:
            nonlocal sequence
            if waiting:
                placed = assign(np.array([len(ids) // 4 for _, _, ids, _ in waiting]), capacity)
                for piece, start, size, at, offset in placed:
                    doc, before, ids, total = waiting[piece]
                    rows.append((doc, before + start, size, ids[4 * start : 4 * (start + size)], total, sequence + at, offset))
                sequence += max(at for _, _, _, at, _ in placed) + 1
                waiting.clear()

        for batch in slices(batches, "body"):
            id_type = batch.schema.field("id").type
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("body").to_pylist()):
                ids = encode(text or "") + END
                total = len(ids) // 4
                whole = total // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, ids[4 * start : 4 * (start + capacity)], total, sequence, 0))
                    sequence += 1
                if total > whole:
                    waiting.append((doc, whole, ids[4 * whole :], total))
                if len(waiting) >= group:
                    settle()
                if len(rows) >= group:
                    yield emptied()
        settle()
        if rows:
            yield emptied()

    return narrow.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return digest(pack(read_table(spark, folder, "documents")))


def digest(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in the place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
