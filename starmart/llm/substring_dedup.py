"""Removing word passages that an earlier document already has.

A passage is a window of consecutive words.  Counting every window of a large corpus exactly would
shuffle more than the corpus itself, so a count-min sketch goes first: it tells, in one narrow
pass and a fixed amount of memory, which windows may occur in a second document.  Only those are
then grouped exactly.  The sketch counts a window by its anchor, the smallest hash of the shorter
runs inside it: equal windows share it, so an anchor's count is never below the window's, and
neighbouring windows mostly share one too, which keeps the sketch several times emptier.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import sketch
from starmart.llm.frames import packed, row_and, unpacked
from starmart.llm.words import Words, covered, join_words, mix, sliding, slices, whole_windows, window_hashes
from starmart.sources.tables import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 8


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    window: int = WINDOW_WORDS, sketch_bits: int = sketch.BITS,
) -> DataFrame:
    """Cut from each text the words of windows that also start in a document with a smaller id.

    Returns every input row and column; the text becomes its kept words, joined by one space, and
    ``n_words`` and ``n_removed`` (long) are added, in the place of columns of these names.
    Windows are judged on the input, so the first document with a passage always keeps it.
    Rows with the same id never remove words of each other.  A null text has no words and becomes
    an empty one; a null id counts as the largest.  An empty table gives an empty table.
    """
    rows = packed(documents, id_column, text_column)
    shorter = min(ANCHOR_WORDS, window)

    def windows(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """The batch's words, and hash, anchor and start of every window."""
        words = Words(batch.column("body"))
        hashes = words.hashes()
        at = whole_windows(words.first, window)
        anchors = sliding(np.minimum, window_hashes(hashes, shorter), window - shorter + 1)
        return words, window_hashes(hashes, window)[at], anchors[at], at

    def anchors_of(batch: pa.RecordBatch) -> np.ndarray:
        """Each anchor once for every document id that has it."""
        words, _, anchors, at = windows(batch)
        doc = batch.column("doc").to_numpy()[words.text_index()[at]]
        return distinct_pairs(anchors, doc)[0]

    narrow = rows.select("doc", "body")
    repeated = sketch.repeated_keys(narrow, anchors_of, lambda b: slices(b, "body"), sketch_bits)

    def candidates(batches):
        for batch in slices(batches, "body"):
            words, hashes, anchors, at = windows(batch)
            may = sketch.may_repeat(repeated.value, anchors)
            doc = batch.column("doc").to_numpy()[words.text_index()[at[may]]]
            found, doc = distinct_pairs(hashes[may], doc)
            yield pa.RecordBatch.from_pydict({"window": found.view(np.int64), "doc": doc})

    found = narrow.mapInArrow(candidates, "window long, doc long")
    # Both sides of the join stay balanced for a passage that very many documents share: the
    # grouping is partly done before its shuffle, and adaptive execution splits a large join key.
    first = found.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    later = found.join(first.where("first < last"), "window").where("doc > first")
    removed = later.groupBy("doc").agg(F.collect_list("window").alias("windows"))

    def cut(batches):
        for batch in slices(batches, "body"):
            words, hashes, _, at = windows(batch)
            drop = batch.column("windows")
            sizes = np.diff(drop.offsets.to_numpy()) if drop.null_count < len(drop) else np.zeros(len(drop), int)
            text = words.text_index()[at]
            keys = np.repeat(np.arange(len(drop)), sizes)
            known = drop.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            hit = np.isin(_in_text(hashes, text), _in_text(known, keys))
            gone = covered(at[hit], window, len(words.starts))
            n_removed = np.bincount(words.text_index()[gone], minlength=len(drop))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), join_words(words, ~gone), pa.array(words.counts), pa.array(n_removed)],
                ["row", "kept", "n_words", "n_removed"],
            )

    out = rows.join(removed, "doc", "left").select("row", "body", "windows")
    out = out.mapInArrow(cut, row_and(rows, "kept string, n_words long, n_removed long"))
    return unpacked(
        out, documents.columns,
        **{text_column: F.col("kept"), "n_words": F.col("n_words"), "n_removed": F.col("n_removed")},
    )


def distinct_pairs(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once per document; rows of one document lie together."""
    order = np.argsort(keys, kind="stable")
    keys, doc = keys[order], doc[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])
    return keys[new], doc[new]


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that differ between the texts of a batch."""
    return hashes ^ mix(text.astype(np.uint64) + np.uint64(1))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words cut as copies of an earlier document, and a digest of the rest."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
