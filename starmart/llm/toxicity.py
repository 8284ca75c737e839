"""Toxicity scores from two language models, one of toxic and one of ordinary documents.

Both are Kneser-Ney models of words.  A word that a class has hardly seen is judged by its stem (its
first bytes), namely by how many different words of the class begin with it, and a rare stem by how
many do in both classes together, whose counts they share.  So unseen forms of an abusive word are
recognised.  A text's score rests on its words' log-likelihood ratios: on their mean, and on the root of
the mean of their cubes, in which the telling words of a long text are not drowned by its many neutral ones.
Every word counts in both; how much each of the two counts is learnt.

Counts come from every labelled training document, and all documents are scored by the same counts, so equal
texts have equal scores.  The documents' halves are also counted apart: the curve from likelihoods to
scores is fitted on training documents scored by the other half's counts, which do not know their label.

A word's evidence is that of its stem plus what the word itself changes.  Both lie in one table of hashed
keys of limited size, which every task has, so texts are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm import sketch
from starmart.llm.frames import packed, unpacked
from starmart.llm.words import NOT_ALPHANUMERIC, Words, hash_ranges, join_words, mix, slices
from starmart.operators.materialize import checkpoint
from starmart.sources.tables import read_table

STEM_BYTES = 4
DISCOUNT = 0.75
# The table of evidence has at least eight cells for each key, up to 2 ** CELL_BITS cells in all.
CELL_BITS = 24
# It is put together in so many parts.
TABLE_PARTS = 16
# The curve from likelihoods to scores is fitted on at most about this many training documents.
CURVE_ROWS = 20_000
THRESHOLD = 0.7
HELD_OUT = 1
# Documents counted: the first half, the second half, or both.
USES = ((0,), (1,), (0, 1))


def fold(id_column: Column) -> Column:
    """0, 1 or 2 by a checksum of the id; a null id is in fold 0.  Fold 1 is held out of training."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3, F.lit(0)).cast("int")


def _words(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words without case, their hashes and the hashes of their stems, which differ even where a word is its stem."""
    text = Words(column, NOT_ALPHANUMERIC, lower=True)
    stems = hash_ranges(text.data, text.starts, np.minimum(text.ends, text.starts + STEM_BYTES))
    return text, text.hashes(), mix(~stems)


def _shortened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave one of each word in ``body``, as training counts documents; rows with ``whole`` keep all their words."""
    for batch in slices(batches, "body"):
        text = Words(batch.column("body"), NOT_ALPHANUMERIC, lower=True)
        row, words = text.text_index(), text.hashes()
        order = np.lexsort((words, row))
        keep = batch.column("whole").to_numpy(zero_copy_only=False)[row]
        keep[order[:1]] = True
        keep[order[1:]] |= (row[order[1:]] != row[order[:-1]]) | (words[order[1:]] != words[order[:-1]])
        at = batch.schema.get_field_index("body")
        yield batch.set_column(at, batch.schema.field(at), join_words(text, keep).cast(batch.schema.field(at).type))


def train(labelled: DataFrame) -> DataFrame:
    """Evidence for the toxic class of stems, and what words add to their stems' (key, n, e0 to e2, by ``USES``).

    ``n`` is the number of documents with the word, or with words of the stem, counted for each word.

    Learnt from rows of ``body`` (text) and ``part`` (0 to 3: half of the documents x 2 + ordinary).
    """

    def tally(batches):
        """In how many documents of each part a word occurs."""
        for batch in slices(batches, "body"):
            text, words, stems = _words(batch.column("body"))
            distinct, first, at = np.unique(words, return_index=True, return_inverse=True)
            pairs = np.unique(text.text_index() * np.int64(len(distinct) + 1) + at)
            row, at = np.divmod(pairs, len(distinct) + 1)
            counts = np.bincount(at * 4 + batch.column("part").to_numpy()[row], minlength=4 * len(distinct)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(stems[first].view(np.int64)), *map(pa.array, counts.reshape(-1, 4).T.copy())],
                ["word", "stem", "n0", "n1", "n2", "n3"],
            )

    found = labelled.mapInArrow(tally, "word long, stem long, n0 int, n1 int, n2 int, n3 int")
    counts = checkpoint(found.groupBy("word", "stem").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(4)]))

    # Columns by use and class: documents with the word, and whether there are any.
    seen = {(u, k): sum(F.col(f"n{2 * half + k}") for half in halves) for u, halves in enumerate(USES) for k in (0, 1)}
    total = F.col("n0") + F.col("n1") + F.col("n2") + F.col("n3")
    name = lambda kind, use, k: f"{kind}_{use}_{k}"
    stems = counts.groupBy("stem").agg(
        F.count(F.lit(1)).alias("kinds"), F.sum(total + 0.5).alias("mass"),
        *[F.count_if(n > 0).alias(name("kinds", *key)) for key, n in seen.items()],
    )
    sums = stems.agg(
        F.sum(F.col("kinds") + 1).alias("kinds"),
        *[F.sum(name("kinds", *key)).alias(name("kinds", *key)) for key in seen],
        *[F.count_if(F.col(name("kinds", *key)) > 0).alias(name("stems", *key)) for key in seen],
    ).first()
    mass = counts.agg(*[F.sum(n).alias(name("mass", *key)) for key, n in seen.items()]).first()

    def discounted(n: Column, whole: float) -> Column:
        return F.greatest(n - DISCOUNT, F.lit(0.0)) / whole

    ratios, words = {}, {}
    for use in range(len(USES)):
        by_stem, by_word = [], []
        for k in (0, 1):
            key = name("kinds", use, k)
            kinds, whole = max(sums[key] or 0, 1), max(mass[name("mass", use, k)] or 0, 1)
            shared = (F.col("kinds") + 1) / (sums["kinds"] or 1)
            stem = discounted(F.col(key), kinds) + max(DISCOUNT * sums[name("stems", use, k)] / kinds, 1e-9) * shared
            spare = max(DISCOUNT * kinds / whole, 1e-9)
            by_stem.append(spare * stem)
            by_word.append(discounted(seen[use, k], whole) + F.col(f"stem_{use}_{k}") * (total + 0.5) / F.col("mass"))
        ratios |= {f"stem_{use}_{k}": by_stem[k] for k in (0, 1)}
        words[f"e{use}"] = F.log(by_word[0]) - F.log(by_word[1])
    stems = stems.select("stem", "mass", *[column.alias(c) for c, column in ratios.items()])
    stems = stems.withColumns({f"s{u}": F.log(f"stem_{u}_0") - F.log(f"stem_{u}_1") for u in range(len(USES))})
    # A word found in one document alone is judged by its stem.
    added = [(F.col(f"e{u}") - F.col(f"s{u}")).alias(f"e{u}") for u in range(len(USES))]
    own = counts.where(total > 1).join(stems, "stem").withColumns(words).select(F.col("word").alias("key"), total.alias("n"), *added)
    shared = stems.select(F.col("stem").alias("key"), F.col("mass").alias("n"), *[F.col(f"s{u}").alias(f"e{u}") for u in range(len(USES))])
    return checkpoint(own.union(shared))


def evidence_table(evidence: DataFrame) -> np.ndarray:
    """The evidence as an array of ``USES`` x cells; a key's cell is given by its first bits.

    Of keys that share a cell, the one with most documents fills it.
    """
    bits = min(max(16, 3 + evidence.count().bit_length()), CELL_BITS)
    size, names = 2**bits // TABLE_PARTS, [f"e{use}" for use in range(len(USES))]

    def fill(cells: pa.Table) -> pa.Table:
        at, found = cells["cell"].to_numpy(), np.zeros((len(USES), size), np.float16)
        found[:, at % size] = [cells[name].to_numpy() for name in names]
        return pa.table({"part": pa.array(at[:1] // size, pa.int32()), "found": pa.array([found.tobytes()], pa.binary())})

    cells = evidence.groupBy(F.shiftrightunsigned("key", 64 - bits).cast("int").alias("cell"))
    cells = cells.agg(F.max_by(F.struct(*names), F.struct("n", "key")).alias("of")).select("cell", "of.*")
    table = np.zeros((len(USES), TABLE_PARTS, size), np.float16)
    for part, found in cells.groupBy(F.floor(F.col("cell") / size)).applyInArrow(fill, "part int, found binary").collect():
        table[:, part] = np.frombuffer(bytes(found), np.float16).reshape(len(USES), size)
    return table.reshape(len(USES), -1)


def measure(texts: DataFrame, table: Broadcast) -> DataFrame:
    """Add the mean of a text's log-likelihood ratios (``mean``) and the cube root of their cubes' mean (``cubic``).

    ``texts`` has the columns body and use (the row of ``table`` that judges it).  A text without words has 0 in both.
    """

    def judge(batches):
        for batch in slices(batches, "body"):
            text, *keys = _words(batch.column("body"))
            row, evidence = text.text_index(), table.value
            shift = np.uint64(65 - evidence.shape[1].bit_length())
            use = batch.column("use").to_numpy()[row]
            ratios = sum(evidence[use, (key >> shift).astype(np.int64)].astype(float) for key in keys)
            mean, cubes = (np.bincount(row, x, batch.num_rows) / np.maximum(text.counts, 1) for x in (ratios, ratios**3))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mean), pa.array(np.cbrt(cubes))], [*batch.schema.names, "mean", "cubic"])

    return texts.mapInArrow(judge, StructType([*texts.schema, *StructType.fromDDL("mean double, cubic double")]))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes (one for each row of ``x``) and offset of a logistic curve by Newton's method; both classes weigh the same."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    scale = x.std(axis=1)
    scale[scale == 0] = 1.0
    design = np.vstack([x / scale[:, None], np.ones(len(y))])
    b = np.zeros(len(design))
    held = np.append(np.ones(len(x)), 0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(b @ design)))
        slope = design @ (weight * (y - p)) - 1e-3 * b * held
        b += np.linalg.solve((design * weight * p * (1 - p)) @ design.T + 1e-3 * np.eye(len(b)), slope)
    return b[:-1] / scale, b[-1]


def score(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``held_out`` (boolean), ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (0 or 1).

    Labels are joined by id and used only of documents outside the held-out fold; of several labels
    of one id the highest counts.  Null and empty texts get the score of no evidence.  Without labels
    of both classes every score is 0.
    """
    # Named after the join, so that no column of the documents can clash with the label's.
    known = labels.select(F.col(id_column).cast("long").alias("doc"), F.col(label_column).cast("int").alias("label"))
    known = known.where("doc is not null and label is not null").groupBy("doc").agg(F.max("label").alias("label"))
    known = checkpoint(known)
    share = min(1.0, CURVE_ROWS / max(known.count(), 1))
    curve = F.pmod(F.xxhash64("doc"), F.lit(1 << 53)) <= share * (1 << 53)
    rows = packed(documents, id_column, text_column).withColumn("fold", fold(F.col("row").getField(id_column)))
    training = rows.where(f"fold <> {HELD_OUT} and body is not null").select("doc", "fold", curve.alias("whole"), "body")
    training = sketch.among(training, "doc", known.select("doc"))
    training = training.mapInArrow(_shortened, training.schema).join(known, "doc")
    labelled = checkpoint(training.select("body", "whole", (F.col("fold") + F.when(F.col("label") == 1, 0).otherwise(1)).alias("part")))
    classes = {row[0] % 2 for row in labelled.select("part").distinct().collect()}
    added = {"held_out": F.col("fold") == HELD_OUT, "score": F.lit(0.0), "predicted": F.lit(0)}
    if len(classes) < 2:
        return unpacked(rows, documents.columns, **{text_column: F.col("body")}, **added)
    # Tasks get only the rows they use: the halves' evidence for the curve, that of all documents for the scores.
    table, context = evidence_table(train(labelled)), documents.sparkSession.sparkContext
    halves, whole = context.broadcast(table[:-1]), context.broadcast(table[-1:])
    other_half = (1 - F.floor(F.col("part") / 2)).cast("int")
    sample = measure(labelled.where("whole").select("body", other_half.alias("use"), "part"), halves)
    drawn = sample.select("mean", "cubic", "part").orderBy("mean", "cubic", "part").toArrow()
    measures = np.stack([drawn[name].to_numpy() for name in ("mean", "cubic")])
    slopes, offset = fit_curve(measures, (drawn["part"].to_numpy() % 2 == 0).astype(float))
    halves.unpersist()
    out = measure(rows.withColumn("use", F.lit(0)), whole)
    likelihood = F.lit(float(slopes[0])) * F.col("mean") + F.lit(float(slopes[1])) * F.col("cubic") + F.lit(float(offset))
    added["score"] = 1 / (1 + F.exp(-likelihood))
    added["predicted"] = F.when(added["score"] >= threshold, 1).otherwise(0)
    return unpacked(out, documents.columns, **{text_column: F.col("body")}, **added)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out of training, its toxicity score and the verdict."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score(documents, read_table(spark, folder, "labels")).drop("text")
