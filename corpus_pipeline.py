"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns the documents it leaves, with
their columns; the last returns the pieces of packed sequences.  ``run`` writes each stage's result
as Parquet in the shared checkpoint folder and reads it again, so a stage never repeats the work of
earlier ones.  Stages set the session to hand texts to Python workers in small batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, near_dedup, packing, substring_dedup, toxicity
from starmart.operators.materialize import checkpoint
from starmart.sources.tables import read_table

# By default a batch has 10,000 documents, which Spark and the Python workers hold several times over.
BATCH_BYTES = 4 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity models reject."""
    return _unpacked(toxicity.score(_packed(docs), read_table(spark, folder, "labels")).where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return _unpacked(near_dedup.find_near_duplicates(_packed(docs)).where("kept"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    found = substring_dedup.remove_repeats(_packed(docs).withColumn("whole", F.col("text")))
    return _cut(found, docs, F.col("n_removed") > 0, F.col("text"), F.col("whole"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items."""
    found = decontamination.find_leaks(_packed(docs), read_table(spark, folder, "benchmark"))
    return _cut(found, docs, F.col("n_hit") > 0, F.col("clean_text"), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and lay them into training sequences."""
    return packing.pack(docs)


def _packed(docs: DataFrame) -> DataFrame:
    """Id, text, and all other columns as one, so that no operator's results clash with them."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("other"))


def _unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The documents' columns again, some of them changed."""
    same = {c: F.col(c) if c in ("doc_id", "text") else F.col("other").getField(c) for c in docs.columns}
    return found.select(*[changed.get(c, column).alias(c) for c, column in same.items()])


def _cut(found: DataFrame, docs: DataFrame, is_cut: Column, rest: Column, whole: Column) -> DataFrame:
    """Documents with what is left of cut texts, and its length.

    Documents without a cut stay as they are; those of which a cut leaves nothing are left out.
    """
    text = F.when(is_cut, rest).otherwise(whole)
    length = F.when(is_cut, F.char_length(rest).cast("long")).otherwise(F.col("other").getField("n_chars"))
    return _unpacked(found.where(~is_cut | (F.trim(rest) != "")), docs, text=text, n_chars=length)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, folder))
    return docs
