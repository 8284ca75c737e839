"""Parquet tables of the star schema.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Reads use the declared schemas, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, DIM_REGION, FACT_SALES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as ``<root>/<name>.parquet``, replacing an earlier copy; returns the path.

    Spark commits the files of a write together and marks success at the end, so a rerun
    after a stopped write leaves exactly one complete copy.  Zstandard makes the files smaller than
    Spark's default does.
    """
    path = table_path(root, name)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def input_token(spark: SparkSession, root: str, names: Sequence[str]) -> str:
    """A short token for the tables' present files; it changes when a file is added, removed or rewritten."""
    files = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            f = found.next()
            files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Star:
    """The four tables of the retail star: one sales fact and three dimensions."""

    region: DataFrame
    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def load_raw_star(spark: SparkSession, root: str) -> Star:
    """Read the raw star tables from ``root`` with their declared schemas."""
    return Star(
        region=read_table(spark, root, "dim_region", DIM_REGION),
        customers=read_table(spark, root, "dim_customers", DIM_CUSTOMERS),
        products=read_table(spark, root, "dim_products", DIM_PRODUCTS),
        sales=read_table(spark, root, "fact_sales", FACT_SALES),
    )
