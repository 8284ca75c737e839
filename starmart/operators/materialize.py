"""Cutting lineage.

Long plans (a statistic feeding the next step) are cut so that later jobs do not recompute
them and a lost executor does not trigger a long recomputation: the result is written as a
Parquet table under the session's shared checkpoint folder and read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starmart.session import work_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
