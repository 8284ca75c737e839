"""The generated calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, is_weekend, month_name


def calendar_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns: date_id (yyyyMMdd), date, day, month, month_name, quarter, year, is_weekend.
    The span is a handful of years, so the table stays a few thousand rows at any data size.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    return days.select(
        date_key("date").alias("date_id"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        month_name("date").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        is_weekend("date").alias("is_weekend"),
    )
