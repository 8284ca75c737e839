"""Data-quality checks on the raw star: column profiles, foreign keys and amount consistency."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import round_half_even
from starmart.operators.cleaning import dedup_rows


def column_counts(df: DataFrame) -> DataFrame:
    """Per column: its name, rows, NULLs and distinct non-NULL values.

    Each column is read and grouped by itself, so a row is not copied once per column, and only distinct values are shuffled.
    """
    counted = [
        df.groupBy(df[c].alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        )
        for c in df.columns
    ]
    return reduce(DataFrame.unionAll, counted)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """:func:`column_counts`, and the table's exact-duplicate rows, which need a row-level distinct."""
    counts = column_counts(df).collect()
    distinct_rows = dedup_rows(df).count()
    return df.sparkSession.createDataFrame(
        [(name, *r, r["rows"] - distinct_rows) for r in counts],
        "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint, duplicate_rows bigint",
    )


def raw_quality_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`column_profile` of every table, stacked."""
    parts = [column_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key: NULL rows, rows whose key matches no dimension row, and distinct such keys.

    ``dimensions`` maps each fact key column to the dimension holding it (same column name).
    The fact is first reduced to one row per (key column, key value) with its row count, so
    only distinct keys meet the dimensions in the join.
    """
    keys = list(dimensions)
    stacked = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key")) for k in keys])
        ).alias("k")
    ).select("k.key_column", "k.key")
    per_key = stacked.groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("rows"))
    known = None
    for k, dim in dimensions.items():
        part = dim.select(F.lit(k).alias("key_column"), F.col(k).cast("string").alias("key")).where(
            F.col("key").isNotNull()
        ).distinct()
        known = part if known is None else known.unionByName(part)
    orphans = per_key.where(F.col("key").isNotNull()).join(known, ["key_column", "key"], "left_anti")
    nulls = per_key.where(F.col("key").isNull()).select("key_column", F.col("rows").alias("null_rows"))
    orphan_counts = orphans.groupBy("key_column").agg(
        F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
    )
    all_keys = fact.sparkSession.createDataFrame([(k,) for k in keys], "key_column string")
    return (
        all_keys.join(nulls, "key_column", "left")
        .join(orphan_counts, "key_column", "left")
        .select(
            "key_column",
            F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows"),
            F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values"),
        )
    )


def amount_mismatches(sales: DataFrame, products: DataFrame, tolerance: float = 0.02, relative: float = 1e-9) -> DataFrame:
    """Sales whose amount differs from quantity x raw price x (1 - discount), rounded to cents.

    An unknown product has price 0.  Rows with a NULL amount, quantity or (known product's)
    price are not checked.  Only the checked rows' product keys are joined to the catalogue.
    """
    prices = products.select(F.col("product_id").alias("_pk"), F.col("unit_price").alias("_price"))
    checked = sales.where(F.col("total_amount").isNotNull() & F.col("quantity").isNotNull())
    joined = checked.join(prices, checked["product_id"] == prices["_pk"], "left")
    price = F.when(F.col("_pk").isNotNull(), F.col("_price")).otherwise(F.lit(0.0))
    expected = round_half_even(F.col("quantity") * price * (F.lit(1.0) - F.col("discount")))
    with_expected = joined.where(price.isNotNull()).withColumn("expected_amount", expected)
    diff = F.abs(F.col("total_amount") - F.col("expected_amount"))
    limit = F.greatest(F.lit(tolerance), F.lit(relative) * F.abs(F.col("expected_amount")))
    return with_expected.where(diff > limit).select(
        "sale_id",
        "loaded_at",
        "total_amount",
        "expected_amount",
        F.when(F.col("expected_amount") != 0, F.col("total_amount") / F.col("expected_amount")).alias("ratio"),
    )
