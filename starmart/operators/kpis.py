"""Tables behind the dashboard pages: headline KPIs, growth, category drill-down, buyers per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import money_sum, round_half_even
from starmart.operators.forecast import monthly_totals


def executive_kpis(sales: DataFrame) -> DataFrame:
    """Revenue (rounded), transactions, distinct buyers and average spend per buyer."""
    agg = sales.agg(
        F.sum(F.col("total_amount").cast("decimal(28,6)")).alias("_rev"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("buyers"),
    )
    rev = F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(38,6)"))
    return agg.select(
        F.bround(rev, 2).cast("double").alias("revenue"),
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("buyers").cast("bigint").alias("buyers"),
        F.when(F.col("buyers") > 0, round_half_even(rev.cast("double") / F.col("buyers"))).alias("avg_spend"),
    )


def _growth(series: DataFrame, period: str) -> DataFrame:
    # The series has one row per month or year of the history, so one ordered window is small.
    w = Window.orderBy("period_start")
    prev = F.lag("revenue").over(w)
    return series.select(
        F.lit(period).alias("period"),
        "period_start",
        "revenue",
        prev.alias("previous"),
    ).withColumn(
        "growth",
        F.when(F.col("previous").isNotNull() & (F.col("previous") != 0), (F.col("revenue") - F.col("previous")) / F.col("previous")),
    )


def revenue_growth(view: DataFrame) -> DataFrame:
    """Revenue against the previous month and the previous year (empty periods count 0)."""
    # Years are sums of the same months, whose totals Spark computes once.
    totals = monthly_totals(view)
    amount = lambda total: total.cast("double").alias("revenue")
    months = totals.select(F.col("month").alias("period_start"), amount(F.col("revenue")))
    years = totals.groupBy(F.trunc("month", "year").alias("period_start")).agg(amount(F.sum("revenue")))
    return _growth(months, "month").unionByName(_growth(years, "year"))


def category_product_revenue(view: DataFrame) -> DataFrame:
    """Revenue and sales by category, sub-category and product with subtotals and a grand total."""
    known = view.where(F.col("category").isNotNull())
    rolled = known.rollup("category", "sub_category", "product_id").agg(
        F.grouping_id().alias("_gid"),
        money_sum("total_amount", rounded=True).alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "category", "sub_category", "product_id", "revenue",
        F.col("sales").cast("bigint").alias("sales"),
    )


def approx_monthly_buyers(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sale month: approximate distinct buyers (HyperLogLog, ~1% error) and exact row count."""
    return view.where(F.col("date").isNotNull()).groupBy(F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers"),
        F.count(F.lit(1)).cast("bigint").alias("sales"),
    )
