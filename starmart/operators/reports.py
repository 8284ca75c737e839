"""Revenue reports over the analytical view.

Revenue is the exact sum of ``total_amount`` (NULLs skipped, 0 for a group without amounts),
rounded half to even at cents.  Rows whose group value is NULL are left out of a report, so a
sale with no matching dimension row drops out of the reports on that dimension.  Each report is
one partial-then-final aggregation: only one row per group crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import money_sum


def revenue_by(view: DataFrame, key: str, rounded: bool = True) -> DataFrame:
    """Revenue per non-NULL value of ``key``."""
    return (
        view.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(money_sum("total_amount", rounded=rounded).alias("revenue"))
    )


def revenue_by_region(view: DataFrame) -> DataFrame:
    """Revenue per region name, highest first (ties by name)."""
    return revenue_by(view, "region_name").orderBy(F.desc("revenue"), "region_name")


def revenue_by_zone(view: DataFrame) -> DataFrame:
    """Revenue per cleaned region zone, highest first (ties by zone)."""
    return revenue_by(view, "zone").orderBy(F.desc("revenue"), "zone")


def revenue_by_category(view: DataFrame) -> DataFrame:
    """Revenue per product category, highest first (ties by name)."""
    return revenue_by(view, "category").orderBy(F.desc("revenue"), "category")


def revenue_by_year(view: DataFrame) -> DataFrame:
    """Revenue per calendar year, in year order."""
    return revenue_by(view, "year").orderBy("year")


def revenue_by_customer_segment(view: DataFrame) -> DataFrame:
    """Revenue per customer segment attribute, highest first, with no limit on rows."""
    return revenue_by(view, "customer_segment").orderBy(F.desc("revenue"), "customer_segment")


def revenue_by_weekend(view: DataFrame) -> DataFrame:
    """Revenue on weekdays, then on weekends."""
    return revenue_by(view, "is_weekend").orderBy("is_weekend")


def payment_mode_counts(view: DataFrame, col: str = "payment_mode") -> DataFrame:
    """Rows per non-NULL payment mode, most frequent first (ties by mode)."""
    return (
        view.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("sales"))
        .orderBy(F.desc("sales"), col)
    )


def top_products(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most unrounded revenue (ties by id), ranked, then rounded."""
    ranked = (
        revenue_by(view, "product_id", rounded=False)
        .orderBy(F.desc("revenue"), "product_id")
        .limit(n)
    )
    return ranked.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "product_id",
        F.bround(F.col("revenue").cast("decimal(38,6)"), 2).cast("double").alias("revenue"),
    ).orderBy("rank")


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("revenue"), "product_id")


def explore_reports(view: DataFrame, top_n: int = 10) -> DataFrame:
    """The seven exploratory reports stacked in one table: report, label, value, position.

    The view is scanned twice, each time for few columns: once for all reports on small dimensions
    and once for products.
    """
    labels = {
        "region": F.col("region_name"),
        "category": F.col("category"),
        "year": F.col("year").cast("string"),
        "customer_segment": F.col("customer_segment"),
        "weekend": F.col("is_weekend").cast("string"),
        "payment_mode": F.col("payment_mode"),
    }
    revenue, nothing = F.sum(F.col("total_amount").cast("decimal(28,6)")), F.lit(0).cast("decimal(38,6)")
    # One scan sums the sales by all small columns together; the reports are sums of that small table.
    together = view.groupBy(*[expr.alias(name) for name, expr in labels.items()]).agg(
        revenue.alias("_rev"), F.count(F.lit(1)).alias("_rows")
    )
    stacked = together.select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("report"), F.col(name).alias("label")) for name in labels])).alias("g"),
        "_rev", "_rows",
    ).select("g.report", "g.label", "_rev", "_rows")
    small = (
        stacked.where(F.col("label").isNotNull())
        .groupBy("report", "label")
        .agg(F.coalesce(F.sum("_rev"), nothing).alias("_rev"), F.sum("_rows").alias("_rows"))
    )
    from pyspark.sql import Window

    value = (
        F.when(F.col("report") == "payment_mode", F.col("_rows").cast("double"))
        .otherwise(F.bround("_rev", 2).cast("double"))
    )
    # Reports on small dimensions: a window per report over a handful of labels.
    small = small.withColumn("value", value)
    w_desc = Window.partitionBy("report").orderBy(F.desc("value"), "label")
    w_year = Window.partitionBy("report").orderBy(F.col("label").try_cast("int"))
    w_weekend = Window.partitionBy("report").orderBy("label")
    small = small.withColumn(
        "position",
        F.when(F.col("report") == "year", F.row_number().over(w_year))
        .when(F.col("report") == "weekend", F.row_number().over(w_weekend))
        .otherwise(F.row_number().over(w_desc))
        .cast("int"),
    )
    # Products grow with the data: a scan of two columns and a distributed top-k, then positions over those k rows.
    top = (
        view.where(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("label"))
        .agg(F.coalesce(revenue, nothing).alias("_rev"))
        .orderBy(F.desc("_rev"), "label")
        .limit(top_n)
        .withColumn("value", F.bround("_rev", 2).cast("double"))
        .withColumn("report", F.lit("top_products"))
        .withColumn("position", F.row_number().over(Window.orderBy(F.desc("value"), "label")).cast("int"))
    )
    cols = ["report", "label", "value", "position"]
    return small.select(*cols).unionByName(top.select(*cols))
