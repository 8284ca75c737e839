"""Publishing all tables behind the dashboard pages together.

A refresh writes the five tables to a folder of their own version, named for the state of the raw files, and
last of all lists them under ``published`` with their control totals.  That list is what makes a version the
current one, so a refresh that stops halfway leaves the earlier version whole, and readers never see tables of
two versions.  A refresh of unchanged input finds its version published and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import segmentation
from starmart.plans import forecast, kpis
from starmart.plans.segmentation import customer_segments
from starmart.schemas import RAW_TABLES
from starmart.session import path_token, work_dir
from starmart.sources.tables import input_token, path_exists, read_table, write_table

# Which rows of each table its control total sums.
COUNTED = {
    "executive_kpis": "true",
    "revenue_growth": "period = 'month'",
    "category_product_revenue": "level = 0",
    "sales_forecast": "type = 'actual'",
    "segment_kpis": "true",
}
PUBLISHED = "table_name string, row_count bigint, revenue double, published_at timestamp, version string"


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current version's tables with their control totals; empty before the first refresh."""
    path = f"{out_dir.rstrip('/')}/published"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PUBLISHED)
    every = spark.read.schema(PUBLISHED).parquet(path)
    latest = every.orderBy(F.desc("published_at")).select("version").first()
    return every.where(F.col("version") == latest["version"])


def read_dashboard(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the current version."""
    version = published(spark, out_dir).first()["version"]
    return read_table(spark, f"{out_dir.rstrip('/')}/version={version}", name)


def refresh(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Publish the dashboard tables of the raw folder as they are now; returns rows and revenue per table."""
    version = input_token(spark, raw_dir, list(RAW_TABLES))
    current = published(spark, out_dir)
    if current.where(F.col("version") == version).isEmpty():
        folder = f"{out_dir.rstrip('/')}/version={version}"
        segments = customer_segments(spark, raw_dir)
        tables = {
            "executive_kpis": kpis.executive_kpis(spark, raw_dir),
            "revenue_growth": kpis.revenue_growth(spark, raw_dir),
            "category_product_revenue": kpis.category_product_revenue(spark, raw_dir),
            "sales_forecast": forecast.sales_forecast(spark, raw_dir),
            "segment_kpis": segmentation.segment_kpis(segments),
        }
        for name, table in tables.items():
            write_table(table, folder, name)
        totals = [
            # Totals are those of the written rows.
            read_table(spark, folder, name).agg(
                F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.expr(rows), F.col("revenue")).cast("decimal(38,6)")).cast("double"), F.lit(0.0)).alias("revenue"),
            ).first()
            for name, rows in COUNTED.items()
        ]
        listed = spark.createDataFrame(totals, "table_name string, row_count bigint, revenue double").coalesce(1)
        listed = listed.withColumns({"published_at": F.current_timestamp(), "version": F.lit(version)})
        listed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(f"{out_dir.rstrip('/')}/published")
    return published(spark, out_dir).select("table_name", "row_count", "revenue")


def dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the dashboard of the raw folder in the session's work folder."""
    return refresh(spark, raw_dir, work_dir(spark, path_token(raw_dir), "dashboard"))
