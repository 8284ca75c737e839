"""Exploratory revenue reports over the cleaned analytical view.

Each job takes the folder of raw tables, builds (once per session) the cleaned star and the
view, and aggregates the written view.  The SQL constants state the same reports for DuckDB
over the raw tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import reports as ops
from starmart.plans.star import prepared_view
from starmart.plans.star_sql import money_sum_sql, with_star


def revenue_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per region name, highest first."""
    return ops.revenue_by_region(prepared_view(spark, raw_dir))


def revenue_by_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per compass zone of the region."""
    return ops.revenue_by_zone(prepared_view(spark, raw_dir))


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per product category, highest first."""
    return ops.revenue_by_category(prepared_view(spark, raw_dir))


def revenue_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per calendar year of the sale date."""
    return ops.revenue_by_year(prepared_view(spark, raw_dir))


def revenue_by_customer_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per customer segment attribute."""
    return ops.revenue_by_customer_segment(prepared_view(spark, raw_dir))


def revenue_by_weekend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue on weekdays against weekends."""
    return ops.revenue_by_weekend(prepared_view(spark, raw_dir))


def payment_mode_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned sales per canonical payment mode."""
    return ops.payment_mode_counts(prepared_view(spark, raw_dir))


def top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return ops.top_products(prepared_view(spark, raw_dir))


def explore_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All seven exploratory reports in one table."""
    return ops.explore_reports(prepared_view(spark, raw_dir))


def _revenue_sql(key: str, order: str) -> str:
    return with_star(
        f"SELECT {key}, {money_sum_sql('total_amount', True)} AS revenue FROM sales_view "
        f"WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY {order}"
    )


REVENUE_BY_REGION_SQL = _revenue_sql("region_name", "revenue DESC, region_name")
REVENUE_BY_CATEGORY_SQL = _revenue_sql("category", "revenue DESC, category")
REVENUE_BY_ZONE_SQL = _revenue_sql("zone", "revenue DESC, zone")
REVENUE_BY_YEAR_SQL = _revenue_sql("year", "year")
REVENUE_BY_CUSTOMER_SEGMENT_SQL = _revenue_sql("customer_segment", "revenue DESC, customer_segment")
REVENUE_BY_WEEKEND_SQL = _revenue_sql("is_weekend", "is_weekend")

PAYMENT_MODE_COUNTS_SQL = with_star(
    "SELECT payment_mode, count(*) AS sales FROM sales_view WHERE payment_mode IS NOT NULL "
    "GROUP BY payment_mode ORDER BY sales DESC, payment_mode"
)

TOP_PRODUCTS_SQL = with_star(
    f"""SELECT CAST(row_number() OVER (ORDER BY rev DESC, product_id) AS INTEGER) AS rank, product_id,
           CAST(round_even(rev, 2) AS DOUBLE) AS revenue
    FROM (SELECT product_id, coalesce(sum(CAST(total_amount AS DECIMAL(28,6))), 0) AS rev
          FROM sales_view WHERE product_id IS NOT NULL GROUP BY product_id)
    ORDER BY rev DESC, product_id LIMIT 10"""
)

EXPLORE_REPORTS_SQL = with_star(
    """, labelled AS (
    SELECT 'region' AS report, region_name AS label, total_amount FROM sales_view
    UNION ALL SELECT 'category', category, total_amount FROM sales_view
    UNION ALL SELECT 'year', CAST(year AS VARCHAR), total_amount FROM sales_view
    UNION ALL SELECT 'customer_segment', customer_segment, total_amount FROM sales_view
    UNION ALL SELECT 'weekend', CAST(is_weekend AS VARCHAR), total_amount FROM sales_view
    UNION ALL SELECT 'payment_mode', payment_mode, total_amount FROM sales_view
    UNION ALL SELECT 'top_products', product_id, total_amount FROM sales_view
), grouped AS (
    SELECT report, label, coalesce(sum(CAST(total_amount AS DECIMAL(28,6))), 0) AS rev, count(*) AS n
    FROM labelled WHERE label IS NOT NULL GROUP BY report, label
), valued AS (
    SELECT report, label, rev,
           CASE WHEN report = 'payment_mode' THEN CAST(n AS DOUBLE) ELSE CAST(round_even(rev, 2) AS DOUBLE) END AS value
    FROM grouped
), positioned AS (
    SELECT report, label, value, CAST(CASE
        WHEN report = 'year' THEN row_number() OVER (PARTITION BY report ORDER BY TRY_CAST(label AS INTEGER))
        WHEN report = 'weekend' THEN row_number() OVER (PARTITION BY report ORDER BY label)
        WHEN report = 'top_products' THEN row_number() OVER (PARTITION BY report ORDER BY rev DESC, label)
        ELSE row_number() OVER (PARTITION BY report ORDER BY value DESC, label) END AS INTEGER) AS position
    FROM valued
)
SELECT report, label, value, position FROM positioned WHERE report <> 'top_products' OR position <= 10"""
)
