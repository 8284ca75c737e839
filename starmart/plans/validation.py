"""Quality checks on the raw tables of a folder, run before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import profiling as ops
from starmart.plans.star import calendar, prepared_sales_dedup
from starmart.sources.tables import load_raw_star


def raw_quality_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and exact-duplicate rows per column of the four raw tables."""
    raw = load_raw_star(spark, raw_dir)
    return ops.raw_quality_profile(
        {"dim_region": raw.region, "dim_customers": raw.customers, "dim_products": raw.products, "fact_sales": raw.sales}
    )


def orphan_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL and dangling foreign keys of the distinct sales against the raw dimensions and calendar."""
    raw = load_raw_star(spark, raw_dir)
    return ops.orphan_keys(
        prepared_sales_dedup(spark, raw_dir),
        {
            "customer_id": raw.customers,
            "product_id": raw.products,
            "region_id": raw.region,
            "date_id": calendar(spark),
        },
    )


def amount_consistency_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct sales whose raw amount disagrees with quantity x raw price x (1 - discount)."""
    raw = load_raw_star(spark, raw_dir)
    return ops.amount_mismatches(prepared_sales_dedup(spark, raw_dir), raw.products)


_COLUMNS = {
    "dim_region": ["region_id", "region_name", "country", "zone"],
    "dim_customers": ["customer_id", "customer_name", "email", "city", "state", "signup_date", "customer_segment"],
    "dim_products": ["product_id", "product_name", "category", "sub_category", "unit_price"],
    "fact_sales": ["sale_id", "date_id", "customer_id", "product_id", "region_id", "quantity", "discount",
                   "total_amount", "payment_mode", "loaded_at"],
}


def _profile_sql() -> str:
    parts = []
    for table, cols in _COLUMNS.items():
        dup = f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, {dup} AS duplicate_rows "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


RAW_QUALITY_PROFILE_SQL = _profile_sql()

ORPHAN_KEY_CHECK_SQL = """WITH sales AS (SELECT DISTINCT * FROM fact_sales),
calendar AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id
             FROM (SELECT unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS d)),
checks AS (
    SELECT 'customer_id' AS key_column, count(*) FILTER (WHERE s.customer_id IS NULL) AS null_rows,
           count(*) FILTER (WHERE s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
           count(DISTINCT s.customer_id) FILTER (WHERE s.customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS orphan_values
    FROM sales s
    UNION ALL
    SELECT 'product_id', count(*) FILTER (WHERE s.product_id IS NULL),
           count(*) FILTER (WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)),
           count(DISTINCT s.product_id) FILTER (WHERE s.product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))
    FROM sales s
    UNION ALL
    SELECT 'region_id', count(*) FILTER (WHERE s.region_id IS NULL),
           count(*) FILTER (WHERE s.region_id IS NOT NULL AND s.region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL)),
           count(DISTINCT s.region_id) FILTER (WHERE s.region_id NOT IN (SELECT region_id FROM dim_region WHERE region_id IS NOT NULL))
    FROM sales s
    UNION ALL
    SELECT 'date_id', count(*) FILTER (WHERE s.date_id IS NULL),
           count(*) FILTER (WHERE s.date_id IS NOT NULL AND s.date_id NOT IN (SELECT date_id FROM calendar)),
           count(DISTINCT s.date_id) FILTER (WHERE s.date_id NOT IN (SELECT date_id FROM calendar))
    FROM sales s
)
SELECT key_column, CAST(null_rows AS BIGINT) AS null_rows, CAST(orphan_rows AS BIGINT) AS orphan_rows,
       CAST(orphan_values AS BIGINT) AS orphan_values FROM checks"""

AMOUNT_CONSISTENCY_CHECK_SQL = """WITH sales AS (SELECT DISTINCT * FROM fact_sales),
checked AS (
    SELECT s.sale_id, s.loaded_at, s.total_amount,
           round_even(s.quantity * (CASE WHEN p.product_id IS NULL THEN 0 ELSE p.unit_price END) * (1 - s.discount) * 100, 0) / 100 AS expected_amount
    FROM sales s LEFT JOIN dim_products p ON s.product_id = p.product_id
    WHERE s.total_amount IS NOT NULL AND s.quantity IS NOT NULL
      AND (p.product_id IS NULL OR p.unit_price IS NOT NULL)
)
SELECT sale_id, loaded_at, total_amount, expected_amount,
       CASE WHEN expected_amount <> 0 THEN total_amount / expected_amount END AS ratio
FROM checked WHERE abs(total_amount - expected_amount) > greatest(0.02, 1e-9 * abs(expected_amount))"""
