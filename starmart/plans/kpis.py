"""Dashboard tables over the cleaned star and the analytical view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import kpis as ops
from starmart.plans.forecast import series_sql
from starmart.plans.star import prepared_star, prepared_view
from starmart.plans.star_sql import money_sum_sql, with_star


def executive_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline revenue, transactions, buyers and average spend of the cleaned sales."""
    return ops.executive_kpis(prepared_star(spark, raw_dir)["fact_sales"])


def revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-on-month and year-on-year revenue change."""
    return ops.revenue_growth(prepared_view(spark, raw_dir))


def category_product_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category, sub-category and product revenue with subtotals."""
    return ops.category_product_revenue(prepared_view(spark, raw_dir))


def approx_monthly_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct buyers and exact sales per month."""
    return ops.approx_monthly_buyers(prepared_view(spark, raw_dir))


EXECUTIVE_KPIS_SQL = with_star(
    f"""SELECT {money_sum_sql('total_amount', True)} AS revenue, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       CASE WHEN count(DISTINCT customer_id) > 0
            THEN round_even({money_sum_sql('total_amount', False)} / count(DISTINCT customer_id) * 100, 0) / 100 END AS avg_spend
FROM clean_sales"""
)

REVENUE_GROWTH_SQL = with_star(
    series_sql()
    + """, per_year AS (
    SELECT CAST(date_trunc('year', date) AS DATE) AS y, sum(CAST(total_amount AS DECIMAL(28,6))) AS rev
    FROM sales_view WHERE date IS NOT NULL GROUP BY 1
), years AS (
    SELECT CAST(unnest(generate_series(CAST(min(y) AS TIMESTAMP), CAST(max(y) AS TIMESTAMP), INTERVAL 1 YEAR)) AS DATE) AS y FROM per_year
), series AS (
    SELECT 'month' AS period, month AS period_start, revenue FROM monthly
    UNION ALL
    SELECT 'year', years.y, CAST(coalesce(rev, 0) AS DOUBLE) FROM years LEFT JOIN per_year USING (y)
)
SELECT period, period_start, revenue, previous,
       CASE WHEN previous IS NOT NULL AND previous <> 0 THEN (revenue - previous) / previous END AS growth
FROM (SELECT *, lag(revenue) OVER (PARTITION BY period ORDER BY period_start) AS previous FROM series)"""
)

CATEGORY_PRODUCT_REVENUE_SQL = with_star(
    f"""SELECT CAST(3 - GROUPING(category) - GROUPING(sub_category) - GROUPING(product_id) AS INTEGER) AS level,
       category, sub_category, product_id, {money_sum_sql('total_amount', True)} AS revenue, CAST(count(*) AS BIGINT) AS sales
FROM sales_view WHERE category IS NOT NULL
GROUP BY ROLLUP (category, sub_category, product_id)"""
)
