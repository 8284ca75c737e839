"""Revenue forecasting jobs: monthly series, trend-plus-seasonality fit, six-month forecast.

All jobs read the cleaned analytical view of the raw folder.  ``forecast_by_region`` and
``forecast_by_category`` fit one series per region or category in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import forecast as ops
from starmart.operators.materialize import checkpoint
from starmart.plans.star import prepared_view
from starmart.session import path_token, work_dir
from starmart.sources.tables import read_table, write_table


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unrounded revenue per month, gap-free, with its month index."""
    return ops.monthly_revenue(prepared_view(spark, raw_dir)).select("month", "month_index", "revenue")


def fit_trend_seasonal(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per calendar month: fitted level at t = 0, the shared slope and the history length."""
    return ops.fit_trend_seasonal(ops.monthly_revenue(prepared_view(spark, raw_dir)))


def future_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The six month starts after the history with their continued month index."""
    return ops.future_months(ops.monthly_revenue(prepared_view(spark, raw_dir)))


def forecast_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted revenue for the six months after the history."""
    monthly = ops.monthly_revenue(prepared_view(spark, raw_dir))
    return ops.forecast_revenue(monthly, ops.fit_trend_seasonal(monthly))


def forecast_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model features (month index, month indicators) for history and forecast months."""
    return ops.forecast_features(prepared_view(spark, raw_dir))


def sales_forecast_table(spark: SparkSession, view: DataFrame, out_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Write the forecast table of ``view`` to ``out_dir`` (replacing it) and read it back."""
    write_table(ops.forecast_table(view, by).coalesce(1), out_dir, "sales_forecast")
    return read_table(spark, out_dir, "sales_forecast")


def sales_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History with fitted values plus six forecast months, written as the forecast table."""
    out = work_dir(spark, path_token(raw_dir), "forecast")
    return sales_forecast_table(spark, prepared_view(spark, raw_dir), out)


def forecast_fit_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """In-sample R-squared and mean absolute error of the fit."""
    return ops.fit_metrics(ops.forecast_table(prepared_view(spark, raw_dir)))


def forecast_holdout_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How well the fit predicts the last six months of the history when it has not seen them."""
    return ops.holdout_metrics(checkpoint(ops.monthly_revenue(prepared_view(spark, raw_dir))))


def monthly_region_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unrounded revenue per region and month, gap-free, written as a table: the input of the forecast by region."""
    monthly = ops.monthly_revenue(prepared_view(spark, raw_dir), ["region_name"])
    out = work_dir(spark, path_token(raw_dir), "monthly_region_revenue")
    write_table(monthly, out, "monthly_region_revenue")
    return read_table(spark, out, "monthly_region_revenue")


def forecast_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One fitted history and six-month forecast per region, all in one job."""
    return ops.forecast_table(prepared_view(spark, raw_dir), ["region_name"])


def forecast_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One fitted history and six-month forecast per product category, all in one job."""
    return ops.forecast_table(prepared_view(spark, raw_dir), ["category"])


def series_sql(by: Sequence[str] = ()) -> str:
    """CTEs after the star: ``monthly``, ``model``, ``history``, ``future`` for series keyed by ``by``."""
    k = ", ".join(by)
    kc = k + ", " if by else ""
    where_keys = " AND ".join([f"{b} IS NOT NULL" for b in by]) or "TRUE"
    return f""", per_month AS (
    SELECT {kc}CAST(date_trunc('month', date) AS DATE) AS month, sum(CAST(total_amount AS DECIMAL(28,6))) AS rev
    FROM sales_view WHERE date IS NOT NULL AND {where_keys} GROUP BY ALL
), spans AS (
    SELECT {kc}min(month) AS first_month, max(month) AS last_month FROM per_month {'GROUP BY ' + k if by else ''}
), spine AS (
    SELECT {kc}first_month, CAST(unnest(generate_series(CAST(first_month AS TIMESTAMP), CAST(last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans
), monthly AS (
    SELECT {', '.join(f's.{b}' for b in by) + ', ' if by else ''}s.month, CAST(datediff('month', s.first_month, s.month) AS INTEGER) AS month_index,
           CAST(coalesce(p.rev, 0) AS DOUBLE) AS revenue
    FROM spine s LEFT JOIN per_month p ON s.month = p.month {''.join(f' AND s.{b} = p.{b}' for b in by)}
), per_m AS (
    SELECT {kc}CAST(month(month) AS INTEGER) AS m, regr_sxy(revenue, month_index) AS sxy, regr_sxx(revenue, month_index) AS sxx,
           avg(revenue) AS ybar, avg(month_index) AS tbar, count(*) AS cnt
    FROM monthly GROUP BY ALL
), totals AS (
    SELECT {kc}CASE WHEN sum(cnt) >= 13 AND sum(sxx) > 0 THEN sum(sxy) / sum(sxx) END AS slope, CAST(sum(cnt) AS BIGINT) AS months
    FROM per_m {'GROUP BY ' + k if by else ''}
), model AS (
    SELECT {', '.join(f'p.{b}' for b in by) + ', ' if by else ''}p.m AS month, p.ybar - t.slope * p.tbar AS level, t.slope, t.months
    FROM per_m p JOIN totals t ON TRUE {''.join(f' AND p.{b} = t.{b}' for b in by)}
), history AS (
    SELECT {', '.join(f'h.{b}' for b in by) + ', ' if by else ''}h.month AS date, h.month_index, h.revenue, m.level + m.slope * h.month_index AS predicted_revenue
    FROM monthly h LEFT JOIN model m ON month(h.month) = m.month {''.join(f' AND h.{b} = m.{b}' for b in by)}
), future AS (
    SELECT {', '.join(f'l.{b}' for b in by) + ', ' if by else ''}CAST(l.last_month + to_months(CAST(k AS INTEGER)) AS DATE) AS date, CAST(l.last_index + k AS INTEGER) AS month_index,
           CAST(month(l.last_month + to_months(CAST(k AS INTEGER))) AS INTEGER) AS month
    FROM (SELECT {kc}max(month) AS last_month, max(month_index) AS last_index FROM monthly {'GROUP BY ' + k if by else ''}) l,
         (SELECT unnest(generate_series(1, 6)) AS k)
), future_pred AS (
    SELECT {', '.join(f'f.{b}' for b in by) + ', ' if by else ''}f.date, f.month_index, m.level + m.slope * f.month_index AS predicted_revenue
    FROM future f LEFT JOIN model m ON f.month = m.month {''.join(f' AND f.{b} = m.{b}' for b in by)}
), forecast AS (
    SELECT {kc}date, revenue, predicted_revenue, 'actual' AS type FROM history
    UNION ALL SELECT {kc}date, CAST(NULL AS DOUBLE), predicted_revenue, 'forecast' FROM future_pred
)
"""


def _with_series(select: str, by: Sequence[str] = ()) -> str:
    from starmart.plans.star_sql import with_star

    return with_star(series_sql(by) + select)


MONTHLY_REVENUE_SQL = _with_series("SELECT month, month_index, revenue FROM monthly")
FIT_TREND_SEASONAL_SQL = _with_series("SELECT month, level, slope, months FROM model")
FUTURE_MONTHS_SQL = _with_series("SELECT date, month_index, month FROM future")
FORECAST_REVENUE_SQL = _with_series("SELECT date, month_index, predicted_revenue FROM future_pred")
SALES_FORECAST_SQL = _with_series("SELECT date, revenue, predicted_revenue, type FROM forecast")
FORECAST_FIT_METRICS_SQL = _with_series(
    """SELECT CAST(count(*) AS BIGINT) AS months,
       CASE WHEN count(predicted_revenue) > 0 AND var_pop(revenue) > 0
            THEN 1 - sum((revenue - predicted_revenue) ^ 2) / (var_pop(revenue) * count(*)) END AS r2,
       CASE WHEN count(predicted_revenue) > 0 THEN avg(abs(revenue - predicted_revenue)) END AS mae
FROM history"""
)
FORECAST_BY_REGION_SQL = _with_series(
    "SELECT region_name, date, revenue, predicted_revenue, type FROM forecast", ["region_name"]
)
FORECAST_BY_CATEGORY_SQL = _with_series(
    "SELECT category, date, revenue, predicted_revenue, type FROM forecast", ["category"]
)
FORECAST_FEATURES_SQL = _with_series(
    "SELECT date, month_index, 'history' AS split, "
    + ", ".join(f"CAST(month(date) = {m} AS INTEGER) AS m_{m}" for m in range(2, 13))
    + " FROM (SELECT month AS date, month_index FROM monthly) UNION ALL SELECT date, month_index, 'future', "
    + ", ".join(f"CAST(month(date) = {m} AS INTEGER)" for m in range(2, 13))
    + " FROM future"
)
