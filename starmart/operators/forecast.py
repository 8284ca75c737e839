"""Monthly revenue and a trend-plus-seasonality forecast, per series.

The model is y = a + b*t + c_m: one slope b shared by all months and one level per calendar
month m (c = 0 for January), fitted by ordinary least squares on the gap-free monthly series.
With one level per month the least-squares slope has a closed form from per-month moments,

    b = sum_m Sxy_m / sum_m Sxx_m,    level_m = mean_m(y) - b * mean_m(t),

so the fit is two small aggregations (series x month, then series) rather than a matrix
solve.  Every operator takes ``by`` columns: one series per distinct value, all fitted in the
same job.  Under 13 months the slope is not determined and every fitted value is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 6
MIN_MONTHS = 13


def monthly_totals(view: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``monthly_revenue`` with exact decimal revenue.  Gaps are filled from the small table of months, so the view is read once."""
    by = list(by)
    named = [F.col(c).isNotNull() for c in ("date", *by)]
    per_month = view.where(reduce(Column.__and__, named)).groupBy(*by, F.trunc("date", "month").alias("_month")).agg(
        F.sum(F.col("total_amount").cast("decimal(28,6)")).alias("_rev")
    )
    series = Window.partitionBy(*(by or [F.lit(1)]))
    until = F.coalesce(F.add_months(F.lead("_month").over(series.orderBy("_month")), -1), "_month")
    filled = per_month.withColumns({"_until": until, "_first": F.min("_month").over(series)})
    filled = filled.withColumn("month", F.explode(F.sequence("_month", "_until", F.expr("INTERVAL 1 MONTH"))))
    return filled.select(
        *by,
        "month",
        F.months_between("month", "_first").cast("int").alias("month_index"),
        F.coalesce(F.when(F.col("month") == F.col("_month"), F.col("_rev")), F.lit(0).cast("decimal(38,6)")).alias("revenue"),
    )


def monthly_revenue(view: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded revenue per month start from each series' first to last dated month.

    Months with no rows (or only NULL amounts) are 0.  Columns: *by, month, month_index, revenue.
    """
    return monthly_totals(view, by).withColumn("revenue", F.col("revenue").cast("double"))


def fit_trend_seasonal(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares slope and per-month levels of each series.

    Input: *by, month (date), month_index, revenue.  Output: *by, month (1-12), level, slope,
    months (history length).  level is the fitted value at t = 0 for that calendar month.
    """
    by = list(by)
    m = monthly.withColumn("_m", F.month("month")).withColumn("_t", F.col("month_index").cast("double"))
    per_m = m.groupBy(*by, "_m").agg(
        F.regr_sxy("revenue", "_t").alias("_sxy"),
        F.regr_sxx("revenue", "_t").alias("_sxx"),
        F.avg("revenue").alias("_ybar"),
        F.avg("_t").alias("_tbar"),
        F.count(F.lit(1)).alias("_cnt"),
    )
    totals = per_m.groupBy(*by).agg(
        F.sum("_sxy").alias("_Sxy"), F.sum("_sxx").alias("_Sxx"), F.sum("_cnt").alias("months")
    )
    slope = F.when((F.col("months") >= MIN_MONTHS) & (F.col("_Sxx") > 0), F.col("_Sxy") / F.col("_Sxx"))
    with_slope = _attach(per_m, totals.withColumn("slope", slope), by)
    return with_slope.select(
        *by,
        F.col("_m").cast("int").alias("month"),
        (F.col("_ybar") - F.col("slope") * F.col("_tbar")).alias("level"),
        "slope",
        F.col("months").cast("bigint").alias("months"),
    )


def _attach(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Join per-series values to per-(series, month) rows; a single series joins on a constant key."""
    if by:
        return left.join(right, by, "inner")
    key = "_series"
    return left.withColumn(key, F.lit(0)).join(F.broadcast(right.withColumn(key, F.lit(0))), key).drop(key)


def fitted_values(monthly: DataFrame, model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """History with ``predicted_revenue`` = level of its calendar month + slope x month_index."""
    by = list(by)
    lv = model.select(*by, F.col("month").alias("_m"), "level", "slope")
    return monthly.withColumn("_m", F.month("month")).join(lv, [*by, "_m"], "left").select(
        *monthly.columns, (F.col("level") + F.col("slope") * F.col("month_index")).alias("predicted_revenue")
    )


def future_months(monthly: DataFrame, by: Sequence[str] = (), horizon: int = HORIZON) -> DataFrame:
    """The ``horizon`` month starts after each series' history, continuing its month index."""
    by = list(by)
    last = monthly.groupBy(*by).agg(F.max("month").alias("_last"), F.max("month_index").alias("_idx"))
    steps = last.select(*by, "_last", "_idx", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    return steps.select(
        *by,
        F.add_months("_last", F.col("_k")).alias("date"),
        (F.col("_idx") + F.col("_k")).cast("int").alias("month_index"),
        F.month(F.add_months("_last", F.col("_k"))).cast("int").alias("month"),
    )


def forecast_revenue(monthly: DataFrame, model: DataFrame, by: Sequence[str] = (), horizon: int = HORIZON) -> DataFrame:
    """Predicted revenue of the months after the history, from the level of the same calendar month."""
    by = list(by)
    fut = future_months(monthly, by, horizon)
    lv = model.select(*by, "month", "level", "slope")
    return fut.join(lv, [*by, "month"], "left").select(
        *by,
        "date",
        "month_index",
        (F.col("level") + F.col("slope") * F.col("month_index")).alias("predicted_revenue"),
    )


def forecast_table(view: DataFrame, by: Sequence[str] = (), horizon: int = HORIZON) -> DataFrame:
    """History rows typed 'actual' with fitted values, then forecast rows with NULL revenue."""
    by = list(by)
    monthly = monthly_revenue(view, by)
    model = fit_trend_seasonal(monthly, by)
    history = fitted_values(monthly, model, by).select(
        *by,
        F.col("month").alias("date"),
        "revenue",
        "predicted_revenue",
        F.lit("actual").alias("type"),
    )
    future = forecast_revenue(monthly, model, by, horizon).select(
        *by,
        "date",
        F.lit(None).cast("double").alias("revenue"),
        "predicted_revenue",
        F.lit("forecast").alias("type"),
    )
    return history.unionByName(future)


def holdout_metrics(monthly: DataFrame, held_out: int = HORIZON) -> DataFrame:
    """R-squared and mean absolute error on the last ``held_out`` months of a model fitted to those before.

    One row: train_months, holdout_months, r2, mae.  The measures are NULL without a fit, and r2
    also where the held-out months have equal revenue.
    """
    last = monthly.agg(F.max("month_index")).first()[0]
    first_held = F.lit((-1 if last is None else last) - held_out + 1)
    train = monthly.where(F.col("month_index") < first_held)
    held = fitted_values(monthly.where(F.col("month_index") >= first_held), fit_trend_seasonal(train))
    # All 12 levels are known from 12 months on; with fewer than MIN_MONTHS every prediction is NULL.
    error = F.col("revenue") - F.col("predicted_revenue")
    sst = F.var_pop("revenue") * F.count(F.lit(1))
    measured = held.agg(
        F.count(F.lit(1)).alias("holdout_months"),
        F.when((F.count("predicted_revenue") > 0) & (sst > 0), 1 - F.sum(error * error) / sst).alias("r2"),
        F.avg(F.abs(error)).alias("mae"),
    )
    months = train.agg(F.count(F.lit(1)).alias("train_months"))
    return months.join(measured).select("train_months", "holdout_months", "r2", "mae")


def fit_metrics(forecast: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """In-sample R-squared and mean absolute error of the history rows of a forecast table."""
    hist = forecast.where(F.col("type") == "actual")
    err = F.col("revenue") - F.col("predicted_revenue")
    agg = hist.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("revenue").alias("_var"),
        F.avg(F.abs(err)).alias("mae"),
        F.count("predicted_revenue").alias("_fitted"),
    )
    sst = F.col("_var") * F.col("months")
    return agg.select(
        *by,
        F.col("months").cast("bigint").alias("months"),
        F.when((F.col("_fitted") > 0) & (sst > 0), F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
        F.when(F.col("_fitted") > 0, F.col("mae")).alias("mae"),
    )


def forecast_features(view: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Month index and month-of-year indicators m_2..m_12 for history and forecast months."""
    monthly = monthly_revenue(view)
    hist = monthly.select(F.col("month").alias("date"), "month_index", F.lit("history").alias("split"))
    fut = future_months(monthly, (), horizon).select("date", "month_index", F.lit("future").alias("split"))
    rows = hist.unionByName(fut)
    return rows.select(
        "date",
        F.col("month_index").cast("int").alias("month_index"),
        "split",
        *[(F.month("date") == m).cast("int").alias(f"m_{m}") for m in range(2, 13)],
    )
