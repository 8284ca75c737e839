"""How sales develop: repeat purchases by cohort, revenue as it was known earlier, and unusual days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.functions.numeric import money

# A day is compared with the days this near, and unusual if it departs by more than this many spreads.
NEIGHBOUR_DAYS = 14
SPREADS = 5


def _or_zero(total: Column | str) -> Column:
    return F.coalesce(total, F.lit(0).cast("decimal(38,6)"))


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def cohort_retention(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Buyers and their revenue per month of first purchase and month since.

    Sales without a customer, or dated outside of ``first`` to ``last``, are left out.  Every cohort has a row for
    each month up to the latest month with a sale, also where nobody bought.  ``revenue`` is exact, missing
    amounts count as nothing.
    """
    day = date_from_key("date_id")
    dated = sales.where(F.col("customer_id").isNotNull() & day.between(F.lit(first), F.lit(last)))
    bought = dated.groupBy("customer_id", F.trunc(day, "month").alias("month")).agg(F.sum(money("total_amount")).alias("revenue"))
    # A customer has at most one row per month here, however much it buys.
    bought = bought.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    found = bought.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))
    # From here on there is one row per pair of months.
    cohort = Window.partitionBy("cohort_month")
    grid = found.groupBy("cohort_month").agg(F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("buyers"))).alias("cohort_size"), F.max("month").alias("end"))
    grid = grid.withColumn("end", F.max("end").over(Window.partitionBy(F.lit(1))))
    grid = grid.select("cohort_month", "cohort_size", _months(F.col("cohort_month"), F.col("end")).alias("month"))
    grid = grid.withColumn("months_since", (F.row_number().over(cohort.orderBy("month")) - 1).cast("int"))
    buyers = F.coalesce("buyers", F.lit(0))
    return grid.join(found, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_since", "cohort_size", buyers.alias("buyers"), (buyers / F.col("cohort_size")).alias("retention"),
        _or_zero("revenue").cast("double").alias("revenue"),
    )


def revenue_as_known(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Sales and revenue of each month from ``first`` to ``last``, as known at the start of every later month (``as_of``).

    At an ``as_of`` the rows loaded before it are known, and of each sale the one loaded last counts.  So a row
    counts from the first ``as_of`` after it was loaded up to the first one after its replacement was, and
    is added at the one and taken off at the other; no row is repeated for the months between.
    """
    after = lambda moment: F.add_months(F.trunc(moment.cast("date"), "month"), 1)
    rows = sales.groupBy("sale_id", "loaded_at").agg(F.any_value("date_id").alias("date_id"), F.any_value("total_amount").alias("total_amount"))
    replaced = F.lead("loaded_at").over(Window.partitionBy("sale_id").orderBy("loaded_at"))
    day = date_from_key("date_id")
    month = F.when(day.between(F.lit(first), F.last_day(F.lit(last))), F.trunc(day, "month"))
    rows = rows.select(month.alias("month"), money("total_amount").alias("amount"), after(F.col("loaded_at")).alias("since"), after(replaced).alias("until"))
    changes = rows.select(
        "month", "since",
        F.inline(F.array(F.struct(F.col("since").alias("as_of"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("sign")))),
        "amount",
    )
    # One row per pair of months; sales of no month still tell when the last row was loaded.
    changes = changes.where("as_of is not null").groupBy("month", "as_of").agg(
        F.sum("sign").alias("sales"), F.sum(F.col("amount") * F.col("sign")).alias("revenue"), F.max("since").alias("since")
    )
    end = changes.agg(F.max("since").alias("end")).where("end is not null")
    grid = end.select("end", _months(F.lit(first), F.lit(last)).alias("month"))
    grid = grid.where("month < end").select("month", F.explode(F.expr("sequence(add_months(month, 1), end, interval 1 month)")).alias("known_at"))
    known = grid.join(changes.drop("since"), "month", "left").groupBy("month", F.col("known_at").alias("as_of"))
    counts = F.col("as_of") <= F.col("known_at")
    known = known.agg(
        F.coalesce(F.sum(F.when(counts, F.col("sales"))), F.lit(0)).alias("sales"), _or_zero(F.sum(F.when(counts, F.col("revenue")))).alias("revenue")
    )
    final = F.last("revenue").over(Window.partitionBy("month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    revenue = F.col("revenue").cast("double")
    return known.select("month", "as_of", "sales", revenue.alias("revenue"), F.when(final != 0, revenue / final.cast("double")).alias("completeness"))


def _median(values: Column) -> Column:
    """Of a short array; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def unusual_days(view: DataFrame, days: int = NEIGHBOUR_DAYS, spreads: float = SPREADS) -> DataFrame:
    """Each region's revenue per day, and whether it departs sharply from the days around it.

    ``expected`` is the median of the region's other days at most ``days`` before or after, ``spread`` the median
    distance from it.  Both follow a season and ignore single odd days.  Days without sales count as 0.
    """
    daily = view.where("date is not null and region_name is not null").groupBy("region_name", "date").agg(F.sum(money("total_amount")).alias("revenue"))
    span = daily.groupBy("region_name").agg(F.min("date").alias("low"), F.max("date").alias("high"))
    grid = span.select("region_name", F.explode(F.sequence("low", "high")).alias("date"))
    series = grid.join(daily, ["region_name", "date"], "left").withColumn("revenue", _or_zero("revenue").cast("double"))
    around = Window.partitionBy("region_name").orderBy("date")
    near = F.concat(F.collect_list("revenue").over(around.rowsBetween(-days, -1)), F.collect_list("revenue").over(around.rowsBetween(1, days)))
    series = series.withColumn("near", near).withColumn("expected", _median(F.col("near")))
    series = series.withColumn("spread", _median(F.transform("near", lambda r: F.abs(r - F.col("expected")))))
    unusual = (F.col("spread") > 0) & (F.abs(F.col("revenue") - F.col("expected")) > spreads * F.col("spread"))
    return series.select("region_name", "date", "revenue", "expected", "spread", F.coalesce(unusual, F.lit(False)).alias("unusual"))
