"""Exact and approximate quantiles that hold at any data size.

Spark's ``percentile`` is exact but keeps every distinct value of a group in one buffer, which
fails once a column has billions of distinct values.  ``exact_quantiles`` counts each distinct
value instead, spreads them over the cluster in order, and sums the counts of the parts before
each part.  The part that holds a wanted rank is then known, and only its values are numbered.
A value repeated a billion times is one row; a group with a third of all values spans many parts.

Quantiles use linear interpolation between the values at positions floor(q*(n-1)) and
ceil(q*(n-1)) of the sorted non-NULL values; NaN counts as missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import checkpoint

ACCURACY = 10000


def _values(df: DataFrame, value: str | Column, by: Sequence[str]) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*by, v.cast("double").alias("_v"))
    return vals.where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group with a non-NULL value and per probability: ``*by, p, value``.
    """
    by = list(by)
    counted = _values(df, value, by).groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    spread = checkpoint(counted.repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*by)
    parts = spread.groupBy(*by, "_part").agg(F.sum("_n").alias("_size")).select(
        *by,
        "_part",
        "_size",
        F.sum("_size").over(group).alias("_total"),
        (F.sum("_size").over(group.orderBy("_part")) - F.col("_size")).alias("_before"),
    )
    position = F.col("p") * (F.col("_total") - 1)
    wanted = (
        parts.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_frac", position - F.floor(position))
        .withColumn("_rank", F.explode(F.array_distinct(F.array(F.floor(position), F.ceil(position)))))
        .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_size")))
        .withColumn("_upper", F.col("_rank") > position)
        .select(*[F.col(b).alias(f"_{i}") for i, b in enumerate(by)], F.col("_part").alias("_in"), "p", "_frac", "_rank", "_upper", "_before")
    )
    running = F.sum("_n").over(Window.partitionBy(*by, "_part").orderBy("_v"))
    same = reduce(Column.__and__, [F.col(b).eqNullSafe(F.col(f"_{i}")) for i, b in enumerate(by)], F.col("_part") == F.col("_in"))
    rank = F.col("_rank") - F.col("_before")
    picked = spread.withColumn("_end", running).join(
        wanted, same & (rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end"))
    )
    ends = picked.groupBy(*by, "p", "_frac").agg(
        F.max(F.when(~F.col("_upper"), F.col("_v"))).alias("_low"), F.max(F.when(F.col("_upper"), F.col("_v"))).alias("_high")
    )
    between = F.col("_low") + F.col("_frac") * (F.col("_high") - F.col("_low"))
    return ends.select(*by, "p", F.coalesce(between, F.col("_low")).alias("value"))


def exact_quantile_values(df: DataFrame, value: str | Column, probs: Sequence[float]) -> list[float | None]:
    """Whole-table exact quantiles as Python floats (None when there are no values).

    A sketch tells between which values each quantile lies.  All values outside these ranges are lowered to the end
    of the range before them (or raised to the first range), which changes no order, so few different values are left to shuffle.
    """
    values = _values(df, value, ())
    # The sketch's error, and room for the neighbours that a quantile is interpolated from.
    ends = [p + d for p in probs for d in (-3 / ACCURACY, 3 / ACCURACY)]
    n, found = values.agg(F.count("_v"), F.percentile_approx("_v", [min(max(e, 0.0), 1.0) for e in ends], ACCURACY)).first()
    if n > 4 * ACCURACY:
        # Nothing lies beyond the first and the last value.
        found = [v if 0 < e < 1 else float("-inf") if e <= 0 else float("inf") for v, e in zip(found, ends)]
        ranges, v = sorted(zip(found[::2], found[1::2])), F.col("_v")
        inside = reduce(Column.__or__, [v.between(low, high) for low, high in ranges])
        before = F.greatest(F.lit(ranges[0][0]), *[F.when(v > high, F.lit(high)) for _, high in ranges])
        values = values.select(F.when(inside, v).otherwise(before).alias("_v"))
    rows = {r["p"]: r["value"] for r in exact_quantiles(values, "_v", probs).collect()}
    return [rows.get(float(p)) for p in probs]


def approx_quantile_values(
    df: DataFrame, value: str | Column, probs: Sequence[float], accuracy: int = ACCURACY
) -> list[float | None]:
    """Whole-table quantiles from a mergeable sketch: values of the column, with a rank error of about n / accuracy.

    In the ascending order of n values (0 to n - 1), the one nearest to p x (n - 1) is meant.
    """
    values = _values(df, value, ())
    n = values.count()
    if not n:
        return [None] * len(probs)
    # The sketch returns the first value with at least a share of p at or below it.
    return values.agg(F.percentile_approx("_v", [(round(p * (n - 1)) + 0.5) / n for p in probs], accuracy)).first()[0]
