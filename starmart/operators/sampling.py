"""Seeded sampling and defect injection on existing tables.

Every random choice is a hash of (seed, stream, row key) mapped to [0, 1): the same seed and
key give the same draw however rows are split into files or partitions, and another seed gives
another draw.  These operators plant known defects into clean tables (missing values, copies,
outliers, invalid values, case noise) so a cleaning job can be tested at full scale, and draw
samples or synthetic attributes repeatably.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import round_half_even
from starmart.functions.randomness import uniform
from starmart.operators.materialize import checkpoint

# Rows per numbering bucket when candidates or rows are numbered without one global window.
BUCKET_ROWS = 1_000_000


def _u(seed: int, keys: Sequence[str], stream: str) -> F.Column:
    return uniform(seed, *keys, stream=stream)


def sample_exact(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely.

    A distributed top-n on the draw: each partition keeps its n smallest, then one merge.
    """
    u = _u(seed, keys, "sample")
    return df.withColumn("_u", u).orderBy("_u", *keys).limit(n).drop("_u")


def inject_nulls(df: DataFrame, keys: Sequence[str], col: str, fraction: float, seed: int) -> DataFrame:
    """Blank ``col`` on rows whose draw falls below ``fraction`` (so the share is met in expectation)."""
    u = _u(seed, keys, f"null:{col}")
    return df.withColumn(col, F.when(u >= F.lit(fraction), F.col(col)))


def inject_duplicates(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Append one exact copy each of min(n, rows) rows chosen without replacement."""
    keys = df.columns
    return df.unionByName(sample_exact(df, keys, n, seed))


def _chosen_keys(df: DataFrame, keys: Sequence[str], n: int, seed: int, stream: str) -> DataFrame:
    """The keys of the n rows with the smallest draws, numbered 1..n (at most n rows, broadcast)."""
    from pyspark.sql import Window

    u = _u(seed, keys, stream)
    picked = df.select(*keys).withColumn("_u", u).orderBy("_u", *keys).limit(n)
    numbered = picked.withColumn("_pick", F.row_number().over(Window.orderBy("_u", *keys)))
    return F.broadcast(numbered.drop("_u"))


def inject_outliers(df: DataFrame, keys: Sequence[str], col: str, n: int, seed: int, factor: float = 50.0) -> DataFrame:
    """Multiply ``col`` by ``factor`` on exactly min(n, rows) chosen rows; NULL stays NULL."""
    chosen = _chosen_keys(df, keys, n, seed, f"outlier:{col}")
    joined = df.join(chosen, list(keys), "left")
    return joined.select(
        *[
            F.when(F.col("_pick").isNotNull(), F.col(c) * F.lit(factor)).otherwise(F.col(c)).alias(c) if c == col else F.col(c)
            for c in df.columns
        ]
    )


def inject_bad_values(df: DataFrame, keys: Sequence[str], col: str, values: Sequence[float], seed: int) -> DataFrame:
    """Write each listed value over its own distinct chosen row (the first values if rows are fewer)."""
    chosen = _chosen_keys(df, keys, len(values), seed, f"bad:{col}")
    vals = F.array(*[F.lit(float(v)) for v in values])
    joined = df.join(chosen, list(keys), "left")
    return joined.select(
        *[
            F.when(F.col("_pick").isNotNull(), F.element_at(vals, F.col("_pick").cast("int"))).otherwise(F.col(c)).alias(c)
            if c == col
            else F.col(c)
            for c in df.columns
        ]
    )


def inject_case_noise(
    df: DataFrame, col: str, key: str, upper: tuple[int, int] = (10, 15), lower: tuple[int, int] = (20, 25)
) -> DataFrame:
    """Upper- or lower-case ``col`` where the key's number modulo 100 lies in a range (ends included).

    The number is the digits after the key's one-letter prefix; modulo 100 is its last two digits.
    """
    k = F.right(F.substring(F.col(key), 2, 1 << 30), F.lit(2)).try_cast("int")
    return df.withColumn(
        col,
        F.when(k.between(*upper), F.upper(col)).when(k.between(*lower), F.lower(col)).otherwise(F.col(col)),
    )


def assign_category(
    df: DataFrame, keys: Sequence[str], values: Sequence[object], seed: int, weights: Sequence[float] | None = None,
    out: str = "drawn",
) -> DataFrame:
    """Give each row one of ``values``, uniformly or with ``weights``, from its key's draw."""
    weights = list(weights) if weights is not None else [1.0] * len(values)
    total = float(sum(weights))
    u = _u(seed, keys, f"category:{out}")
    expr = None
    cum = 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        cum += w / total
        expr = (F.when(u < F.lit(cum), F.lit(v)) if expr is None else expr.when(u < F.lit(cum), F.lit(v)))
    last = F.lit(values[-1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def number_rows(df: DataFrame, order: Sequence[str], bucket_key: F.Column, rows: int) -> DataFrame:
    """Number rows 0..rows-1 in (bucket, order) without a global single-task window.

    Rows fall into hash buckets of about BUCKET_ROWS rows; bucket sizes (a small table) give each
    bucket's offset, and a window numbers rows inside each bucket.
    """
    from pyspark.sql import Window

    buckets = max(1, -(-rows // BUCKET_ROWS))
    b = F.pmod(bucket_key, F.lit(buckets))
    with_b = df.withColumn("_b", b)
    sizes = {r["_b"]: r["n"] for r in with_b.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = [], 0
    for i in range(buckets):
        offsets.append(acc)
        acc += sizes.get(i, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (F.col("_b") + 1).cast("int"))
    w = Window.partitionBy("_b").orderBy(*order)
    return with_b.withColumn("_idx", offset + F.row_number().over(w) - 1).drop("_b")


def draw_foreign_keys(
    df: DataFrame, keys: Sequence[str], dim: DataFrame, dim_key: str, seed: int, out: str
) -> DataFrame:
    """Give each row a key drawn uniformly, with replacement, from the distinct keys of ``dim``.

    Candidates are numbered 0..m-1; each row draws floor(u x m) and joins on that number, so
    neither side is collected and the join spreads evenly.
    """
    candidates = checkpoint(dim.select(F.col(dim_key).alias(out)).where(F.col(out).isNotNull()).distinct())
    m = candidates.count()
    if m == 0:
        return df.withColumn(out, F.lit(None).cast("string"))
    numbered = number_rows(candidates, [out], F.xxhash64(F.col(out)), m)
    draw = F.floor(_u(seed, keys, f"fk:{out}") * F.lit(m)).cast("bigint")
    return df.withColumn("_idx", draw).join(numbered, "_idx", "left").drop("_idx")


def draw_uniform(df: DataFrame, keys: Sequence[str], low: float, high: float, seed: int, out: str) -> DataFrame:
    """Add a uniform real on [low, high), rounded half to even at cents."""
    u = _u(seed, keys, f"uniform:{out}")
    return df.withColumn(out, round_half_even(F.lit(float(low)) + u * F.lit(float(high - low))))


def shuffle_rows(df: DataFrame, keys: Sequence[str], seed: int, out: str = "position") -> DataFrame:
    """Every row in a seeded random order with its position 1..n; copies end up adjacent.

    A range-partitioned sort on the draw, then positions from per-partition counts: no row
    passes through a single task.
    """
    u = _u(seed, keys, "shuffle")
    ordered = checkpoint(df.withColumn("_u", u).orderBy("_u", *keys).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    sizes = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = [], 0
    for pid in range(max(sizes) + 1 if sizes else 0):
        offsets.append(acc)
        acc += sizes.get(pid, 0)
    if not offsets:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.withColumn(out, offset + local + 1).drop("_u", "_pid", "_mid")


def draw_whole(df: DataFrame, keys: Sequence[str], low: int, high: int, seed: int, out: str = "drawn") -> DataFrame:
    """Add a whole number from ``low`` to ``high``, both included and every one equally likely.

    Draws into columns of different names are independent of each other.  Rows with equal keys get equal draws.
    """
    return df.withColumn(out, _whole(keys, low, high, seed, out).cast("int"))


def draw_date(df: DataFrame, keys: Sequence[str], first: dt.date, last: dt.date, seed: int, out: str = "drawn") -> DataFrame:
    """Add a day from ``first`` to ``last``, both included and every one equally likely; see ``draw_whole``."""
    days = _whole(keys, 0, (last - first).days, seed, out)
    return df.withColumn(out, F.date_add(F.lit(first), days.cast("int")))


def _whole(keys: Sequence[str], low: int, high: int, seed: int, out: str) -> F.Column:
    if high < low:
        raise ValueError(f"no value lies between {low} and {high}")
    return F.lit(low) + F.floor(_u(seed, keys, f"whole:{out}") * (high - low + 1))
