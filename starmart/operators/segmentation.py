"""Recency / frequency / monetary (RFM) customer segmentation.

``rfm_metrics`` aggregates the view per buyer; ``standardize`` turns the three measures into
z-scores with the population deviation; ``kmeans_clusters`` fits MLlib k-means from several
seeds in parallel and keeps the cheapest fit, then runs Lloyd steps on the DataFrame until the
assignment is stable, so every buyer ends nearest its own cluster's mean.  The cluster profile,
scores and names work on k rows only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import money_sum, round_half_even
from starmart.operators.quantiles import exact_quantiles

RFM = ("recency", "frequency", "monetary")
# Names of the clusters, best score first.
SEGMENT_LABELS = ("Champions", "Loyal Customers", "At Risk", "New / Low Engagement")
K = 4
N_INIT = 10
SEED = 42
# Rows per partition of the k-means input; the partition count follows from the row count only.
FIT_ROWS_PER_PARTITION = 500_000
MAX_ITER = 100


def snapshot_date(view: DataFrame) -> DataFrame:
    """One row: the latest non-NULL sale date plus one day."""
    return view.agg(F.date_add(F.max("date"), 1).alias("snapshot_date"))


def rfm_metrics(view: DataFrame) -> DataFrame:
    """Per non-NULL customer: days since last dated sale to the snapshot, view rows, revenue."""
    snap = view.agg(F.date_add(F.max("date"), 1).alias("s")).first()["s"]
    per = view.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("total_amount").alias("monetary"),
    )
    recency = F.datediff(F.lit(snap), F.col("_last")) if snap is not None else F.lit(None)
    return per.select(
        "customer_id",
        recency.cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def rfm_describe(rfm: DataFrame, cols: Sequence[str] = RFM) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each measure, rounded to cents."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"count_{c}"),
            F.avg(c).alias(f"mean_{c}"),
            F.stddev_samp(c).alias(f"std_{c}"),
            F.min(c).cast("double").alias(f"min_{c}"),
            F.max(c).cast("double").alias(f"max_{c}"),
        ]
    row = rfm.agg(*aggs).first()
    stacked = rfm.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols])).alias("x")
    ).select("x.measure", "x.v")
    quart = {(r["measure"], r["p"]): r["value"] for r in exact_quantiles(stacked, "v", [0.25, 0.5, 0.75], by=["measure"]).collect()}
    stats = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]

    def value(stat: str, c: str):
        if stat in ("25%", "50%", "75%"):
            return quart.get((c, float(stat[:-1]) / 100))
        v = row[f"{stat}_{c}"]
        return None if v is None else float(v)

    rows = [(i, s, *[value(s, c) for c in cols]) for i, s in enumerate(stats)]
    schema = "pos int, statistic string, " + ", ".join(f"{c} double" for c in cols)
    out = rfm.sparkSession.createDataFrame(rows, schema)
    return out.orderBy("pos").select("statistic", *[round_half_even(c).alias(c) for c in cols])


Scaling = dict[str, tuple[float | None, float | None]]


def scaling(df: DataFrame, cols: Sequence[str] = RFM) -> Scaling:
    """Mean and population deviation of each measure."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scaled(df: DataFrame, by: Scaling, prefix: str = "z_") -> DataFrame:
    """Add (x - mean) / deviation of each measure; one that was constant scores 0."""
    score = lambda c, mean, std: (F.col(c) - F.lit(mean)) / F.lit(std) if std else F.when(F.col(c).isNotNull(), F.lit(0.0))
    return df.withColumns({f"{prefix}{c}": score(c, mean, std).cast("double") for c, (mean, std) in by.items()})


def standardize(df: DataFrame, cols: Sequence[str] = RFM, prefix: str = "z_") -> DataFrame:
    """Add z-scores (x - mean) / population std; a constant column scores 0."""
    return scaled(df, scaling(df, cols), prefix)


def _nearest(features: Sequence[str], centers: list[list[float]]) -> tuple:
    """Columns: index of the nearest centre (lowest index on ties) and its squared distance."""
    dists = [
        F.aggregate(
            F.array(*[(F.col(f) - F.lit(float(c[i]))) * (F.col(f) - F.lit(float(c[i]))) for i, f in enumerate(features)]),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        for c in centers
    ]
    arr = F.array(*dists)
    best = F.array_min(arr)
    return (F.array_position(arr, best) - 1).cast("int"), best


def kmeans_clusters(
    df: DataFrame,
    features: Sequence[str],
    key: str = "customer_id",
    k: int = K,
    n_init: int = N_INIT,
    seed: int = SEED,
    fit_partitions: int | None = None,
) -> DataFrame:
    """Euclidean k-means of ``features``: adds ``cluster`` (0..k-1) and ``cost`` (total within-cluster SS).

    The rows are first laid out by a hash of ``key`` into a number of partitions that depends
    only on the row count, and sorted, so a fit from the same seed sees the same input however
    the data arrived.  The
    ``n_init`` fits run concurrently on the cached features; the cheapest is kept.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = list(features)
    if fit_partitions is None:
        rows = df.count()
        fit_partitions = max(1, -(-rows // FIT_ROWS_PER_PARTITION))
    laid_out = df.repartition(fit_partitions, key).sortWithinPartitions(key)
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(laid_out).select(key, *features, "_features")
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def fit(i: int):
            km = KMeans(k=k, seed=seed + i, maxIter=MAX_ITER, tol=1e-4, featuresCol="_features")
            model = km.fit(vec)
            return model.summary.trainingCost, i, [list(map(float, c)) for c in model.clusterCenters()]

        with ThreadPoolExecutor(max_workers=n_init) as pool:
            fits = list(pool.map(fit, range(n_init)))
        _, _, centers = min(fits)
        points = vec.select(key, *features)
        before, least = None, float("inf")
        while True:
            # One pass finds the clusters' means, their cost, and whether any point changed its cluster.
            cluster, dist = _nearest(features, centers)
            moved = F.count_if(cluster != _nearest(features, before)[0]) if before else F.lit(1)
            found = points.groupBy(cluster.alias("_c")).agg(*[F.avg(f).alias(f) for f in features], F.sum(dist).alias("_d"), moved.alias("_m")).collect()
            cost = sum(r["_d"] for r in found)
            # A point between two centres could change sides for ever, but only at an equal cost.
            if cost >= least or not any(r["_m"] for r in found):
                break
            before, least = centers, cost
            means = {r["_c"]: [float(r[f]) for f in features] for r in found}
            centers = [means.get(i, c) for i, c in enumerate(centers)]
        cluster, dist = _nearest(features, centers)
        assigned = df.withColumn("cluster", cluster).withColumn("_d", dist)
        cost = assigned.agg(F.sum("_d")).first()[0]
        return assigned.drop("_d").withColumn("cost", F.lit(cost).cast("double"))
    finally:
        vec.unpersist()


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Mean unscaled recency (NULLs skipped), frequency and monetary per cluster."""
    return (
        clustered.where(F.col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            F.avg("recency").alias("recency"),
            F.avg("frequency").alias("frequency"),
            F.avg("monetary").alias("monetary"),
        )
        .select(F.col("cluster").cast("int").alias("cluster"), "recency", "frequency", "monetary")
    )


def average_rank(col: str) -> F.Column:
    """Ascending rank over the whole (small) frame, ties sharing their mean rank."""
    w = Window.orderBy(F.col(col).asc_nulls_first())
    ties = F.count(F.lit(1)).over(Window.partitionBy(col))
    return F.rank().over(w) + (ties - 1) / 2.0


def score_clusters(profile: DataFrame) -> DataFrame:
    """score = -rank(recency) + rank(frequency) + rank(monetary) across the k clusters."""
    return profile.select(
        "cluster",
        (-average_rank("recency") + average_rank("frequency") + average_rank("monetary")).cast("double").alias("score"),
        "monetary",
    )


def cluster_names(scores: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Name clusters by descending score (ties: higher mean monetary, then lower cluster id)."""
    w = Window.orderBy(F.desc("score"), F.desc("monetary"), "cluster")
    names = F.array(*[F.lit(x) for x in labels])
    return scores.select("cluster", F.element_at(names, F.row_number().over(w).cast("int")).alias("segment"))


def label_segments(clustered: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Attach the segment name of each row's cluster (k names, broadcast)."""
    names = cluster_names(score_clusters(cluster_profile(clustered)), labels)
    small = clustered.sparkSession.createDataFrame(names.collect(), "cluster int, segment string")
    return clustered.join(F.broadcast(small), "cluster", "left")


def rfm_in_year(view: DataFrame, year: int) -> DataFrame:
    """Recency (to the next 1 January), frequency and monetary value of everyone who bought in ``year``."""
    bought = view.where((F.year("date") == year) & F.col("customer_id").isNotNull())
    return bought.groupBy("customer_id").agg(
        F.datediff(F.lit(dt.date(year + 1, 1, 1)), F.max("date")).alias("recency"),
        F.count(F.lit(1)).alias("frequency"), money_sum("total_amount").alias("monetary"),
    )


def segment_model(labelled: DataFrame, by: Scaling) -> DataFrame:
    """What naming other buyers takes: per segment its centre in scaled measures, and the scaling itself."""
    centres = labelled.where("segment is not null").groupBy("cluster", "segment").agg(*[F.avg(f"z_{c}").alias(f"z_{c}") for c in by])
    fixed = {f"{kind}_{c}": F.lit(value).cast("double") for c, pair in by.items() for kind, value in zip(("mean", "std"), pair)}
    return centres.withColumns(fixed)


def apply_segment_model(rfm: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``segment``: the name of the nearest centre of a model that is only read."""
    rows = model.orderBy("cluster").collect()
    if not rows:
        return rfm.withColumn("segment", F.lit(None).cast("string"))
    measures = [c.removeprefix("mean_") for c in model.columns if c.startswith("mean_")]
    features = [f"z_{c}" for c in measures]
    known = scaled(rfm, {c: (rows[0][f"mean_{c}"], rows[0][f"std_{c}"]) for c in measures})
    nearest, _ = _nearest(features, [[r[f] for f in features] for r in rows])
    names = F.array(*[F.lit(r["segment"]) for r in rows])
    return known.withColumn("segment", F.get(names, nearest)).drop(*features)


def segment_summary(segments: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary (rounded) and customer count per named segment."""
    return (
        segments.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            round_half_even(F.avg("recency")).alias("recency"),
            round_half_even(F.avg("frequency")).alias("frequency"),
            round_half_even(F.avg("monetary")).alias("monetary"),
            F.count(F.lit(1)).alias("customer_count"),
        )
    )


def segment_kpis(segments: DataFrame) -> DataFrame:
    """Customers, revenue, revenue share and average spend per named segment."""
    per = (
        segments.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum(F.col("monetary").cast("decimal(28,6)")).alias("_rev"))
    )
    total = per.agg(F.sum("_rev")).first()[0]
    share = F.col("_rev").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per.select(
        "segment",
        F.col("customers").cast("bigint").alias("customers"),
        F.bround("_rev", 2).cast("double").alias("revenue"),
        share.alias("share"),
        round_half_even(F.col("_rev").cast("double") / F.col("customers")).alias("avg_spend"),
    )
