"""Customer segmentation jobs: RFM metrics, their summary, z-scores, k-means and named segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import segmentation as ops
from starmart.operators.materialize import checkpoint
from starmart.plans.star import prepared_dir, prepared_view
from starmart.plans.star_sql import with_star
from starmart.session import path_token, work_dir
from starmart.sources.tables import read_table, write_table

Z_COLUMNS = ("z_recency", "z_frequency", "z_monetary")


def rfm_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    return ops.rfm_metrics(prepared_view(spark, raw_dir))


def snapshot_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The day recency is counted from: the latest sale date plus one day."""
    return ops.snapshot_date(prepared_view(spark, raw_dir))


def rfm_describe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summary statistics of the three RFM measures across buyers."""
    return ops.rfm_describe(ops.rfm_metrics(prepared_view(spark, raw_dir)))


def standardized_rfm(rfm: DataFrame) -> DataFrame:
    """Buyers with a recency, with population z-scores of the three measures."""
    return ops.standardize(rfm.where(F.col("recency").isNotNull()))


def rfm_standardized(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Population z-scores of recency, frequency and monetary per buyer."""
    z = standardized_rfm(ops.rfm_metrics(prepared_view(spark, raw_dir)))
    return z.select("customer_id", *Z_COLUMNS)


def fit_segments(rfm: DataFrame) -> DataFrame:
    """k-means over the standardized measures, joined back to every buyer (NULL-recency buyers unclustered)."""
    z = checkpoint(standardized_rfm(rfm))
    clustered = ops.kmeans_clusters(z, Z_COLUMNS)
    fitted = clustered.select("customer_id", F.col("cluster").cast("int").alias("cluster"), "cost")
    return rfm.join(fitted, "customer_id", "left")


def kmeans_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Four-cluster k-means of the standardized RFM vectors, best of ten starts."""
    rfm = ops.rfm_metrics(prepared_view(spark, raw_dir))
    z = checkpoint(standardized_rfm(rfm))
    return ops.kmeans_clusters(z, Z_COLUMNS).select("customer_id", F.col("cluster").cast("int").alias("cluster"), "cost")


def segment_tables(spark: SparkSession, view: DataFrame, out_dir: str) -> None:
    """Segment every buyer of ``view``; write the segment table and the segments' averages to ``out_dir``."""
    rfm = checkpoint(ops.rfm_metrics(view))
    labelled = ops.label_segments(fit_segments(rfm))
    out = labelled.select("customer_id", "recency", "frequency", "monetary", "cluster", "segment")
    write_table(out, out_dir, "customer_segments")
    write_table(ops.segment_summary(read_table(spark, out_dir, "customer_segments")), out_dir, "segment_summary")


def _segments_dir(spark: SparkSession, raw_dir: str) -> str:
    return prepared_dir(spark, raw_dir, "segments", lambda d: segment_tables(spark, prepared_view(spark, raw_dir), d))


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One labelled row per buyer: RFM values, k-means cluster and segment name."""
    return read_table(spark, _segments_dir(spark, raw_dir), "customer_segments")


def segment_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average recency, frequency, monetary and customer count per segment of ``customer_segments``."""
    return read_table(spark, _segments_dir(spark, raw_dir), "segment_summary")


def segments_over_time(spark: SparkSession, view: DataFrame, model_dir: str, year: int) -> DataFrame:
    """Segments of ``year``'s buyers, and of the next year's by the same model, with what they spent.

    The model is fitted on ``year`` alone and written to ``model_dir``; the next year is named from what was
    written, so the same segments mean the same in both years.  The segment and spending of a year in which a
    customer did not buy are NULL.
    """
    before, after = (checkpoint(ops.rfm_in_year(view, y)) for y in (year, year + 1))
    by = ops.scaling(before)
    labelled = before.withColumns({"segment": F.lit(None).cast("string"), "cluster": F.lit(None).cast("int")})
    labelled = ops.scaled(labelled, by)
    if not before.isEmpty():
        labelled = checkpoint(ops.label_segments(ops.kmeans_clusters(ops.scaled(before, by), Z_COLUMNS)))
    write_table(ops.segment_model(labelled, by), model_dir, "segment_model")
    scored = ops.apply_segment_model(after, read_table(spark, model_dir, "segment_model"))
    parts = [
        df.select("customer_id", F.col("segment").alias(f"segment_{name}"), F.col("monetary").alias(f"monetary_{name}"))
        for df, name in ((labelled, "before"), (scored, "after"))
    ]
    joined = parts[0].join(parts[1], "customer_id", "full")
    return joined.select("customer_id", "segment_before", "segment_after", "monetary_before", "monetary_after")


def segment_migration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Who changed segment from 2023 to 2024, by the segments of 2023."""
    return segments_over_time(spark, prepared_view(spark, raw_dir), work_dir(spark, path_token(raw_dir), "migration"), 2023)


RFM_CTES = """, snapshot AS (SELECT max(date) + 1 AS snapshot_date FROM sales_view),
rfm AS (
    SELECT customer_id, CAST(datediff('day', max(date), (SELECT snapshot_date FROM snapshot)) AS INTEGER) AS recency,
           CAST(count(*) AS BIGINT) AS frequency,
           CAST(coalesce(sum(CAST(total_amount AS DECIMAL(28,6))), 0) AS DOUBLE) AS monetary
    FROM sales_view WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""

RFM_METRICS_SQL = with_star(RFM_CTES + "SELECT * FROM rfm")
SNAPSHOT_DATE_SQL = with_star(RFM_CTES + "SELECT snapshot_date FROM snapshot")


def _describe_sql() -> str:
    def r(e: str) -> str:
        return f"round_even(CAST({e} AS DOUBLE) * 100, 0) / 100"

    stats = [
        ("count", "count({c})"),
        ("mean", "avg({c})"),
        ("std", "stddev_samp({c})"),
        ("min", "min({c})"),
        ("25%", "quantile_cont({c}, 0.25)"),
        ("50%", "quantile_cont({c}, 0.5)"),
        ("75%", "quantile_cont({c}, 0.75)"),
        ("max", "max({c})"),
    ]
    parts = [
        f"SELECT '{name}' AS statistic, "
        + ", ".join(f"{r(expr.format(c=c))} AS {c}" for c in ("recency", "frequency", "monetary"))
        + " FROM rfm"
        for name, expr in stats
    ]
    return with_star(RFM_CTES + "\nUNION ALL\n".join(parts))


RFM_DESCRIBE_SQL = _describe_sql()


def _z(c: str) -> str:
    return (
        f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () ELSE 0.0 END"
    )


RFM_STANDARDIZED_SQL = with_star(
    RFM_CTES
    + "SELECT customer_id, "
    + ", ".join(f"{_z(c)} AS z_{c}" for c in ("recency", "frequency", "monetary"))
    + " FROM rfm WHERE recency IS NOT NULL"
)
