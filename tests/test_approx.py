"""Approximate variants stay within their stated bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import cleaning


def test_approx_fence_within_one_percent(spark, small_dir):
    exact = cleaning.amount_iqr_fence(spark, small_dir).first()
    approx = cleaning.approx_amount_fence(spark, small_dir).first()
    for col in ("q1", "q3", "iqr", "fence"):
        assert approx[col] == pytest.approx(exact[col], rel=0.01)


def test_approx_price_cap_is_a_price_near_the_exact_cap(spark, medium_dir):
    exact = cleaning.cap_price_quantile(spark, medium_dir).agg(F.max("unit_price")).first()[0]
    approx = cleaning.approx_price_cap(spark, medium_dir)
    cap = approx.select("price_cap").distinct().collect()
    assert len(cap) == 1 and cap[0][0] == pytest.approx(exact, rel=0.01)
    raw = spark.read.parquet(f"{medium_dir}/dim_products.parquet")
    assert raw.where(F.col("unit_price") == cap[0][0]).count() > 0
