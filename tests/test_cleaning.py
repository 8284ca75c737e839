import pytest
from pyspark.sql import functions as F

from starmart.operators import cleaning as ops
from starmart.operators import profiling


def test_dedup_treats_null_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", 1.0)], "k string, v double")
    assert ops.dedup_rows(df).count() == 2


def test_invalid_prices_take_group_median(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", -5.0), ("b", 0.0)], "g string, p double")
    out = ops.impute_group_median(ops.nullify_invalid(df, "p"), "p", ["g"])
    got = sorted((r.g, r.p) for r in out.collect())
    assert got == [("a", 10.0), ("a", 15.0), ("a", 20.0), ("b", None)]


def test_unlisted_labels_become_null(spark):
    df = spark.createDataFrame([("COD",), ("cod",), (None,), (" UPI",), ("credit card",)], "m string")
    got = [r[0] for r in df.select(ops.map_labels("m")).collect()]
    assert got == ["Cash on Delivery", None, None, None, "Credit Card"]


def test_median_fill_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "q double")
    filled, median = ops.impute_median(df, "q")
    assert median == 1.5
    assert [r.q for r in filled.collect()] == [1.0, 2.0, 1.5]


def test_missing_amounts_are_rebuilt_unrounded(spark):
    sales = spark.createDataFrame(
        [("s1", "p1", 2.0, 0.25, None), ("s2", "px", 2.0, 0.25, None), ("s3", "p2", 2.0, 0.25, None), ("s4", "p1", 1.0, 0.0, -7.0)],
        "sale_id string, product_id string, quantity double, discount double, total_amount double",
    )
    products = spark.createDataFrame([("p1", 10.0), ("p2", None)], "product_id string, unit_price double")
    got = {r.sale_id: r.total_amount for r in ops.recompute_amount(sales, products).collect()}
    assert got == {"s1": 15.0, "s2": 0.0, "s3": None, "s4": -7.0}


def test_iqr_fence_caps_only_above(spark):
    df = spark.createDataFrame([(-50.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "a double")
    fence = ops.iqr_fence_values(df, "a")
    assert fence["fence"] == pytest.approx(10.0) and fence["outliers"] == 1
    capped = [r.a for r in ops.cap_iqr(df, "a").collect()]
    assert capped == [-50.0, 2.0, 3.0, 4.0, 10.0, None]


def test_clean_region_keeps_trailing_space(spark):
    df = spark.createDataFrame([("R1", "zolin east ", "X", "high-lands")], "region_id string, region_name string, country string, zone string")
    r = ops.clean_region(df).first()
    assert r.region_name == "Zolin East " and r.zone == "High-Lands"


def test_clean_customers_dedups_then_fills(spark):
    # Customer names, cities and emails are made up for the test.
    rows = [
        ("C1", "  mary o'neil\t", None, " north city\n", "S", None, "Plus"),
        ("C1", "  mary o'neil\t", None, " north city\n", "S", None, "Plus"),
        ("C2", "BOB", "b@example.com", None, "S", None, None),
    ]
    schema = "customer_id string, customer_name string, email string, city string, state string, signup_date date, customer_segment string"
    out = sorted(ops.clean_customers(spark.createDataFrame(rows, schema)).collect())
    assert [(r.customer_name, r.email, r.city) for r in out] == [
        ("Mary O'Neil", "not_provided@mail.com", "North City"),
        ("Bob", "b@example.com", "Unknown"),
    ]


def test_clean_products_caps_after_imputation(spark):
    rows = [(f"P{i}", "n", "tools", "x", None if p is None else float(p)) for i, p in enumerate([10, 20, 30, 40, 999999, -1, None])]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string, sub_category string, unit_price double")
    out = {r.product_id: r.unit_price for r in ops.clean_products(df).collect()}
    # After imputation the prices are 10, 20, 30, 40, 999999, 30, 30 (median of the valid five).
    import numpy as np

    cap = float(np.quantile([10, 20, 30, 40, 999999, 30, 30], 0.99))
    assert out["P5"] == 30.0 and out["P6"] == 30.0 and out["P4"] == pytest.approx(cap)
    assert all(v <= cap for v in out.values())


def test_copies_are_compared_in_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_PARTITION", 10)
    rows = [(i % 80, None if i % 80 < 40 else "x") for i in range(160)]
    kept = ops.dedup_rows(spark.createDataFrame(rows, "a int, b string"))
    assert kept.rdd.getNumPartitions() == 17
    assert sorted(kept.collect()) == sorted(set(rows), key=lambda r: r[0])


def test_columns_are_counted_without_copying_rows(spark):
    rows = spark.createDataFrame([("a", 0.0), ("b", -0.0), ("a", float("nan")), (None, float("nan")), ("a", 0.0)], "word string, number double")
    counts = profiling.column_counts(rows)
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in counts.collect()] == [("word", 5, 1, 2), ("number", 5, 0, 2)]
    assert [r.duplicate_rows for r in profiling.column_profile("rows", rows).collect()] == [1, 1]
    assert [tuple(r)[1:] for r in profiling.column_counts(rows.limit(0)).collect()] == [(0, 0, 0), (0, 0, 0)]
