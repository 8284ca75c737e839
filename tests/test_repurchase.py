import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import cleaning, repurchase
from starmart.operators.repurchase import repurchase_scores
from starmart.sources.tables import load_raw_star

AS_OF, LAST = dt.date(2024, 10, 1), dt.date(2024, 12, 31)


def _outscores(values, bought) -> float:
    """The chance that a buyer has a higher value than another customer; ties count half."""
    ranks = values.rank()
    n = bought.sum()
    return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(values) - n))


def test_later_sales_change_no_score(spark, small_dir):
    sales = load_raw_star(spark, small_dir).sales
    scores = lambda rows: {r.customer_id: r.score for r in repurchase_scores(rows, [AS_OF], LAST).collect()}
    moved = sales.withColumn("customer_id", F.when(F.col("date_id") >= 20241001, F.lit("C1")).otherwise(F.col("customer_id")))
    assert scores(sales) == scores(moved)


def test_odd_rows_and_an_empty_table(spark):
    # Made up for the test: one sale without a customer, one on a day that does not exist, one repeated sale.
    rows = [(None, 20240105), ("C1", 20240231), ("C2", 20240930), ("C2", 20240930), ("C3", 20241001)]
    sales = spark.createDataFrame(rows, "customer_id string, date_id int")
    assert [tuple(r) for r in repurchase_scores(sales, [AS_OF], LAST).collect()] == [("C2", AS_OF, 0.5, False)]
    # Nobody bought again in the quarters to learn from.
    once = spark.createDataFrame([("C1", 20240105), ("C2", 20240930)], "customer_id string, date_id int")
    assert {(r.customer_id, r.score) for r in repurchase_scores(once, [AS_OF], LAST).collect()} == {("C1", 0.0), ("C2", 0.0)}
    assert not repurchase_scores(sales.limit(0), [AS_OF], LAST).collect()


def test_customers_are_grouped_in_tasks_of_limited_size(spark, monkeypatch):
    grouped = []
    monkeypatch.setattr(cleaning, "ROWS_PER_PARTITION", 50)
    monkeypatch.setattr(repurchase, "checkpoint", lambda df: grouped.append(df) or df)
    sales = spark.range(1000).selectExpr("concat('C', id % 500) AS customer_id", "20240105 AS date_id")
    assert repurchase_scores(sales, [AS_OF], LAST).count() == 500
    assert grouped[0].select(F.spark_partition_id().alias("task")).distinct().count() > 10
