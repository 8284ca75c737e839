"""Jobs over the prepared star: new files count at once, and segments hold together."""

import os

from pyspark.sql import functions as F

from starmart.plans import kpis, segmentation
from starmart.sources.tables import write_table


def test_appended_sales_count_in_the_next_query(spark, small_dir, tmp_path):
    folder = str(tmp_path / "shop")
    for name in ("dim_region", "dim_customers", "dim_products"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    sales = spark.read.parquet(f"{small_dir}/fact_sales.parquet").where("date_id between 20240101 and 20240131").limit(40)
    sales.coalesce(1).write.parquet(f"{folder}/fact_sales.parquet")
    before = kpis.executive_kpis(spark, folder).first()
    sales.withColumn("sale_id", F.concat(F.lit("N"), "sale_id")).write.mode("append").parquet(f"{folder}/fact_sales.parquet")
    after = kpis.executive_kpis(spark, folder).first()
    assert after["transactions"] == 2 * before["transactions"] > 0


def test_every_buyer_has_one_named_segment_and_the_report_sums_them_up(spark, small_dir):
    rows = segmentation.customer_segments(spark, small_dir).where("cluster is not null").collect()
    names = {r.cluster: r.segment for r in rows}
    assert len(names) == len(set(names.values())) == 4
    assert all(names[r.cluster] == r.segment for r in rows)
    report = {r[0]: r for r in segmentation.segment_report(spark, small_dir).collect()}
    for name in names.values():
        assert sum(r.segment == name for r in rows) in list(report[name])


def test_written_tables_are_well_compressed(spark, tmp_path):
    write_table(spark.range(10), str(tmp_path), "numbers")
    parts = [name for name in os.listdir(tmp_path / "numbers.parquet") if name.startswith("part-")]
    assert parts and all(name.endswith(".zstd.parquet") for name in parts)
