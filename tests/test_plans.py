"""Plan shape: no Python UDFs, pruned scans, and bounded broadcasts."""

import pytest
from starmart.plans import forecast, kpis, reports
from starmart.sources.tables import load_raw_star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_udfs_and_prune_columns(spark, small_dir):
    plan = _plan(reports.revenue_by_region(spark, small_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The report reads two columns of the written view, not all 23.
    assert "ReadSchema: struct<total_amount:double,region_name:string>" in plan


def test_filters_reach_the_parquet_scan(spark, small_dir):
    sales = load_raw_star(spark, small_dir).sales
    plan = _plan(sales.where("region_id = 'R01'").select("sale_id"))
    assert "PushedFilters: [IsNotNull(region_id), EqualTo(region_id,R01)]" in plan


@pytest.mark.parametrize("job", [forecast.monthly_revenue, kpis.revenue_growth])
def test_monthly_reports_read_the_view_once(spark, small_dir, job):
    report = job(spark, small_dir)
    report.collect()
    final = _plan(report).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
