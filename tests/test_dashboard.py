"""Publishing the dashboard tables as one version."""

import pytest

from starmart.plans import dashboard


def test_a_refresh_publishes_all_tables_or_none(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path)
    fails = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with monkeypatch.context() as broken:
        broken.setattr(dashboard.forecast, "sales_forecast", fails)
        with pytest.raises(RuntimeError):
            dashboard.refresh(spark, small_dir, out)
    assert dashboard.published(spark, out).isEmpty()
    totals = {r.table_name: r for r in dashboard.refresh(spark, small_dir, out).collect()}
    assert set(totals) == set(dashboard.COUNTED)
    for name, row in totals.items():
        assert dashboard.read_dashboard(spark, out, name).count() == row.row_count > 0
    assert totals["revenue_growth"].revenue == pytest.approx(totals["sales_forecast"].revenue)
    with monkeypatch.context() as broken:
        # Unchanged input is not computed again, and another state of the input does no harm before it is complete.
        broken.setattr(dashboard.forecast, "sales_forecast", fails)
        assert {r.table_name: r for r in dashboard.refresh(spark, small_dir, out).collect()} == totals
        broken.setattr(dashboard, "input_token", lambda *_: "changed")
        with pytest.raises(RuntimeError):
            dashboard.refresh(spark, small_dir, out)
    assert {r.table_name: r.row_count for r in dashboard.published(spark, out).collect()} == {n: r.row_count for n, r in totals.items()}
    assert len(list(tmp_path.glob("published/version=*"))) == 1
