import datetime as dt

import numpy as np
import pytest

from starmart.operators import forecast as ops


def _view(spark, revenue_by_month):
    rows = []
    for (y, m), rev in revenue_by_month.items():
        rows.append((dt.date(y, m, 3), float(rev)))
    return spark.createDataFrame(rows, "date date, total_amount double")


def _months(n, start=(2020, 1)):
    y, m = start
    out = []
    for _ in range(n):
        out.append((y, m))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_seasonal_trend_recovers_exact_model(spark):
    months = _months(30)
    revs = {ym: 100 + 2 * t + (50 if ym[1] == 7 else 0) for t, ym in enumerate(months)}
    view = _view(spark, revs)
    table = ops.forecast_table(view)
    metrics = ops.fit_metrics(table).first()
    assert metrics.r2 == pytest.approx(1.0) and metrics.mae == pytest.approx(0.0, abs=1e-9)
    future = {r.date: r.predicted_revenue for r in table.where("type = 'forecast'").collect()}
    assert len(future) == 6
    # Months 30.. are July 2022 onwards; July carries its own level.
    assert future[dt.date(2022, 7, 1)] == pytest.approx(100 + 2 * 30 + 50)
    assert future[dt.date(2022, 8, 1)] == pytest.approx(100 + 2 * 31)


def test_slope_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    months = _months(40, (2019, 4))
    revs = {ym: float(rng.normal(1000, 100)) for ym in months}
    model = {r.month: r for r in ops.fit_trend_seasonal(ops.monthly_revenue(_view(spark, revs))).collect()}
    t = np.arange(40)
    X = np.column_stack([t] + [[1.0 if ym[1] == m else 0.0 for ym in months] for m in range(1, 13)])
    coef, *_ = np.linalg.lstsq(X, np.array([revs[ym] for ym in months]), rcond=None)
    assert model[1].slope == pytest.approx(coef[0], rel=1e-9)
    for m in range(1, 13):
        assert model[m].level == pytest.approx(coef[m], rel=1e-9)


def test_under_thirteen_months_is_undetermined(spark):
    revs = {ym: 10.0 * (i + 1) for i, ym in enumerate(_months(12))}
    table = ops.forecast_table(_view(spark, revs))
    assert all(r.predicted_revenue is None for r in table.collect())


def test_empty_months_inside_range_are_zero(spark):
    view = _view(spark, {(2024, 1): 5.0, (2024, 3): 7.0})
    got = {r.month: (r.month_index, r.revenue) for r in ops.monthly_revenue(view).collect()}
    assert got == {dt.date(2024, 1, 1): (0, 5.0), dt.date(2024, 2, 1): (1, 0.0), dt.date(2024, 3, 1): (2, 7.0)}


def test_series_per_group_equal_single_fits(spark):
    months = _months(24)
    rows = []
    for g, base in (("a", 100), ("b", 300)):
        for t, (y, m) in enumerate(months):
            rows.append((g, dt.date(y, m, 1), float(base + 3 * t + (m % 4) * 10)))
    view = spark.createDataFrame(rows, "g string, date date, total_amount double")
    both = {(r.g, r.date, r.type): r.predicted_revenue for r in ops.forecast_table(view, ["g"]).collect()}
    for g in ("a", "b"):
        single = ops.forecast_table(view.where(f"g = '{g}'").drop("g"))
        for r in single.collect():
            assert both[(g, r.date, r.type)] == pytest.approx(r.predicted_revenue)


def test_holdout_metrics_of_a_straight_line_are_perfect_and_ignore_held_out_months_in_the_fit(spark):
    import datetime as dt

    from starmart.operators.forecast import holdout_metrics

    def rows(shift):
        return [(dt.date(2022 + i // 12, i % 12 + 1, 1), i, 100.0 + 10 * i + (shift if i == 23 else 0)) for i in range(24)]

    schema = "month date, month_index int, revenue double"
    assert tuple(holdout_metrics(spark.createDataFrame(rows(0), schema)).first()) == pytest.approx((18, 6, 1.0, 0.0), abs=1e-9)
    # Only the last month is 60 off, so the mean error of six months is 10.
    assert holdout_metrics(spark.createDataFrame(rows(60), schema)).first()["mae"] == pytest.approx(10.0)
    assert tuple(holdout_metrics(spark.createDataFrame(rows(0)[:6], schema)).first()) == (0, 6, None, None)
