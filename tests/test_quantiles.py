import numpy as np
import pytest

from starmart.operators import quantiles
from starmart.operators.quantiles import approx_quantile_values, exact_quantile_values, exact_quantiles


def test_interpolated_quantiles_skip_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    assert exact_quantile_values(df, "v", [0.25, 0.5, 0.99]) == pytest.approx([1.75, 2.5, 9.79])


def test_ranks_on_the_border_of_repeated_values(spark):
    # Ten 1s and ten 2s: the median lies between the two, the quartiles inside them.
    df = spark.createDataFrame([(float(v),) for v in [1] * 10 + [2] * 10], "v double").repartition(3)
    assert exact_quantile_values(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0]) == [1.0, 1.0, 1.5, 2.0, 2.0]


def test_grouped_quantiles_match_per_group(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g) if g else None, float(v)) for g, v in zip(rng.integers(0, 4, 3000), rng.integers(0, 12, 3000))]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "v", [0.01, 0.5, 0.9], by=["g"]).collect()}
    assert len(got) == 12
    for (g, p), value in got.items():
        assert value == pytest.approx(np.quantile([v for gg, v in rows if gg == g], p), rel=1e-12)


def test_empty_input_gives_none(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantile_values(df, "v", [0.5]) == [None]
    assert approx_quantile_values(df, "v", [0.5]) == [None]


def test_sketch_gives_values_of_the_column_within_its_rank_bound(spark):
    vals = np.random.default_rng(9).lognormal(6, 2, 100_000).round(2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    s = np.sort(vals)
    for p, v in zip([0.25, 0.75, 0.99], approx_quantile_values(df, "v", [0.25, 0.75, 0.99])):
        assert v in vals and abs(np.searchsorted(s, v) - p * (len(s) - 1)) <= 0.001 * len(s)


def test_few_different_values_are_shuffled(spark, monkeypatch):
    seen, exact = [], quantiles.exact_quantiles
    monkeypatch.setattr(quantiles, "exact_quantiles", lambda df, *rest: seen.append(df) or exact(df, *rest))
    # Half of the values are different, the others are 0.25, 0.5 or 0.75.
    df = spark.range(100_000).selectExpr("CASE WHEN id % 2 = 0 THEN rand(7) ELSE (id % 3 + 1) / 4.0D END AS v")
    df = spark.createDataFrame(df.toPandas())
    probs = [0.9, 0.0, 0.25, 0.5, 0.1, 1.0]
    expected = np.quantile(df.toPandas().v, probs)
    assert quantiles.exact_quantile_values(df, "v", probs) == pytest.approx(list(expected), rel=1e-12)
    assert seen[0].distinct().count() < 1000
