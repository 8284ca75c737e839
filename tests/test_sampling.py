import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import sampling as ops


@pytest.fixture(scope="module")
def keyed(spark):
    rows = [(f"K{i:05d}", float(i % 97), "x" if i % 3 else None) for i in range(5000)]
    # Two exact copies, as a raw export would carry them.
    rows += [rows[10], rows[20]]
    return spark.createDataFrame(rows, "k string, v double, t string")


def _as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_draws_do_not_depend_on_partitioning(keyed):
    for op in (
        lambda d: ops.sample_exact(d, ["k"], 50, 42),
        lambda d: ops.inject_nulls(d, ["k"], "v", 0.1, 42),
        lambda d: ops.inject_outliers(d, ["k"], "v", 5, 42),
        lambda d: ops.inject_bad_values(d, ["k"], "v", [-1.0, 0.0], 42),
        lambda d: ops.assign_category(d, ["k"], ["a", "b", "c"], 42, [0.5, 0.3, 0.2]),
        lambda d: ops.draw_uniform(d, ["k"], 1.0, 2.0, 42, "u"),
    ):
        assert _as_set(op(keyed.repartition(1))) == _as_set(op(keyed.repartition(7)))


def test_seed_changes_the_draw(keyed):
    a = _as_set(ops.sample_exact(keyed, ["k"], 50, 42))
    b = _as_set(ops.sample_exact(keyed, ["k"], 50, 43))
    assert a != b and len(a) == len(b) == 50


def test_inject_nulls_share_and_laws(keyed):
    out = ops.inject_nulls(keyed, ["k"], "v", 0.1, 42)
    blanked = out.where(F.col("v").isNull()).count()
    assert 0.07 * 5002 < blanked < 0.13 * 5002
    joined = keyed.alias("a").join(out.alias("b"), "k").where("b.v IS NOT NULL AND a.v <> b.v")
    assert joined.count() == 0


def test_inject_duplicates_appends_exact_copies(spark, keyed):
    out = ops.inject_duplicates(keyed, 150, 42)
    assert out.count() == keyed.count() + 150
    assert out.subtract(keyed).count() == 0


def test_outliers_and_bad_values_touch_exactly_n_rows(keyed):
    distinct = keyed.dropDuplicates()
    out = ops.inject_outliers(distinct, ["k"], "v", 5, 42, 50.0)
    changed = distinct.alias("a").join(out.alias("b"), "k").where("a.v <> b.v")
    assert changed.count() <= 5
    assert changed.where("b.v = a.v * 50").count() == changed.count()
    bad = ops.inject_bad_values(distinct, ["k"], "v", [-100.0, 0.0, -50.0, 999999.0, 0.0], 42)
    diff = distinct.alias("a").join(bad.alias("b"), "k").where("a.v <> b.v OR b.v IN (-100, -50, 999999)")
    assert diff.select("k").distinct().count() <= 5
    assert bad.where("v = 999999").count() >= 1


def test_weighted_category_shares(spark):
    df = spark.range(200000).select(F.col("id").cast("string").alias("k"))
    out = ops.assign_category(df, ["k"], [0.0, 0.05, 0.1], 42, [0.5, 0.3, 0.2], out="d")
    shares = {r.d: r["count"] / 200000 for r in out.groupBy("d").count().collect()}
    assert shares[0.0] == pytest.approx(0.5, abs=0.005)
    assert shares[0.05] == pytest.approx(0.3, abs=0.005)


def test_foreign_key_draws_exist_and_spread(spark, keyed):
    dim = spark.createDataFrame([(f"C{i}",) for i in range(30)] + [("C3",), (None,)], "cid string")
    out = ops.draw_foreign_keys(keyed, ["k"], dim, "cid", 42, "drawn")
    assert out.count() == keyed.count()
    drawn = {r.drawn for r in out.select("drawn").distinct().collect()}
    assert drawn <= {f"C{i}" for i in range(30)} and len(drawn) == 30


def test_shuffle_rows_is_a_permutation_with_adjacent_copies(keyed):
    out = ops.shuffle_rows(keyed.repartition(3), ["k"], 42)
    positions = sorted(r.position for r in out.select("position").collect())
    assert positions == list(range(1, keyed.count() + 1))
    again = ops.shuffle_rows(keyed.repartition(5), ["k"], 42)
    assert _as_set(out) == _as_set(again)
    copy = sorted(r.position for r in out.where("k = 'K00010'").collect())
    assert copy[1] - copy[0] == 1


def test_case_noise_by_id_rule(spark):
    df = spark.createDataFrame([("P200012", "Tools"), ("P200021", "Tools"), ("P200030", "Tools")], "product_id string, category string")
    got = {r.product_id: r.category for r in ops.inject_case_noise(df, "category", "product_id").collect()}
    assert got == {"P200012": "TOOLS", "P200021": "tools", "P200030": "Tools"}


def test_whole_numbers_and_dates_are_uniform_and_independent(spark):
    keys = spark.range(200_000).select(F.col("id").cast("string").alias("k"))
    first, last = dt.date(2022, 1, 1), dt.date(2024, 12, 31)

    def draw(df, seed):
        return ops.draw_date(ops.draw_whole(df, ["k"], 1, 9, seed, "n"), ["k"], first, last, seed, "day")

    drawn = draw(keys, 42).toPandas().set_index("k").sort_index()
    assert drawn.n.value_counts(normalize=True).reindex(range(1, 10)).to_numpy() == pytest.approx([1 / 9] * 9, abs=0.004)
    assert drawn.day.nunique() == 1096 and drawn.day.min() == first and drawn.day.max() == last
    assert sum(d.year == 2024 for d in drawn.day) / len(drawn) == pytest.approx(366 / 1096, abs=0.006)
    days = [d.toordinal() for d in drawn.day]
    assert abs(np.corrcoef(drawn.n, days)[0, 1]) < 0.01
    assert draw(keys.repartition(7), 42).toPandas().set_index("k").sort_index().equals(drawn)
    assert (draw(keys, 43).toPandas().set_index("k").sort_index().n != drawn.n).mean() > 0.8
