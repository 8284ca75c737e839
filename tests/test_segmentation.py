import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import segmentation as ops
from starmart.plans.segmentation import segments_over_time


def test_standardize_uses_population_std_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = ops.standardize(df, ["x", "c"]).orderBy("x").collect()
    assert [r.z_x for r in out] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r.z_c for r in out] == [0.0, 0.0, 0.0]


def test_average_rank_shares_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,)], "v double")
    got = sorted(r[0] for r in df.select(ops.average_rank("v")).collect())
    assert got == [1.0, 2.5, 2.5, 4.0]


def test_scores_and_names_follow_rank_order(spark):
    profile = spark.createDataFrame(
        [(0, 10.0, 9.0, 900.0), (1, 50.0, 6.0, 600.0), (2, 90.0, 4.0, 400.0), (3, 300.0, 2.0, 100.0)],
        "cluster int, recency double, frequency double, monetary double",
    )
    scores = {r.cluster: r.score for r in ops.score_clusters(profile).collect()}
    assert scores == {0: 7.0, 1: 4.0, 2: 1.0, 3: -2.0}
    names = {r.cluster: r.segment for r in ops.cluster_names(ops.score_clusters(profile)).collect()}
    assert names == {0: "Champions", 1: "Loyal Customers", 2: "At Risk", 3: "New / Low Engagement"}


def test_kmeans_recovers_separated_blobs(spark):
    rng = np.random.default_rng(11)
    centers = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0], [0, 0, 10]], dtype=float)
    rows = []
    for c, center in enumerate(centers):
        for i in range(60):
            p = center + rng.normal(0, 0.5, 3)
            rows.append((f"C{c}-{i}", float(p[0]), float(p[1]), float(p[2]), c))
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, c double, truth int")
    out = ops.kmeans_clusters(df, ["a", "b", "c"], n_init=3).toPandas()
    assert out.groupby("truth")["cluster"].nunique().max() == 1
    assert out["cluster"].nunique() == 4
    X = out[["a", "b", "c"]].to_numpy()
    means = np.array([X[out.cluster == k].mean(0) for k in range(4)])
    nearest = ((X[:, None, :] - means[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == out.cluster.to_numpy()).all()
    assert out["cost"].iloc[0] == pytest.approx(((X - means[out.cluster.to_numpy()]) ** 2).sum())


def test_kmeans_same_partition_however_input_is_split(spark):
    rng = np.random.default_rng(2)
    rows = [(f"C{i}", float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (200, 2)))]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double")
    one = {r.customer_id: r.cluster for r in ops.kmeans_clusters(df.repartition(1), ["a", "b"], n_init=2).collect()}
    seven = {r.customer_id: r.cluster for r in ops.kmeans_clusters(df.repartition(7), ["a", "b"], n_init=2).collect()}
    assert one == seven


def test_rfm_recency_counts_from_day_after_last_sale(spark):
    import datetime as dt

    view = spark.createDataFrame(
        [("a", dt.date(2024, 1, 10), 5.0), ("b", dt.date(2024, 1, 1), None), ("b", dt.date(2024, 1, 1), 3.0), ("c", None, 1.0)],
        "customer_id string, date date, total_amount double",
    )
    got = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in ops.rfm_metrics(view).collect()}
    assert got == {"a": (1, 1, 5.0), "b": (10, 2, 3.0), "c": (None, 1, 1.0)}


def test_a_model_names_next_years_buyers_without_a_new_fit(spark, tmp_path):
    import datetime as dt

    rng = np.random.default_rng(5)
    rows = []
    for year in (2023, 2024):
        for i in range(120):
            # Four kinds of buyers; everyone's amounts double in the second year.
            kind = i % 4
            for _ in range((1, 3, 9, 20)[kind]):
                day = dt.date(year, 12, 28) - dt.timedelta(int((300, 200, 60, 5)[kind] + rng.integers(0, 20)))
                rows.append((f"C{i + (40 if year == 2024 else 0)}", day, float(10 * (kind + 1) * (year - 2022) + rng.random())))
    rows += [(None, dt.date(2023, 5, 5), 1.0), ("C1", None, 1.0), ("C500", dt.date(2022, 5, 5), 1.0)]
    view = spark.createDataFrame(rows, "customer_id string, date date, total_amount double")
    got = {r.customer_id: r for r in segments_over_time(spark, view, str(tmp_path), 2023).collect()}
    assert set(got) == {f"C{i}" for i in range(160)}
    before, after = (ops.rfm_in_year(view, y).toPandas().set_index("customer_id").sort_index() for y in (2023, 2024))
    scaled = lambda rfm: (rfm - before.mean()) / before.std(ddof=0)
    segment = np.array([got[c].segment_before for c in before.index])
    names = sorted(set(segment))
    centres = np.array([scaled(before)[segment == n].mean() for n in names])
    for rfm, column in ((before, "segment_before"), (after, "segment_after")):
        nearest = ((scaled(rfm).to_numpy()[:, None] - centres) ** 2).sum(-1).argmin(1)
        assert [getattr(got[c], column) for c in rfm.index] == [names[i] for i in nearest]
    assert got["C0"].segment_after is None and got["C0"].monetary_after is None and got["C159"].segment_before is None


def test_no_buyers_in_the_first_year(spark, tmp_path):
    import datetime as dt

    view = spark.createDataFrame([("C1", dt.date(2024, 5, 5), 2.0)], "customer_id string, date date, total_amount double")
    assert [tuple(r) for r in segments_over_time(spark, view, str(tmp_path), 2023).collect()] == [("C1", None, None, None, 2.0)]
