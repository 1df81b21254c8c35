"""Jobs without an exact SQL statement, checked against brute force,
held-out consistency or the guarantees they state."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from tally.session import checkpointed
from tally.plans import classify, clusters, margins
from tally.plans.contests import CONTEST_KEY, load_clean


def test_approx_median_close_to_exact(spark, odd_dir):
    exact = {r["election_id"]: r["median"] for r in margins.margin_median(spark, odd_dir).collect()}
    approx = {r["election_id"]: (r["median"], r["n"]) for r in margins.margin_median_approx(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    vals = load_clean(spark, odd_dir).filter(F.col("margin").isNotNull()).select("election_id", "margin").toPandas()
    for e, (v, n) in approx.items():
        s = np.sort(vals[vals.election_id == e].margin.to_numpy())
        lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
        assert v in s and lo - n / 10000 - 1 <= 0.5 * n <= hi + n / 10000 + 1
        assert s[0] <= exact[e] <= s[-1]


def test_split_is_reproducible_and_about_80_20(spark, small_dir):
    a = classify.train_test_split(spark, small_dir).toPandas().sort_values(CONTEST_KEY).reset_index(drop=True)
    b = classify.train_test_split(spark, small_dir).toPandas().sort_values(CONTEST_KEY).reset_index(drop=True)
    assert a.equals(b)
    n = classify.classifier_training_set(spark, small_dir).count()
    assert len(a) == n and not a.duplicated(CONTEST_KEY).any()
    assert 0.7 <= (a.split == "train").mean() <= 0.9


@pytest.fixture(scope="module")
def comparison(spark, small_dir):
    return classify.classifier_comparison(spark, small_dir).toPandas()


def test_classifier_comparison_shape_and_ranges(comparison):
    assert sorted(comparison.model.unique()) == ["decision_tree", "logistic_regression", "random_forest"]
    assert sorted(comparison.metric.unique()) == ["accuracy", "auc", "f1"]
    assert comparison.value.between(0.0, 1.0).all()


def test_logistic_scores_agree_with_comparison(spark, small_dir, comparison):
    """Accuracy recomputed from the held-out scores equals the reported one."""
    scores = classify.logistic_win_scores(spark, small_dir).toPandas()
    split = classify.train_test_split(spark, small_dir).toPandas()
    assert len(scores) == (split.split == "test").sum()
    assert scores.probability.between(0, 1).all()
    acc = (scores.prediction == scores.label).mean()
    reported = comparison[(comparison.model == "logistic_regression") & (comparison.metric == "accuracy")].value.iloc[0]
    assert acc == pytest.approx(reported)


def test_forest_importance(spark, small_dir):
    imp = classify.forest_feature_importance(spark, small_dir).toPandas()
    assert sorted(imp.feature) == sorted(classify.FEATURES)
    assert imp.importance.sum() == pytest.approx(1.0)
    assert list(imp.sort_values("rank").importance) == sorted(imp.importance)


def test_kmeans_sweep_and_labels(spark, small_dir):
    sweep = clusters.kmeans_cost_sweep(spark, small_dir).toPandas()
    assert list(sweep.k) == list(range(2, 9)) and (sweep.cost > 0).all()
    labels = clusters.kmeans_cluster_labels(spark, small_dir).toPandas()
    z = clusters.standardized_cluster_features(spark, small_dir).toPandas()
    assert len(labels) == len(z) and set(labels.cluster) <= {0, 1, 2}
    # every row sits at its nearest cluster mean (a stable assignment)
    m = z.merge(labels, on=CONTEST_KEY)
    centres = m.groupby("cluster")[clusters.Z].mean()
    d = ((m[clusters.Z].to_numpy()[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = centres.index.to_numpy()[d.argmin(axis=1)]
    own = d[np.arange(len(m)), np.searchsorted(centres.index.to_numpy(), m.cluster.to_numpy())]
    assert ((nearest == m.cluster.to_numpy()) | np.isclose(own, d.min(axis=1))).all()


def test_cluster_profile_and_crosstab(spark, small_dir):
    rows = clusters.cluster_training_set(spark, small_dir).toPandas().merge(
        clusters.kmeans_cluster_labels(spark, small_dir).toPandas(), on=CONTEST_KEY
    )
    prof = clusters.cluster_profile(spark, small_dir).toPandas().set_index("cluster")
    for c, g in rows.groupby("cluster"):
        assert prof.loc[c, "n"] == len(g)
        for f in clusters.FEATURES:
            assert prof.loc[c, f] == pytest.approx(round(g[f].mean(), 2), abs=0.0051)
    cross = clusters.cluster_party_crosstab(spark, small_dir).toPandas()
    counts = cross.drop(columns=["cluster"]).sum(axis=1).sum()
    assert counts == len(rows)


def test_clusters_do_not_depend_on_partitions(spark, odd_dir):
    rows = checkpointed(clusters.standardized_cluster_features(spark, odd_dir))
    found = [{tuple(r) for r in clusters.cluster_rows(checkpointed(rows.repartition(n))).collect()} for n in (2, 8)]
    assert found[0] == found[1] and len({r[2] for r in found[0]}) == 3
    same = rows.limit(5).withColumns({z: F.lit(1.0) for z in clusters.Z})
    assert {r.cluster for r in clusters.cluster_rows(same).collect()} == {0}
    assert clusters.cluster_rows(rows.limit(0)).count() == 0


def test_points_keep_only_columns_that_results_show(spark, small_dir, monkeypatch):
    kept = []
    monkeypatch.setattr(clusters, "checkpointed", lambda df: kept.append(df.columns) or checkpointed(df))
    assert clusters.cluster_scatter_points(spark, small_dir).columns == CONTEST_KEY + ["poverty_rate", "literacy_rate", "cluster"]
    assert kept == [CONTEST_KEY + clusters.FEATURES + ["party"]]


def test_late_steps_read_only_rows_that_could_change_cluster(spark, monkeypatch):
    """Evenly spread rows, made up for the test, take many short steps."""
    draws = np.random.default_rng(3).uniform(-1.7, 1.7, (20_000, 6))
    rows = checkpointed(spark.createDataFrame([(1, i, *map(float, d)) for i, d in enumerate(draws)], CONTEST_KEY + clusters.Z))
    expected, steps, moved = np.array(clusters._starting_centres(rows, 3)), 0, 1.0
    while moved > clusters.SETTLED:
        nearest = ((draws[:, None, :] - expected) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([draws[nearest == c].mean(axis=0) for c in range(3)])
        expected, steps, moved = means, steps + 1, np.abs(means - expected).max()
    read, add_up = [], clusters._sums
    monkeypatch.setattr(clusters, "_sums", lambda r, c: read.append(r.count()) or add_up(r, c))
    assert np.allclose(clusters.settled_centres(rows, 3), expected, atol=1e-9)
    assert steps > 30 and read[-1] < 2_000 and sum(read) < steps * 20_000


def test_sweep_fits_on_blocks_of_rows(spark, small_dir, monkeypatch):
    """They cost the same as row by row."""
    solvers = []

    def fit(**settings):
        solvers.append(settings.get("solver"))
        return KMeans(**settings)

    monkeypatch.setattr(clusters, "KMeans", fit)
    costs = [r.cost for r in clusters.kmeans_cost_sweep(spark, small_dir).orderBy("k").collect()]
    assert set(solvers) == {"block"}
    monkeypatch.setattr(clusters, "KMeans", lambda **settings: KMeans(**{**settings, "solver": "row"}))
    assert costs == pytest.approx([r.cost for r in clusters.kmeans_cost_sweep(spark, small_dir).orderBy("k").collect()])


def test_distances_take_no_powers(spark, small_dir, capsys):
    """A power takes many times as long as a product."""
    clusters.kmeans_cluster_labels(spark, small_dir).explain()
    assert "POWER" not in capsys.readouterr().out.upper()


@pytest.mark.parametrize("job", ["cluster_profile", "cluster_party_crosstab", "cluster_scatter_points"])
def test_clustered_contests_are_cleaned_once(spark, small_dir, monkeypatch, job):
    cleaned, build = [], clusters.cluster_training_set
    monkeypatch.setattr(clusters, "cluster_training_set", lambda *a: cleaned.append(a) or build(*a))
    result = getattr(clusters, job)(spark, small_dir).toPandas()
    assert len(cleaned) == 1
    if job == "cluster_scatter_points":
        expected = build(spark, small_dir).toPandas().merge(clusters.kmeans_cluster_labels(spark, small_dir).toPandas(), on=CONTEST_KEY)
        assert sorted(map(tuple, result.to_numpy())) == sorted(map(tuple, expected[list(result.columns)].to_numpy()))
