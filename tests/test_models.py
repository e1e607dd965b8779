"""Models: keyed splits, clustering, trees, penalised regression, naive Bayes, ALS."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fleetops.operators.models import keyed_sides, split_fraction
from fleetops.plans import metric_features as mf
from fleetops.plans import metric_models as mm
from fleetops.plans import notes, ratings
from tests.oracle import check_against_sql


def _xy(spark, sf_dir):
    rows = mf.feature_table(mf.host_metrics(spark, sf_dir)).collect()
    return np.array([r.features for r in rows]), np.array([r.label for r in rows])


def test_keyed_split_independent_of_partitioning(spark, sf_dir):
    a = mm.keyed_split(spark, sf_dir)
    b = keyed_sides(mf.host_metrics(spark, sf_dir).repartition(7), "sample_id", 0.6, 11).select("sample_id", "side")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    check_against_sql(a, mm.KEYED_SPLIT_SQL, sf_dir)
    share = a.agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert abs(share - 0.6) < 0.03


def test_split_fraction_range(spark):
    df = spark.range(1000).select(split_fraction(11, F.col("id")).alias("u"))
    lo, hi = df.agg(F.min("u"), F.max("u")).first()
    assert 0.0 <= lo and hi < 1.0


def test_kmeans_six_points(spark):
    pts = [(Vectors.dense([v, v, v]),) for v in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2)]
    model = mm.fit_kmeans(spark.createDataFrame(pts, ["features"]), k=3, seed=1)
    sizes = sorted(model.summary.clusterSizes)
    assert sizes == [1, 2, 3]
    assert model.summary.trainingCost == pytest.approx(0.075, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_kmeans_laws(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    assigned = {r.sample_id: r.cluster for r in mm.kmeans_assign(spark, sf_dir).collect()}
    summary = {r.cluster: r for r in mm.kmeans_summary(spark, sf_dir).collect()}
    assert sum(r.size for r in summary.values()) == len(assigned)
    assert all(r.size > 0 for r in summary.values())
    feats = mf.feature_table(mf.host_metrics(spark, sf_dir)).collect()
    centres = np.array([summary[c].centre for c in sorted(summary)])
    wrong = 0
    for r in feats:
        d = ((centres - np.array(r.features)) ** 2).sum(axis=1)
        wrong += int(np.argmin(d) != assigned[r.sample_id])
    assert wrong == 0


def test_linear_fit_matches_least_squares(spark, sf_dir):
    x, y = _xy(spark, sf_dir)
    design = np.hstack([x, np.ones((len(x), 1))])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    got = {r.term: r.coefficient for r in mm.latency_linear_fit(spark, sf_dir).collect()}
    want = dict(zip(mf.FEATURES + ["intercept"], coef))
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-6)


def test_ridge_closed_form(spark, sf_dir):
    x, y = _xy(spark, sf_dir)
    n = len(y)
    w = np.linalg.solve(x.T @ x / n + 0.01 * np.eye(5), x.T @ y / n)
    got = {r.term: r.coefficient for r in mm.latency_ridge_fit(spark, sf_dir).collect()}
    assert [got[k] for k in mf.FEATURES] == pytest.approx(list(w), rel=1e-5, abs=1e-6)


def test_lasso_optimality(spark, sf_dir):
    x, y = _xy(spark, sf_dir)
    n, lam = len(y), 0.01
    got = {r.term: r.coefficient for r in mm.latency_lasso_fit(spark, sf_dir).collect()}
    w = np.array([got[k] for k in mf.FEATURES])
    grad = x.T @ (x @ w - y) / n
    for j in range(5):
        if abs(w[j]) > 1e-9:
            assert grad[j] + lam * np.sign(w[j]) == pytest.approx(0.0, abs=1e-3)
        else:
            assert abs(grad[j]) <= lam + 1e-3


def test_trees_beat_baselines(spark, sf_dir):
    pred = mm.incident_tree_classifier(spark, sf_dir).collect()
    acc = np.mean([r.incident == r.predicted for r in pred])
    share = np.mean([r.incident for r in pred])
    assert acc > max(share, 1 - share)
    for job in (mm.latency_tree_regressor, mm.latency_forest_regressor):
        rows = job(spark, sf_dir).collect()
        y = np.array([r.latency_ms for r in rows])
        p = np.array([r.predicted for r in rows])
        assert np.sqrt(np.mean((y - p) ** 2)) < np.sqrt(np.mean((y - y.mean()) ** 2))


def test_scores_are_probabilities(spark, sf_dir):
    rows = mm.score_incident_risk(spark, sf_dir).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 and r.predicted in (0, 1) for r in rows)


def test_tree_description_rows(spark, sf_dir):
    rows = mm.describe_trees(spark, sf_dir).collect()
    assert {r.tree for r in rows} == set(range(20))
    depths = {(r.tree, r.node): r.depth for r in rows}
    for r in rows:
        assert (r.kind == "predict") == (r.feature is None)
        assert r.depth == (0 if r.parent is None else depths[r.tree, r.parent] + 1) and r.depth <= 5
        assert r.feature is None or r.feature in mf.FEATURES
    assert sum(r.parent is None for r in rows) == 20


def test_small_tree_is_described_exactly(spark):
    from pyspark.ml.regression import DecisionTreeRegressor

    from fleetops.operators.models import describe_trees

    # Made-up values: the load decides first, then the site among three categories.
    rows = [(Vectors.dense([load, site]), 10.0 * (load > 1) + (site == 1) * (load > 1)) for load in (1.0, 2.0)
            for site in (0.0, 1.0, 2.0) for _ in range(3)]
    from pyspark.ml.feature import VectorIndexer

    table = spark.createDataFrame(rows, ["raw", "label"])
    indexed = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=3).fit(table).transform(table)
    found = describe_trees(spark, DecisionTreeRegressor(maxDepth=2).fit(indexed), ["load", "site"]).orderBy("node").collect()
    assert [(r.node, r.parent, r.depth, r.kind, r.feature, r.left_values, r.prediction) for r in found] == [
        (0, None, 0, "if", "load", [0.0], pytest.approx(31 / 6)), (1, 0, 1, "predict", None, None, 0.0),
        (2, 0, 1, "if", "site", [0.0, 2.0], pytest.approx(31 / 3)), (3, 2, 2, "predict", None, None, 10.0),
        (4, 2, 2, "predict", None, None, 11.0)]


def test_reports_are_rows(spark, sf_dir, scratch):
    predictions = mm.incident_tree_classifier(spark, sf_dir, report=f"{scratch}/tree")
    right = predictions.where("incident = predicted").count() / predictions.count()
    figures = {r.figure: r.value for r in spark.read.parquet(f"{scratch}/tree/figures").collect()}
    assert figures == pytest.approx({"n": predictions.count(), "accuracy": right, "test_error": 1 - right})
    assert spark.read.parquet(f"{scratch}/tree/trees").where("depth = 0").count() == 1


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_categorical_tree(spark, request, scratch, folder):
    sf_dir = request.getfixturevalue(folder)
    rows = mm.incident_tree_categorical(spark, sf_dir, report=scratch).collect()
    metrics = mf.complete_rows(mf.host_metrics(spark, sf_dir))
    assert len(rows) == metrics.count() and {r.predicted for r in rows} <= {r.incident for r in rows}
    # Week days are codes from 0 on; metrics stay as they are.
    days = {r.sample_id: r for r in metrics.select("sample_id", F.weekday("sampled_at").alias("day"), "cpu_pct").collect()}
    assert all(r.indexed[2] == days[r.sample_id].day and r.indexed[3] == days[r.sample_id].cpu_pct for r in rows)
    answers = {}
    assert all(answers.setdefault(tuple(r.indexed), r.predicted) == r.predicted for r in rows)
    train = [r for r in rows if r.side == "train"]
    incidents = sum(r.incident for r in train)
    assert sum(r.incident == r.predicted for r in train) >= max(incidents, len(train) - incidents)


def test_tree_sends_sets_of_categories_to_one_side(spark, scratch):
    # Made-up samples: incidents happen on Mondays, Wednesdays and Fridays only.
    rows = [(at, dt.datetime(2026, 3, 2 + at % 7, 12), int(at % 7 in (0, 2, 4))) for at in range(700)]
    table = spark.createDataFrame(rows, "sample_id long, sampled_at timestamp, incident int").select(
        "*", F.lit("x").alias("os"), F.lit("y").alias("datacenter"), *(F.lit(1.0).alias(name) for name in mf.FEATURES))
    table.write.parquet(f"{scratch}/host_metrics.parquet")
    found = mm.incident_tree_categorical(spark, scratch, report=f"{scratch}/report")
    assert found.where("incident != predicted").count() == 0
    nodes = spark.read.parquet(f"{scratch}/report/trees").orderBy("node").collect()
    assert len(nodes) == 3 and nodes[0].feature == "weekday" and len(nodes[0].left_values) in (3, 4)


def pooled(rows):
    """Isotonic regression of (load, n, share) rows by pooling neighbours that fall."""
    pools = []
    for load, n, share in sorted(rows):
        pools.append([share * n, n, [load]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, count, loads = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2] + loads]
    return {load: total / count for total, count, loads in pools for load in loads}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_risk_curve_matches_plain_pooling(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    loads = mf.host_metrics(spark, sf_dir).where("not isnan(cpu_pct)").groupBy("cpu_pct").agg(
        F.count("*").alias("n"), F.avg("incident").alias("share")).collect()
    want = pooled([tuple(r) for r in loads])
    got = {r.cpu_pct: r.risk for r in mm.incident_risk_by_cpu(spark, sf_dir).collect()}
    assert got == pytest.approx(want, abs=1e-9)


def test_risk_curve_of_few_rows(spark):
    rows = spark.createDataFrame([(3.0, 0), (1.0, 1), (1.0, 0), (2.0, 0), (4.0, 1)], "load double, event int")
    assert {r.load: r.risk for r in mm.risk_curve(rows, "load", "event").collect()} == pytest.approx(
        {1.0: 0.25, 2.0: 0.25, 3.0: 0.25, 4.0: 1.0})
    assert mm.risk_curve(rows.limit(0), "load", "event").count() == 0


def test_naive_bayes_labels_not_indices(spark, sf_dir):
    rows = notes.severity_naive_bayes(spark, sf_dir).collect()
    labels = {"info", "warning", "critical"}
    assert rows and all(r.predicted in labels and r.severity in labels for r in rows)


def test_als_recovers_low_rank(spark):
    rng = np.random.default_rng(3)
    u, v = rng.uniform(0.5, 1.5, (20, 2)), rng.uniform(0.5, 1.5, (15, 2))
    full = u @ v.T
    # Made-up ratings from a rank-2 matrix.
    rows = [(i, j, float(full[i, j])) for i in range(20) for j in range(15)]
    df = spark.createDataFrame(rows, "user int, item int, rating double")
    model = ratings.als(rank=2, max_iter=20, reg=0.001).fit(df)
    pred = model.transform(df).select(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]
    assert pred < 1e-3


def test_als_holdout_rows_are_finite_and_seen(spark, sf_dir):
    rows = ratings.dashboard_als_evaluate(spark, sf_dir).collect()
    assert rows and all(np.isfinite(r.prediction) for r in rows)
    recs = ratings.dashboard_recommendations(spark, sf_dir).collect()
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append(r)
    for items in per_user.values():
        assert sorted(x.rank for x in items) == list(range(1, len(items) + 1))
        assert len({x.item_id for x in items}) == len(items)
        scores = [x.score for x in sorted(items, key=lambda x: x.rank)]
        assert scores == sorted(scores, reverse=True)


def test_join_predictions_scores_each_rating_once(spark):
    from fleetops.operators.models import align_predictions, join_predictions

    actual = spark.createDataFrame([(1, 10, 4.0), (1, 10, 5.0), (2, 20, 3.0), (3, 30, 1.0)],
                                   "user int, item int, rating double")
    predicted = spark.createDataFrame([(1, 10, 4.5), (2, 20, 2.5)], "user int, item int, prediction double")
    got = sorted(tuple(r) for r in join_predictions(actual, predicted, ["user", "item"]).collect())
    assert got == [(1, 10, 4.0, 4.5), (1, 10, 5.0, 4.5), (2, 20, 3.0, 2.5)]
    labels = spark.createDataFrame([(0, 1.0), (1, 0.0)], "row_id long, label double")
    preds = spark.createDataFrame([(0, 1.0), (1, 1.0)], "row_id long, prediction double")
    assert sorted(tuple(r) for r in align_predictions(preds, labels, "row_id").collect()) == [
        (0, 1.0, 1.0), (1, 1.0, 0.0)]


def test_latency_models_are_compared_on_unseen_samples(spark, sf_dir):
    rows = mm.latency_model_comparison(spark, sf_dir).collect()
    samples = [(row["sample_id"], row["latency_ms"], *row["features"].toArray())
               for row in mm._vectors(spark, sf_dir).select("sample_id", "latency_ms", "features").collect()]
    table = np.array(samples, dtype=float)
    fold, latency, inputs = table[:, 0] % 5, table[:, 1], np.column_stack([table[:, 2:], np.ones(len(table))])
    found = {(row["model"], row["fold"]): row for row in rows}
    assert set(found) == {(model, at) for model in ("linear", "ridge", "lasso", "tree", "forest") for at in range(5)}
    for at in range(5):
        known = fold != at
        weights = np.linalg.lstsq(inputs[known], latency[known], rcond=None)[0]
        row = found["linear", at]
        assert row["n"] == (~known).sum()
        assert row["rmse"] == pytest.approx(np.sqrt(np.mean((inputs[~known] @ weights - latency[~known]) ** 2)), rel=1e-6)
        baseline = np.sqrt(np.mean((latency[~known] - latency[known].mean()) ** 2))
        for model in ("linear", "tree", "forest"):
            assert found[model, at]["baseline_rmse"] == pytest.approx(baseline)
            assert found[model, at]["rmse"] < baseline
