"""Feature preparation: small fixed cases and reference SQL at sf0.01."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.feature import Bucketizer, Normalizer, PCA, VectorIndexer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fleetops.functions.vectors import as_array, dense_from_sparse, sparse_indices, sparse_values
from fleetops.operators.quantiles import exact_lower_median, kth_smallest
from fleetops.plans import metric_features as mf
from tests.oracle import check_against_sql


def test_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-999.9, -0.5, -0.3, 0.0, 0.2, 999.9, float("inf"))], "v double")
    out = Bucketizer(splits=mf.DEFAULT_NET_SPLITS, inputCol="v", outputCol="b").transform(df)
    assert [r.b for r in out.collect()] == [0.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0]


def test_lower_median_is_observed(spark):
    a = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (4.0,), (5.0,), (None,)], "a double")
    assert exact_lower_median(a, "a") == 2.0
    b = spark.createDataFrame([(float("nan"),), (float("nan"),), (3.0,), (4.0,), (5.0,)], "a double")
    assert exact_lower_median(b, "a") == 4.0


def test_selection_matches_sorting_on_many_values(spark):
    rng = random.Random(7)
    # Made-up values with many ties, and two that fill most of the column.
    values = [float(rng.randint(0, 3000)) for _ in range(20000)]
    many = spark.range(200_000).select(F.when(F.col("id") % 2 == 0, 500.0).otherwise(2500.0).alias("v"))
    df = spark.createDataFrame([(v,) for v in values], "v double").unionByName(many).repartition(4)
    ordered = sorted(values + [500.0, 2500.0] * 100_000)
    for k in (1, 777, 10_000, 103_000, 110_000, 219_999, 220_000):
        assert kth_smallest(df, "v", k) == ordered[k - 1]


def test_normalize_examples(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 0.1, -8.0]),), (Vectors.dense([0.0, 0.0, 0.0]),)], ["f"])
    l1 = Normalizer(inputCol="f", outputCol="n", p=1.0).transform(df).select(as_array("n")).collect()
    assert l1[0][0] == pytest.approx([0.10989, 0.010989, -0.879121], abs=1e-5)
    assert l1[1][0] == [0.0, 0.0, 0.0]
    linf = Normalizer(inputCol="f", outputCol="n", p=float("inf")).transform(df).select(as_array("n")).collect()
    assert linf[0][0] == pytest.approx([0.125, 0.0125, -1.0])


def test_pca_explained_variance(spark):
    rows = [(Vectors.dense([0.0, 1.0, 0.0, 7.0, 0.0]),), (Vectors.dense([2.0, 0.0, 3.0, 4.0, 5.0]),),
            (Vectors.dense([4.0, 0.0, 0.0, 6.0, 7.0]),)]
    model = PCA(k=3, inputCol="f", outputCol="p").fit(spark.createDataFrame(rows, ["f"]))
    assert list(model.explainedVariance.toArray()) == pytest.approx([0.7944, 0.2056, 0.0], abs=1e-4)


def test_pca_matches_numpy_up_to_sign(spark, sf_dir):
    got = mf.pca_metrics(spark, sf_dir).orderBy("sample_id").collect()
    feats = mf.feature_table(mf.host_metrics(spark, sf_dir)).orderBy("sample_id").collect()
    x = np.array([r.features for r in feats])
    eigval, eigvec = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(eigval)[::-1]
    proj = x @ eigvec[:, order[:3]]
    for j in range(3):
        col = np.array([r[f"pc{j + 1}"] for r in got])
        sign = 1.0 if np.dot(col, proj[:, j]) >= 0 else -1.0
        assert np.allclose(col, sign * proj[:, j], rtol=1e-6, atol=1e-6)
        assert got[0][f"explained{j + 1}"] == pytest.approx(eigval[order[j]] / eigval.sum(), rel=1e-6)


def test_vector_indexer_codes(spark):
    rows = [(Vectors.dense([1.0, 1.0]),), (Vectors.dense([1.0, 2.0]),), (Vectors.dense([2.0, 1.0]),),
            (Vectors.dense([2.0, 2.0]),)]
    model = VectorIndexer(inputCol="f", outputCol="i", maxCategories=10).fit(spark.createDataFrame(rows, ["f"]))
    assert model.categoryMaps == {0: {1.0: 0, 2.0: 1}, 1: {1.0: 0, 2.0: 1}}


def test_sparse_layout_round_trip(spark):
    df = spark.createDataFrame([([1.0, 0.0, 0.0, 4.0],), ([5.0, 6.0, 0.0, 0.0, 2.0],), ([0.0, 0.0],)], "d array<double>")
    out = df.select("d", sparse_indices("d").alias("i")).select(
        "d", "i", sparse_values("d", F.col("i")).alias("v")).select(
        "d", "i", "v", dense_from_sparse(F.size("d"), F.col("i"), F.col("v")).alias("back")).collect()
    assert [(r.i, r.v) for r in out] == [([0, 3], [1.0, 4.0]), ([0, 1, 4], [5.0, 6.0, 2.0]), ([], [])]
    assert all(r.back == r.d for r in out)


def test_label_codes_ties_alphabetical(spark):
    df = spark.createDataFrame([(v,) for v in "a a a c c b cry z".split()] + [(None,)], "os string")
    model = mf.fit_label_indexer(df, "os", "i")
    assert list(model.labels) == ["a", "c", "b", "cry", "z"]
    coded = model.transform(df)
    restored = coded.select("os", mf.restore_labels(F.col("i"), list(model.labels)).alias("r")).collect()
    assert all(r.os == r.r for r in restored)


@pytest.mark.parametrize("name", [
    "metric_feature_table", "sparse_metric_vectors", "bucketize_net", "impute_metrics", "binarize_iowait",
    "index_os", "restore_os", "one_hot_os", "standardize_metrics", "normalize_metrics", "categorical_slots",
])
def test_against_reference_sql(spark, sf_dir, name):
    check_against_sql(getattr(mf, name)(spark, sf_dir), getattr(mf, name.upper() + "_SQL"), sf_dir)


def test_categorical_slots_rule(spark, sf_dir):
    rows = mf.categorical_slots(spark, sf_dir).collect()
    by_slot = {}
    for r in rows:
        by_slot.setdefault(r.slot, []).append((r.value, r.code))
    for slot, pairs in by_slot.items():
        assert len(pairs) <= 10
        values = sorted(v for v, _ in pairs)
        expected = ([0.0] if 0.0 in values else []) + [v for v in values if v != 0.0]
        assert [v for v, _ in sorted(pairs, key=lambda p: p[1])] == expected
    # Six data centres make slot 0 categorical; load_1m takes far more than ten values.
    assert 0 in by_slot and 2 not in by_slot


def test_binarizer_threshold_and_nan(spark):
    from pyspark.ml.feature import Binarizer

    df = spark.createDataFrame([(0.1,), (0.8,), (0.2,), (0.5,), (float("nan"),)], "v double")
    out = Binarizer(threshold=0.5, inputCol="v", outputCol="b").transform(df)
    assert [r.b for r in out.collect()] == [0.0, 1.0, 0.0, 0.0, 0.0]


def test_label_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "c", "c", "aaa", "b"]], "s string")
    model = mf.fit_label_indexer(df, "s", "i")
    assert list(model.labels) == ["a", "c", "aaa", "b"]
    back = model.transform(df).select("s", mf.restore_labels(F.col("i"), list(model.labels)).alias("r"))
    assert all(r.s == r.r for r in back.collect())


def test_one_hot_drops_last_label(spark):
    from pyspark.ml.feature import OneHotEncoder

    values = ["a", "a", "abb", "abb", "abn", "abn", "c", "c", "ab", "abm", "b"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    model = mf.fit_label_indexer(df, "s", "i", keep_invalid=False)
    assert list(model.labels) == ["a", "abb", "abn", "c", "ab", "abm", "b"]
    coded = model.transform(df)
    enc = OneHotEncoder(inputCol="i", outputCol="v", dropLast=True).fit(coded).transform(coded)
    rows = {r.s: r.a for r in enc.select("s", as_array("v").alias("a")).collect()}
    assert all(len(a) == 6 for a in rows.values())
    assert rows["b"] == [0.0] * 6 and rows["a"][0] == 1.0


def test_median_of_two_large_groups_of_equal_values(spark):
    from fleetops.operators.quantiles import exact_lower_median

    values = spark.range(200_000).selectExpr("cast(id % 2 + 1 as double) as x")
    assert exact_lower_median(values, "x") == 1.0
