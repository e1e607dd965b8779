"""Models over host metrics: clustering, trees, linear models and scoring.

Every job uses the complete samples (see ``metric_features``) and the
feature vector F.  Splits are keyed on ``sample_id`` with md5, so they repeat
for a seed regardless of partitioning.  Iterative estimators cache their own
training input for the duration of the fit.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.regression import (
    DecisionTreeRegressor, IsotonicRegression, LinearRegression, RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.functions.vectors import as_array, as_vector
from fleetops.operators.models import (
    accuracy, describe_trees as tree_rows, keyed_sides, regression_error, split_rows, write_report,
)
from fleetops.plans.metric_features import (
    FEATURES, complete_rows, fit_label_indexer, host_metrics, restore_labels, with_feature_vector,
)
from fleetops.session import run_folder
from fleetops.sources.versions import read_latest_version, write_version

log = logging.getLogger("fleetops")

SPLIT_SEED = 11
MARCH_2026 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_feature_vector(host_metrics(spark, sf_dir))


# Splits ------------------------------------------------------------------------

def keyed_split(spark: SparkSession, sf_dir: str, train_weight: float = 0.6,
                seed: int = SPLIT_SEED) -> DataFrame:
    """Side of every sample in a 60/40 split keyed on sample_id."""
    return keyed_sides(host_metrics(spark, sf_dir), "sample_id", train_weight, seed).select(
        "sample_id", "side")


# Clustering --------------------------------------------------------------------

def fit_kmeans(vectors: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20):
    """k-means on unscaled F with squared Euclidean distance (k-means|| start, seeded)."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                  predictionCol="cluster", distanceMeasure="euclidean").fit(vectors)


def kmeans_assign(spark: SparkSession, sf_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Every complete sample with its cluster (nearest centre, ties to the lower cluster)."""
    vectors = _vectors(spark, sf_dir).select("sample_id", "features")
    model = fit_kmeans(vectors, k, seed)
    out = model.transform(vectors).select("sample_id", F.col("cluster").cast("int"))
    log.info("kmeans cost %s", model.summary.trainingCost)
    return out


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """Per cluster: size, mean feature vector and within-cluster sum of squares.

    One pass of per-slot sums and sums of squares; WSSSE per slot is
    sum(x^2) - (sum x)^2 / n.
    """
    sums = [F.sum(F.col(c)).alias(f"s_{c}") for c in FEATURES]
    squares = [F.sum(F.col(c) * F.col(c)).alias(f"q_{c}") for c in FEATURES]
    agg = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *sums, *squares)
    centre = F.array(*[F.col(f"s_{c}") / F.col("size") for c in FEATURES])
    wssse = sum((F.col(f"q_{c}") - F.col(f"s_{c}") * F.col(f"s_{c}") / F.col("size")) for c in FEATURES)
    return agg.select(F.col("cluster").cast("int"), "size", centre.alias("centre"),
                      F.greatest(wssse, F.lit(0.0)).alias("wssse"))


def kmeans_summary(spark: SparkSession, sf_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Centres, sizes and WSSSE of the three-cluster model."""
    vectors = _vectors(spark, sf_dir)
    model = fit_kmeans(vectors, k, seed)
    assigned = model.transform(vectors).select("cluster", *FEATURES)
    return cluster_summary(assigned)


# Trees -------------------------------------------------------------------------

def _tree_split(spark: SparkSession, sf_dir: str, seed: int = SPLIT_SEED):
    vectors = _vectors(spark, sf_dir)
    return split_rows(vectors, "sample_id", 0.7, seed)


def fit_incident_tree(train: DataFrame, seed: int = SPLIT_SEED):
    """Depth-5, 32-bin Gini decision tree predicting incidents from F."""
    return DecisionTreeClassifier(labelCol="incident_d", featuresCol="features", maxDepth=5,
                                  maxBins=32, impurity="gini", seed=seed).fit(
        train.withColumn("incident_d", F.col("incident").cast("double")))


def report_model(spark: SparkSession, report: str | None, name: str, figures: dict[str, float], model,
                 features: list[str] = FEATURES) -> None:
    """Write a model's figures and its trees as tables ``figures`` and ``trees`` below a folder."""
    report = report or run_folder(spark, f"{name}-report")
    write_report(spark, f"{report}/figures", figures)
    tree_rows(spark, model, features).write.parquet(f"{report}/trees")
    log.info("%s: %s; trees in %s", name, figures, report)


def incident_tree_classifier(spark: SparkSession, sf_dir: str, report: str | None = None) -> DataFrame:
    """Hold-out predictions of a depth-5 Gini tree for incidents (70/30 keyed split).

    Test accuracy, test error and the tree are written as tables to the ``report`` folder.
    """
    train, test = _tree_split(spark, sf_dir)
    model = fit_incident_tree(train)
    predictions = model.transform(test).select(
        "sample_id", "incident", F.col("prediction").cast("int").alias("predicted"))
    report_model(spark, report, "incident_tree", accuracy(predictions, "incident", "predicted").first().asDict(), model)
    return predictions


CATEGORY_FEATURES = ["os", "datacenter", "weekday", *FEATURES]


def incident_vectors(metrics: DataFrame) -> DataFrame:
    """Complete samples with ``vector``: codes of platform and site, ISO weekday, and the five metrics."""
    coded = fit_label_indexer(metrics, "os", "os_code").transform(metrics)
    coded = fit_label_indexer(metrics, "datacenter", "datacenter_code").transform(coded)
    return complete_rows(coded).withColumn("vector", as_vector(F.array(
        "os_code", "datacenter_code", (F.weekday("sampled_at") + 1).cast("double"), *FEATURES)))


def incident_tree_categorical(spark: SparkSession, sf_dir: str, max_categories: int = 10,
                              report: str | None = None) -> DataFrame:
    """Predict incidents from load, platform, site and weekday, the last three as categories.

    A slot of the vector with at most ``max_categories`` values is re-coded, and the tree may send any set of its
    values to one side.  A depth-5 Gini tree learns from 70 % of the samples.  Test accuracy,
    test error and the tree are written as tables to the ``report`` folder.
    """
    vectors = incident_vectors(host_metrics(spark, sf_dir))
    indexed = VectorIndexer(inputCol="vector", outputCol="features", maxCategories=max_categories).fit(vectors).transform(vectors)
    labels = StringIndexer(inputCol="incident", outputCol="label", stringOrderType="alphabetAsc").fit(indexed)
    sided = keyed_sides(labels.transform(indexed), "sample_id", 0.7, SPLIT_SEED)
    model = DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=SPLIT_SEED).fit(
        sided.where("side = 'train'"))
    predictions = model.transform(sided).select(
        "sample_id", as_array("features").alias("indexed"), "side", "incident",
        restore_labels(F.col("prediction"), list(labels.labels)).cast("int").alias("predicted"))
    figures = accuracy(predictions.where("side = 'test'"), "incident", "predicted").first().asDict()
    report_model(spark, report, "incident_tree_categorical", figures, model, CATEGORY_FEATURES)
    return predictions


def risk_curve(samples: DataFrame, load: str, event: str) -> DataFrame:
    """The never-falling function of ``load`` nearest to ``event`` in least squares, at every load that occurs.

    Samples of one load are merged first.  The regression pools violators within ranges of loads, and merges
    the few pools that are left.
    """
    loads = samples.groupBy(load).agg(F.count("*").alias("n"), F.avg(F.col(event).cast("double")).alias("share"))
    if loads.isEmpty():
        return loads.select(load, "n", F.col("share").alias("risk"))
    model = IsotonicRegression(featuresCol=load, labelCol="share", weightCol="weight", predictionCol="risk").fit(
        loads.withColumn("weight", F.col("n").cast("double")))
    return model.transform(loads).select(load, "n", "risk")


def incident_risk_by_cpu(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance of an incident at each CPU load, as a curve that never falls."""
    return risk_curve(host_metrics(spark, sf_dir).where("not isnan(cpu_pct)"), "cpu_pct", "incident")


def _regression_holdout(spark: SparkSession, sf_dir: str, estimator, name: str, report: str | None) -> DataFrame:
    train, test = _tree_split(spark, sf_dir)
    model = estimator.fit(train)
    predictions = model.transform(test).select(
        "sample_id", "latency_ms", F.col("prediction").alias("predicted"))
    report_model(spark, report, name, regression_error(predictions, "latency_ms", "predicted").first().asDict(), model)
    return predictions


def latency_tree_regressor(spark: SparkSession, sf_dir: str, report: str | None = None) -> DataFrame:
    """Hold-out predictions of a depth-5 variance regression tree for latency; its error goes to ``report``."""
    return _regression_holdout(spark, sf_dir, latency_tree(), "latency_tree", report)


def latency_tree() -> DecisionTreeRegressor:
    """A depth-5 variance tree for latency."""
    return DecisionTreeRegressor(labelCol="latency_ms", featuresCol="features", maxDepth=5,
                                 maxBins=32, impurity="variance", seed=SPLIT_SEED)


def latency_forest() -> RandomForestRegressor:
    """A 20-tree, depth-5 random forest for latency."""
    return RandomForestRegressor(labelCol="latency_ms", featuresCol="features", numTrees=20,
                                 maxDepth=5, maxBins=32, seed=SPLIT_SEED)


def latency_forest_regressor(spark: SparkSession, sf_dir: str, report: str | None = None) -> DataFrame:
    """Hold-out predictions of a random forest for latency; its error goes to ``report``."""
    return _regression_holdout(spark, sf_dir, latency_forest(), "latency_forest", report)


def describe_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The splits of the latency random forest, one row per node of every tree."""
    train, _ = _tree_split(spark, sf_dir)
    return tree_rows(spark, latency_forest().fit(train), FEATURES)


def score_incident_risk(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = MARCH_2026,
                        target: str | None = None) -> DataFrame:
    """Train the incident tree on samples before ``cutoff``; score every later sample.

    Writes the scores as a table and returns it.
    """
    vectors = _vectors(spark, sf_dir)
    train = vectors.where(F.col("sampled_at") < F.lit(cutoff))
    later = vectors.where(F.col("sampled_at") >= F.lit(cutoff))
    model = fit_incident_tree(train)
    scores = model.transform(later).select(
        "sample_id", F.col("prediction").cast("int").alias("predicted"),
        as_array("probability")[1].alias("probability"))
    target = target or run_folder(spark, "incident_scores")
    write_version(scores, target)
    return read_latest_version(spark, target)


# Linear models -----------------------------------------------------------------

def _coefficients(spark: SparkSession, model, with_intercept: bool) -> DataFrame:
    rows = [(name, float(w)) for name, w in zip(FEATURES, model.coefficients.toArray())]
    if with_intercept:
        rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def latency_linear_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordinary least squares of latency on F with intercept (normal equations)."""
    vectors = _vectors(spark, sf_dir)
    model = linear().fit(vectors)
    log.info("linear fit: %d iterations, objective history %s",
             model.summary.totalIterations, model.summary.objectiveHistory)
    return _coefficients(spark, model, True)


def latency_ridge_fit(spark: SparkSession, sf_dir: str, lam: float = 0.01) -> DataFrame:
    """Minimise (1/2n)|y - Fw|^2 + (lam/2)|w|^2 without intercept, features unscaled.

    Spark's solver divides the penalty by the label's population standard
    deviation, so the regularisation passed in is lam times that deviation.
    """
    vectors = _vectors(spark, sf_dir)
    y_std = latency_spread(vectors)
    model = ridge(lam * y_std).fit(vectors)
    return _coefficients(spark, model, False)


def latency_lasso_fit(spark: SparkSession, sf_dir: str, lam: float = 0.01) -> DataFrame:
    """Minimise (1/2n)|y - Fw|^2 + lam * |w|_1 without intercept, features unscaled."""
    vectors = _vectors(spark, sf_dir)
    return _coefficients(spark, lasso(lam).fit(vectors), False)


def latency_spread(vectors: DataFrame) -> float:
    """The population standard deviation of the latency, 1 if there is none."""
    return vectors.agg(F.stddev_pop("latency_ms")).first()[0] or 1.0


def linear() -> LinearRegression:
    """Ordinary least squares with intercept."""
    return LinearRegression(labelCol="latency_ms", featuresCol="features", regParam=0.0, solver="normal",
                            fitIntercept=True, standardization=False)


def ridge(penalty: float) -> LinearRegression:
    """Least squares with a squared penalty, without intercept."""
    return LinearRegression(labelCol="latency_ms", featuresCol="features", regParam=penalty, elasticNetParam=0.0,
                            solver="normal", fitIntercept=False, standardization=False)


def lasso(penalty: float) -> LinearRegression:
    """Least squares with an absolute penalty, without intercept."""
    return LinearRegression(labelCol="latency_ms", featuresCol="features", regParam=penalty, elasticNetParam=1.0,
                            fitIntercept=False, standardization=False, maxIter=2000, tol=1e-12)


def latency_model_comparison(spark: SparkSession, sf_dir: str, folds: int = 5, lam: float = 0.01) -> DataFrame:
    """The error of five latency models on samples that they have not seen, beside that of the mean latency.

    Samples fall into folds by their id.  Every model learns from all other folds and predicts the samples of one.
    A fold without others to learn from has null errors.
    """
    vectors = _vectors(spark, sf_dir).select(
        F.pmod("sample_id", F.lit(folds)).cast("int").alias("fold"), "latency_ms", "features").persist()
    used = [row["fold"] for row in vectors.select("fold").distinct().orderBy("fold").collect()]
    errors = []
    for fold in used:
        known, scored = vectors.where(F.col("fold") != fold), vectors.where(F.col("fold") == fold)
        mean = known.agg(F.avg("latency_ms")).first()[0]
        models = {"linear": linear(), "ridge": ridge(lam * latency_spread(known)), "lasso": lasso(lam),
                  "tree": latency_tree(), "forest": latency_forest()}
        for name, model in models.items():
            scored = (scored.withColumn(name, F.lit(None).cast("double")) if mean is None
                      else model.setPredictionCol(name).fit(known).transform(scored))
        predictions = F.explode(F.array(*(F.struct(F.lit(name).alias("model"), F.col(name).alias("predicted")) for name in models)))
        errors += (scored.select("fold", "latency_ms", predictions.alias("one")).groupBy("one.model", "fold").agg(
            F.count("*").alias("n"), F.sqrt(F.avg((F.col("latency_ms") - F.col("one.predicted")) ** 2)).alias("rmse"),
            F.sqrt(F.avg((F.col("latency_ms") - F.lit(mean)) ** 2)).alias("baseline_rmse")).collect())
    vectors.unpersist()
    return spark.createDataFrame(errors, "model string, fold int, n bigint, rmse double, baseline_rmse double")


# A staged pipeline ----------------------------------------------------------------

def staged_model_fit(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = MARCH_2026) -> DataFrame:
    """Fit index -> one-hot -> assemble -> scale -> linear model once; apply it to later samples.

    The pipeline learns the operating-system codes, scaling and coefficients
    from samples before ``cutoff`` and predicts latency for the rest.
    """
    metrics = with_feature_vector(host_metrics(spark, sf_dir), out="metrics_vec")
    stages = [
        StringIndexer(inputCol="os", outputCol="os_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="os_index", outputCol="os_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["metrics_vec", "os_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LinearRegression(labelCol="latency_ms", featuresCol="features", solver="normal"),
    ]
    train = metrics.where(F.col("sampled_at") < F.lit(cutoff))
    model = Pipeline(stages=stages).fit(train)
    later = metrics.where(F.col("sampled_at") >= F.lit(cutoff))
    return model.transform(later).select("sample_id", "latency_ms", F.col("prediction").alias("predicted"))


# Metrics over prediction tables -----------------------------------------------------

def classification_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy and test error of (incident, predicted)."""
    return accuracy(predictions, "incident", "predicted")


def regression_errors(predictions: DataFrame) -> DataFrame:
    """MSE and RMSE of (latency_ms, prediction)."""
    return regression_error(predictions, "latency_ms", "prediction")


# Reference SQL (DuckDB dialect) -----------------------------------------------------

KEYED_SPLIT_SQL = """
SELECT sample_id,
       CASE WHEN CAST(('0x' || substr(md5('11:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS side
FROM host_metrics
"""
