"""Model helpers: keyed splits, evaluation metrics, tree descriptions, label restoration.

Training itself is ``pyspark.ml``: estimators aggregate sufficient statistics
with tree aggregation across partitions, so only model-sized results reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def split_fraction(seed: int, key: Column | str) -> Column:
    """A number in [0, 1) that depends only on the seed and the row key.

    The first 8 hex digits of md5("<seed>:<key>") divided by 2^32: reruns and
    any partitioning give every row the same side, unlike ``randomSplit``.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def keyed_sides(df: DataFrame, key: Column | str, train_weight: float, seed: int,
                out: str = "side") -> DataFrame:
    """Label each row 'train' or 'test' by its key; the train share is ``train_weight``."""
    return df.withColumn(
        out, F.when(split_fraction(seed, key) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test")))


def split_rows(df: DataFrame, key: Column | str, train_weight: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Train and test sides of a keyed split."""
    sided = keyed_sides(df, key, train_weight, seed, "_side")
    return (sided.where(F.col("_side") == "train").drop("_side"),
            sided.where(F.col("_side") == "test").drop("_side"))


def join_predictions(actual: DataFrame, predicted: DataFrame, keys: list[str]) -> DataFrame:
    """Pair actual rows with predictions made for their keys (inner equi-join).

    Predictions are reduced to one per key first, so a key that occurs in
    several actual rows never multiplies them: each actual row is scored once.
    """
    others = [c for c in predicted.columns if c not in keys]
    one = predicted.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others])
    return actual.join(one, on=keys, how="inner")


def align_predictions(predicted: DataFrame, labels: DataFrame, row_id: str | list[str],
                      all_labels: bool = False) -> DataFrame:
    """Pair predictions with labels kept in a separate table by a shared row id.

    With ``all_labels`` labels without a prediction stay, with nulls.
    """
    return predicted.join(labels, on=row_id, how="right" if all_labels else "inner")


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, accuracy (share of exact matches) and test error (1 - accuracy)."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).withColumn(
        "test_error", F.lit(1.0) - F.col("accuracy"))


def regression_error(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n, mean squared error and its root."""
    sq = F.pow(F.col(label) - F.col(prediction), 2)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def write_report(spark: SparkSession, folder: str, figures: dict[str, float]) -> None:
    """Write the figures that describe a model as rows ``figure, value``."""
    rows = [(name, None if value is None else float(value)) for name, value in figures.items()]
    spark.createDataFrame(rows, "figure string, value double").coalesce(1).write.parquet(folder)


TREE_NODES = ("tree int, node int, parent int, depth int, kind string, feature string, threshold double, "
              "left_values array<double>, rule string, prediction double, impurity double")


def describe_trees(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """The nodes of a tree or forest as rows; the root of each tree is node 0 at depth 0.

    ``if`` nodes send a row to their first child when its feature is at most ``threshold``, or, for
    categories, among ``left_values``; ``predict`` nodes are leaves.
    """
    rows = []
    for number, tree in enumerate(getattr(model, "trees", None) or [model]):
        todo, count = [(tree._call_java("rootNode"), None, 0)], 0
        while todo:
            node, parent, depth = todo.pop()
            feature = threshold = values = rule = None
            if node.subtreeDepth():
                split = node.split()
                feature = features[split.featureIndex()]
                if split.getClass().getSimpleName() == "ContinuousSplit":
                    threshold = split.threshold()
                    rule = f"{feature} <= {threshold}"
                else:
                    values = sorted(split.leftCategories())
                    rule = f"{feature} in {values}"
                todo += [(node.rightChild(), count, depth + 1), (node.leftChild(), count, depth + 1)]
            rows.append((number, count, parent, depth, "if" if rule else "predict", feature, threshold, values, rule,
                         node.prediction(), node.impurity()))
            count += 1
    return spark.createDataFrame(rows, TREE_NODES)
