"""Dashboard ratings: matrix factorisation and its errors, recommendations, scores and affinity rules."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.operators.models import join_predictions, regression_error, split_rows, write_report
from fleetops.plans.roster import dedupe_by
from fleetops.session import prepare_session, run_folder, shared_root
from fleetops.sources.versions import read_latest_version, write_version
from fleetops.sources.tables import read_table

log = logging.getLogger("fleetops")


def _ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, sf_dir, "ratings")


def als(rank: int = 10, max_iter: int = 20, reg: float = 0.01, seed: int = 11) -> ALS:
    """Explicit-feedback ALS; unseen users or items are dropped from predictions."""
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item",
               ratingCol="rating", coldStartStrategy="drop", seed=seed, implicitPrefs=False)


def _as_ids(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("user", F.col("user_id").cast("int")).withColumn("item", F.col("item_id").cast("int"))


def row_key() -> F.Column:
    """A key per rating row (repeated ratings of a pair are separate rows with other times)."""
    return F.concat_ws("|", "user_id", "item_id", F.col("rating").cast("string"),
                       F.col("rated_at").cast("string"))


def dashboard_als_evaluate(spark: SparkSession, sf_dir: str, seed: int = 11, report: str | None = None) -> DataFrame:
    """Hold-out predictions of a rank-10 factorisation (60/40 keyed split by rating row).

    Writes train and test MSE and how many test ratings were dropped because
    their user or item never occurs in training to the ``report`` folder.  Test rows are scored with
    NaN for an unseen user or item, so one aggregate yields the test error
    and the dropped count; the returned rows are the scored ones.
    """
    shared_root(spark)  # ALS checkpoints its factor lineage into the shared folder
    ratings = _as_ids(_ratings(spark, sf_dir))
    train, test = split_rows(ratings, row_key(), 0.6, seed)
    model = als(seed=seed).fit(train)
    model.setColdStartStrategy("nan")
    scored = model.transform(test).select(
        "user_id", "item_id", "rated_at", "rating", F.col("prediction").cast("double").alias("prediction"))
    seen = ~F.isnan("prediction")
    test_err = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(seen, 1)).alias("scored"),
        F.avg(F.when(seen, F.pow(F.col("rating") - F.col("prediction"), 2))).alias("mse")).first()
    train_err = regression_error(model.setColdStartStrategy("drop").transform(train), "rating", "prediction").first()
    report = report or run_folder(spark, "dashboard_als-report")
    write_report(spark, report, {"train_mse": train_err["mse"], "test_mse": test_err["mse"],
                                 "dropped": test_err["n"] - test_err["scored"]})
    log.info("ALS: figures in %s", report)
    return scored.where(seen)


def dashboard_recommendations(spark: SparkSession, sf_dir: str, n: int = 5, seed: int = 11,
                              target: str | None = None) -> DataFrame:
    """Top-``n`` predicted dashboards per operator from a model trained on all ratings."""
    shared_root(spark)
    model = als(seed=seed).fit(_as_ids(_ratings(spark, sf_dir)))
    recs = model.recommendForAllUsers(n).select(
        F.col("user").cast("bigint").alias("user_id"),
        F.posexplode("recommendations").alias("pos", "r"))
    table = recs.select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                        F.col("r.item").cast("bigint").alias("item_id"),
                        F.col("r.rating").cast("double").alias("score"))
    target = target or run_folder(spark, "dashboard_recommendations")
    write_version(table, target)
    return read_latest_version(spark, target)


RATING_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
PAIR = ["user_id", "item_id"]


def recommender_error_by_dashboard(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = RATING_CUTOFF,
                                   seed: int = 11, out: str | None = None) -> DataFrame:
    """Squared error per dashboard of a model of ratings before ``cutoff``, beside that of the dashboard's mean.

    Side 'train' has the ratings that the model learnt from, 'test' the later ones whose user and dashboard
    it knows.  The model predicts each pair once; a pair rated repeatedly counts with every rating.  The
    predictions, keyed by user and dashboard, and the errors over all dashboards are written as
    tables ``predictions`` and ``figures`` below ``out``.
    """
    shared_root(spark)
    out = out or run_folder(spark, "recommender_error_by_dashboard")
    ratings = _as_ids(_ratings(spark, sf_dir))
    train = ratings.where(F.col("rated_at") < F.lit(cutoff))
    later = ratings.where(F.col("rated_at") >= F.lit(cutoff))
    known = later.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("item_id").distinct(), "item_id", "left_semi")
    sided = train.withColumn("side", F.lit("train")).unionByName(known.withColumn("side", F.lit("test")))
    (als(seed=seed).fit(train).transform(sided.select(*PAIR, "user", "item").distinct())
     .select(*PAIR, F.col("prediction").cast("double").alias("prediction")).write.parquet(f"{out}/predictions"))
    scored = join_predictions(sided, spark.read.parquet(f"{out}/predictions"), PAIR).join(
        train.groupBy("item_id").agg(F.avg("rating").alias("mean")), "item_id")

    def squared(guess: str) -> F.Column:
        return F.avg(F.pow(F.col("rating") - F.col(guess), 2))

    errors = scored.groupBy("item_id", "side").agg(
        F.count("*").alias("n"), squared("prediction").alias("mse"), squared("mean").alias("baseline_mse"))
    totals = {row["side"]: row for row in errors.groupBy("side").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mse")) / F.sum("n")).alias("mse")).collect()}
    write_report(spark, f"{out}/figures", {
        **{f"{side}_mse": totals[side]["mse"] if side in totals else None for side in ("train", "test")},
        "dropped": later.count() - (totals["test"]["n"] if "test" in totals else 0)})
    return errors


def dashboard_scoreboard(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Every dashboard's mean over each operator's latest rating; of equal times the higher rating counts.

    The current ratings are written as a table, one row per operator and dashboard.
    """
    target = target or run_folder(spark, "current_ratings")
    write_version(dedupe_by(_ratings(spark, sf_dir), PAIR, ["rated_at", "rating"], last=True), target)
    return read_latest_version(spark, target).groupBy("item_id").agg(
        F.count("*").alias("raters"), F.avg("rating").alias("mean_rating"))


def affinity_rules(baskets: DataFrame, items: str, least_support: tuple[int, int], least_confidence: tuple[int, int]) -> DataFrame:
    """Rules from a set of items to one more: ``antecedent, consequent, n, confidence, lift``.

    ``items`` holds a basket's different items.  The limits are fractions (numerator, denominator) and
    compare exactly.  Frequent sets come from FP-growth, which deals its prefix trees by item; rules then
    join every set with itself less one item.
    """
    total = baskets.count()
    # Slightly too many sets are asked for, because the limit given here is rounded.
    support = least_support[0] / least_support[1]
    sets = (FPGrowth(itemsCol=items, minSupport=support * (1 - 1e-9)).fit(baskets).freqItemsets
            .where(F.col("freq") * least_support[1] >= F.lit(total * least_support[0]))
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("n")))
    rules = sets.where(F.size("items") > 1).select("n", "items", F.explode("items").alias("consequent")).select(
        "n", "consequent", F.array_remove("items", F.col("consequent")).alias("items"))
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("n").alias("having"))
    return (rules.join(sets.withColumnRenamed("n", "base"), "items").join(single, "consequent")
            .where(F.col("n") * least_confidence[1] >= F.col("base") * least_confidence[0])
            .select(F.array_join(F.transform("items", lambda item: item.cast("string")), ",").alias("antecedent"), "consequent", "n",
                    (F.col("n") / F.col("base")).alias("confidence"),
                    (F.col("n") / F.col("base") * F.lit(total) / F.col("having")).alias("lift")))


def dashboard_affinity_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which dashboards the users of others use too: in a fifth of all baskets, and four times out of five."""
    baskets = _ratings(spark, sf_dir).groupBy("user_id").agg(F.collect_set("item_id").alias("items"))
    return affinity_rules(baskets, "items", (1, 5), (4, 5))


# Reference SQL (DuckDB dialect) -----------------------------------------------------

DASHBOARD_SCOREBOARD_SQL = """
SELECT item_id, count(*) AS raters, avg(rating) AS mean_rating
FROM (SELECT item_id, rating FROM ratings
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1)
GROUP BY item_id
"""
