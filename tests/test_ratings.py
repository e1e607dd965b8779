"""Dashboard ratings: current scores, affinity rules and errors by dashboard."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from fleetops.plans import ratings
from fleetops.sources.tables import RATINGS
from tests.oracle import check_against_sql

T0 = dt.datetime(2026, 2, 1)


def test_latest_rating_counts_and_ties_go_up(spark, scratch):
    # Made-up ratings.
    rows = [(1, 7, 5.0, T0), (1, 7, 2.0, T0 + dt.timedelta(1)), (1, 7, 3.0, T0 + dt.timedelta(1)), (2, 7, 4.0, T0), (2, 7, 4.0, T0)]
    spark.createDataFrame(rows, RATINGS).write.parquet(f"{scratch}/ratings.parquet")
    found = ratings.dashboard_scoreboard(spark, scratch)
    assert [tuple(row) for row in found.collect()] == [(7, 2, 3.5)]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_scoreboard_against_reference_sql(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    check_against_sql(ratings.dashboard_scoreboard(spark, sf_dir), ratings.DASHBOARD_SCOREBOARD_SQL, sf_dir)


def test_rules_of_every_length_match_brute_force(spark):
    # Made-up baskets: 20 of them, so that several sets lie exactly on the limits of 4 baskets and 4 in 5.
    baskets = [{1, 2, 3, 10}] * 4 + [{1, 2}] * 1 + [{3, 10, 4}] * 3 + [{4}] * 5 + [{2, 5, 10}] * 4 + [{5}] * 1 + [{6}] * 2
    counts = defaultdict(int)
    for basket in baskets:
        for size in range(1, 5):
            for found in combinations(sorted(basket), size):
                counts[found] += 1
    want = {}
    for found, n in counts.items():
        for item in found if len(found) > 1 else ():
            rest = tuple(one for one in found if one != item)
            if 5 * n >= len(baskets) and 5 * n >= 4 * counts[rest]:
                want[",".join(map(str, rest)), item] = (n, n / counts[rest], n / counts[rest] * len(baskets) / counts[item,])
    table = spark.createDataFrame([(sorted(basket),) for basket in baskets], "items array<long>")
    got = {(r.antecedent, r.consequent): (r.n, r.confidence, r.lift)
           for r in ratings.affinity_rules(table, "items", (1, 5), (4, 5)).collect()}
    assert got.keys() == want.keys() and any("," in rule[0] for rule in got)
    assert all(got[rule] == pytest.approx(want[rule]) for rule in want)
    assert ratings.affinity_rules(table.limit(0), "items", (1, 5), (4, 5)).count() == 0


def test_each_rating_meets_the_prediction_of_its_pair(spark, sf_dir, scratch):
    errors = ratings.recommender_error_by_dashboard(spark, sf_dir, out=scratch).collect()
    rows = [tuple(row) for row in spark.read.parquet(f"{sf_dir}/ratings.parquet").select(
        "user_id", "item_id", "rating", "rated_at").collect()]
    cutoff = ratings.RATING_CUTOFF.replace(tzinfo=None)
    guess = {tuple(row)[:2]: row.prediction for row in spark.read.parquet(f"{scratch}/predictions").collect()}
    train = [row for row in rows if row[3] < cutoff]
    users, items = {row[0] for row in train}, defaultdict(list)
    for row in train:
        items[row[1]].append(row[2])
    squares = defaultdict(list)
    dropped = 0
    for user, item, rating, at in rows:
        if at >= cutoff and (user not in users or item not in items):
            dropped += 1
            continue
        mean = sum(items[item]) / len(items[item])
        squares[item, "train" if at < cutoff else "test"].append(((rating - guess[user, item]) ** 2, (rating - mean) ** 2))
    want = {key: (len(found), *(sum(column) / len(found) for column in zip(*found))) for key, found in squares.items()}
    got = {(r.item_id, r.side): (r.n, r.mse, r.baseline_mse) for r in errors}
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key], abs=1e-9) for key in want)
    figures = {r.figure: r.value for r in spark.read.parquet(f"{scratch}/figures").collect()}
    assert figures["dropped"] == dropped
    learnt = [r for r in errors if r.side == "train"]
    assert sum(r.n * r.mse for r in learnt) < sum(r.n * r.baseline_mse for r in learnt)
