"""Hard negatives against all scores.  The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetops.llm import hard_negatives
from fleetops.llm.hard_negatives import HyperplaneTree, lifted, mine_hard_negatives

ROWS = "id long, label long, vector array<double>, leaf int"


def plain(rows, step, positives=5, negatives=3):
    ids, labels = (np.array([row[at] for row in rows]) for at in (0, 1))
    width = max(len(row[2]) for row in rows)
    vectors = np.array([row[2] + [0] * (width - len(row[2])) for row in rows])
    found = []
    for at in np.flatnonzero(ids % step == 0):
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        for near in [one for one in order if labels[one] == labels[at] and ids[one] != ids[at]][:positives]:
            hard = [one for one in order if labels[one] != labels[at]
                    and 50 * scores[near] <= 100 * scores[one] <= 95 * scores[near]][:negatives]
            found += [(ids[at], ids[near], rank, ids[one], scores[near], scores[one]) for rank, one in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("copies", [1, 400])
def test_equals_all_scores_with_a_deep_tree(spark, monkeypatch, copies):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 300)
    chance = np.random.default_rng(4)
    centres = chance.normal(0, 60, (12, 6))
    vectors = np.floor(centres[np.arange(900) % 12] + chance.normal(0, 9, (900, 6)))
    vectors[100:100 + copies] = vectors[100]
    rows = [(at, int(at // 3 % 4), vectors[at].tolist(), 0) for at in range(900)]
    found = mine_hard_negatives(spark, spark.createDataFrame(rows, ROWS), F.col("id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 20)


def test_rings_skip_far_subtrees():
    chance = np.random.default_rng(4)
    rows = np.repeat(chance.normal(0, 100, (8, 5)), 50, 0) + chance.normal(0, 1, (400, 5))
    radius = float(np.sqrt((rows * rows).sum(1).max()))
    tree = HyperplaneTree(rows, radius, 2)
    leaves, seen = tree.place(lifted(rows, radius))
    for number, child, least, greatest in seen:
        tree.nodes[number].least[:, child], tree.nodes[number].greatest[:, child] = least, greatest
    scores = rows[:1] @ rows.T
    best = np.sort(scores[0])[-5:]
    reached = {leaf for leaf, at in tree.reach(rows[:1], best[:1][None], best[-1:][None]) if len(at)}
    assert set(leaves[scores[0] >= best[0]]) <= reached and len(reached) < tree.leaves / 2


def test_odd_rows(spark):
    rows = [(0, 1, [3.0, 4.0], 0), (1, 1, [3.0, 4.0, 0.0], 0), (2, 2, [2.0, 3.0], 0), (2, 2, [2.0, 3.0], 0),
            (3, 2, [], 0), (4, 2, [3.0, 4.0], 0)]
    odd = [(5, None, [9.0], 0), (6, 2, None, 0), (7, 2, [None, 3.0], 0), (8, 2, [float("nan"), 3.0], 0),
           (9, 2, [float("inf")], 0), (None, 2, [2.0, 3.0], 0)]
    table = spark.createDataFrame(rows + odd, ROWS)
    found = sorted(map(tuple, mine_hard_negatives(spark, table, F.col("id") % 50 == 0).collect()))
    assert found == plain(rows, 50) == [(0, 1, 1, 2, 25, 18), (0, 1, 2, 2, 25, 18)]
    assert mine_hard_negatives(spark, table.limit(0), F.col("id") % 50 == 0).count() == 0
    assert mine_hard_negatives(spark, spark.createDataFrame(odd, ROWS), F.col("id") > 0).count() == 0
