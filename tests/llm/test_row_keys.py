"""Stages that filter rows keep every column as it was.  The rows are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetops.llm import words
from fleetops.llm.decontamination import index_shard, remove_contaminated
from fleetops.llm.ngram_join import keep_one_of_each


def test_columns_with_the_name_of_the_row_number_stay(spark):
    rows = spark.createDataFrame([(1, "one two three four five six", "x", 7), (2, "one two three four five six", "y", 8),
                                  (3, "other", "z", 9)], "doc_id long, text string, row_key string, _ROW_KEY int")
    passage = spark.createDataFrame([("b", "other")], "item_id string, text string")
    kept = keep_one_of_each(spark, rows)
    assert sorted(map(tuple, kept.collect())) == [(1, "one two three four five six", "x", 7), (3, "other", "z", 9)]
    assert [tuple(row) for row in remove_contaminated(spark, kept, passage).collect()] == [
        (1, "one two three four five six", "x", 7)]


@pytest.mark.parametrize("known", [words.KNOWN_KEYS, 3])
def test_filters_never_shuffle_whole_texts(spark, monkeypatch, known):
    monkeypatch.setattr(words, "KNOWN_KEYS", known)
    texts = [f"text {at} has some words of its own{at} and more{at}" for at in range(20)]
    rows = spark.createDataFrame([(at, text, copy) for copy in "xy" for at, text in enumerate(texts)],
                                 "doc_id long, text string, source string").repartition(4)
    passages = spark.createDataFrame([(at, texts[at]) for at in range(10)], "item_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Many copies take more room than a join sends to every task by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_one_of_each(spark, rows)
        clean = remove_contaminated(spark, spark.createDataFrame(kept.collect(), kept.schema), passages)
        for result in (kept, clean):
            assert "Exchange hashpartitioning" not in result._jdf.queryExecution().executedPlan().toString()
        assert sorted(row["doc_id"] for row in kept.collect()) == list(range(20))
        assert sorted(row["doc_id"] for row in clean.collect()) == list(range(10, 20))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_an_index_shard_takes_little_memory():
    chance = np.random.default_rng(1)
    found = [chance.integers(0, 50_000, 1000).astype(np.uint64) for _ in range(500)]
    # Modules that the first call loads do not count.
    index_shard("first", [0], [found[0]])
    tracemalloc.start()
    try:
        shard = index_shard("a", list(range(500)), found)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shard.num_rows == 1
    assert peak < 30 * 500_000


def test_whole_texts_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(24, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    remove_contaminated(spark, texts, spark.createDataFrame([(1, "other")], "item_id long, text string"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    found = [row["size"] for row in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 24_000_000
    assert max(found) < 2 * words.BATCH_BYTES
