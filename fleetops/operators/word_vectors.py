"""Word vectors from counts of neighbouring words, computed as joins and aggregates.

A word's vector is the average of its neighbours' vectors, so words with like neighbours get like
vectors.  Starting from random vectors, a few rounds of averaging converge to the main directions
in which neighbourhoods differ.  After each round the vectors are centred and made orthogonal, for which only
sums as large as a vector reach the driver.  The vocabulary and its vectors stay tables throughout.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetops.session import run_folder

WINDOW = 5
ROUNDS = 6


def neighbour_counts(texts: DataFrame, tokens: str = "tokens", window: int = WINDOW) -> DataFrame:
    """``word, other, n``: how often two words stand within ``window`` places of each other, in both orders."""
    words = F.col(tokens)

    def apart(away: int) -> Column:
        return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - away, F.lit(0))), lambda word, at: F.struct(
            word.alias("word"), F.get(words, at + away).alias("other")))

    pairs = F.flatten(F.array(*map(apart, range(1, window + 1))))
    counted = texts.select(F.inline(pairs)).groupBy("word", "other").agg(F.count("*").alias("n"))
    return counted.unionByName(counted.select(F.col("other").alias("word"), F.col("word").alias("other"), "n"))


def _orthogonal(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors with mean 0, variance 1 and no correlation, where words count by ``weight``."""
    values = [F.col("vector")[at] for at in range(size)]
    sums = vectors.agg(
        F.sum("weight"), *(F.sum(F.col("weight") * value) for value in values),
        *(F.sum(F.col("weight") * one * other) for one in values for other in values)).first()
    if not sums[0]:
        return vectors
    mean = np.array(sums[1:size + 1]) / sums[0]
    spread = np.array(sums[size + 1:]).reshape(size, size) / sums[0] - np.outer(mean, mean)
    lengths, axes = np.linalg.eigh(spread)
    # Directions without any spread, as in very small vocabularies, become zero.
    turn = axes * np.where(lengths > 1e-12, 1 / np.sqrt(np.maximum(lengths, 1e-12)), 0)
    turned = [sum((value - float(mean[at])) * float(turn[at, to]) for at, value in enumerate(values)) for to in range(size)]
    return vectors.select("word", "weight", F.array(*turned).alias("vector"))


def learn_word_vectors(texts: DataFrame, size: int, seed: int = 1, tokens: str = "tokens") -> DataFrame:
    """``word, weight, vector`` of every word that has a neighbour."""
    spark = texts.sparkSession
    folder = run_folder(spark, "word-vectors")
    neighbour_counts(texts, tokens).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    vectors = pairs.groupBy("word").agg(F.sum("n").alias("weight")).withColumn("vector", F.array(*(
        F.xxhash64("word", F.lit(seed), F.lit(at)) / float(2 ** 63) for at in range(size))))
    for number in range(ROUNDS):
        known = vectors.select(F.col("word").alias("other"), "vector")
        moved = pairs.join(known, "other").groupBy("word").agg(
            F.sum("n").alias("weight"), F.array(*(F.sum(F.col("n") * F.col("vector")[at]) / F.sum("n") for at in range(size))).alias("vector"))
        moved.write.parquet(f"{folder}/round={number}")
        vectors = _orthogonal(spark.read.parquet(f"{folder}/round={number}"), size)
    return vectors


def mean_vectors(texts: DataFrame, vectors: DataFrame, key: str, size: int, tokens: str = "tokens") -> DataFrame:
    """``key, embedding``: the sum of each text's word vectors divided by its number of tokens; unknown words are zero."""
    sums = (texts.select(key, F.explode(tokens).alias("word")).join(vectors.select("word", "vector"), "word").groupBy(key)
            .agg(F.array(*(F.sum(F.col("vector")[at]) for at in range(size))).alias("total")))
    return texts.select(key, F.size(tokens).alias("count")).join(sums, key, "left").select(
        key, F.coalesce(F.transform("total", lambda value: value / F.col("count")),
                        F.array_repeat(F.lit(0.0), size)).alias("embedding"))
