"""Clean a document table for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; ``run`` writes every result as Parquet to a new shared
folder and hands what it reads back to the next step.  All but the last step
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetops.llm import decontamination, language_id, ngram_join, packing, toxicity
from fleetops.session import run_folder


def identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is clear."""
    return language_id.keep_identified(docs)


def civil_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are not toxic."""
    return toxicity.keep_civil(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each(spark, docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    return decontamination.remove_contaminated(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("language identification", identified_languages),
    ("toxicity", civil_texts),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", unseen_benchmarks),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        target = run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
