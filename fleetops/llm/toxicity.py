"""Toxicity scores from the nearest labelled examples.

Examples and texts are TF-IDF vectors over the openings of all their words.  A
term's weight grows with how much its presence tells about the label (the root
of its log-likelihood ratio); by TF-IDF alone, the many ordinary words of a text
outweigh a few insults.  An inverted index holds the examples of every term, so
the cosines are exact.  The votes of the k nearest, weighted by closeness and by
how many labelled rows each example stands for, give the score; the nearest
toxic example is the evidence.  The few terms that most examples have make up most
of the work, so a matrix product takes them for many texts at once.

The classifier learns from a bounded sample (``per_label`` rows a label),
whatever the table's size; every text is scored whole.  Defined results: a text
without any known term (null and empty ones included) gets the toxic share of
the labelled rows.  Without labelled rows every score is 0.  A document with
conflicting labels counts as toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetops.llm.words import frees_memory, id_bucket, raw_text, read_table, small_batches

GRAM = 5
WORD = re.compile(r"[^\W\d_]+")
#: The terms of the most examples, whose values also lie in a matrix.
COMMON_TERMS = 512
#: Texts that are compared with the examples at once.
TEXTS = 64
#: More than twice the error of a single-precision sum over the common terms.
ROUNDING = 1e-4


@dataclass
class ExampleIndex:
    """The labelled examples of every term, with the term's part of their unit vectors."""

    terms: dict[str, int]
    weights: np.ndarray  # of every term
    starts: np.ndarray  # where each term's examples begin
    examples: np.ndarray
    values: np.ndarray
    toxic: np.ndarray
    rows: np.ndarray  # labelled rows that an example stands for
    ids: np.ndarray
    prior: float  # toxic share of the labelled rows

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """The row of each common term, -1 for others, and the matrix of these rows: a term's value in every example."""
        most = np.argsort(-np.diff(self.starts), kind="stable")[:COMMON_TERMS]
        rows = np.full(len(self.starts) - 1, -1)
        rows[most] = np.arange(len(most))
        values = np.zeros((len(most), len(self.ids)), np.float32)
        for row, term in enumerate(most):
            listed = slice(self.starts[term], self.starts[term + 1])
            values[row, self.examples[listed]] = self.values[listed]
        return rows, values

    def query(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text and their part of its unit vector."""
        found = grams(text)
        terms = np.array([self.terms.get(gram, -1) for gram in found], np.int64)
        counts = np.fromiter(found.values(), np.int64, len(found))[terms >= 0]
        terms = terms[terms >= 0]
        weights = (1 + np.log(counts)) * self.weights[terms]
        return terms, weights / max(np.linalg.norm(weights), 1e-9)

    def nearest(self, texts: Iterable[str], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the k examples with the largest cosines, ties to the lower position.

        Most of a text are common terms, so a matrix product finds their part of all cosines, in single
        precision.  Examples that can be among the best k in spite of its rounding get exact cosines.
        """
        rows, values = self.common
        queries = [self.query(text) for text in texts]
        weights = np.zeros((len(queries), len(values)), np.float32)
        for at, (terms, query) in enumerate(queries):
            is_common = rows[terms] >= 0
            weights[at, rows[terms[is_common]]] = query[is_common]
        for (terms, query), rough in zip(queries, weights @ values):
            is_common = rows[terms] >= 0
            rare = np.flatnonzero(~is_common)
            first, last = self.starts[terms[rare]], self.starts[terms[rare] + 1]
            sizes = last - first
            listed = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            owner, examples = np.repeat(rare, sizes), self.examples[listed]
            parts = self.values[listed] * query[owner]
            rough = rough + np.bincount(examples, parts, len(rough))
            least = np.partition(rough, -k)[-k] - ROUNDING if len(rough) > k else 0
            near = np.flatnonzero((rough >= least) & (rough > 0))
            exact = np.zeros((len(terms), len(near)))
            exact[is_common] = values[np.ix_(rows[terms[is_common]], near)] * query[is_common, None]
            column = np.full(len(rough), -1)
            column[near] = np.arange(len(near))
            chosen = np.flatnonzero(column[examples] >= 0)
            exact[owner[chosen], column[examples[chosen]]] = parts[chosen]
            cosines = exact.sum(0)
            best = np.argsort(-cosines, kind="stable")[:k]
            yield near[best], cosines[best]


def grams(text: str) -> Counter[str]:
    """The openings of a text's words, which survive endings and inflection."""
    return Counter([word[:GRAM] for word in WORD.findall(text.lower())])


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` documents a label, in hash order: ``doc_id, toxic, weight, text``."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg((F.max(F.col("toxic").cast("int")) > 0).cast("int").alias("toxic")))
    # Every partition hands on its own first rows only.
    first = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
             for toxic in (0, 1)]
    totals = known.groupBy("toxic").agg(F.count("*").alias("total"))
    chosen = (
        first[0].unionByName(first[1]).join(F.broadcast(totals), "toxic")
        .withColumn("weight", F.greatest(F.lit(1.0), F.col("total") / per_label)))
    # At most per_label rows a label, so this side always fits a broadcast.
    return (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen.select("doc_id", "toxic", "weight")), "doc_id")
        .where(F.col("text").isNotNull()))


def label_evidence(toxic_with: np.ndarray, clean_with: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """The log-likelihood ratio of each term's presence and the label, from counts of texts."""
    share, having = toxic / max(toxic + clean, 1), toxic_with + clean_with
    total = np.zeros(len(having))
    for seen, expected in (
        (toxic_with, having * share), (clean_with, having * (1 - share)),
        (toxic - toxic_with, (toxic + clean - having) * share),
        (clean - clean_with, (toxic + clean - having) * (1 - share)),
    ):
        total += np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0)
    return 2 * np.maximum(total, 0)


def fit_examples(documents: DataFrame, labels: DataFrame, per_label: int = 3000) -> ExampleIndex:
    """Learn from at most ``per_label`` documents of each label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grams(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].cast(pa.int64()), "toxic": batch["toxic"], "weight": batch["weight"],
                "code": batch["code"], "terms": pa.array([list(one) for one in found], pa.list_(pa.string())),
                "counts": pa.array([list(one.values()) for one in found], pa.list_(pa.int32()))})

    rows = (labelled_sample(documents, labels, per_label)
            .select("doc_id", "toxic", "weight", "text", F.xxhash64("text").alias("code"))
            .mapInArrow(count, "doc_id long, toxic int, weight double, code long, terms array<string>, counts array<int>")
            .toArrow().sort_by([("doc_id", "ascending"), ("code", "ascending")]).combine_chunks())
    toxic, weight = rows["toxic"].to_numpy() > 0, rows["weight"].to_numpy()
    coded = pc.list_flatten(rows["terms"]).combine_chunks().dictionary_encode()
    term, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    owner = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy())
    # Copies of a text tell no more than one.
    once = np.zeros(len(rows), bool)
    once[np.unique(rows["code"].to_numpy(), return_index=True)[1]] = True
    having = [np.bincount(term[(once & kind)[owner]], minlength=len(names)) for kind in (toxic, ~toxic)]
    evidence = label_evidence(*having, int((once & toxic).sum()), int((once & ~toxic).sum()))
    weights = (np.log((1 + once.sum()) / (1 + having[0] + having[1])) + 1) * np.sqrt(evidence)
    values = (1 + np.log(pc.list_flatten(rows["counts"]).to_numpy())) * weights[term]
    values /= np.maximum(np.sqrt(np.bincount(owner, values ** 2, len(rows))), 1e-9)[owner]
    order = np.argsort(term, kind="stable")
    return ExampleIndex(
        {name: at for at, name in enumerate(names)}, weights, np.searchsorted(term[order], np.arange(len(names) + 1)),
        owner[order].astype(np.int32), values[order].astype(np.float32), toxic.astype(float), weight,
        rows["doc_id"].to_numpy(), float((toxic * weight).sum() / weight.sum()) if len(rows) else 0.0)


def toxicity_of(index: ExampleIndex, k: int = 15, doubt: float = 0.25) -> Callable[[Column], Column]:
    """A column function from text bytes to ``struct<score, evidence>``.

    ``doubt`` is the weight of the prior against the neighbours' votes.
    """

    @pandas_udf("score double, evidence long")
    @frees_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, evidence = np.full(len(batch), index.prior), [None] * len(batch)
            found = (one for first in range(0, len(batch), TEXTS) for one in index.nearest(
                (raw.decode("utf-8", "replace") if raw else "" for raw in batch.iloc[first:first + TEXTS]), k))
            for row, (near, cosines) in enumerate(found):
                votes = cosines / (1.0001 - np.minimum(cosines, 1)) ** 0.5 * index.rows[near]
                scores[row] = ((votes * index.toxic[near]).sum() + doubt * index.prior) / (votes.sum() + doubt)
                bad = near[index.toxic[near] > 0]
                evidence[row] = int(index.ids[bad[0]]) if len(bad) else None
            yield pd.DataFrame({"score": np.clip(scores, 0, 1), "evidence": pd.array(evidence, "Int64")})

    return score


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labels."""
    small_batches(spark)
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    score = toxicity_of(fit_examples(documents, labels.where(id_bucket("doc_id", 5) != 0)))
    return (
        documents.select("doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), score(raw_text()).alias("found"))
        .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                F.col("found.evidence").alias("evidence_doc_id")))


def keep_civil(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half; the others are rejected."""
    small_batches(documents.sparkSession)
    score = toxicity_of(fit_examples(documents, labels))
    return documents.where(score(raw_text())["score"] < 0.5)
