"""Benchmark decontamination with a distributed positional inverted index.

``build_index`` stores the postings of every word of every document, in shards
of about ``SHARD_WORDS`` words.  A shard is one row: its documents, and per word
hash the places where it stands.  ``search_index`` sends the benchmark's
windows to every shard.  A window is matched from its rarest word on: the
places of the other words, moved back by their offsets, are intersected until
only exact occurrences are left.  Items whose rarest words stand close together
without an exact match are reported as near matches.

The benchmark is the only thing that is copied to every task; it is searched in
blocks of at most ``BLOCK_WORDS`` words, so its size never exceeds that bound.

Defined results: null and empty texts have no words and match nothing.
Repeated documents are judged one by one; items with equal texts all match.
Items without an id count as matches, but there is no id to list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.llm.words import alnum_words, frees_memory, free_name, raw_text, read_table, small_batches, without_keys, written_keys
from fleetops.session import run_folder

WINDOW = 10
SHARD_WORDS = 2_000_000
BLOCK_WORDS = 1_000_000
#: Near matches: this many of an item's rarest words within its own length.
NEAR_WORDS = 4

SHARD_SCHEMA = ("shard string, doc_ids array<long>, doc_starts array<long>, terms binary, term_starts binary, "
                "places binary")
FOUND_SCHEMA = ("shard string, position int, doc_id long, n_words long, hits array<int>, "
                "items array<string>, near_items array<string>")


def hashed_words(raw: bytes | None) -> np.ndarray:
    words = alnum_words(raw)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def index_shard(name: str, ids: list[int], words: list[np.ndarray]) -> pa.RecordBatch:
    """The postings of documents with these word hashes.  ``words`` is emptied, as memory holds them only once."""
    # One place is left free between documents, so that no window spans two.
    lengths = [len(found) for found in words]
    starts = np.cumsum([0] + [length + 1 for length in lengths])
    hashes = np.concatenate(words)
    words.clear()
    order = np.argsort(hashes, kind="stable").astype(np.int32)
    hashes = hashes[order]
    first = np.flatnonzero(np.append(len(hashes) > 0, hashes[1:] != hashes[:-1]))
    terms, term_starts = hashes[first].tobytes(), np.append(first, len(hashes)).astype(np.int64).tobytes()
    del hashes, first
    places = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    places += np.arange(len(places), dtype=np.int32)
    return pa.record_batch({
        "shard": [name],
        "doc_ids": pa.array([ids], pa.list_(pa.int64())),
        "doc_starts": pa.array([starts.tolist()], pa.list_(pa.int64())),
        "terms": [terms],
        "term_starts": [term_starts],
        "places": [places[order].tobytes()],
    })


def build_index(documents: DataFrame, folder: str) -> None:
    """Write the index of ``doc_id, text`` to ``folder``, one row per shard."""

    @frees_memory
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId(), 0
        ids, words, size = [], [], 0
        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                words.append(hashed_words(raw.as_py()))
                size += len(words[-1]) + 1
                if size >= SHARD_WORDS:
                    yield index_shard(f"{task}-{count}", ids, words)
                    count += 1
                    ids, words, size = [], [], 0
        if ids:
            yield index_shard(f"{task}-{count}", ids, words)

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text"))
     .mapInArrow(write, SHARD_SCHEMA).write.parquet(folder))


@dataclass
class Shard:
    """A shard's postings; places count through all its documents."""

    name: str
    doc_ids: list[int]
    doc_starts: np.ndarray
    terms: np.ndarray
    term_starts: np.ndarray
    places: np.ndarray

    def postings(self, word: np.uint64) -> np.ndarray:
        at = int(np.searchsorted(self.terms, word))
        if at == len(self.terms) or self.terms[at] != word:
            return self.places[:0]
        return self.places[self.term_starts[at]:self.term_starts[at + 1]]

    def frequencies(self, words: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, self.term_starts[at + 1] - self.term_starts[at], 0)

    def phrase(self, words: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Where the words stand consecutively."""
        order = np.argsort(frequencies, kind="stable")
        starts = self.postings(words[order[0]]) - order[0]
        for offset in order[1:]:
            if not len(starts):
                break
            starts = starts[contains(self.postings(words[offset]), starts + offset)]
        return starts

    def near(self, words: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Places of the item's rarest word with its next rarest ones within the item's length."""
        rarest = np.argsort(frequencies, kind="stable")[:NEAR_WORDS]
        places = self.postings(words[rarest[0]])
        for other in rarest[1:]:
            if not len(places):
                break
            listed = self.postings(words[other])
            low = np.searchsorted(listed, places - len(words))
            places = places[low < np.searchsorted(listed, places + len(words), side="right")]
        return places

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, places, side="right") - 1


def contains(listed: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.searchsorted(listed, wanted)
    return (at < len(listed)) & (listed[np.minimum(at, len(listed) - 1)] == wanted)


def search_shard(shard: Shard, items: list[tuple[str | None, np.ndarray]]) -> pa.RecordBatch:
    """Per document of the shard, its matches in the columns of ``FOUND_SCHEMA``."""
    covered = np.zeros(int(shard.doc_starts[-1]) + 1, np.int64)
    exact: list[set] = [set() for _ in shard.doc_ids]
    close: list[set] = [set() for _ in shard.doc_ids]
    for item_id, words in items:
        frequencies, width = shard.frequencies(words), min(WINDOW, len(words))
        for start in range(len(words) - width + 1):
            seen = frequencies[start:start + width]
            if seen.all():
                found = shard.phrase(words[start:start + width], seen)
                np.add.at(covered, found, 1)
                np.add.at(covered, found + width, -1)
                for document in np.unique(shard.document(found)) if item_id is not None else ():
                    exact[document].add(item_id)
        known = frequencies > 0
        if item_id is not None and known.sum() >= NEAR_WORDS:
            for document in np.unique(shard.document(shard.near(words[known], frequencies[known]))):
                close[document].add(item_id)
    places = np.flatnonzero(np.cumsum(covered) > 0)
    owners = shard.document(places)
    hits = np.split(places - shard.doc_starts[owners], np.searchsorted(owners, np.arange(1, len(shard.doc_ids))))
    return pa.record_batch({
        "shard": [shard.name] * len(shard.doc_ids),
        "position": pa.array(range(len(shard.doc_ids)), pa.int32()),
        "doc_id": pa.array(shard.doc_ids, pa.int64()),
        "n_words": pa.array(np.diff(shard.doc_starts) - 1, pa.int64()),
        "hits": pa.array([found.tolist() for found in hits], pa.list_(pa.int32())),
        "items": pa.array([sorted(found) for found in exact], pa.list_(pa.string())),
        "near_items": pa.array([sorted(found) for found in close], pa.list_(pa.string()))})


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """The benchmark's items ``item_id, text`` in blocks of at most ``BLOCK_WORDS`` words."""
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), raw_text().alias("text"))
    for row in items.toLocalIterator():
        words = hashed_words(row["text"])
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        if len(words):
            block.append((row["item_id"], words))
            size += len(words)
    yield block


def search_index(spark: SparkSession, folder: str, benchmark: DataFrame) -> DataFrame:
    """All documents of an index with the places and items of their matches."""

    def searched(items: list[tuple[str | None, np.ndarray]]) -> DataFrame:
        @frees_memory
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    row = batch.slice(at, 1).to_pylist()[0]
                    yield search_shard(Shard(
                        row["shard"], row["doc_ids"], np.array(row["doc_starts"], np.int64),
                        np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["term_starts"], np.int64),
                        np.frombuffer(row["places"], np.int32)), items)

        return spark.read.schema(SHARD_SCHEMA).parquet(folder).mapInArrow(search, FOUND_SCHEMA)

    parts = [searched(items) for items in item_blocks(benchmark)]
    if len(parts) == 1:
        return parts[0]

    def joined(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(column))).alias(column)

    return (
        reduce(DataFrame.unionAll, parts).groupBy("shard", "position")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
             joined("hits"), joined("items"), joined("near_items")))


def contaminated_documents(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Index ``doc_id, text`` in a new shared folder and search it for the benchmark."""
    small_batches(spark)
    folder = run_folder(spark, "word-positions")
    build_index(documents, folder)
    return search_index(spark, folder, benchmark)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark."""
    found = contaminated_documents(spark, read_table(spark, folder, "documents"),
                                   read_table(spark, folder, "benchmark"))
    near = F.size(F.array_except("near_items", "items")).cast("long")
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), near.alias("n_near_items"))


def remove_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window; the others are rejected.  Texts are known by 64-bit hashes."""
    key = free_name(documents, "text_key")
    rows = documents.withColumn(key, F.xxhash64(raw_text()))
    found = contaminated_documents(spark, rows.select(F.col(key).alias("doc_id"), "text"), benchmark)
    hit = found.where(F.size("hits") > 0).select(F.col("doc_id").alias(key)).distinct()
    return without_keys(rows, key, written_keys(spark, hit)).select(documents.columns)
