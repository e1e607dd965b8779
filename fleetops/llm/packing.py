"""Packing tokenised documents into fixed-length sequences with a grouping genetic algorithm.

A packing is a set of bins.  Crossover injects whole well-filled bins of one
parent into the other, removes the bins that hold the same pieces again, and
puts the displaced pieces back by best fit.  Pieces are dealt into groups of
about ``GROUP_PIECES``; several islands evolve packings of each group apart, and
between epochs every island receives its neighbour's best one.  A group is done
once it uses as few sequences as its tokens allow.  The emptiest sequences of
all groups are then packed again together.

Defined results: a null or empty text is the end token alone.  Longer documents
than a sequence are cut into full pieces and a rest.  Repeated documents are
packed one by one.
"""

from __future__ import annotations

import bisect
import os
import random
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetops.llm.words import coded_words, frees_memory, hashed, raw_text, read_table, small_batches, text_runs
from fleetops.session import run_folder

LENGTH = 4096
END_ID = 1
GROUP_PIECES = 4000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6
#: Distinct words whose ids a Python process remembers.
REMEMBERED_WORDS = 1_000_000
#: Words encoded at once; the tokenizer's results take far more memory than the ids.
ENCODED_WORDS = 2000
#: How control strings begin.
CONTROL = "<|"
#: How the vocabulary ends the last token of a word.
WORD_END = "</w>"

Packing = list[list[int]]


class WordTokenizer:
    """Token ids of whole texts, from the remembered ids of their words.

    The vocabulary lower-cases text and never joins characters across white
    space, so the ids of a text are those of its words in turn.  Texts with a
    control string such as ``<|endoftext|>``, which is one token, are encoded whole.
    Words are known by 64-bit hashes, and their ids lie in one array: a few dozen
    bytes a word, because Python processes outlive their tasks.
    """

    def __init__(self, path: str) -> None:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.codes, self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word.  Words of ASCII letters are one text, which takes half the time of as many texts."""
        found, plain = [np.empty(0, np.uint32)] * len(words), [at for at, word in enumerate(words) if word.isalpha()]
        if plain:
            text = b" ".join([words[at] for at in plain]).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(plain):
                for at, begin, end in zip(plain, [0, *ends[:-1].tolist()], ends.tolist()):
                    found[at] = ids[begin:end]
            else:
                plain = []
        others = sorted(set(range(len(words))).difference(plain))
        listed = self.tokenizer.encode_batch_fast([words[at].decode("utf-8", "replace") for at in others], add_special_tokens=False)
        for at, one in zip(others, listed):
            found[at] = np.array(one.ids, np.uint32)
        return found

    def word_ids(self, words: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it each word's ids start and how many they are."""
        at = np.minimum(np.searchsorted(self.codes, codes), max(len(self.codes) - 1, 0))
        known = self.codes[at] == codes if len(self.codes) else np.zeros(len(words), bool)
        new, found = np.flatnonzero(~known), []
        for first in range(0, len(new), ENCODED_WORDS):
            found += self.encode_words([words[one] for one in new[first:first + ENCODED_WORDS]])
        ids = np.concatenate([self.ids, *found])
        starts, sizes = np.empty(len(words), np.int32), np.empty(len(words), np.int32)
        if len(self.codes):
            starts[known], sizes[known] = self.starts[at[known]], self.sizes[at[known]]
        sizes[new] = [len(one) for one in found]
        starts[new] = len(self.ids) + np.cumsum(sizes[new]) - sizes[new]
        if len(new) and len(self.codes) + len(new) <= REMEMBERED_WORDS:
            order = np.argsort(np.concatenate([self.codes, codes[new]]), kind="stable")
            self.codes, self.starts, self.sizes = (
                np.concatenate(parts)[order] for parts in (
                    (self.codes, codes[new]), (self.starts, starts[new]), (self.sizes, sizes[new])))
            self.ids = ids
        return ids, starts, sizes

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column of UTF-8 bytes; null is empty."""
        for run in text_runs(texts):
            words, numbers, starts = coded_words(run)
            yield from self.encode_coded(run, words, hashed(words), numbers, starts)

    def encode_coded(self, texts: pa.Array, words: list[bytes], codes: np.ndarray, numbers: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text, from its ``coded_words`` and their hashes."""
        whole = pc.fill_null(pc.match_substring(texts, CONTROL), False).to_pylist()
        table, first, sizes = self.word_ids(words, codes)
        counts = sizes[numbers]
        ends = np.append(0, np.cumsum(counts, dtype=np.int64))
        ids = table[np.repeat(first[numbers] - ends[:-1], counts) + np.arange(ends[-1])]
        borders = ends[starts]
        for at, (begin, end) in enumerate(zip(borders[:-1], borders[1:])):
            if whole[at]:
                text = texts[at].as_py().decode("utf-8", "replace")
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[begin:end]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a Python process, so that tasks share what it remembers."""
    return WordTokenizer(path)


def cut_pieces(documents: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """The pieces of ``doc_id, text``: ``uid, doc_id, piece, start, length, ids_crc32``."""
    end = np.array([END_ID], "<u4")

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        uid = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])):
                ids = np.append(found, end).tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((uid, doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    uid += 1
            if rows:
                yield pa.record_batch(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["uid", "doc_id", "piece", "start", "length", "ids_crc32"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text"))
            .mapInArrow(cut, "uid long, doc_id long, piece int, start long, length long, ids_crc32 long"))


def best_fit(pieces: list[int], sizes: list[int], bins: Packing, capacity: int) -> Packing:
    """Add pieces, largest first, each to the fullest bin that has room."""
    rooms = sorted((capacity - sum(sizes[piece] for piece in found), at) for at, found in enumerate(bins))
    for piece in sorted(pieces, key=lambda piece: -sizes[piece]):
        fit = bisect.bisect_left(rooms, (sizes[piece], -1))
        if fit == len(rooms):
            bins.append([piece])
            bisect.insort(rooms, (capacity - sizes[piece], len(bins) - 1))
        else:
            room, at = rooms.pop(fit)
            bins[at].append(piece)
            bisect.insort(rooms, (room - sizes[piece], at))
    return bins


def fitness(packing: Packing, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then unequal filling, which leaves bins to empty."""
    return -len(packing), sum((sum(sizes[piece] for piece in found) / capacity) ** 2 for found in packing)


def crossover(giver: Packing, taker: Packing, sizes: list[int], capacity: int, chance: random.Random) -> Packing:
    """The taker's packing with some of the giver's well-filled bins injected."""
    ranked = sorted(giver, key=lambda found: -sum(sizes[piece] for piece in found))
    injected = chance.sample(ranked[:max(1, len(ranked) // 2)], max(1, len(ranked) // 4))
    held = {piece for found in injected for piece in found}
    kept = [found for found in taker if held.isdisjoint(found)]
    # The worst remaining bin is opened as well, so that its pieces can fill gaps.
    kept.sort(key=lambda found: sum(sizes[piece] for piece in found))
    kept = kept[1:]
    settled = held.union(*kept)
    displaced = [piece for piece in range(len(sizes)) if piece not in settled]
    return best_fit(displaced, sizes, [list(found) for found in [*injected, *kept]], capacity)


def evolve(sizes: list[int], elites: list[Packing], capacity: int, seed: int) -> Packing:
    """The best packing after some generations, starting from elites and best-fit packings."""
    chance, fewest = random.Random(seed), -(-sum(sizes) // capacity)
    people = [*elites] or [best_fit(list(range(len(sizes))), sizes, [], capacity)]
    if min(map(len, people)) > fewest:
        while len(people) < POPULATION:
            # Other starts: a random part of the pieces is placed first.
            first = chance.sample(range(len(sizes)), len(sizes) // 3)
            rest = set(range(len(sizes))).difference(first)
            people.append(best_fit(list(rest), sizes, best_fit(first, sizes, [], capacity), capacity))
    for _ in range(GENERATIONS):
        people.sort(key=lambda packing: fitness(packing, sizes, capacity), reverse=True)
        if len(people[0]) <= fewest:
            break
        people[-1] = crossover(people[0], chance.choice(people[1:]), sizes, capacity, chance)
        people[-2] = crossover(chance.choice(people[1:]), people[0], sizes, capacity, chance)
    return max(people, key=lambda packing: fitness(packing, sizes, capacity))


def pack_groups(spark: SparkSession, items: DataFrame, capacity: int) -> DataFrame:
    """Pack ``uid, length`` within groups of bounded size: ``uid, length, bin``, written to a shared folder."""
    groups = max(1, -(-items.count() // GROUP_PIECES))
    dealt = items.select("uid", "length", F.pmod(F.xxhash64("uid"), F.lit(groups)).alias("group"))
    packed = dealt.withColumn("bin", F.lit(None).cast("string"))

    for epoch in range(EPOCHS):
        # Elite migration: every island starts from its neighbour's best packing.
        islands = (dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS))))).withColumn(
            "bin", F.lit(None).cast("string")) if not epoch
            else packed.withColumn("island", (F.col("island") + 1) % ISLANDS))

        def island(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("uid", ignore_index=True)
            elites = [] if rows["bin"].isna().any() else [
                [found.tolist() for found in rows.groupby("bin").indices.values()]]
            seed = int(rows["group"][0]) * ISLANDS + int(rows["island"][0])
            best = evolve(rows["length"].tolist(), elites, capacity, seed)
            owner = np.empty(len(rows), np.int64)
            for at, found in enumerate(best):
                owner[found] = at
            rows["bin"] = rows["group"].astype(str) + "-" + pd.Series(owner).astype(str)
            return rows

        folder = run_folder(spark, "packed-islands")
        (islands.select("uid", "length", "group", "island", "bin").groupBy("group", "island")
         .applyInPandas(island, "uid long, length long, group long, island int, bin string")
         .write.parquet(folder))
        packed = spark.read.parquet(folder)
    used = packed.groupBy("group", "island").agg(F.countDistinct("bin").alias("bins"))
    best = used.groupBy("group").agg(F.min_by("island", F.struct("bins", "island")).alias("island"))
    return packed.join(best, ["group", "island"]).select("uid", "length", "group", "bin")


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence is longer than ``capacity``."""
    first = pack_groups(spark, pieces.where(F.col("length") < capacity).select("uid", "length"), capacity)
    # Every group leaves one sequence that is far from full; these are packed together once more.
    filled = first.groupBy("group", "bin").agg(F.sum("length").alias("filled"))
    loose = filled.groupBy("group").agg(F.min_by("bin", F.struct("filled", "bin")).alias("bin"))
    again = first.join(loose, ["group", "bin"], "left_semi")
    settled = (
        first.join(loose, ["group", "bin"], "left_anti").select("uid", F.concat(F.lit("a"), "bin").alias("bin"))
        .unionByName(pack_groups(spark, again.select("uid", "length"), capacity)
                     .select("uid", F.concat(F.lit("b"), "bin").alias("bin"))))
    order = Window.partitionBy("bin").orderBy("uid")
    return (
        pieces.join(settled, "uid", "left")
        .withColumn("bin", F.coalesce("bin", F.concat(F.lit("c"), F.col("uid").cast("string"))))
        .withColumn("sequence_id", F.min("uid").over(Window.partitionBy("bin")))
        .withColumn("offset", F.sum("length").over(order) - F.col("length")).drop("bin", "uid"))


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise documents and place their pieces in sequences of at most ``LENGTH`` tokens."""
    small_batches(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_folder(spark, "token-pieces")
    cut_pieces(documents, path).write.parquet(folder)
    return pack_pieces(spark, spark.read.parquet(folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed for training."""
    return pack_documents(spark, read_table(spark, folder, "documents"))
