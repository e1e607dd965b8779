"""Exact similarity join of texts under the Jaccard distance of their word n-grams.

The Jaccard distance is a metric, so distances to pivots bound distances between
texts.  The join uses two kinds of pivots:

1. Single n-grams.  A text is at distance 1 from the n-grams it lacks, so only
   those it holds can be near.  Ordered from rare to common, two texts within
   the radius share several of their first n-grams; each text visits those cells.
   Texts that meet in a large cell, or often enough in small ones, with sizes
   within the radius, belong to one region.
2. Texts.  A region too large for one task is cut into the Voronoi cells of some
   of its texts.  By the triangle inequality a text can have neighbours in
   another cell only if that pivot is at most twice the radius farther than its
   own; such boundary texts are copied there.  Cells are cut again until they
   fit; what pivots cannot separate is compared in pairs of blocks.

Within a region every pair that shares n-grams is compared exactly.  The links
make up components.  Whole sets take more room than the texts, so they are read
from the texts whenever they are needed and only those in regions are stored.  N-grams are known by 48 and texts by 64 hash bits.

Defined results: texts with equal n-gram sets are one node, whatever their
number.  A text shorter than n words is one n-gram.  Null and empty texts have
none and stand alone.  Repeated documents each get a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.llm.components import connected_components
from fleetops.llm.words import (
    frees_memory, most_frequent, raw_text, read_table, small_batches, spaced_words, with_row_keys, without_keys, written_keys)
from fleetops.session import run_folder

WORDS = 5
#: Texts are linked when their sets share at least this part of their union, in percent.
PERCENT = 80
RADIUS = 1 - PERCENT / 100
#: N-grams whose frequency the tasks know; the rest count as rare.
COMMON_LIMIT = 1 << 20
#: The lowest part of the hash range, which holds the first n-grams of most texts.
COUNTED = int(0.3 * (1 << 48))
#: In cells of at most so many texts, every pair's meetings are counted.
SMALL_CELL = 8
#: N-grams that a task compares at once.
REGION_GRAMS = 5_000_000
PIVOTS = 8
#: Marks regions that hold a pair of blocks; they are not cut again.
PAIR = "pair"
MEMBER_BITS = 26
#: Pairs of texts, and n-grams that they share, counted at once; a row that has more is counted alone.
BLOCK_CELLS, BLOCK_STEPS = 500_000, 1_000_000
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                        0x85EBCA77C2B2AE63], np.uint64)


def ngram_set(raw: bytes | None) -> np.ndarray:
    """The sorted distinct hashes of a text's n-grams."""
    words = spaced_words(raw)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words)) >> 16], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - WORDS + 1, np.uint64)
    for offset, multiplier in enumerate(MULTIPLIERS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * multiplier + hashes[offset:offset + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MULTIPLIERS[0]
    return np.unique(mixed >> np.uint64(16))


def packed(grams: np.ndarray) -> bytes:
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def text_sets(texts: pa.Array, seen: set[int]) -> Iterator[tuple[int, int | None, np.ndarray | None]]:
    """Each text's set size and node, and the set itself where its node is new to ``seen``."""
    for raw in texts:
        grams = ngram_set(raw.as_py())
        node = xxhash.xxh3_64_intdigest(packed(grams)) - (1 << 63) if len(grams) else None
        yield len(grams), node, None if node is None or node in seen else grams
        seen.add(node)


def frequent_ngrams(spark: SparkSession, texts: DataFrame, chosen: Callable[[np.ndarray], np.ndarray]) -> pa.Table:
    """``gram, n`` of the chosen n-grams of each set, if more than two texts have them; at most ``COMMON_LIMIT``."""

    @frees_memory
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = [chosen(grams) for _, _, grams in text_sets(batch["text"], seen) if grams is not None]
            yield pa.record_batch({"gram": np.concatenate(found or [np.empty(0)]).astype(np.int64)})

    folder = run_folder(spark, "ngram-counts")
    (texts.select("text").mapInArrow(explode, "gram long").groupBy("gram").agg(F.count("*").alias("n"))
     .where("n > 2").write.parquet(folder))
    return most_frequent(spark.read.parquet(folder), COMMON_LIMIT)


def common_ngrams(spark: SparkSession, texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Common n-grams with their frequencies, sorted.

    Most texts have enough rare n-grams in the lowest part of the hash range.
    Only for the others the next part is counted.
    """

    def columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.sort_by("gram")
        return rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy()

    lowest = frequent_ngrams(spark, texts, lambda grams: grams[:np.searchsorted(grams, COUNTED)])
    common, frequency = columns(lowest)

    def next_part(grams: np.ndarray) -> np.ndarray:
        first, last = np.searchsorted(grams, np.array([COUNTED, 2 * COUNTED], np.uint64))
        rare = int((frequencies(grams[:first], common, frequency) == 0).sum())
        return grams[first:last] if rare < first_count(len(grams)) else grams[:0]

    return columns(pa.concat_tables([lowest, frequent_ngrams(spark, texts, next_part)]))


def frequencies(grams: np.ndarray, common: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """How many texts have each n-gram; 0 for rare ones."""
    if not len(common):
        return np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
    return np.where(common[at] == grams, frequency[at], 0)


def least_shared(size: int) -> int:
    """How many of their first n-grams two linked texts share at least, if the smaller set has this size."""
    return min(-(-PERCENT * size // 100), 3 + size // 64)


def first_count(size: int) -> int:
    """So many first n-grams that a set within the radius has ``least_shared`` of them among its own."""
    return size - -(-PERCENT * size // 100) + least_shared(size)


def first_ngrams(grams: np.ndarray, common: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The rarest n-grams of a set, ``first_count`` of them."""
    # Those outside the counted range may be the most frequent ones, so they come last.
    often = np.where(grams < 2 * COUNTED, frequencies(grams, common, frequency), np.iinfo(np.int64).max)
    return grams[np.lexsort((grams, often))[:first_count(len(grams))]]


def write_first_ngrams(spark: SparkSession, texts: DataFrame, folder: str) -> None:
    """Per document its set's size and node; the set's first n-grams at its first place in a task."""
    common, frequency = common_ngrams(spark, texts)

    @frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, sets = [], [], []
            for size, node, grams in text_sets(batch["text"], seen):
                sizes.append(size)
                nodes.append(node)
                sets.append(None if grams is None else packed(first_ngrams(grams, common, frequency)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                                   "node": pa.array(nodes, pa.int64()), "first": pa.array(sets, pa.binary())})

    (texts.mapInArrow(read, "doc_id long, n_shingles long, node long, first binary")
     .write.option("compression", "none").parquet(folder))


def find_regions(spark: SparkSession, listed: DataFrame) -> DataFrame:
    """``node, region`` of the texts that may have neighbours; linked texts share a region."""

    @frees_memory
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [unpacked(data) for data in batch["first"].to_pylist()]
            lengths = [len(found) for found in cells]
            sizes = batch["n_shingles"].to_pylist()
            yield pa.record_batch({
                "gram": np.concatenate(cells or [np.empty(0)]).astype(np.int64),
                "size": np.repeat(np.array(sizes, np.int32), lengths),
                "least": np.repeat(np.array([*map(least_shared, sizes)], np.int32), lengths),
                "node": np.repeat(batch["node"].to_numpy(), lengths)})

    cell = Window.partitionBy("gram").orderBy("size", "node")
    whole = cell.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    visits = (
        listed.where("first is not null").select("n_shingles", "node", "first")
        .mapInArrow(visit, "gram long, size int, least int, node long")
        # Copies read by other tasks stand side by side.
        .withColumn("copy", F.lag("node").over(cell)).where("copy is null or copy != node"))
    met = F.struct("node", "size", "least")
    near = 100 * F.col("last.size") >= PERCENT * F.col("size")
    meetings = visits.select(
        "node", "size", F.count("*").over(whole).alias("members"),
        F.array(*(F.lag(met, back).over(cell) for back in range(1, SMALL_CELL))).alias("before")).where("before[0] is not null")
    # In a large cell, in order of size, texts within the radius are joined by steps within the radius.
    # In small ones all pairs meet, and those that meet too seldom are no neighbours.
    pairs = (
        meetings.withColumn("large", F.col("members") > SMALL_CELL)
        .select("node", "size", "large", F.explode(F.when(F.col("large"), F.slice("before", 1, 1)).otherwise(
            F.filter("before", lambda last: last.isNotNull()))).alias("last"))
        .where(near).groupBy(F.col("node").alias("a"), F.col("last.node").alias("b"))
        .agg(F.count("*").alias("shared"), F.max("last.least").alias("least"), F.max("large").alias("large"))
        .where("large or shared >= least").select("a", "b"))
    folder = run_folder(spark, "ngram-meetings")
    pairs.write.parquet(folder)
    return connected_components(spark.read.parquet(folder)).withColumnRenamed("root", "region")


def membership(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over the nodes' lowest bits, to drop other rows before a shuffle."""
    slot = F.col("node").bitwiseAND((1 << MEMBER_BITS) - 1)
    rows = (nodes.select(slot.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bitmap = np.zeros((1 << MEMBER_BITS) // 8 + 4096 * 2, np.uint8)
    for row in rows:
        bitmap[row["bucket"] * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def in_bitmap(bitmap: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Whether the nodes' slots are set.  Buckets count from 1 and hold 32768 slots; slot 0 is in bucket 0."""
    slot = nodes & ((1 << MEMBER_BITS) - 1)
    bucket = np.where(slot > 0, 1 + (slot - 1) // 32768, 0)
    position = np.where(slot > 0, (slot - 1) % 32768, 0)
    return (bitmap[bucket * 4096 + position // 8] >> (position % 8).astype(np.uint8)) & 1 == 1


def region_texts(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """The sets of all texts in regions: ``region string, home, node, grams``, each set once."""
    bitmap = membership(regions)

    @frees_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = [(node, grams) for _, node, grams in text_sets(batch["text"], seen) if grams is not None]
            nodes = np.array([node for node, _ in found], np.int64)
            kept = np.flatnonzero(in_bitmap(bitmap, nodes))
            yield pa.record_batch({"node": nodes[kept], "grams": pa.array([packed(found[at][1]) for at in kept], pa.binary())})

    return (
        texts.select("text").mapInArrow(keep, "node long, grams binary")
        .join(regions, "node").dropDuplicates(["node"])
        .select(F.col("region").cast("string").alias("region"), F.lit(True).alias("home"), "node", "grams"))


def shared_ngrams(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of rows, how many n-grams each set shares with every set: ``first row, counts``."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(grams) for grams in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    grams, owner = np.concatenate(sets)[order], owner[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    sizes = np.diff(np.append(starts, len(grams)))
    group = np.repeat(np.arange(len(starts)), sizes)
    frequent = sizes > max(8, count // 8)
    # Frequent n-grams are counted by a matrix product, the others through their postings.
    column = np.cumsum(frequent) - 1
    matrix = np.zeros((count, int(frequent.sum())), np.float32)
    matrix[owner[frequent[group]], column[group[frequent[group]]]] = 1
    rare = (~frequent & (sizes > 1))[group]
    rows, groups = owner[rare], group[rare]
    by_row = np.argsort(rows, kind="stable")
    rows, groups = rows[by_row], groups[by_row]
    work = np.append(0, np.cumsum(sizes[groups]))
    row_starts = np.searchsorted(rows, np.arange(count + 1))
    first = 0
    while first < count:
        last = first + 1
        while last < count and (last - first) * count < BLOCK_CELLS and (
                work[row_starts[last + 1]] - work[row_starts[first]] < BLOCK_STEPS):
            last += 1
        chosen = slice(row_starts[first], row_starts[last])
        repeats = sizes[groups[chosen]]
        offset = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        others = owner[np.repeat(starts[groups[chosen]], repeats) + offset]
        cells = np.repeat(rows[chosen] - first, repeats) * count + others
        counts = np.bincount(cells, minlength=(last - first) * count).reshape(last - first, count)
        yield first, counts + np.rint(matrix[first:last] @ matrix.T).astype(np.int64)
        first = last


def join_region(nodes: np.ndarray, home: np.ndarray, sets: list[np.ndarray],
                guests_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its number of links and the smallest position it is connected with.

    With ``guests_only``, links between two texts at home are left out.
    """
    size = np.array([len(grams) for grams in sets])
    links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))

    def top(at: int) -> int:
        while label[at] != at:
            label[at] = label[label[at]]
            at = label[at]
        return at

    for first, shared in shared_ngrams(sets):
        rows = np.arange(first, first + len(shared))
        near = 100 * shared >= PERCENT * (size[rows][:, None] + size[None, :] - shared)
        near[np.arange(len(rows)), rows] = False
        near &= home[rows][:, None]
        if guests_only:
            near &= ~home
        links[rows] = near.sum(axis=1)
        for row in np.flatnonzero(links[rows]):
            # One representative of each component among the neighbours is enough.
            for other in np.unique(label[np.flatnonzero(near[row])]):
                a, b = top(int(rows[row])), top(int(other))
                label[max(a, b)] = min(a, b)
    return links, np.array([top(at) for at in range(len(sets))], np.int64)


def join_regions(texts: DataFrame) -> DataFrame:
    """``node, other, links``: every text at home, with a text it is connected to and its number of links."""

    def compare(key: tuple[pa.Scalar, ...], region: pa.Table) -> pa.Table:
        nodes, home = region["node"].to_numpy(), region["home"].to_numpy()
        kind, *blocks = key[0].as_py().rpartition("/")[2].split("-")
        # A block's own links are counted once, where it is paired with itself.
        across = kind == PAIR and blocks[0] != blocks[1]
        links, label = join_region(
            nodes, home, [unpacked(data) for data in region["grams"].to_pylist()], across)
        kept = home | (label != np.arange(len(label)))
        return pa.table({"node": nodes[kept], "other": nodes[label][kept], "links": np.where(home, links, 0)[kept]})

    return texts.groupBy("region").applyInArrow(compare, "node long, other long, links long")


def split_regions(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Cut regions that exceed ``REGION_GRAMS`` by pivots, until all fit."""
    total = F.sum(F.length("grams") / 6)
    last: dict[str, float] = {}
    fitting: list[DataFrame] = []
    while True:
        folder = run_folder(spark, "ngram-regions")
        texts.write.option("compression", "none").parquet(folder)
        texts = spark.read.parquet(folder)
        large = {row["region"]: row["total"] for row in
                 texts.where(~F.col("region").contains(PAIR)).groupBy("region")
                 .agg(total.alias("total"), F.count("*").alias("texts"))
                 .where((F.col("total") > REGION_GRAMS) & (F.col("texts") > 2)).collect()}
        fitting.append(texts.where(~F.col("region").isin(list(large))) if large else texts)
        if not large:
            return reduce(DataFrame.unionByName, fitting)
        # A cell with most of its parent's texts shows that pivots do not separate them.
        tight = [name for name, size in large.items() if size > 0.7 * last.get(name.rpartition("/")[0], np.inf)]
        loose = [name for name in large if name not in tight]
        parts = [voronoi_cells(texts.where(F.col("region").isin(loose)))] if loose else []
        for name in tight:
            parts.append(block_pairs(texts.where(F.col("region") == name), int(3 * large[name] // REGION_GRAMS) + 1))
        texts, last = reduce(DataFrame.unionByName, parts), large


def voronoi_cells(texts: DataFrame) -> DataFrame:
    """Assign texts to their nearest pivot, and copy boundary texts to the cells they may have neighbours in."""
    order = Window.partitionBy("region").orderBy(F.xxhash64("node"), "node")
    pivots = (
        texts.where("home").select("region", "node", "grams").withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= PIVOTS).groupBy("region").agg(F.collect_list("grams").alias("pivots")))

    @frees_memory
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                grams = unpacked(row["grams"])
                distances = []
                for pivot in map(unpacked, row["pivots"]):
                    shared = len(np.intersect1d(grams, pivot, assume_unique=True))
                    distances.append(1 - shared / (len(grams) + len(pivot) - shared))
                nearest = int(np.argmin(distances))
                rows += [(f"{row['region']}/{cell}", row["home"] and cell == nearest, row["node"], row["grams"])
                         for cell, distance in enumerate(distances)
                         if distance - distances[nearest] <= 2 * RADIUS + 1e-9]
            names, homes, nodes, sets = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch({"region": pa.array(names, pa.string()), "home": pa.array(homes, pa.bool_()),
                                   "node": pa.array(nodes, pa.int64()), "grams": pa.array(sets, pa.binary())})

    return texts.join(pivots, "region").mapInArrow(assign, "region string, home boolean, node long, grams binary")


def block_pairs(texts: DataFrame, blocks: int) -> DataFrame:
    """Deal a region's texts into blocks and pair every block at home with every block."""
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.lit(blocks))
    every = F.explode(F.array(*map(F.lit, range(blocks))))
    dealt = texts.withColumn("block", block).withColumn("other", every)
    name = F.concat_ws("/", "region", F.concat_ws("-", F.lit(PAIR), "first", "second"))
    at_home = dealt.where("home").withColumnsRenamed({"block": "first", "other": "second"})
    guests = dealt.withColumnsRenamed({"other": "first", "block": "second"}).where("first != second or not home")
    return (at_home.unionByName(guests.withColumn("home", F.lit(False)))
            .select(name.alias("region"), "home", "node", "grams"))


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per document of ``doc_id, text``: ``doc_id, n_shingles, component_id, n_links``.

    ``component_id`` is the smallest doc_id reachable through links.  ``n_links``
    counts the different n-gram sets within the radius.
    """
    small_batches(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), raw_text().alias("text"))
    folder = run_folder(spark, "first-ngrams")
    write_first_ngrams(spark, texts, folder)
    listed = spark.read.parquet(folder)
    found = join_regions(split_regions(spark, region_texts(texts, find_regions(spark, listed))))
    target = run_folder(spark, "ngram-links")
    found.write.parquet(target)
    found = spark.read.parquet(target)
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    nodes = (listed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = nodes.join(least, "root").join(links, "node", "left").select("node", "component_id", "n_links")
    return listed.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark, read_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row of every component: the one with the smallest doc_id.  Rows without a doc_id come last."""
    rows, key = with_row_keys(spark, documents)
    numbered = rows.select(F.col(key).alias("doc_id"), "text")
    kept = near_duplicates(spark, numbered).select(F.col("doc_id").alias(key), "component_id")
    # Only the copies are looked up among the whole texts: they are fewer than the rows that stay.
    members = written_keys(spark, rows.select(key, "doc_id").join(kept, key))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    groups = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("members")).where("members > 1")
    copies = members.join(groups, "component_id").where(F.col(key) != F.col(f"first.{key}")).select(key)
    return without_keys(rows, key, written_keys(spark, copies)).select(documents.columns)
