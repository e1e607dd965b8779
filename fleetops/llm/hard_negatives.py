"""Hard negatives for contrastive training: rows that score just below an anchor's positives.

The score of two vectors is their inner product.  With one more component that
gives all rows the same length, rows whose score lies in a window are exactly those
whose distance to the anchor lies in a ring, so a metric tree can search for them.

The tree divides space at ``FAN`` split points a node; a row belongs to the nearest.
For each split point the tree stores the least and greatest distance to the rows
of every sibling subtree.  An anchor skips a subtree when, seen from any split
point, these distances miss all its rings.  The split points come from a bounded
sample (``SAMPLE`` rows or so); distances and leaves cover all rows, so results are exact.

Leaves are stored as blocks of ``BLOCK_VALUES`` numbers at most, and a leaf may have
any number of blocks.  Anchors meet the blocks of the leaves they reach in packets, and each pair
of block and packet returns its best rows only.

Defined results: rows without a label or with a null or infinite component take no
part, nor do null vectors.  Short vectors are filled up with zeros.  Ties go to the smaller id.  Repeated
rows are separate candidates, but never for an anchor with their own id; one anchor of equal ids is
searched.  Vectors should hold whole numbers: scores are then exact below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.session import run_folder

FAN = 8
SAMPLE = 20_000
#: Rows a leaf should hold, and the deepest tree; both bound the size of the tree that goes to all tasks.
LEAF_ROWS, MAX_DEPTH = 20_000, 4
BLOCK_VALUES = 1 << 18
PACKET_ANCHORS = 256
#: Rounding errors of distances, relative to the greatest one.
SLACK = 1e-9


@dataclass
class Node:
    """A division of space; ``children`` are numbers of nodes, or of leaves as ``-1 - leaf``."""

    points: np.ndarray
    children: list[int]
    least: np.ndarray = field(init=False)
    greatest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.least = np.full((len(self.points),) * 2, np.inf)
        self.greatest = np.full((len(self.points),) * 2, -np.inf)


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows * rows).sum(1)[:, None] + (points * points).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def lifted(rows: np.ndarray, radius: float) -> np.ndarray:
    """Rows with one more component, so that all have the length ``radius``."""
    rest = np.sqrt(np.maximum(radius * radius - (rows * rows).sum(1), 0))
    return np.column_stack([rows, rest])


class HyperplaneTree:
    """Split points, and the distances from each to the rows of its siblings' subtrees."""

    def __init__(self, sample: np.ndarray, radius: float, depth: int) -> None:
        self.radius, self.nodes, self.leaves = radius, [], 0
        self.root = self.divide(lifted(sample, radius), depth)

    def divide(self, rows: np.ndarray, depth: int) -> int:
        points = self.far_points(rows) if depth and len(rows) else rows[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node = Node(points, [])
        self.nodes.append(node)
        at, nearest = len(self.nodes) - 1, distances(rows, points).argmin(1)
        node.children = [self.divide(rows[nearest == child], depth - 1) for child in range(len(points))]
        return at

    @staticmethod
    def far_points(rows: np.ndarray) -> np.ndarray:
        """Different rows, each the farthest from those before it, among some candidates."""
        candidates = rows[:: max(1, len(rows) // (4 * FAN))]
        chosen, away = [0], distances(candidates, candidates[:1])[:, 0]
        while len(chosen) < FAN and away.max() > SLACK * max(np.abs(candidates).max(), 1):
            chosen.append(int(away.argmax()))
            away = np.minimum(away, distances(candidates, candidates[chosen[-1:]])[:, 0])
        return candidates[chosen]

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """Each row's leaf; and per node and child on the way the least and greatest distance to each split point."""
        leaf, seen, todo = np.zeros(len(rows), np.int64), [], [(self.root, np.arange(len(rows)))]
        while todo:
            number, at = todo.pop()
            if number < 0:
                leaf[at] = -1 - number
                continue
            away = distances(rows[at], self.nodes[number].points)
            nearest = away.argmin(1)
            for child, below in enumerate(self.nodes[number].children):
                found = nearest == child
                if found.any():
                    seen.append((number, child, away[found].min(0), away[found].max(0)))
                    todo.append((below, at[found]))
        return leaf, seen

    def reach(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold rows with a score in any window of an anchor, with these anchors' positions.

        ``low`` and ``high`` bound the scores: a row per anchor, a column per window.
        """
        squares = (anchors * anchors).sum(1)[:, None] + self.radius ** 2
        slack = SLACK * np.sqrt(squares.max(initial=1)) + 1e-6
        inner, outer = (np.sqrt(np.maximum(squares - 2 * bound, 0)) for bound in (high, low))
        outer = np.where(low <= high, outer + slack, -np.inf)
        inner = inner - slack
        points, todo = np.column_stack([anchors, np.zeros(len(anchors))]), [(self.root, np.arange(len(anchors)))]
        while todo:
            number, at = todo.pop()
            if not len(at):
                continue
            if number < 0:
                yield -1 - number, at
                continue
            node = self.nodes[number]
            away = distances(points[at], node.points)[:, :, None]
            # A row of a ring is at least and at most this far from each split point.
            least = np.maximum(inner[at][:, None] - away, away - outer[at][:, None])
            greatest = away + outer[at][:, None]
            for child, below in enumerate(node.children):
                meets = (least <= node.greatest[:, child, None]) & (greatest >= node.least[:, child, None])
                todo.append((below, at[meets.all(1).any(1)]))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width))
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


@dataclass
class VectorIndex:
    """All rows in blocks of leaves, ``leaf, ids, labels, vectors``, and the tree above them."""

    tree: HyperplaneTree
    width: int
    blocks: DataFrame


def build_index(spark: SparkSession, vectors: DataFrame) -> VectorIndex:
    """Index ``id, label, vector``."""
    norm = F.aggregate("vector", F.lit(0.0), lambda total, value: total + value * value)
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.max(norm).alias("norm")).first()
    width, radius = size["width"] or 0, float(np.sqrt(size["norm"] or 0))
    share = max(1, size["rows"] // SAMPLE)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("vector").toArrow()["vector"].combine_chunks()
    depth = min(MAX_DEPTH, int(np.ceil(np.log(max(size["rows"] / LEAF_ROWS, 1)) / np.log(FAN))) + 1)
    tree = HyperplaneTree(matrix(sample, width), radius, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _ = tree.place(lifted(matrix(batch["vector"], width), radius))
            yield pa.record_batch([pa.array(leaf), *batch.columns], names=["leaf", *batch.schema.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by leaf, as few large ones."""
        most = max(1, BLOCK_VALUES // max(width, 1))
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            rows = matrix(batch["vector"], width)
            starts = np.flatnonzero(np.diff(leaves, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(leaves)]):
                for at in range(start, end, most):
                    part = slice(at, min(at + most, end))
                    yield pa.record_batch({
                        "leaf": leaves[at:at + 1], "ids": pa.array([batch["id"].to_numpy()[part].tobytes()]),
                        "labels": pa.array([batch["label"].to_numpy()[part].tobytes()]),
                        "vectors": pa.array([rows[part].tobytes()])})

    folder = run_folder(spark, "vector-blocks")
    (vectors.mapInArrow(place, "leaf long, id long, label long, vector array<double>")
     .repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id")
     .mapInArrow(pack, "leaf long, ids binary, labels binary, vectors binary").write.parquet(folder))
    blocks = spark.read.parquet(folder)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["vectors"]:
                rows = np.frombuffer(data.as_py()).reshape(-1, width) if width else np.zeros((0, 0))
                for node, child, least, greatest in tree.place(lifted(rows, radius))[1]:
                    yield pa.record_batch({"node": [node] * len(least), "child": [child] * len(least),
                                           "point": range(len(least)), "least": least, "greatest": greatest})

    ranges = (blocks.select("vectors").mapInArrow(measure, "node long, child long, point long, least double, greatest double")
              .groupBy("node", "child", "point").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest")))
    for row in ranges.collect():
        node = tree.nodes[row["node"]]
        node.least[row["point"], row["child"]], node.greatest[row["point"], row["child"]] = row["least"], row["greatest"]
    return VectorIndex(tree, width, blocks)


def search(spark: SparkSession, index: VectorIndex, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The best ``count`` rows in every window: ``anchor_id, window, rank, id, score``, written to a shared folder.

    ``anchors`` are ``id, label, vector, low, high``; a row counts for the window at the same place of the two
    lists when 100 times its score lies between their numbers.  Labels must be equal, or must differ.
    """
    tree, width = index.tree, index.width

    def packets(home: bool):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, windows = matrix(batch["vector"], width), len(batch["low"][0]) if len(batch) else 0
                low, high = (batch[name].flatten().to_numpy().reshape(-1, windows) for name in ("low", "high"))
                nearest = tree.place(lifted(rows, tree.radius))[0]
                found = (((leaf, np.flatnonzero(nearest == leaf)) for leaf in np.unique(nearest)) if home else
                         ((leaf, at[nearest[at] != leaf]) for leaf, at in tree.reach(rows, low / 100, high / 100)))
                for leaf, at in found:
                    for first in range(0, len(at), PACKET_ANCHORS):
                        part = pa.array(at[first:first + PACKET_ANCHORS])
                        yield pa.record_batch({"leaf": [leaf], "packet": pa.array([batch.take(part).to_struct_array().to_pylist()], LISTED)})
        return find

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, vectors, packet in zip(batch["ids"], batch["labels"], batch["vectors"], batch["packet"]):
                ids, labels = (np.frombuffer(data.as_py(), np.int64) for data in (ids, labels))
                anchor = packet.values
                rows = np.frombuffer(vectors.as_py()).reshape(len(ids), width)
                scores = matrix(anchor.field("vector"), width) @ rows.T
                names = anchor.field("id").to_numpy()
                fits = ((anchor.field("label").to_numpy()[:, None] == labels) == same_label) & (names[:, None] != ids)
                found = []
                for at, (low, high) in enumerate(zip(anchor.field("low").to_pylist(), anchor.field("high").to_pylist())):
                    for window, (least, most) in enumerate(zip(low, high)):
                        inside = np.flatnonzero(fits[at] & (100 * scores[at] >= least) & (100 * scores[at] <= most))
                        if len(inside) > count:
                            border = np.partition(scores[at, inside], -count)[-count]
                            inside = inside[scores[at, inside] >= border]
                        best = inside[np.lexsort((ids[inside], -scores[at, inside]))[:count]]
                        found.append((np.full(len(best), names[at]), np.full(len(best), window), ids[best], scores[at, best]))
                columns = [np.concatenate(column) for column in zip(*found)]
                yield pa.record_batch([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2]),
                                       pa.array(columns[3].astype(np.int64))], names=["anchor_id", "window", "id", "score"])

    LISTED = pa.list_(pa.struct([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float64())),
                                 ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")

    def visit(wanted: DataFrame, home: bool) -> DataFrame:
        sent = wanted.select("id", "label", "vector", "low", "high").mapInArrow(
            packets(home), "leaf long, packet array<struct<id:long,label:long,vector:array<double>,low:array<double>,high:array<double>>>")
        return index.blocks.join(sent, "leaf").select("ids", "labels", "vectors", "packet").mapInArrow(
            meet, "anchor_id long, window long, id long, score long")

    def best(found: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
         .write.parquet(folder))
        return spark.read.parquet(folder)

    # An anchor's own leaf gives scores that the best rows reach at least, which narrows the rings.
    first = best(visit(anchors, True), "nearest-leaf")
    reached = (first.where(F.col("rank") == count).groupBy("anchor_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("window", F.col("score") * 100.0))).alias("reached")))
    narrowed = anchors.join(reached, F.col("id") == F.col("anchor_id"), "left").withColumn(
        "low", F.transform("low", lambda low, at: F.greatest(low, F.coalesce(F.col("reached")[at.cast("long")], low))))
    return best(first.drop("rank").unionByName(visit(narrowed, False)), "nearest-rows")


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5,
                        negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For the anchors among ``id, label, vector`` their best rows of the same label, and hard negatives for each.

    A hard negative has another label and scores ``least_percent`` to ``most_percent`` of what the positive scores:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    usable = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                            F.col("vector").cast("array<double>").alias("vector")).where(
        "id is not null and label is not null and vector is not null").where(
        F.forall("vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))))
    index = build_index(spark, usable)
    one = F.min(F.struct("label", "vector"))
    anchors = usable.where(is_anchor).groupBy("id").agg(one.alias("row")).select("id", "row.*")
    anywhere = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", float("-inf")), ("high", float("inf")))]
    near = search(spark, index, anchors.select("*", *anywhere), True, positives)
    listed = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))

    def bounds(percent: int, unused: float) -> Column:
        """A part of each positive's score; ``unused`` for positives that an anchor lacks."""
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda at: F.coalesce(
            F.get("scores", at) * float(percent), F.lit(unused)))

    windows = anchors.join(listed, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", bounds(least_percent, float("inf")).alias("low"),
        bounds(most_percent, float("-inf")).alias("high"))
    hard = search(spark, index, windows, False, negatives)
    return hard.join(
        near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                    F.col("score").alias("positive_score")), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
