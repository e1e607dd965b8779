"""Append-only table layouts for results that are replaced over time.

Jobs never delete earlier output.  A result that "replaces the previous run"
is written as a new version folder and readers take the newest; a table
whose partitions are replaced by merges writes each replacement as a new
generation of those partitions and records it in a small append-only
manifest, which readers consult to pick the newest generation per
partition.  Unreferenced folders (a run that stopped before recording its
generation) are simply never read; cleaning old versions is left to a
retention job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.session import path_exists


def new_version_id() -> str:
    """Sortable, unique version id: epoch milliseconds and a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def child_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the sub-folders of ``root`` (none when it does not exist)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its folder."""
    folder = f"{root.rstrip('/')}/v={new_version_id()}"
    df.write.mode("error").parquet(folder)
    return folder


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest completely written version of the table at ``root``."""
    names = sorted(n for n in child_folders(spark, root) if n.startswith("v="))
    for name in reversed(names):
        folder = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return spark.read.parquet(folder)
    raise FileNotFoundError(f"no complete version under {root}")


class GenerationTable:
    """A table partitioned by ``part_col`` whose partitions are replaced by new generations.

    Layout: ``root/data/<part_col>=<value>/gen=<id>/`` holds the files of one
    generation of one partition; ``root/_manifest`` records which generation
    is current.  ``replace`` appends a generation and then its manifest rows,
    so a reader sees either the old or the new generation of a partition.
    """

    def __init__(self, root: str, part_col: str) -> None:
        self.root = root.rstrip("/")
        self.part_col = part_col

    @property
    def data(self) -> str:
        """Folder holding the generations of every partition."""
        return f"{self.root}/data"

    @property
    def manifest(self) -> str:
        """Append-only record of the current generation of each partition."""
        return f"{self.root}/_manifest"

    def current(self, spark: SparkSession) -> dict[str, str]:
        """Partition value (as text) -> current generation id."""
        if not path_exists(spark, self.manifest):
            return {}
        rows = (spark.read.json(self.manifest).groupBy("part").agg(F.max("gen").alias("gen")).collect())
        return {r["part"]: r["gen"] for r in rows}

    def read(self, spark: SparkSession, parts: list[str] | None = None) -> DataFrame | None:
        """Rows of the current generations (of ``parts`` only, when given); None if empty.

        Each generation in use is read with one glob over its partitions and
        filtered to the partitions for which it is current.
        """
        current = self.current(spark)
        wanted = current if parts is None else {p: g for p, g in current.items() if p in set(parts)}
        if not wanted:
            return None
        by_gen: dict[str, list[str]] = {}
        for part, gen in wanted.items():
            by_gen.setdefault(gen, []).append(part)
        frames = [
            spark.read.option("basePath", self.data).parquet(f"{self.data}/{self.part_col}=*/gen={gen}")
            .where(F.col(self.part_col).cast("string").isin(members)).drop("gen")
            for gen, members in sorted(by_gen.items())
        ]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def is_empty(self, spark: SparkSession) -> bool:
        """True when no generation has been recorded yet."""
        return not path_exists(spark, self.manifest)

    def replace(self, spark: SparkSession, rows: DataFrame) -> list[str]:
        """Write ``rows`` as the new generation of every partition they contain.

        The partitions written are read back from the generation's folders
        (a listing, not another pass over the rows) and then recorded.
        """
        gen = new_version_id()
        (rows.withColumn("gen", F.lit(gen)).hint("rebalance", self.part_col)
         .write.mode("append").partitionBy(self.part_col, "gen").parquet(self.data))
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.data}/{self.part_col}=*/gen={gen}")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        prefix = f"{self.part_col}="
        parts = sorted(unescape(status.getPath().getParent().getName()[len(prefix):])
                       for status in (fs.globStatus(pattern) or []))
        if parts:
            spark.createDataFrame([(p, gen) for p in parts], "part string, gen string").coalesce(1).write.mode(
                "append").json(self.manifest)
        return parts
