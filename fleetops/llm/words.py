"""Word splitting on UTF-8 bytes, shared by the text operators.

Columns reach Python as bytes (``raw_text``), so invalid UTF-8 and very long
texts cost no decoding.  A null text has no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import reduce, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.session import run_folder

#: Keys that every task knows at once while rows are dropped.
KNOWN_KEYS = 1 << 20
#: Of texts that reach a Python process at once.
BATCH_BYTES = 4 << 20
_ALNUM = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
    for byte in range(256))


def spaced_words(raw: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return raw.lower().split() if raw else []


def coded_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of UTF-8 texts, the number of every word in turn, and where each text's words begin.

    Words are those of ``spaced_words``.  White space at the ends of a text adds
    an empty word.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(b"").view(pa.string())))
    coded = lists.flatten().view(pa.binary()).dictionary_encode()
    starts = lists.offsets.to_numpy()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), starts - starts[0]


def free_memory() -> None:
    """Give unused memory of this process back."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frees_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A generator for Spark tasks that gives unused memory back: Python processes outlive their tasks.

    What a task's function held itself is free only when the next one begins.
    """

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        free_memory()
        try:
            yield from work(batches)
        finally:
            free_memory()

    return run


def small_batches(spark: SparkSession) -> None:
    """Let whole texts reach Python a few megabytes at a time: the executor and its Python process both hold a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) ^ np.uint64(1 << 63)).view(np.int64)


def text_runs(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """Slices of a column of texts, of about ``size`` bytes or one text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(first, last - first)
        first = last


def alnum_words(raw: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return raw.translate(_ALNUM).split() if raw else []


def raw_text(column: str = "text") -> Column:
    """The column's UTF-8 bytes."""
    return F.col(column).cast("string").cast("binary")


def id_bucket(column: str, buckets: int) -> Column:
    """A stable bucket of an id: the CRC-32 of its text, modulo ``buckets``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % buckets


def free_name(rows: DataFrame, name: str) -> str:
    """The name with as many underscores before it as a new column needs."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_row_keys(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own each, and the name of that new column.

    They are written to a table, so that the numbers stay the same.
    """
    key, folder = free_name(rows, "row_key"), run_folder(spark, "keyed-rows")
    rows.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder), key


def written_keys(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """Row numbers (and narrow columns) in a table of their own, so that they are found only once."""
    folder = run_folder(spark, "chosen-rows")
    keys.write.parquet(folder)
    return spark.read.parquet(folder)


def without_keys(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows whose number ``key`` is not in the written table ``dropped``.

    Whole texts are never shuffled: tasks know the dropped keys.  If these are
    more than ``KNOWN_KEYS``, rows are read by ranges of their keys.
    """
    parts = -(-dropped.count() // KNOWN_KEYS)
    cuts = sorted({int(cut) for cut in dropped.approxQuantile(key, [at / parts for at in range(1, parts)], 0.1 / parts)}) if parts > 1 else []
    kept = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = F.lit(True) if low is None else F.col(key) >= low
        part = part if high is None else part & (F.col(key) < high)
        kept.append(rows.where(part).join(F.broadcast(dropped.where(part)), key, "left_anti"))
    return reduce(DataFrame.unionByName, kept)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Rows with the largest ``n``, at most ``limit`` of them; ties at the border all stay behind."""
    total, least = 0, None
    for row in counts.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).toLocalIterator():
        total += row["rows"]
        if total > limit:
            break
        least = row["n"]
    return counts.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow()
