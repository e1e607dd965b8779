"""Jobs over the record stream (topic, partition, offset, key, value, timestamp).

Every job first keeps each record once (``each_record_once``): a redelivered
record has the same (topic, partition, offset), and the offsets seen so far are
kept as ranges.  Per-batch results are keyed
by ``batch_start``, the 10-second event-time interval of the record, so
they do not depend on how the source happens to be cut into micro-batches:
each micro-batch writes partial results for the intervals it saw (counts,
minima and maxima, ordered pieces), and readers merge the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.plans.forecast import host_datacenters
from fleetops.session import run_folder
from fleetops.sources.documents import publish_records
from fleetops.sources.tables import read_table
from fleetops.streaming.runner import (
    RECORD_ID, batch_start, each_record_once, read_batches, run_available, table_stream, write_batch,
)


# Per-batch partials and their merges ---------------------------------------------------

def value_count_partials(batch: DataFrame) -> DataFrame:
    """Counts per (interval, value) within one micro-batch."""
    return batch.groupBy(batch_start("timestamp").alias("batch_start"), "value").agg(
        F.count(F.lit(1)).alias("n"))


def merge_value_counts(partials: DataFrame) -> DataFrame:
    """Sum the per-batch counts of each (interval, value)."""
    return partials.groupBy("batch_start", "value").agg(F.sum("n").cast("bigint").alias("n"))


def offset_range_partials(batch: DataFrame) -> DataFrame:
    """Smallest offset and largest offset + 1 per (interval, topic, partition) in one micro-batch."""
    return batch.groupBy(batch_start("timestamp").alias("batch_start"), "topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


def merge_offset_ranges(partials: DataFrame) -> DataFrame:
    """Widest range over the micro-batches that saw an interval."""
    return partials.groupBy("batch_start", "topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))


def concat_partials(batch: DataFrame) -> DataFrame:
    """The (topic, partition, offset, value) pieces of each (interval, key) in one micro-batch."""
    piece = F.struct("topic", "partition", "offset", "value")
    return batch.groupBy(batch_start("timestamp").alias("batch_start"), "key").agg(
        F.collect_list(piece).alias("pieces"))


def merge_concat(partials: DataFrame) -> DataFrame:
    """Join the non-null values of a key in (topic, partition, offset) order."""
    ordered = F.array_sort(F.flatten(F.collect_list("pieces")))
    return partials.groupBy("batch_start", "key").agg(ordered.alias("p")).select(
        "batch_start", "key", F.array_join(F.transform("p", lambda x: x["value"]), "").alias("joined"))


def _run_partials(spark: SparkSession, records: DataFrame, partial, out: str, checkpoint: str) -> None:
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch), out, batch_id)

    run_available(records, checkpoint, each_batch=each_record_once(out, each))


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    return out or run_folder(spark, name), checkpoint or run_folder(spark, f"{name}-checkpoint")


# Jobs -----------------------------------------------------------------------------

def value_counts(spark: SparkSession, records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the per-interval value counts over a record stream; the merged counts."""
    _run_partials(spark, records, value_count_partials, out, checkpoint)
    return merge_value_counts(read_batches(spark, out, "batch_start timestamp, value string, n bigint"))


def stream_value_count(spark: SparkSession, sf_dir: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Identical message values counted within each 10-second batch."""
    out, checkpoint = _folders(spark, "stream_value_count", out, checkpoint)
    return value_counts(spark, table_stream(spark, sf_dir, "messages"), out, checkpoint)


def offset_ranges(spark: SparkSession, records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the per-interval offset ranges over a record stream; the merged ranges."""
    _run_partials(spark, records, offset_range_partials, out, checkpoint)
    return merge_offset_ranges(read_batches(
        spark, out, "batch_start timestamp, topic string, partition int, from_offset bigint, until_offset bigint"))


def stream_offset_ranges(spark: SparkSession, sf_dir: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Offset range consumed from each topic partition within each 10-second batch."""
    out, checkpoint = _folders(spark, "stream_offset_ranges", out, checkpoint)
    return offset_ranges(spark, table_stream(spark, sf_dir, "messages"), out, checkpoint)


def concat_by_key(spark: SparkSession, records: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the per-interval concatenation by key over a record stream; the joined values."""
    _run_partials(spark, records, concat_partials, out, checkpoint)
    return merge_concat(read_batches(
        spark, out, "batch_start timestamp, key string, "
        "pieces array<struct<topic:string,partition:int,offset:bigint,value:string>>"))


def stream_concat_by_key(spark: SparkSession, sf_dir: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Values of each key joined in stream order within each 10-second batch."""
    out, checkpoint = _folders(spark, "stream_concat_by_key", out, checkpoint)
    return concat_by_key(spark, table_stream(spark, sf_dir, "messages"), out, checkpoint)


def tee_log(spark: SparkSession, records: DataFrame, log_out: str, counts_out: str,
            checkpoint: str) -> DataFrame:
    """Write the record log and the per-batch value counts from one read of each batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            logged = batch.select(batch_start("timestamp").alias("batch_start"), *RECORD_ID, "key", "value")
            write_batch(logged, log_out, batch_id)
            write_batch(value_count_partials(batch), counts_out, batch_id)
        finally:
            batch.unpersist()

    run_available(records, checkpoint, each_batch=each_record_once(log_out, each))
    log_schema = ("batch_start timestamp, topic string, partition int, offset bigint, "
                  "key string, value string")
    return read_batches(spark, log_out, log_schema).select("batch_start", *RECORD_ID, "key", "value")


def stream_tee_log(spark: SparkSession, sf_dir: str, out: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """The record log, written alongside the per-batch value counts (under ``out``/counts)."""
    out, checkpoint = _folders(spark, "stream_tee_log", out, checkpoint)
    return tee_log(spark, table_stream(spark, sf_dir, "messages"), f"{out}/log", f"{out}/counts", checkpoint)


def ingest_records(spark: SparkSession, records: DataFrame, index_out: str, log_out: str,
                   checkpoint: str) -> DataFrame:
    """Index each record value as {"name": value} under id topic:partition:offset.

    Every key and value is logged; null values are not indexed.  Documents
    are written per micro-batch and read back one per id, so a replayed batch
    or a restart never duplicates a document.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.select(*RECORD_ID, "key", "value"), log_out, batch_id)
            docs = batch.where(F.col("value").isNotNull()).select(
                F.concat_ws(":", "topic", F.col("partition").cast("string"),
                            F.col("offset").cast("string")).alias("doc_id"),
                F.col("value").alias("name"),
                F.to_json(F.struct(F.col("value").alias("name"))).alias("body"))
            write_batch(docs, index_out, batch_id)
        finally:
            batch.unpersist()

    run_available(records, checkpoint, each_batch=each_record_once(index_out, each))
    docs = read_batches(spark, index_out, "doc_id string, name string, body string")
    return docs.groupBy("doc_id").agg(F.max(F.struct("batch_id", "name")).alias("d")).select(
        "doc_id", F.col("d.name").alias("name"))


def record_stream_ingest(spark: SparkSession, sf_dir: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Index every message value from the earliest offsets; the final index content."""
    out, checkpoint = _folders(spark, "record_stream_ingest", out, checkpoint)
    return ingest_records(spark, table_stream(spark, sf_dir, "messages"), f"{out}/index",
                          f"{out}/log", checkpoint)


def enrich_records(spark: SparkSession, records: DataFrame, hosts: DataFrame, out: str,
                   checkpoint: str) -> DataFrame:
    """Attach host name and data centre to each record whose key is a host code.

    A stream-static left join: the inventory is one row per host code (a
    dimension table; Spark broadcasts it when its size statistics are under
    the broadcast threshold, otherwise it shuffles).
    """
    dims = host_datacenters(hosts).withColumnRenamed("ci_code", "key")
    columns = [*RECORD_ID, "key", "hostname", "datacenter"]

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.join(dims, on="key", how="left").select(*columns), out, batch_id)

    run_available(records, checkpoint, each_batch=each_record_once(out, each))
    return read_batches(spark, out, "topic string, partition int, offset bigint, key string, hostname string, "
                                    "datacenter string").select(*columns)


def stream_enrich_records(spark: SparkSession, sf_dir: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Streamed records with the host name and data centre of their key."""
    out, checkpoint = _folders(spark, "stream_enrich_records", out, checkpoint)
    return enrich_records(spark, table_stream(spark, sf_dir, "messages"),
                          read_table(spark, sf_dir, "hosts"), out, checkpoint)


def mirror_topic_records(spark: SparkSession, sf_dir: str, topic: str = "messages-mirror",
                         target: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each record's key and value once to another topic; the published pairs."""
    target = target or run_folder(spark, "mirror_topic")
    # Redelivered records are whole-row copies: distinct keeps each record once.
    records = read_table(spark, sf_dir, "messages").distinct()
    publish_records(records, topic, bootstrap_servers=bootstrap_servers, log_path=target)
    if bootstrap_servers:
        return records.select("key", "value")
    return spark.read.parquet(target).select("key", "value")


def top_keys(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null keys, each record counted once.

    Records are de-duplicated (redeliveries are whole-row copies, so the
    identity and key columns suffice), then counted per key with a
    partial (map-side) aggregate whose per-task memory is bounded and spills;
    ``orderBy().limit()`` keeps only ``n`` candidates per task.  The counts
    are exact, so they meet any error bound asked of an estimate.
    """
    counted = (records.where(F.col("key").isNotNull()).select(*RECORD_ID, "key")
               .distinct()
               .groupBy("key").agg(F.count(F.lit(1)).alias("n_est")))
    top = counted.orderBy(F.desc("n_est"), "key").limit(n)
    # The unpartitioned window only ever sees the n rows left after the top-n.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n_est"), "key")).cast("int"))
    return ranked.select("rank", "key", "n_est")


def top_message_keys_approx(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent record keys of the message stream with their counts."""
    return top_keys(read_table(spark, sf_dir, "messages"), n)


# Reference SQL (DuckDB dialect) -----------------------------------------------------

_UNIQUE = "(SELECT DISTINCT * FROM messages)"
_START = "to_timestamp(floor(epoch(timestamp) / 10) * 10)"

STREAM_VALUE_COUNT_SQL = f"""
SELECT {_START} AS batch_start, value, count(*) AS n FROM {_UNIQUE} GROUP BY ALL
"""

STREAM_OFFSET_RANGES_SQL = f"""
SELECT {_START} AS batch_start, topic, partition, min("offset") AS from_offset,
       max("offset") + 1 AS until_offset
FROM {_UNIQUE} GROUP BY ALL
"""

STREAM_CONCAT_BY_KEY_SQL = f"""
SELECT {_START} AS batch_start, key,
       coalesce(string_agg(value, '' ORDER BY topic, partition, "offset"), '') AS joined
FROM {_UNIQUE} GROUP BY ALL
"""

STREAM_TEE_LOG_SQL = f"""
SELECT {_START} AS batch_start, topic, partition, "offset", key, value FROM {_UNIQUE}
"""

RECORD_STREAM_INGEST_SQL = f"""
SELECT topic || ':' || CAST(partition AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS doc_id,
       value AS name
FROM {_UNIQUE} WHERE value IS NOT NULL
"""

STREAM_ENRICH_RECORDS_SQL = f"""
SELECT m.topic, m.partition, m."offset", m.key, h.hostname, h.datacenter
FROM {_UNIQUE} m LEFT JOIN hosts h ON h.ci_code = m.key
"""

MIRROR_TOPIC_RECORDS_SQL = f"SELECT key, value FROM {_UNIQUE}"

TOP_MESSAGE_KEYS_APPROX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, key) AS INTEGER) AS rank, key, count(*) AS n_est
FROM {_UNIQUE} WHERE key IS NOT NULL GROUP BY key ORDER BY rank LIMIT 10
"""
