"""Disk history as a table: views, lookups, exports, ingestion and upserts.

These jobs serve people and downstream systems rather than the forecast:
SQL over session and cross-session views, one host's readings in display
order, schema descriptions, exports, a validating day-partitioned ingest with
a quarantine, and an idempotent keyed upsert of late loads and corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetops.functions.time import utc_day
from fleetops.operators.history import POINT_KEY, one_per_reading, timed_readings
import datetime as dt

from fleetops.plans.forecast import DEFAULT_AS_OF, _readings, busiest_host, busiest_series
from fleetops.session import path_exists, run_folder
from fleetops.sources.files import (
    query_file, read_merged, write_parquet, write_partitions,
)
from fleetops.sources.tables import DISK_READINGS, read_table, table_path
from fleetops.sources.versions import GenerationTable

READING_COLUMNS = [f.name for f in DISK_READINGS.fields]

HOST_POINTS_SQL = """
SELECT disk_logic_name AS name,
       unix_seconds(collectiontime) * 1000 AS time,
       disk_space AS label,
       collectiontime AS time1
FROM {view}
WHERE ci_code = :host
ORDER BY name
"""


def _host(readings: DataFrame, ci_code: str | None) -> str:
    return ci_code if ci_code is not None else busiest_host(readings)


def host_disk_points(spark: SparkSession, sf_dir: str, ci_code: str | None = None) -> DataFrame:
    """One host's readings as (name, epoch ms, free space, time) through SQL on a session view."""
    readings = _readings(spark, sf_dir)
    host = _host(readings, ci_code)
    readings.createOrReplaceTempView("disk_readings")
    return spark.sql(HOST_POINTS_SQL.format(view="disk_readings"), args={"host": host})


def host_disk_points_global_view(spark: SparkSession, sf_dir: str, ci_code: str | None = None) -> DataFrame:
    """The same points, queried from a second session through a global temporary view."""
    readings = _readings(spark, sf_dir)
    host = _host(readings, ci_code)
    readings.createOrReplaceGlobalTempView("disk_readings")
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    return other.sql(HOST_POINTS_SQL.format(view="global_temp.disk_readings"), args={"host": host})


def disk_history_lookup(spark: SparkSession, sf_dir: str, ci_code: str | None = None,
                        disk_logic_name: str | None = None) -> DataFrame:
    """Time and reported percentage of one disk, in time order with unknown times last."""
    readings = _readings(spark, sf_dir)
    if ci_code is None or disk_logic_name is None:
        ci_code, disk_logic_name = busiest_series(readings)
    return (readings.where((F.col("ci_code") == ci_code) & (F.col("disk_logic_name") == disk_logic_name))
            .select("collectiontime", "disk_space_per")
            .orderBy(F.col("collectiontime").asc_nulls_last()))


def _sorted_host(readings: DataFrame, host: str) -> DataFrame:
    return (readings.where(F.col("ci_code") == host)
            .select("reading_id", "disk_logic_name", "collectiontime", "disk_space")
            .orderBy(F.col("disk_logic_name").asc(), F.col("collectiontime").asc_nulls_first(),
                     F.col("reading_id").asc()))


def sorted_host_readings(spark: SparkSession, sf_dir: str, ci_code: str | None = None) -> DataFrame:
    """All readings of one host, ordered by disk, time (unknown first) and reading id."""
    readings = _readings(spark, sf_dir)
    return _sorted_host(readings, _host(readings, ci_code))


def host_readings_preview(spark: SparkSession, sf_dir: str, ci_code: str | None = None,
                          n: int = 100) -> DataFrame:
    """The first ``n`` rows of ``sorted_host_readings``: a top-n, not a full sort."""
    readings = _readings(spark, sf_dir)
    return _sorted_host(readings, _host(readings, ci_code)).limit(n)


def host_reading_count(spark: SparkSession, sf_dir: str, ci_code: str | None = None) -> DataFrame:
    """Number of stored rows of one host (0 when it has none)."""
    readings = _readings(spark, sf_dir)
    host = _host(readings, ci_code)
    return readings.where(F.col("ci_code") == host).agg(F.count(F.lit(1)).alias("n"))


def describe_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Column names, SQL type names and nullability of a schema, as rows in column order."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "position int, name string, type string, nullable boolean")


def readings_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The disk history file's own schema as rows."""
    return describe_schema(spark, spark.read.parquet(table_path(sf_dir, "disk_readings")).schema)


def readings_per_host_file_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per host code, by SQL that names the Parquet file by its path."""
    return query_file(spark, table_path(sf_dir, "disk_readings"),
                      "SELECT ci_code, count(*) AS n FROM {table} GROUP BY ci_code")


def reading_documents(readings: DataFrame) -> DataFrame:
    """One JSON document per reading: codes as stored, ISO time with microseconds, exact decimal."""
    body = F.struct(
        "ci_code", "disk_logic_name",
        F.date_format("collectiontime", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("collectiontime"),
        "disk_space",
    )
    rows = one_per_reading(readings, ["ci_code", "disk_logic_name", "collectiontime", "disk_space"])
    return rows.select("reading_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("doc"))


def readings_to_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each disk reading as one JSON document for indexing."""
    return reading_documents(_readings(spark, sf_dir))


def readings_parquet_export(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Export (host, disk, time, space) to a new Parquet folder; an existing target fails untouched."""
    target = target or run_folder(spark, "readings_export")
    write_parquet(_readings(spark, sf_dir), target,
                  cols=["ci_code", "disk_logic_name", "collectiontime", "disk_space"], mode="error")
    return spark.read.parquet(target)


def evolving_readings_merge(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write monthly partitions whose columns differ, then read them back as one merged table.

    January keeps the absolute free space, February and March the percentage;
    the merged read unites the columns by name and rediscovers ``month``.
    """
    target = target or run_folder(spark, "readings_by_month")
    timed = timed_readings(_readings(spark, sf_dir))
    in_2026 = F.year("collectiontime") == 2026
    month = F.month("collectiontime")
    january = timed.where(in_2026 & (month == 1)).select(
        "reading_id", "ci_code", "disk_space", month.alias("month"))
    later = timed.where(in_2026 & month.isin(2, 3)).select(
        "reading_id", "ci_code", "disk_space_per", month.alias("month"))
    write_partitions(january, target, ["month"])
    write_partitions(later, target, ["month"])
    merged = read_merged(spark, target)
    return merged.select("reading_id", "ci_code", "disk_space", "disk_space_per",
                         F.col("month").cast("int").alias("month"))


# Validated ingest ------------------------------------------------------------------

def rejection_reason() -> F.Column:
    """First failed rule of a reading, or null when it is good."""
    return (F.when(F.col("collectiontime").isNull(), F.lit("no_time"))
            .when(F.col("disk_space") < 0, F.lit("negative_space"))
            .when((F.col("disk_space_per") < 0) | (F.col("disk_space_per") > 100),
                  F.lit("percent_out_of_range")))


def ingest_readings(spark: SparkSession, source: DataFrame, target: str, quarantine: str) -> None:
    """Validate raw readings; append new good rows by day and new bad rows to the quarantine.

    Idempotent: readings already present in the target or the quarantine are
    skipped by a left anti join on (day, reading id).  Both tables are
    partitioned by the collection day (bad rows without a time go to the
    null-day partition), and only the days present in this load are read
    from them, so a load costs its own size plus the days it touches, not the
    whole history.  A first load has nothing to skip, so its days are not
    looked up.  The validated rows are computed once (one scan, one
    shuffle on the reading id) and kept for the two appends.  Before each
    write the rows are rebalanced by day, so AQE cuts each day into files of
    the advisory size instead of every task writing a small file per day.
    Each append is one committed job: a stopped run leaves nothing
    half-written, and rerunning it resumes where it stopped.
    """
    tagged = one_per_reading(source).withColumn("reason", rejection_reason()).withColumn(
        "day", utc_day("collectiontime")).persist()
    try:
        loaded = [table for table in (target, quarantine) if path_exists(spark, table)]
        days = [r["day"] for r in tagged.select("day").distinct().collect()] if loaded else []
        good = tagged.where(F.col("reason").isNull()).drop("reason")
        bad = tagged.where(F.col("reason").isNotNull())
        good = _skip_loaded(spark, good, target, days) if target in loaded else good
        bad = _skip_loaded(spark, bad, quarantine, days) if quarantine in loaded else bad
        good.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(target)
        bad.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(quarantine)
    finally:
        tagged.unpersist()


def _skip_loaded(spark: SparkSession, rows: DataFrame, table: str, days: list) -> DataFrame:
    """``rows`` minus the readings ``table`` already holds, reading only the given days."""
    known = [d for d in days if d is not None]
    touched = F.col("day").isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        touched = touched | F.col("day").isNull()
    loaded = spark.read.schema(rows.schema).parquet(table).where(touched).select(
        F.col("day").alias("_day"), F.col("reading_id").alias("_rid"))
    match = (rows["reading_id"] == loaded["_rid"]) & rows["day"].eqNullSafe(loaded["_day"])
    return rows.join(loaded, on=match, how="left_anti")


def readings_ingest(spark: SparkSession, sf_dir: str, target: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Load the disk history into a clean day-partitioned table and return its rows."""
    target = target or run_folder(spark, "readings_clean")
    quarantine = quarantine or run_folder(spark, "readings_quarantine")
    ingest_readings(spark, _readings(spark, sf_dir), target, quarantine)
    schema = T.StructType([*DISK_READINGS.fields, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(target).select(*READING_COLUMNS, "day")


# Keyed upsert ------------------------------------------------------------------

def _winners(rows: DataFrame) -> DataFrame:
    """Per point key, the row with the latest load, ties to the larger reading id."""
    others = [c for c in READING_COLUMNS if c not in POINT_KEY + ["loaded_at", "reading_id"]]
    best = F.max(F.struct("loaded_at", "reading_id", *others)).alias("w")
    return rows.groupBy(*POINT_KEY, "ct_day").agg(best).select(
        *POINT_KEY, "ct_day", "w.*")


def _merged_log(spark: SparkSession, target: str) -> set[str]:
    log = f"{target}/_merged_batches"
    if not path_exists(spark, log):
        return set()
    return {r["batch"] for r in spark.read.json(log).collect()}


def merge_batches(spark: SparkSession, batches: DataFrame, batch_ids: list[str], target: str) -> None:
    """Merge loads into the target keyed by (ci_code, disk_logic_name, collectiontime).

    The target is partitioned by the collection day, and a key lives in
    exactly one day, so only the days the loads touch are read and merged;
    the merged days are written as a new generation of those partitions
    (earlier generations stay, unread).  Keeping the latest ``loaded_at`` per
    key is associative and commutative, so merging several pending batches in
    one pass equals merging them one by one, and re-merging a batch changes
    nothing.  The merged batch ids are recorded after the data, so a restart
    resumes at the next batch.
    """
    table = GenerationTable(target, "ct_day")
    rows = timed_readings(batches).withColumn("ct_day", utc_day("collectiontime")).select(
        *READING_COLUMNS, "ct_day")
    if not table.is_empty(spark):
        days = [str(r["ct_day"]) for r in rows.select("ct_day").distinct().collect()]
        current = table.read(spark, days) if days else None
        if current is not None:
            rows = rows.unionByName(current.select(*READING_COLUMNS, F.col("ct_day").cast("date")))
    table.replace(spark, _winners(rows))
    if batch_ids:
        spark.createDataFrame([(b,) for b in batch_ids], "batch string").coalesce(1).write.mode(
            "append").json(f"{target}/_merged_batches")


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of an upsert target."""
    current = GenerationTable(target, "ct_day").read(spark)
    if current is None:
        return spark.createDataFrame([], DISK_READINGS)
    return current.select(*READING_COLUMNS)


def upsert_pending(spark: SparkSession, readings: DataFrame, target: str,
                   batch_col: F.Column | None = None) -> list[str]:
    """Merge every load batch (UTC day of ``loaded_at``) not yet recorded as merged.

    A batch is recorded with a checksum of its rows, so a day that received more
    rows since is merged again.
    """
    batch = batch_col if batch_col is not None else F.date_format("loaded_at", "yyyy-MM-dd")
    keyed = readings.withColumn("_batch", batch)
    done = _merged_log(spark, target)
    checksum = F.sum(F.xxhash64(*READING_COLUMNS).cast("decimal(38,0)"))
    found = {r["_batch"]: f"{r['_batch']}/{r['n']}/{r['checksum']}" for r in
             keyed.groupBy("_batch").agg(F.count("*").alias("n"), checksum.alias("checksum")).collect()}
    checksum = F.sum(F.xxhash64(*READING_COLUMNS).cast("decimal(38,0)"))
    found = {r["_batch"]: f"{r['_batch']}/{r['n']}/{r['checksum']}" for r in
             keyed.groupBy("_batch").agg(F.count("*").alias("n"), checksum.alias("checksum")).collect()}
    pending = sorted(day for day, label in found.items() if label not in done)
    if pending:
        merge_batches(spark, keyed.where(F.col("_batch").isin(pending)).drop("_batch"),
                      [found[day] for day in pending], target)
    return pending


def readings_upsert(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """The current disk history after merging all load batches, one row per point key."""
    target = target or run_folder(spark, "readings_current")
    upsert_pending(spark, _readings(spark, sf_dir), target)
    return read_upserted(spark, target)


# Sketches --------------------------------------------------------------------------

def _hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    from fleetops.plans.forecast import host_datacenters
    from fleetops.sources.tables import read_table

    return host_datacenters(read_table(spark, sf_dir, "hosts")).select("ci_code", "datacenter")


def approx_distinct_disks(spark: SparkSession, sf_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct disks per data centre with mergeable HLL sketches.

    One sketch per host is built map-side (partial aggregation; a hot host is
    spread over all map tasks), the per-host sketches (a few KB each) meet the
    inventory, and sketches are unioned per data centre.  The big table is
    never joined or shuffled row by row.
    """
    readings = _readings(spark, sf_dir)
    disk = F.concat(F.col("ci_code"), F.lit("\u0000"), F.col("disk_logic_name"))
    per_host = readings.groupBy("ci_code").agg(F.hll_sketch_agg(disk, lg_k).alias("sk"))
    return (per_host.join(_hosts(spark, sf_dir), on="ci_code", how="left")
            .groupBy("datacenter")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("disks_est")))


def approx_free_space_percentiles(spark: SparkSession, sf_dir: str, k: int = 2000) -> DataFrame:
    """Approximate median and 90th percentile of reported free percentage per data centre.

    One mergeable KLL quantile sketch per host is built map-side (partial
    aggregation, so a hot host is spread over all map tasks); the per-host
    sketches meet the inventory and are merged per data centre, where the
    quantiles are read.  The readings are never joined row by row.  With
    ``k`` = 2000 the rank error of a quantile is well under 1% of the group.
    The value count per data centre is exact.
    """
    values = one_per_reading(_readings(spark, sf_dir).where(F.col("disk_space_per").isNotNull()),
                             ["ci_code", "disk_space_per"])
    per_host = values.groupBy("ci_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double(F.col("disk_space_per").cast("double"), k).alias("sk"))
    merged = (per_host.join(_hosts(spark, sf_dir), on="ci_code", how="left")
              .groupBy("datacenter")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sk").alias("sk")))
    quantiles = F.kll_sketch_get_quantile_double("sk", F.array(F.lit(0.5), F.lit(0.9)))
    return merged.select("datacenter", "n", quantiles.alias("q")).select(
        "datacenter", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def inventory_drift(spark: SparkSession, sf_dir: str, as_of: dt.datetime | None = None,
                    quiet_days: int = 7) -> DataFrame:
    """Host codes where the disk history and the inventory disagree.

    ``not_in_inventory``: a code with disk readings but no inventory row.
    ``no_recent_readings``: an inventory host whose latest reading (by
    collection time) is older than ``quiet_days`` before ``as_of``, or that
    has none.  The readings are first reduced to one row per code (a partial
    aggregate), so only per-host summaries meet the inventory.
    """
    as_of = as_of or DEFAULT_AS_OF
    readings = _readings(spark, sf_dir)
    per_code = readings.groupBy("ci_code").agg(F.max("collectiontime").alias("last_reading"))
    hosts = read_table(spark, sf_dir, "hosts").select("ci_code").distinct()
    missing = per_code.join(hosts, on="ci_code", how="left_anti").select(
        "ci_code", F.lit("not_in_inventory").alias("issue"), "last_reading")
    cutoff = F.lit(as_of) - F.expr(f"INTERVAL {int(quiet_days)} DAYS")
    quiet = (hosts.join(per_code, on="ci_code", how="left")
             .where(F.col("last_reading").isNull() | (F.col("last_reading") < cutoff))
             .select("ci_code", F.lit("no_recent_readings").alias("issue"), "last_reading"))
    return missing.unionByName(quiet)


# Reference SQL (DuckDB dialect) ---------------------------------------------------

_BUSIEST_HOST = """(SELECT ci_code FROM disk_readings GROUP BY ci_code
                   ORDER BY count(*) DESC, ci_code LIMIT 1)"""

HOST_DISK_POINTS_REFERENCE_SQL = f"""
SELECT disk_logic_name AS name, CAST(floor(epoch(collectiontime)) AS BIGINT) * 1000 AS time,
       disk_space AS label, collectiontime AS time1
FROM disk_readings WHERE ci_code = {_BUSIEST_HOST}
"""

DISK_HISTORY_LOOKUP_SQL = """
WITH s AS (SELECT ci_code, disk_logic_name FROM disk_readings GROUP BY ci_code, disk_logic_name
           ORDER BY count(*) DESC, ci_code, disk_logic_name LIMIT 1)
SELECT collectiontime, disk_space_per FROM disk_readings JOIN s USING (ci_code, disk_logic_name)
ORDER BY collectiontime ASC NULLS LAST
"""

SORTED_HOST_READINGS_SQL = f"""
SELECT reading_id, disk_logic_name, collectiontime, disk_space FROM disk_readings
WHERE ci_code = {_BUSIEST_HOST}
ORDER BY disk_logic_name, collectiontime NULLS FIRST, reading_id
"""

HOST_READINGS_PREVIEW_SQL = SORTED_HOST_READINGS_SQL + "LIMIT 100\n"

HOST_READING_COUNT_SQL = f"""
SELECT count(*) AS n FROM disk_readings WHERE ci_code = {_BUSIEST_HOST}
"""

READINGS_PER_HOST_FILE_SQL_SQL = """
SELECT ci_code, count(*) AS n FROM disk_readings GROUP BY ci_code
"""

READINGS_PARQUET_EXPORT_SQL = """
SELECT ci_code, disk_logic_name, collectiontime, disk_space FROM disk_readings
"""

EVOLVING_READINGS_MERGE_SQL = """
SELECT reading_id, ci_code,
       CASE WHEN month(timezone('UTC', collectiontime)) = 1 THEN disk_space END AS disk_space,
       CASE WHEN month(timezone('UTC', collectiontime)) IN (2, 3) THEN disk_space_per END AS disk_space_per,
       CAST(month(timezone('UTC', collectiontime)) AS INTEGER) AS month
FROM disk_readings
WHERE collectiontime IS NOT NULL AND year(timezone('UTC', collectiontime)) = 2026
  AND month(timezone('UTC', collectiontime)) IN (1, 2, 3)
"""

READINGS_INGEST_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', collectiontime) AS DATE) AS day FROM disk_readings
WHERE collectiontime IS NOT NULL AND NOT coalesce(disk_space < 0, false)
  AND NOT coalesce(disk_space_per < 0 OR disk_space_per > 100, false)
"""

READINGS_UPSERT_SQL = """
SELECT reading_id, ci_code, disk_logic_name, collectiontime, disk_space, disk_space_per, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY ci_code, disk_logic_name, collectiontime
                                   ORDER BY loaded_at DESC, reading_id DESC) AS rn
      FROM disk_readings WHERE collectiontime IS NOT NULL)
WHERE rn = 1
"""

INVENTORY_DRIFT_SQL = """
WITH per_code AS (SELECT ci_code, max(collectiontime) AS last_reading FROM disk_readings GROUP BY ci_code),
inv AS (SELECT DISTINCT ci_code FROM hosts)
SELECT p.ci_code, 'not_in_inventory' AS issue, p.last_reading
FROM per_code p WHERE p.ci_code NOT IN (SELECT ci_code FROM inv)
UNION ALL
SELECT i.ci_code, 'no_recent_readings' AS issue, p.last_reading
FROM inv i LEFT JOIN per_code p USING (ci_code)
WHERE p.last_reading IS NULL OR p.last_reading < TIMESTAMPTZ '2026-03-25 00:00:00+00'
"""
