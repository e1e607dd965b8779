"""Periods of low disk space, and each sample's recent past for incident forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.functions.time import utc_day
from fleetops.operators.history import SERIES_KEY, counted_history, one_per_reading, timed_readings
from fleetops.session import prepare_session, run_folder
from fleetops.sources.files import write_parquet
from fleetops.sources.tables import read_table

HOUR = 3600 * 1_000_000


def merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring runs of equal ``low`` within ``keys``, in order of ``started_at``."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    turns = (F.col("low") != F.lag("low").over(in_order)).cast("int")
    return (runs.withColumn("run", F.coalesce(F.sum(turns).over(in_order), F.lit(0)))
            .groupBy(*keys, "run", "low").agg(F.min("started_at").alias("started_at"), F.sum("n_readings").alias("n_readings"),
                                              F.min("lowest").alias("lowest")).drop("run"))


def low_space_episodes(spark: SparkSession, sf_dir: str, threshold: float = 10) -> DataFrame:
    """Every unbroken run of readings with less than ``threshold`` percent free space.

    Readings are joined to runs within each day first, so one task gets only the runs of a long history.
    ``ended_at`` is the first reading after the run, null while the disk is still low.
    """
    prepare_session(spark)
    share = F.col("disk_space_per")
    readings = counted_history(read_table(spark, sf_dir, "disk_readings"), ["disk_space_per"]).where(share.between(0, 100)).select(
        *SERIES_KEY, utc_day("collectiontime").alias("day"), F.col("collectiontime").alias("started_at"),
        (share < threshold).alias("low"), F.lit(1).cast("long").alias("n_readings"), share.alias("lowest"))
    runs = merge_runs(merge_runs(readings, [*SERIES_KEY, "day"]), SERIES_KEY)
    following = F.lead("started_at").over(Window.partitionBy(*SERIES_KEY).orderBy("started_at"))
    return runs.withColumn("ended_at", following).where("low").select(*SERIES_KEY, "started_at", "ended_at", "n_readings", "lowest")


def recent_sums(events: DataFrame, key: str, time: str, hours: int, values: list[str]) -> DataFrame:
    """The rows with ``home``, each with the sums of ``values`` over its key's events in the ``hours`` before it.

    The window includes its start and ends just before the row.  Time is cut into spans as
    long as the window, and every event also goes to the span after its own: so a task holds
    two spans of a key, however long its history is.  A window's sum is that of all events before its end less that
    of all before its start; both grow row by row.
    """
    width = hours * HOUR
    micros = F.unix_micros(time)
    spans = events.withColumn("at", micros).withColumn("span", F.explode(F.array(F.floor(F.col("at") / width), F.floor(F.col("at") / width) + 1)))
    spans = spans.withColumn("home", F.col("home") & (F.col("span") == F.floor(F.col("at") / width)))
    in_order = Window.partitionBy(key, "span").orderBy("at")
    before_end = in_order.rangeBetween(Window.unboundedPreceding, -1)
    before_start = in_order.rangeBetween(Window.unboundedPreceding, -width - 1)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(before_end), F.lit(0)) - F.coalesce(F.sum(name).over(before_start), F.lit(0))

    sums = spans.select("*", *(total(name).alias(f"recent_{name}") for name in values))
    return sums.where("home").drop("at", "span", "home", *values)


def incident_training_table(spark: SparkSession, sf_dir: str, hours: int = 168, target: str | None = None) -> DataFrame:
    """Write every load sample with its host's samples, incidents, critical notes and low disk readings of the week before.

    Only records from before a sample count, disk readings by the time they were loaded, so a model that learns from
    the table knows nothing it could not have known.  Samples without a host or time have no past.
    """
    prepare_session(spark)
    metrics = read_table(spark, sf_dir, "host_metrics")
    known = F.col("host_id").isNotNull() & F.col("time").isNotNull()
    cpu = F.when(~F.isnan("cpu_pct"), F.col("cpu_pct"))
    samples = metrics.select(
        "host_id", F.col("sampled_at").alias("time"), F.lit(True).alias("home"), "sample_id", "incident", F.lit(1).alias("samples"),
        (F.col("incident") == 1).cast("int").alias("incidents"),
        # Sums of decimals are exact, so differences of sums are too.
        cpu.cast("decimal(28,12)").alias("cpu"), cpu.isNotNull().cast("int").alias("cpus"))
    notes = read_table(spark, sf_dir, "alert_notes").where("severity = 'critical'").select(
        "host_id", F.col("created_at").alias("time"), F.lit(False).alias("home"), F.lit(1).alias("notes"))
    low = timed_readings(read_table(spark, sf_dir, "disk_readings")).where("disk_space_per >= 0 and disk_space_per < 10")
    hosts = read_table(spark, sf_dir, "hosts").select("ci_code", "host_id").distinct()
    readings = one_per_reading(low, ["ci_code", "loaded_at"]).join(hosts, "ci_code").select(
        "host_id", F.col("loaded_at").alias("time"), F.lit(False).alias("home"), F.lit(1).alias("readings"))
    values = ["samples", "incidents", "cpu", "cpus", "notes", "readings"]
    events = samples.unionByName(notes, True).unionByName(readings, True).where(known)
    past = recent_sums(events, "host_id", "time", hours, values)
    alone = samples.where(~known).select("sample_id", "incident")
    rows = past.unionByName(alone, True).select(
        "sample_id", "incident",
        *(F.coalesce(f"recent_{name}", F.lit(0)).cast("long").alias(column) for name, column in (
            ("samples", "samples_7d"), ("incidents", "incidents_7d"))),
        F.when(F.col("recent_cpus") > 0, F.col("recent_cpu").cast("double") / F.col("recent_cpus")).alias("mean_cpu_7d"),
        *(F.coalesce(f"recent_{name}", F.lit(0)).cast("long").alias(column) for name, column in (
            ("notes", "critical_notes_7d"), ("readings", "low_readings_7d"))))
    target = target or run_folder(spark, "incident_training")
    write_parquet(rows, target, cols=rows.columns, mode="error")
    return spark.read.parquet(target)


# Reference SQL (DuckDB dialect) -----------------------------------------------------

LOW_SPACE_EPISODES_SQL = """
WITH counted AS (
  SELECT * FROM disk_readings WHERE collectiontime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ci_code, disk_logic_name, collectiontime ORDER BY loaded_at DESC, reading_id DESC) = 1
), marked AS (
  SELECT ci_code, disk_logic_name, collectiontime, disk_space_per, disk_space_per < 10 AS low,
         lead(collectiontime) OVER series AS following,
         row_number() OVER series - row_number() OVER (PARTITION BY ci_code, disk_logic_name, disk_space_per < 10 ORDER BY collectiontime) AS run
  FROM counted WHERE disk_space_per BETWEEN 0 AND 100
  WINDOW series AS (PARTITION BY ci_code, disk_logic_name ORDER BY collectiontime)
)
SELECT ci_code, disk_logic_name, min(collectiontime) AS started_at, arg_max(struct_pack(t := following), collectiontime).t AS ended_at,
       count(*) AS n_readings, min(disk_space_per) AS lowest
FROM marked WHERE low GROUP BY ci_code, disk_logic_name, run
"""

INCIDENT_TRAINING_TABLE_SQL = """
WITH low AS (
  SELECT DISTINCT r.reading_id, r.loaded_at, h.host_id FROM disk_readings r JOIN hosts h USING (ci_code)
  WHERE collectiontime IS NOT NULL AND disk_space_per >= 0 AND disk_space_per < 10
), numbered AS (SELECT row_number() OVER () AS row, * FROM host_metrics
), past AS (
  SELECT m.row, count(*) AS samples, count(*) FILTER (p.incident = 1) AS incidents, avg(p.cpu_pct) FILTER (NOT isnan(p.cpu_pct)) AS cpu
  FROM numbered m JOIN host_metrics p ON p.host_id = m.host_id AND p.sampled_at >= m.sampled_at - INTERVAL 168 HOUR AND p.sampled_at < m.sampled_at
  GROUP BY ALL
), notes AS (
  SELECT m.row, count(*) AS n FROM numbered m JOIN alert_notes p
  ON p.host_id = m.host_id AND p.created_at >= m.sampled_at - INTERVAL 168 HOUR AND p.created_at < m.sampled_at
  WHERE p.severity = 'critical' GROUP BY ALL
), readings AS (
  SELECT m.row, count(*) AS n FROM numbered m JOIN low p
  ON p.host_id = m.host_id AND p.loaded_at >= m.sampled_at - INTERVAL 168 HOUR AND p.loaded_at < m.sampled_at GROUP BY ALL
)
SELECT sample_id, incident, coalesce(samples, 0) AS samples_7d, coalesce(incidents, 0) AS incidents_7d, cpu AS mean_cpu_7d,
       coalesce(notes.n, 0) AS critical_notes_7d, coalesce(readings.n, 0) AS low_readings_7d
FROM numbered LEFT JOIN past USING (row) LEFT JOIN notes USING (row) LEFT JOIN readings USING (row)
"""
