"""Daily reviews of hosts: measured load beside notes and disks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.functions.time import utc_day
from fleetops.operators.history import counted_history
from fleetops.operators.models import align_predictions
from fleetops.session import prepare_session
from fleetops.sources.tables import read_table

HOST_DAY = ["host_id", "day"]


def incident_days(metrics: DataFrame) -> DataFrame:
    """Host-days with samples, and whether any sample saw an incident."""
    return metrics.groupBy("host_id", utc_day("sampled_at").alias("day")).agg(
        F.max((F.col("incident") == 1)).alias("incident"))


def critical_days(notes: DataFrame) -> DataFrame:
    """Host-days with a critical note."""
    return notes.where("severity = 'critical'").select(
        "host_id", utc_day("created_at").alias("day"), F.lit(True).alias("flagged")).distinct()


def note_incident_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well critical notes match the incidents measured on the same host and day."""
    prepare_session(spark)
    days = align_predictions(critical_days(read_table(spark, sf_dir, "alert_notes")),
                             incident_days(read_table(spark, sf_dir, "host_metrics")), HOST_DAY, all_labels=True)
    flagged, incident = F.coalesce("flagged", F.lit(False)), F.col("incident")
    return days.agg(F.count("*").alias("host_days"), F.count_if(flagged & incident).alias("hits"),
                    F.count_if(flagged & ~incident).alias("false_alarms"), F.count_if(~flagged & incident).alias("missed"),
                    F.avg((flagged == incident).cast("double")).alias("accuracy"))


def low_disk_days(readings: DataFrame, low_percent: float = 10.0) -> DataFrame:
    """Per host code and day with counted readings, the disks that reported little free space.

    Disks are counted from one row each, so no list of a host's disks is built.
    """
    share = F.col("disk_space_per")
    low = F.coalesce(F.max((share >= 0) & (share < low_percent)), F.lit(False)).cast("long").alias("low")
    return (counted_history(readings, ["disk_space_per"])
            .groupBy("ci_code", "disk_logic_name", utc_day("collectiontime").alias("day")).agg(low)
            .groupBy("ci_code", "day").agg(F.sum("low").alias("low_disks")))


def host_daily_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load, incidents, critical notes and disks low on space per host and day.

    Every source becomes rows of the same counts, which one aggregate combines, so a day
    that only one source knows appears too.
    """
    prepare_session(spark)
    hosts = read_table(spark, sf_dir, "hosts")
    cpu = F.when(~F.isnan("cpu_pct"), F.col("cpu_pct"))
    load = read_table(spark, sf_dir, "host_metrics").select(
        "host_id", utc_day("sampled_at").alias("day"), F.lit(1).alias("samples"), cpu.alias("cpu"),
        (F.col("incident") == 1).cast("int").alias("incidents"))
    notes = read_table(spark, sf_dir, "alert_notes").select(
        "host_id", utc_day("created_at").alias("day"),
        F.coalesce(F.col("severity") == "critical", F.lit(False)).cast("int").alias("critical_notes"))
    disks = low_disk_days(read_table(spark, sf_dir, "disk_readings")).join(
        hosts.select("ci_code", "host_id"), "ci_code").drop("ci_code")
    counts = ["samples", "incidents", "critical_notes", "low_disks"]
    days = load.unionByName(notes, True).unionByName(disks, True).groupBy(*HOST_DAY).agg(
        F.avg("cpu").alias("mean_cpu"), *(F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in counts))
    return days.join(hosts.select("host_id", "hostname"), "host_id").select(
        *HOST_DAY, "hostname", "samples", "mean_cpu", *counts[1:])


# Reference SQL (DuckDB dialect) -----------------------------------------------------

NOTE_INCIDENT_AGREEMENT_SQL = """
WITH labels AS (
  SELECT host_id, CAST(timezone('UTC', sampled_at) AS DATE) AS day, bool_or(incident = 1) AS incident FROM host_metrics GROUP BY ALL
), days AS (
  SELECT incident, EXISTS (SELECT 1 FROM alert_notes n WHERE n.severity = 'critical' AND n.host_id = l.host_id
                           AND CAST(timezone('UTC', n.created_at) AS DATE) = l.day) AS flagged
  FROM labels l
)
SELECT count(*) AS host_days, count(*) FILTER (flagged AND incident) AS hits,
       count(*) FILTER (flagged AND NOT incident) AS false_alarms, count(*) FILTER (NOT flagged AND incident) AS missed,
       avg(CASE WHEN flagged = incident THEN 1.0 ELSE 0.0 END) AS accuracy
FROM days
"""

HOST_DAILY_REVIEW_SQL = """
WITH counted AS (
  SELECT * FROM disk_readings WHERE collectiontime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ci_code, disk_logic_name, collectiontime ORDER BY loaded_at DESC, reading_id DESC) = 1
), disks AS (
  SELECT h.host_id, CAST(timezone('UTC', collectiontime) AS DATE) AS day,
         count(DISTINCT CASE WHEN disk_space_per >= 0 AND disk_space_per < 10 THEN disk_logic_name END) AS low_disks
  FROM counted JOIN hosts h USING (ci_code) GROUP BY ALL
), load AS (
  SELECT host_id, CAST(timezone('UTC', sampled_at) AS DATE) AS day, count(*) AS samples,
         avg(cpu_pct) FILTER (NOT isnan(cpu_pct)) AS mean_cpu, count(*) FILTER (incident = 1) AS incidents
  FROM host_metrics GROUP BY ALL
), notes AS (
  SELECT host_id, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) FILTER (severity = 'critical') AS critical_notes
  FROM alert_notes GROUP BY ALL
)
SELECT host_id, day, h.hostname, coalesce(samples, 0) AS samples, mean_cpu, coalesce(incidents, 0) AS incidents,
       coalesce(critical_notes, 0) AS critical_notes, coalesce(low_disks, 0) AS low_disks
FROM load FULL JOIN notes USING (host_id, day) FULL JOIN disks USING (host_id, day) JOIN hosts h USING (host_id)
"""
