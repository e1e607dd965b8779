"""Streaming jobs over disk readings arriving in load order.

``streaming_disk_forecast`` keeps every disk's forecast current, and
``stream_exhaustion_alerts`` reports when a disk's zero crossing comes near.  Both
rest on the sums of each disk's least-squares line (``fleetops.operators.exact_sums``).
A reading that replaces an older one of the same collection time takes the old one's
part out of the sums again.  Sums of whole numbers are exact, so nothing of it stays
behind, however many batches later a correction comes.

The points that have arrived lie in a table by collection day, where a batch looks
up only the days that it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.functions.time import MS_PER_DAY
from fleetops.operators.exact_sums import LINE_SUMS, add_lines, line_changes, line_points
from fleetops.operators.history import SERIES_KEY
from fleetops.plans.forecast import FORECAST_COLUMNS
from fleetops.session import run_folder
from fleetops.streaming.runner import read_batches, run_available, table_stream, write_batch

SUMS_SCHEMA = "ci_code string, disk_logic_name string, step date, " + ", ".join(
    f"{name} decimal(38,0)" for name in LINE_SUMS)
POINTS_SCHEMA = ("ci_code string, disk_logic_name string, collectiontime timestamp, version "
                 "struct<loaded_at:timestamp,reading_id:bigint,y:decimal(38,0)>, step date, collection_day date")


def earlier_points(points: DataFrame, new: DataFrame) -> DataFrame:
    """Those of ``points`` that were collected on the days of the new ones."""
    days = [row[0] for row in new.select("collection_day").distinct().collect()]
    return points.where(F.col("collection_day").isin(days))


def forecast_stream(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the streaming forecast over everything available and return the forecast table.

    Each batch writes how it changes the sums of the disks it touches; their total is the current line.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(line_points(batch), f"{out}/points", batch_id, "collection_day")
        points = read_batches(spark, f"{out}/points", POINTS_SCHEMA)
        new = points.where(F.col("batch_id") == batch_id)
        old = earlier_points(points.where(F.col("batch_id") < batch_id), new)
        write_batch(line_changes(new, old), f"{out}/sums", batch_id)

    run_available(readings, checkpoint, each_batch=each)
    sums = read_batches(spark, f"{out}/sums", SUMS_SCHEMA).groupBy(*SERIES_KEY).agg(
        *(F.sum(name).alias(name) for name in LINE_SUMS))
    return add_lines(sums).select(*FORECAST_COLUMNS)


def streaming_disk_forecast(spark: SparkSession, sf_dir: str, out: str | None = None,
                            checkpoint: str | None = None,
                            max_bytes_per_trigger: int = 256 * 1024 ** 3) -> DataFrame:
    """The fleet forecast maintained from the disk history read as a stream.

    A backlog is taken in micro-batches of at most ``max_bytes_per_trigger`` bytes of files.
    """
    out = out or run_folder(spark, "streaming_disk_forecast")
    checkpoint = checkpoint or run_folder(spark, "streaming_disk_forecast-checkpoint")
    readings = table_stream(spark, sf_dir, "disk_readings", max_bytes_per_trigger=max_bytes_per_trigger)
    return forecast_stream(spark, readings, out, checkpoint)


# Exhaustion alerts --------------------------------------------------------------------

ALERTS_SCHEMA = "ci_code string, disk_logic_name string, as_of timestamp, alert string, exhaustion_ms double"
STATE_SCHEMA = "ci_code string, disk_logic_name string, due boolean, " + ", ".join(
    f"{name} decimal(38,0)" for name in LINE_SUMS)


def midnight_states(state: DataFrame, changes: DataFrame, days: list[dt.date], horizon_days: int) -> DataFrame:
    """Each disk's line and whether it is due, at the midnights where either may have changed.

    ``state`` holds every disk's sums and ``due`` before the first of ``days``, ``changes`` what each day adds to
    the sums.  Between two changes a disk can only become due, because time passes: that gives
    two rows at most per change.  A row without a day is the state before.
    """
    calendar = F.array(*map(F.lit, days))
    order = Window.partitionBy(*SERIES_KEY).orderBy("place")
    sums = (state.withColumn("place", F.lit(0)).unionByName(
        changes.withColumn("place", F.array_position(calendar, F.col("step")).cast("int")).drop("step"), True)
        .select(*SERIES_KEY, "due", "place", F.lead("place", 1, len(days) + 1).over(order).alias("next"),
                *(F.sum(name).over(order).cast("decimal(38,0)").alias(name) for name in LINE_SUMS)))
    lines = add_lines(sums, *LINE_SUMS, "due", "place", "next")
    first = F.greatest("place", F.lit(1))
    ends = F.slice(calendar, first, F.greatest(F.col("next") - first, F.lit(0)))
    near = F.filter(ends, lambda day: (F.col("trend") == "depleting") & (
        F.col("exhaustion_ms") <= (F.unix_date(day) + 1 + horizon_days) * float(MS_PER_DAY)))
    found = F.array_compact(F.array(
        F.when(F.col("place") == 0, F.struct(F.lit(None).cast("date").alias("day"), "due")),
        F.when(F.size(ends) > 0, F.struct(F.get(ends, F.lit(0)).alias("day"), (F.size(near) == F.size(ends)).alias("due"))),
        F.when((F.size(near) > 0) & (F.size(near) < F.size(ends)), F.struct(F.get(near, F.lit(0)).alias("day"), F.lit(True).alias("due")))))
    return lines.select(*SERIES_KEY, "exhaustion_ms", *LINE_SUMS, F.inline(found))


def alerts_of(states: DataFrame) -> DataFrame:
    """A row wherever a disk becomes due or stops being so."""
    before = F.lag("due", 1, False).over(Window.partitionBy(*SERIES_KEY).orderBy(F.col("day").asc_nulls_first()))
    return states.withColumn("before", before).where("day is not null and due != before").select(
        *SERIES_KEY, F.date_add("day", 1).cast("timestamp").alias("as_of"),
        F.when(F.col("due"), "enter").otherwise("leave").alias("alert"), "exhaustion_ms")


def exhaustion_alerts(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str,
                      horizon_days: int = 30) -> DataFrame:
    """Alerts for disks whose forecast zero crossing comes within ``horizon_days`` of a midnight, or leaves.

    The disks are judged at the midnight after every day on which readings were loaded.  A
    day ends when a reading of a later day arrives: then its alerts are published, once.  The result also has
    the alerts of the last day as far as it is known; they are published when it has ended.  A reading that
    arrives after its day has ended counts for the current day.
    """
    def load_days(before: int) -> list[dt.date]:
        rows = read_batches(spark, f"{out}/days", "step date").where(F.col("batch_id") < before)
        return sorted(row[0] for row in rows.select("step").distinct().collect())

    def judged(days: list[dt.date], batch_id: int, first_day: dt.date) -> DataFrame:
        """The states at the ends of ``days``, from all that arrived before batch ``batch_id``.

        Nothing was loaded before ``first_day``.
        """
        points = read_batches(spark, f"{out}/points", POINTS_SCHEMA).where(F.col("batch_id") < batch_id)
        new = points.where(F.col("step").between(days[0], days[-1]))
        old = earlier_points(points.where(F.col("step") < days[0]), new) if first_day < days[0] else points.limit(0)
        snapshots = read_batches(spark, f"{out}/state", STATE_SCHEMA).where(F.col("batch_id") < batch_id)
        latest = snapshots.agg(F.max("batch_id")).first()[0]
        state = snapshots.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")
        return midnight_states(state, line_changes(new, old), days, horizon_days)

    def each(batch: DataFrame, batch_id: int) -> None:
        known = load_days(batch_id)
        step = F.greatest(F.to_date("loaded_at"), F.lit(known[-1] if known else None).cast("date"))
        # Readings without a collection time are no points, but their load days count: one pass finds both.
        seen = Observation()
        rows = batch.observe(seen, F.collect_set(step).alias("days"))
        write_batch(line_points(rows, step), f"{out}/points", batch_id, "collection_day")
        arrived = seen.get["days"]
        write_batch(spark.createDataFrame([(day,) for day in arrived], "step date").coalesce(1), f"{out}/days", batch_id)
        days = sorted({*known, *arrived})
        ended = [day for day in days[:-1] if not known or day >= known[-1]]
        if not ended:
            return
        states = judged(ended, batch_id + 1, days[0]).persist()
        try:
            write_batch(alerts_of(states), f"{out}/alerts", batch_id)
            last = F.max(F.struct("day", "due", *LINE_SUMS)).alias("last")
            write_batch(states.groupBy(*SERIES_KEY).agg(last).select(
                *SERIES_KEY, "last.due", *(f"last.{name}" for name in LINE_SUMS)), f"{out}/state", batch_id)
        finally:
            states.unpersist()

    run_available(readings.select(*SERIES_KEY, "collectiontime", "loaded_at", "reading_id", "disk_space"),
                  checkpoint, each_batch=each)
    everything = 1 << 62
    published = read_batches(spark, f"{out}/alerts", ALERTS_SCHEMA).drop("batch_id")
    days = load_days(everything)
    return published.unionByName(alerts_of(judged(days[-1:], everything, days[0]))) if days else published


def stream_exhaustion_alerts(spark: SparkSession, sf_dir: str, horizon_days: int = 30, out: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Alerts for the disk history read as a stream, one whenever a disk comes near exhaustion or leaves it."""
    out = out or run_folder(spark, "stream_exhaustion_alerts")
    checkpoint = checkpoint or run_folder(spark, "stream_exhaustion_alerts-checkpoint")
    return exhaustion_alerts(spark, table_stream(spark, sf_dir, "disk_readings"), out, checkpoint, horizon_days)


# Low-space alerts -------------------------------------------------------------------

def low_space_alerts(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str,
                     threshold: float = 10.0, topic: str = "disk-low-space",
                     bootstrap_servers: str | None = None) -> DataFrame:
    """One alert per reading with 0 <= disk_space_per < threshold, published keyed by ci_code.

    Repeated deliveries of a reading are dropped, however late they arrive, so the
    state holds the id of every low reading; each micro-batch's alerts go to their own batch
    folder (a replayed batch writes nothing) and are published keyed by ci_code: to the
    topic when a broker is given, otherwise to a per-batch topic log under
    ``out``/topic.
    """
    per = F.col("disk_space_per")
    alerts = (readings.where(F.col("collectiontime").isNotNull() & (per >= 0) & (per < threshold))
              .dropDuplicates(["reading_id"])
              .select("reading_id", "ci_code", "disk_logic_name", "collectiontime", "disk_space_per"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, f"{out}/alerts", batch_id)
            records = batch.select(F.col("ci_code").alias("key"), F.to_json(F.struct("*")).alias("value"))
            if bootstrap_servers:
                (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                 .option("topic", topic).save())
            else:
                write_batch(records.withColumn("topic", F.lit(topic)), f"{out}/topic", batch_id)
        finally:
            batch.unpersist()

    run_available(alerts, checkpoint, each_batch=each)
    rows = read_batches(spark, f"{out}/alerts",
                        "reading_id bigint, ci_code string, disk_logic_name string, "
                        "collectiontime timestamp, disk_space_per decimal(5,2)")
    first = F.min(F.struct("batch_id", "ci_code", "disk_logic_name", "collectiontime", "disk_space_per"))
    return rows.groupBy("reading_id").agg(first.alias("a")).select(
        "reading_id", "a.ci_code", "a.disk_logic_name", "a.collectiontime", "a.disk_space_per")


def stream_low_space_alerts(spark: SparkSession, sf_dir: str, threshold: float = 10.0,
                            out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Alerts for incoming readings whose reported free percentage is below ``threshold``."""
    out = out or run_folder(spark, "stream_low_space_alerts")
    checkpoint = checkpoint or run_folder(spark, "stream_low_space_alerts-checkpoint")
    return low_space_alerts(spark, table_stream(spark, sf_dir, "disk_readings"), out, checkpoint, threshold)


STREAM_LOW_SPACE_ALERTS_SQL = """
SELECT DISTINCT reading_id, ci_code, disk_logic_name, collectiontime, disk_space_per
FROM disk_readings
WHERE collectiontime IS NOT NULL AND disk_space_per >= 0 AND disk_space_per < 10
"""
