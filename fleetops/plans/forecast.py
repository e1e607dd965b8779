"""Disk capacity forecasting over the fleet's disk history.

"When does each disk run out of space?"  Every job here reads the disk
history with its declared schema, applies the shared history rules
(``fleetops.operators.history``) and fits one least-squares line of free space
against time per (ci_code, disk_logic_name) series.

Plan shape of the fleet forecast: scan (pruned to 6 columns) -> partial
aggregate on the point key -> shuffle -> final aggregate (history winners) ->
partial ``regr_*`` aggregate per series -> shuffle of one row per series and
map task -> final aggregate -> projection.  Two shuffles, constant state per
series, no per-series Python, skew-safe because both aggregates merge map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.functions.time import (
    MS_PER_DAY, epoch_millis, format_millis, shift_days, utc_day,
)
from fleetops.functions.numeric import decimal_or_zero
from fleetops.operators.history import (
    SERIES_KEY, counted_history, fit_points, one_per_reading, timed_readings,
)
from fleetops.operators.trends import fit_trends, fitted_values
from fleetops.session import prepare_session, run_folder
from fleetops.sources.versions import read_latest_version, write_version
from fleetops.sources.tables import read_table

# End of the disk history the jobs were built for: the default "now".
DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

FORECAST_COLUMNS = [
    "ci_code", "disk_logic_name", "n_points", "slope_per_day", "r2", "rmse", "trend", "exhaustion_ms",
]


def _readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, sf_dir, "disk_readings")


def _as_of_ms(as_of: dt.datetime) -> int:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp() * 1000)


# Library-level operators ------------------------------------------------------

def series_trends(readings: DataFrame, nulls: str = "zero") -> DataFrame:
    """Fitted line and forecast per series from raw disk readings."""
    history = counted_history(readings, columns=["disk_space"])
    return fit_trends(fit_points(history, nulls=nulls), SERIES_KEY)


def forecast_exhaustion(readings: DataFrame) -> DataFrame:
    """The fleet forecast: one row per series with trend and zero-crossing time."""
    return series_trends(readings).select(*FORECAST_COLUMNS)


def host_datacenters(hosts: DataFrame) -> DataFrame:
    """(ci_code, hostname, datacenter), one row per ci_code even if the inventory repeats one."""
    best = F.min(F.struct("host_id", "hostname", "datacenter")).alias("h")
    return hosts.groupBy("ci_code").agg(best).select("ci_code", "h.hostname", "h.datacenter")


# Queries over a folder of tables ---------------------------------------------------

def disk_exhaustion_forecast(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Fit every disk's trend, write the forecast table and return it.

    Each run writes a new version of the table at ``target``; readers of the
    table (``read_latest_version``) see the newest, which replaces the previous run.
    """
    target = target or run_folder(spark, "disk_exhaustion_forecast")
    write_version(forecast_exhaustion(_readings(spark, sf_dir)), target)
    return read_latest_version(spark, target)


def disk_trend_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slope (space per ms) and intercept (value at epoch 0) of each series' line."""
    return series_trends(_readings(spark, sf_dir)).select(
        *SERIES_KEY, "n_points", "slope", "intercept")


def disk_trend_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """R² and RMSE of each series' line; both null for an unfit series."""
    return series_trends(_readings(spark, sf_dir)).select(*SERIES_KEY, "n_points", "r2", "rmse")


def disk_trend_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitted value and residual for every counted reading."""
    history = counted_history(_readings(spark, sf_dir), columns=["disk_space"])
    points = fit_points(history)
    trends = fit_trends(points, SERIES_KEY)
    return fitted_values(points, trends, SERIES_KEY).select(
        "reading_id", *SERIES_KEY, F.col("x").alias("x_ms"), F.col("y").alias("actual"),
        "fitted", "residual")


def busiest_series(readings: DataFrame) -> tuple[str, str]:
    """The series with the most stored rows (ties by key): a default for one-disk views."""
    row = (readings.groupBy(*SERIES_KEY).count()
           .orderBy(F.desc("count"), *SERIES_KEY).limit(1).collect())
    if not row:
        return ("", "")
    return row[0]["ci_code"], row[0]["disk_logic_name"]


def busiest_host(readings: DataFrame) -> str:
    """The host code with the most stored rows (ties by code): a default for host views."""
    row = readings.groupBy("ci_code").count().orderBy(F.desc("count"), "ci_code").limit(1).collect()
    return row[0]["ci_code"] if row else ""


def single_disk_forecast(spark: SparkSession, sf_dir: str, ci_code: str | None = None,
                         disk_logic_name: str | None = None) -> DataFrame:
    """Fit and zero crossing of one named series, readings without a value left out.

    The series filter is applied before the history rule, so the scan reads
    only that series' row groups (the equality predicates are pushed down).
    """
    readings = _readings(spark, sf_dir)
    if ci_code is None or disk_logic_name is None:
        ci_code, disk_logic_name = busiest_series(readings)
    one = readings.where((F.col("ci_code") == ci_code) & (F.col("disk_logic_name") == disk_logic_name))
    return series_trends(one, nulls="drop").select(
        *SERIES_KEY, "n_points", "slope", "intercept", "exhaustion_ms")


def disk_space_at_offset(spark: SparkSession, sf_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         days: int = -1011) -> DataFrame:
    """Free space each series' line predicts ``days`` calendar days from ``as_of``."""
    target_at = shift_days(F.lit(as_of).cast("timestamp"), days)
    trends = series_trends(_readings(spark, sf_dir))
    return trends.select(
        *SERIES_KEY,
        target_at.alias("target_at"),
        (F.col("intercept") + F.col("slope") * epoch_millis(target_at).cast("double")).alias("predicted"),
    )


def fleet_capacity_report(spark: SparkSession, sf_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          horizon_days: int = 30, target: str | None = None) -> DataFrame:
    """Per data centre: disks, depleting disks, already exhausted ones and ones due within the horizon.

    The series forecasts (one row per disk) meet the host inventory in a join
    AQE plans from runtime sizes; the inventory is collapsed to one row per
    ci_code first, so a repeated code cannot multiply series.
    """
    now = F.lit(_as_of_ms(as_of)).cast("double")
    until = F.lit(_as_of_ms(as_of) + horizon_days * MS_PER_DAY).cast("double")
    forecast = forecast_exhaustion(_readings(spark, sf_dir))
    hosts = host_datacenters(read_table(spark, sf_dir, "hosts"))
    depleting = F.col("trend") == "depleting"
    report = (
        forecast.join(hosts, on="ci_code", how="left")
        .groupBy("datacenter")
        .agg(
            F.count(F.lit(1)).alias("disks"),
            F.count(F.when(depleting, 1)).alias("depleting"),
            F.count(F.when(depleting & (F.col("exhaustion_ms") < now), 1)).alias("exhausted"),
            F.count(F.when(depleting & F.col("exhaustion_ms").between(now, until), 1)).alias("due"),
        )
    )
    target = target or run_folder(spark, "fleet_capacity_report")
    write_version(report, target)
    return read_latest_version(spark, target)


def disks_at_risk_top(spark: SparkSession, sf_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      n: int = 20) -> DataFrame:
    """The ``n`` depleting disks whose zero crossing comes soonest at or after ``as_of``.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, so only
    n rows per task move; the host names join onto those n rows.
    """
    now = F.lit(_as_of_ms(as_of)).cast("double")
    forecast = forecast_exhaustion(_readings(spark, sf_dir))
    top = (forecast.where((F.col("trend") == "depleting") & (F.col("exhaustion_ms") >= now))
           .orderBy("exhaustion_ms", *SERIES_KEY).limit(n))
    hosts = host_datacenters(read_table(spark, sf_dir, "hosts")).select("ci_code", "hostname")
    # The unpartitioned window only ever sees the n rows left after the top-n.
    ranked = top.join(hosts, on="ci_code", how="left").withColumn(
        "rank", F.row_number().over(Window.orderBy("exhaustion_ms", *SERIES_KEY)).cast("int"))
    return ranked.select("rank", *SERIES_KEY, "exhaustion_ms", "hostname")


def daily_disk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per series and UTC day: readings, null readings, min/max/mean and last free space."""
    history = counted_history(_readings(spark, sf_dir), columns=["disk_space"])
    space = F.col("disk_space").cast("double")
    return (
        history.withColumn("day", utc_day("collectiontime"))
        .groupBy(*SERIES_KEY, "day")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count(F.when(F.col("disk_space").isNull(), 1)).alias("null_readings"),
            F.min(space).alias("min_free"),
            F.max(space).alias("max_free"),
            F.avg(space).alias("avg_free"),
            F.max(F.struct(F.col("collectiontime"), space.alias("v"))).alias("_last"),
        )
        .select(*SERIES_KEY, "day", "n_readings", "null_readings", "min_free", "max_free",
                "avg_free", F.col("_last.v").alias("last_free"))
    )


def exhaustion_time_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each series' exhaustion time rendered as ISO 8601 UTC text."""
    forecast = forecast_exhaustion(_readings(spark, sf_dir))
    return forecast.select(*SERIES_KEY, "exhaustion_ms",
                           format_millis("exhaustion_ms").alias("exhaustion_text"))


def reading_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each timed reading as a fit point (x_ms, y), a missing value read as 0."""
    rows = one_per_reading(timed_readings(_readings(spark, sf_dir)), ["collectiontime", "disk_space"])
    return rows.select("reading_id", epoch_millis("collectiontime").alias("x_ms"),
                       decimal_or_zero("disk_space").alias("y"))


def shift_reading_days(spark: SparkSession, sf_dir: str, days: int = -1011) -> DataFrame:
    """Each timed reading's time moved by ``days`` calendar days."""
    rows = one_per_reading(timed_readings(_readings(spark, sf_dir)), ["collectiontime"])
    return rows.select("reading_id", "collectiontime",
                       shift_days("collectiontime", days).alias("shifted"))


def collect_disk_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each series' points gathered into one list sorted by (x, y).

    This materialises a whole series in one row by design (an export format);
    the forecasts never go through it.
    """
    points = fit_points(counted_history(_readings(spark, sf_dir), columns=["disk_space"]))
    return (points.groupBy(*SERIES_KEY)
            .agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("points"))
            .select(*SERIES_KEY, F.size("points").cast("bigint").alias("n_points"), "points"))


def latest_free_space(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counted reading with the greatest collection time of every series, nulls kept."""
    history = counted_history(_readings(spark, sf_dir), columns=["disk_space", "disk_space_per"])
    latest = F.max(F.struct("collectiontime", "reading_id", "disk_space", "disk_space_per")).alias("l")
    return history.groupBy(*SERIES_KEY).agg(latest).select(
        *SERIES_KEY, "l.reading_id", "l.collectiontime", "l.disk_space", "l.disk_space_per")


def late_readings_report(spark: SparkSession, sf_dir: str, allowed_seconds: int = 3600) -> DataFrame:
    """Per host: timed readings, those loaded more than the allowed delay late, and the worst delay."""
    rows = one_per_reading(timed_readings(_readings(spark, sf_dir)), ["ci_code", "collectiontime", "loaded_at"])
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("collectiontime")
    return (rows.withColumn("_delay_us", delay_us)
            .groupBy("ci_code")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("_delay_us") > allowed_seconds * 1_000_000, 1)).alias("n_late"),
                 (F.max("_delay_us") / F.lit(1e6)).alias("max_delay_s")))


def host_exhaustion_summary(spark: SparkSession, sf_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per host: its disks, how many are losing space, and the earliest zero crossing ahead.

    For on-call triage: ``first_exhaustion_ms`` is the soonest forecast
    exhaustion at or after ``as_of`` among the host's depleting disks (null
    when none is due), with the host's name and data centre from the inventory.
    """
    now = F.lit(_as_of_ms(as_of)).cast("double")
    forecast = forecast_exhaustion(_readings(spark, sf_dir))
    depleting = F.col("trend") == "depleting"
    per_host = forecast.groupBy("ci_code").agg(
        F.count(F.lit(1)).alias("disks"),
        F.count(F.when(depleting, 1)).alias("depleting"),
        F.min(F.when(depleting & (F.col("exhaustion_ms") >= now), F.col("exhaustion_ms"))).alias(
            "first_exhaustion_ms"))
    hosts = host_datacenters(read_table(spark, sf_dir, "hosts"))
    return per_host.join(hosts, on="ci_code", how="left").select(
        "ci_code", "hostname", "datacenter", "disks", "depleting", "first_exhaustion_ms")


BACKTEST_CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def forecast_backtest(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """How well lines fitted before ``cutoff`` predict each disk's readings after it.

    Each series is fitted on its counted readings before the cut-off; every
    later reading is scored against that line.  One row per series with a
    fitted line and at least one later reading: training and test counts,
    mean absolute error, root mean squared error and mean error (bias,
    actual minus predicted).  The per-series lines meet the later readings
    in a join AQE plans from their runtime size.
    """
    history = counted_history(_readings(spark, sf_dir), columns=["disk_space"])
    points = fit_points(history)
    before = F.col("collectiontime") < F.lit(cutoff)
    lines = fit_trends(points.where(before), SERIES_KEY).where(F.col("slope").isNotNull()).select(
        *SERIES_KEY, F.col("n_points").alias("n_train"), "slope", "intercept")
    err = F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    return (points.where(~before).join(lines, on=SERIES_KEY, how="inner")
            .groupBy(*SERIES_KEY)
            .agg(F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                 F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(err).alias("bias")))


def forecast_accuracy_by_datacenter(spark: SparkSession, sf_dir: str,
                                    cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Backtest errors rolled up per data centre and training trend.

    Shows where the linear forecast can be trusted: per (datacenter, trend of
    the line fitted before ``cutoff``) the number of series and test readings
    and the mean of the per-series MAE, RMSE and bias.  Series of hosts
    missing from the inventory count under a null data centre.
    """
    history = counted_history(_readings(spark, sf_dir), columns=["disk_space"])
    points = fit_points(history)
    before = F.col("collectiontime") < F.lit(cutoff)
    lines = fit_trends(points.where(before), SERIES_KEY).where(F.col("slope").isNotNull()).select(
        *SERIES_KEY, "trend", "slope", "intercept")
    err = F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    per_series = (points.where(~before).join(lines, on=SERIES_KEY, how="inner")
                  .groupBy(*SERIES_KEY, "trend")
                  .agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
                       F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("bias")))
    hosts = host_datacenters(read_table(spark, sf_dir, "hosts")).select("ci_code", "datacenter")
    return (per_series.join(hosts, on="ci_code", how="left")
            .groupBy("datacenter", "trend")
            .agg(F.count(F.lit(1)).alias("series"), F.sum("n_test").alias("test_readings"),
                 F.avg("mae").alias("mean_mae"), F.avg("rmse").alias("mean_rmse"),
                 F.avg("bias").alias("mean_bias")))


def disk_fill_rate_change(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Per disk, the daily slope of free space before and after ``cutoff`` and their ratio.

    Flags disks whose consumption suddenly accelerates (ratio well above 1
    for a depleting disk) or reverses.  Both lines come from one pass: the
    regression aggregates of each side see only that side's points (the other
    side's values are null, which ``regr_*`` skip).  A side with fewer than
    two distinct times has no slope; the ratio needs both slopes and a
    non-zero earlier one.
    """
    history = counted_history(_readings(spark, sf_dir), columns=["disk_space"])
    points = fit_points(history).withColumn("_before", F.col("collectiontime") < F.lit(cutoff))

    def side(flag: F.Column, name: str) -> list[F.Column]:
        x, y = F.when(flag, F.col("x").cast("double")), F.when(flag, F.col("y"))
        return [F.count(F.when(flag, 1)).alias(f"n_{name}"),
                F.regr_slope(y, x).alias(f"_s_{name}"), F.regr_sxx(y, x).alias(f"_sxx_{name}")]

    fits = points.groupBy(*SERIES_KEY).agg(*side(F.col("_before"), "before"), *side(~F.col("_before"), "after"))
    day = float(MS_PER_DAY)
    before = F.when(F.col("_sxx_before") > 0, F.col("_s_before") * day)
    after = F.when(F.col("_sxx_after") > 0, F.col("_s_after") * day)
    return fits.select(
        *SERIES_KEY, "n_before", "n_after",
        before.alias("slope_before_per_day"), after.alias("slope_after_per_day"),
        F.when(before != 0, F.try_divide(after, before)).alias("ratio"))


def host_load_by_disk_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host load summarised by whether the host has a disk that is losing space.

    Each host gets ``depleting_disk``: true when any of its disk series has a
    falling trend line, false when it has disks but none falling, null when
    no disk history is known for it.  Per state: hosts with samples, samples,
    mean CPU (NaN readings left out), mean I/O wait and the share of samples
    flagged as incidents.  The per-host flags (one small row per host) meet
    the samples in a join AQE plans from runtime sizes (a busy host's samples
    are split by the skew-join handling); the final aggregate is partial.
    """
    forecast = forecast_exhaustion(_readings(spark, sf_dir))
    per_code = forecast.groupBy("ci_code").agg(
        F.max((F.col("trend") == "depleting").cast("int")).alias("_any"))
    hosts = read_table(spark, sf_dir, "hosts").select("host_id", "ci_code")
    flags = hosts.join(per_code, on="ci_code", how="left").select(
        "host_id", (F.col("_any") == 1).alias("depleting_disk"))
    metrics = read_table(spark, sf_dir, "host_metrics").select(
        "host_id", "cpu_pct", "iowait_pct", "incident")
    cpu = F.when(~F.isnan("cpu_pct"), F.col("cpu_pct"))
    return (metrics.join(flags, on="host_id", how="left")
            .groupBy("depleting_disk")
            .agg(F.countDistinct("host_id").alias("hosts"), F.count(F.lit(1)).alias("samples"),
                 F.avg(cpu).alias("mean_cpu_pct"), F.avg("iowait_pct").alias("mean_iowait_pct"),
                 F.avg(F.col("incident").cast("double")).alias("incident_rate")))


def disk_space_headroom_days(spark: SparkSession, sf_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             k: int = 2000) -> DataFrame:
    """Days of headroom per data centre: how long its depleting disks have left.

    For capacity planning: among series with a falling line whose zero
    crossing is at or after ``as_of``, the count and the 10th, 50th and 90th
    percentiles of the days left.  Quantiles come from KLL sketches built per
    host and merged per data centre (approximate, observed values; the rank
    error is well under 1% of a group at ``k`` = 2000).
    """
    now = float(_as_of_ms(as_of))
    forecast = forecast_exhaustion(_readings(spark, sf_dir))
    days_left = (F.col("exhaustion_ms") - F.lit(now)) / F.lit(float(MS_PER_DAY))
    ahead = forecast.where((F.col("trend") == "depleting") & (F.col("exhaustion_ms") >= F.lit(now)))
    per_host = ahead.groupBy("ci_code").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(days_left, k).alias("sk"))
    hosts = host_datacenters(read_table(spark, sf_dir, "hosts")).select("ci_code", "datacenter")
    merged = (per_host.join(hosts, on="ci_code", how="left").groupBy("datacenter")
              .agg(F.sum("n").alias("disks"), F.kll_merge_agg_double("sk").alias("sk")))
    q = F.kll_sketch_get_quantile_double("sk", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    return merged.select("datacenter", "disks", q.alias("q")).select(
        "datacenter", "disks", F.col("q")[0].alias("p10_days"), F.col("q")[1].alias("p50_days"),
        F.col("q")[2].alias("p90_days"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named like the tables.  The tests run each one and compare it with the job.

COUNTED_HISTORY_SQL = """
history AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ci_code, disk_logic_name, collectiontime
      ORDER BY loaded_at DESC, reading_id DESC) AS rn
    FROM disk_readings WHERE collectiontime IS NOT NULL) WHERE rn = 1
),
points AS (
  SELECT reading_id, ci_code, disk_logic_name, collectiontime, disk_space, disk_space_per,
         CAST(floor(epoch(collectiontime)) AS BIGINT) * 1000 AS x,
         coalesce(CAST(disk_space AS DOUBLE), 0.0) AS y
  FROM history
),
raw_fit AS (
  SELECT ci_code, disk_logic_name, count(*) AS n_points,
         regr_slope(y, x) AS s, regr_intercept(y, x) AS i,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM points GROUP BY ci_code, disk_logic_name
),
fit AS (
  SELECT ci_code, disk_logic_name, n_points,
         CASE WHEN sxx > 0 THEN s END AS slope,
         CASE WHEN sxx > 0 THEN i END AS intercept,
         CASE WHEN sxx > 0 THEN (CASE WHEN syy = 0 THEN 1.0 ELSE sxy * sxy / (sxx * syy) END) END AS r2,
         CASE WHEN sxx > 0 THEN sqrt(greatest(syy - s * sxy, 0.0) / n_points) END AS rmse
  FROM raw_fit
),
forecast AS (
  SELECT ci_code, disk_logic_name, n_points, slope * 86400000 AS slope_per_day, r2, rmse,
         CASE WHEN slope IS NULL THEN 'unfit' WHEN slope < 0 THEN 'depleting'
              WHEN slope > 0 THEN 'growing' ELSE 'flat' END AS trend,
         CASE WHEN slope <> 0 THEN -intercept / slope END AS exhaustion_ms,
         slope, intercept
  FROM fit
)
"""

DISK_EXHAUSTION_FORECAST_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT ci_code, disk_logic_name, n_points, slope_per_day, r2, rmse, trend, exhaustion_ms FROM forecast
"""

DISK_TREND_FIT_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT ci_code, disk_logic_name, n_points, slope, intercept FROM forecast
"""

DISK_TREND_QUALITY_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT ci_code, disk_logic_name, n_points, r2, rmse FROM forecast
"""

DISK_TREND_RESIDUALS_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT p.reading_id, p.ci_code, p.disk_logic_name, p.x AS x_ms, p.y AS actual,
       f.intercept + f.slope * p.x AS fitted, p.y - (f.intercept + f.slope * p.x) AS residual
FROM points p JOIN forecast f USING (ci_code, disk_logic_name)
"""

SINGLE_DISK_FORECAST_SQL = """
WITH busiest AS (
  SELECT ci_code, disk_logic_name FROM disk_readings GROUP BY ci_code, disk_logic_name
  ORDER BY count(*) DESC, ci_code, disk_logic_name LIMIT 1
),
history AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.*, row_number() OVER (
      PARTITION BY d.ci_code, d.disk_logic_name, d.collectiontime
      ORDER BY d.loaded_at DESC, d.reading_id DESC) AS rn
    FROM disk_readings d JOIN busiest b USING (ci_code, disk_logic_name)
    WHERE d.collectiontime IS NOT NULL) WHERE rn = 1
),
points AS (
  SELECT ci_code, disk_logic_name, CAST(floor(epoch(collectiontime)) AS BIGINT) * 1000 AS x,
         CAST(disk_space AS DOUBLE) AS y
  FROM history WHERE disk_space IS NOT NULL
),
fit AS (
  SELECT ci_code, disk_logic_name, count(*) AS n_points,
         CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
         CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
  FROM points GROUP BY ci_code, disk_logic_name
)
SELECT ci_code, disk_logic_name, n_points, slope, intercept,
       CASE WHEN slope <> 0 THEN -intercept / slope END AS exhaustion_ms
FROM fit
"""

DISK_SPACE_AT_OFFSET_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT ci_code, disk_logic_name,
       CAST(TIMESTAMP '2026-04-01 00:00:00' + INTERVAL (-1011) DAY AS TIMESTAMP) AS target_at,
       intercept + slope * (CAST(floor(epoch(TIMESTAMP '2026-04-01 00:00:00' + INTERVAL (-1011) DAY)) AS BIGINT) * 1000)
         AS predicted
FROM forecast
"""

FLEET_CAPACITY_REPORT_SQL = "WITH " + COUNTED_HISTORY_SQL + """,
now AS (SELECT CAST(epoch_ms(TIMESTAMP '2026-04-01 00:00:00') AS DOUBLE) AS t)
SELECT h.datacenter, count(*) AS disks,
       count(*) FILTER (WHERE f.trend = 'depleting') AS depleting,
       count(*) FILTER (WHERE f.trend = 'depleting' AND f.exhaustion_ms < now.t) AS exhausted,
       count(*) FILTER (WHERE f.trend = 'depleting' AND f.exhaustion_ms BETWEEN now.t
                        AND now.t + 30 * 86400000.0) AS due
FROM forecast f LEFT JOIN hosts h USING (ci_code) CROSS JOIN now
GROUP BY h.datacenter
"""

DISKS_AT_RISK_TOP_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT CAST(row_number() OVER (ORDER BY f.exhaustion_ms, f.ci_code, f.disk_logic_name) AS INTEGER) AS rank,
       f.ci_code, f.disk_logic_name, f.exhaustion_ms, h.hostname
FROM forecast f LEFT JOIN hosts h USING (ci_code)
WHERE f.trend = 'depleting'
  AND f.exhaustion_ms >= CAST(epoch_ms(TIMESTAMP '2026-04-01 00:00:00') AS DOUBLE)
ORDER BY rank LIMIT 20
"""

DAILY_DISK_SUMMARY_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT ci_code, disk_logic_name, CAST(timezone('UTC', collectiontime) AS DATE) AS day,
       count(*) AS n_readings, count(*) FILTER (WHERE disk_space IS NULL) AS null_readings,
       min(CAST(disk_space AS DOUBLE)) AS min_free, max(CAST(disk_space AS DOUBLE)) AS max_free,
       avg(CAST(disk_space AS DOUBLE)) AS avg_free,
       (list(CAST(disk_space AS DOUBLE) ORDER BY collectiontime DESC))[1] AS last_free
FROM history GROUP BY ALL
"""

READING_POINTS_SQL = """
SELECT DISTINCT reading_id, CAST(floor(epoch(collectiontime)) AS BIGINT) * 1000 AS x_ms,
       coalesce(CAST(disk_space AS DOUBLE), 0.0) AS y
FROM disk_readings WHERE collectiontime IS NOT NULL
"""

SHIFT_READING_DAYS_SQL = """
SELECT DISTINCT reading_id, collectiontime,
       timezone('UTC', timezone('UTC', collectiontime) + INTERVAL (-1011) DAY) AS shifted
FROM disk_readings WHERE collectiontime IS NOT NULL
"""

COLLECT_DISK_SERIES_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT ci_code, disk_logic_name, count(*) AS n_points,
       list({'x': x, 'y': y} ORDER BY x, y) AS points
FROM points GROUP BY ci_code, disk_logic_name
"""

LATEST_FREE_SPACE_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT ci_code, disk_logic_name, arg_max(reading_id, collectiontime) AS reading_id,
       max(collectiontime) AS collectiontime, (list(disk_space ORDER BY collectiontime DESC))[1] AS disk_space,
       (list(disk_space_per ORDER BY collectiontime DESC))[1] AS disk_space_per
FROM history GROUP BY ci_code, disk_logic_name
"""

LATE_READINGS_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM disk_readings WHERE collectiontime IS NOT NULL)
SELECT ci_code, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(collectiontime) > 3600000000) AS n_late,
       max(epoch_us(loaded_at) - epoch_us(collectiontime)) / 1e6 AS max_delay_s
FROM r GROUP BY ci_code
"""

HOST_EXHAUSTION_SUMMARY_SQL = "WITH " + COUNTED_HISTORY_SQL + """
SELECT f.ci_code, h.hostname, h.datacenter, count(*) AS disks,
       count(*) FILTER (WHERE f.trend = 'depleting') AS depleting,
       min(f.exhaustion_ms) FILTER (WHERE f.trend = 'depleting'
           AND f.exhaustion_ms >= CAST(epoch_ms(TIMESTAMP '2026-04-01 00:00:00') AS DOUBLE)) AS first_exhaustion_ms
FROM forecast f LEFT JOIN hosts h USING (ci_code)
GROUP BY f.ci_code, h.hostname, h.datacenter
"""

FORECAST_BACKTEST_SQL = """
WITH history AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ci_code, disk_logic_name, collectiontime
      ORDER BY loaded_at DESC, reading_id DESC) AS rn
    FROM disk_readings WHERE collectiontime IS NOT NULL) WHERE rn = 1
),
points AS (
  SELECT ci_code, disk_logic_name, collectiontime,
         CAST(floor(epoch(collectiontime)) AS BIGINT) * 1000 AS x,
         coalesce(CAST(disk_space AS DOUBLE), 0.0) AS y
  FROM history
),
lines AS (
  SELECT ci_code, disk_logic_name, count(*) AS n_train, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
  FROM points WHERE collectiontime < TIMESTAMPTZ '2026-03-01 00:00:00+00'
  GROUP BY ci_code, disk_logic_name HAVING regr_sxx(y, x) > 0
)
SELECT p.ci_code, p.disk_logic_name, any_value(l.n_train) AS n_train, count(*) AS n_test,
       avg(abs(p.y - (l.intercept + l.slope * p.x))) AS mae,
       sqrt(avg((p.y - (l.intercept + l.slope * p.x)) ^ 2)) AS rmse,
       avg(p.y - (l.intercept + l.slope * p.x)) AS bias
FROM points p JOIN lines l USING (ci_code, disk_logic_name)
WHERE p.collectiontime >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY p.ci_code, p.disk_logic_name
"""

FORECAST_ACCURACY_BY_DATACENTER_SQL = """
WITH history AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ci_code, disk_logic_name, collectiontime
      ORDER BY loaded_at DESC, reading_id DESC) AS rn
    FROM disk_readings WHERE collectiontime IS NOT NULL) WHERE rn = 1
),
points AS (
  SELECT ci_code, disk_logic_name, collectiontime,
         CAST(floor(epoch(collectiontime)) AS BIGINT) * 1000 AS x,
         coalesce(CAST(disk_space AS DOUBLE), 0.0) AS y
  FROM history
),
lines AS (
  SELECT ci_code, disk_logic_name, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
  FROM points WHERE collectiontime < TIMESTAMPTZ '2026-03-01 00:00:00+00'
  GROUP BY ci_code, disk_logic_name HAVING regr_sxx(y, x) > 0
),
per_series AS (
  SELECT p.ci_code, p.disk_logic_name,
         CASE WHEN any_value(l.slope) < 0 THEN 'depleting' WHEN any_value(l.slope) > 0 THEN 'growing'
              ELSE 'flat' END AS trend,
         count(*) AS n_test,
         avg(abs(p.y - (l.intercept + l.slope * p.x))) AS mae,
         sqrt(avg((p.y - (l.intercept + l.slope * p.x)) ^ 2)) AS rmse,
         avg(p.y - (l.intercept + l.slope * p.x)) AS bias
  FROM points p JOIN lines l USING (ci_code, disk_logic_name)
  WHERE p.collectiontime >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  GROUP BY p.ci_code, p.disk_logic_name
)
SELECT h.datacenter, s.trend, count(*) AS series, sum(s.n_test) AS test_readings,
       avg(s.mae) AS mean_mae, avg(s.rmse) AS mean_rmse, avg(s.bias) AS mean_bias
FROM per_series s LEFT JOIN hosts h USING (ci_code)
GROUP BY h.datacenter, s.trend
"""

DISK_FILL_RATE_CHANGE_SQL = "WITH " + COUNTED_HISTORY_SQL + """,
sides AS (
  SELECT ci_code, disk_logic_name,
         count(*) FILTER (WHERE collectiontime < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS n_before,
         count(*) FILTER (WHERE collectiontime >= TIMESTAMPTZ '2026-03-01 00:00:00+00') AS n_after,
         regr_slope(y, x) FILTER (WHERE collectiontime < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS sb,
         regr_sxx(y, x) FILTER (WHERE collectiontime < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS xb,
         regr_slope(y, x) FILTER (WHERE collectiontime >= TIMESTAMPTZ '2026-03-01 00:00:00+00') AS sa,
         regr_sxx(y, x) FILTER (WHERE collectiontime >= TIMESTAMPTZ '2026-03-01 00:00:00+00') AS xa
  FROM points GROUP BY ci_code, disk_logic_name
),
rates AS (
  SELECT ci_code, disk_logic_name, n_before, n_after,
         CASE WHEN xb > 0 THEN sb * 86400000 END AS slope_before_per_day,
         CASE WHEN xa > 0 THEN sa * 86400000 END AS slope_after_per_day
  FROM sides
)
SELECT *, CASE WHEN slope_before_per_day <> 0 THEN slope_after_per_day / slope_before_per_day END AS ratio
FROM rates
"""

HOST_LOAD_BY_DISK_STATE_SQL = "WITH " + COUNTED_HISTORY_SQL + """,
per_code AS (SELECT ci_code, bool_or(trend = 'depleting') AS depleting_disk FROM forecast GROUP BY ci_code),
flags AS (SELECT h.host_id, p.depleting_disk FROM hosts h LEFT JOIN per_code p USING (ci_code))
SELECT f.depleting_disk, count(DISTINCT m.host_id) AS hosts, count(*) AS samples,
       avg(CASE WHEN CAST(m.cpu_pct AS VARCHAR) <> 'nan' THEN m.cpu_pct END) AS mean_cpu_pct,
       avg(m.iowait_pct) AS mean_iowait_pct, avg(CAST(m.incident AS DOUBLE)) AS incident_rate
FROM host_metrics m LEFT JOIN flags f USING (host_id)
GROUP BY f.depleting_disk
"""
