"""Least-squares lines from exact sums that can grow and shrink.

Times count in seconds and free space in thousandths, so all sums are whole numbers.
A point that a correction replaces is subtracted without any rounding error: a
disk that is flat after its correction has a slope of exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetops.functions.time import MS_PER_DAY
from fleetops.operators.history import SERIES_KEY

#: Times are counted from here, 2026-01-01, which keeps their squares small.
ORIGIN = 1_767_225_600
LINE_SUMS = ["n", "x", "y", "xx", "xy", "yy"]
WHOLE = "decimal(38,0)"


def line_points(readings: DataFrame, step: Column | None = None) -> DataFrame:
    """Timed readings as ``version`` of the point of their disk and collection time; the greatest version counts.

    A missing value counts as zero.  ``step`` is the day for which a reading counts first.
    """
    y = (F.coalesce("disk_space", F.lit(0)) * 1000).cast(WHOLE)
    return readings.where("collectiontime is not null").select(
        *SERIES_KEY, "collectiontime", F.struct("loaded_at", "reading_id", y.alias("y")).alias("version"),
        (F.lit(None) if step is None else step).cast("date").alias("step"), F.to_date("collectiontime").alias("collection_day"))


def line_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """What every ``step`` of the new points adds to the sums of each disk's line, given the old points."""
    point = [*SERIES_KEY, "collectiontime"]
    order = Window.partitionBy(*point).orderBy(F.col("step").asc_nulls_first())
    newest = F.max("version").alias("version")
    versions = new.select(*point, F.struct("step").alias("step"), "version").groupBy(*point, "step").agg(newest).unionByName(
        old.groupBy(*point).agg(newest).withColumn("step", F.lit(None).cast("struct<step:date>")))
    counted = versions.withColumn("version", F.max("version").over(order)).select(
        *point, "step", F.col("version.y").alias("now"), F.lag("version.y").over(order).alias("before"))
    x = (F.unix_seconds("collectiontime") - ORIGIN).cast("decimal(19,0)")

    def change(term: Column | None, before: Column | None, first: Column) -> Column:
        return F.sum(F.when(F.col("before").isNull(), first).otherwise(term - before if term is not None else F.lit(0)).cast(WHOLE))

    now, before = F.col("now"), F.col("before")
    return counted.where("step is not null").groupBy(*SERIES_KEY, "step.step").agg(
        change(None, None, F.lit(1)).alias("n"), change(None, None, x).alias("x"), change(now, before, now).alias("y"),
        change(None, None, x * x).alias("xx"), change(x * now, x * before, x * now).alias("xy"),
        change(now * now, before * before, now * now).alias("yy"))


def add_lines(sums: DataFrame, *columns: str) -> DataFrame:
    """The forecast of every row of line sums, with further ``columns``."""
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    spread = {"cxx": n * F.col("xx") - x * x, "cxy": n * F.col("xy") - x * y, "cyy": n * F.col("yy") - y * y}
    rows = sums.select("*", *(value.cast("double").alias(name) for name, value in spread.items()))
    cxx, cxy, cyy = map(F.col, spread)
    fit, count = cxx > 0, n.cast("double")
    zero = x.cast("double") / count - y.cast("double") / count * cxx / cxy
    return rows.select(
        *SERIES_KEY, n.cast("long").alias("n_points"),
        F.when(fit, cxy / cxx * (MS_PER_DAY / 1e6)).alias("slope_per_day"),
        F.when(fit, F.when(cyy == 0, 1.0).otherwise(cxy / cxx * (cxy / cyy))).alias("r2"),
        F.when(fit, F.sqrt(F.greatest(cyy - cxy / cxx * cxy, F.lit(0.0))) / count / 1000).alias("rmse"),
        F.when(~fit, "unfit").when(cxy < 0, "depleting").when(cxy > 0, "growing").otherwise("flat").alias("trend"),
        F.when(fit & (cxy != 0), (zero + ORIGIN) * 1000).alias("exhaustion_ms"), *columns)
