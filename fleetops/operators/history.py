"""Disk history cleaning: the rules every forecast and summary shares.

The collector delivers some rows twice (same ``reading_id``) and later sends
corrections: a new ``reading_id`` for the same series and ``collectiontime``
with a later ``loaded_at``.  The counted history keeps, per
(ci_code, disk_logic_name, collectiontime), the row with the latest
``loaded_at``, ties to the larger ``reading_id``.  Repeats of one reading are
identical rows, so the same rule removes them too.

Plan shape: one hash aggregate on the point key.  ``max`` over a struct whose
leading fields are (loaded_at, reading_id) picks the winner; the aggregate is
partial, so each map task already collapses repeats before the shuffle, and a
single point key can never be hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetops.functions.numeric import decimal_or_zero
from fleetops.functions.time import epoch_millis

SERIES_KEY = ["ci_code", "disk_logic_name"]
POINT_KEY = SERIES_KEY + ["collectiontime"]


def timed_readings(readings: DataFrame) -> DataFrame:
    """Readings that carry a collection time; rows without one never count."""
    return readings.where(F.col("collectiontime").isNotNull())


def one_per_reading(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``reading_id``, with ``columns`` (default: all of them).

    Rows sharing a reading id are whole-row copies (repeated deliveries), so
    they agree on every projection that keeps the id, and ``distinct`` over
    the needed columns gives one row per id while shuffling only those
    columns.  It plans as a hash aggregate, where ``dropDuplicates`` on the
    id with string columns falls back to a sort-based one.
    """
    if columns is not None:
        keep = ["reading_id"] + [c for c in columns if c != "reading_id"]
        readings = readings.select(*keep)
    return readings.distinct()


def counted_history(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The counted disk history: one winning row per series and collection time.

    ``columns`` are the extra source columns to carry (default: all others).
    """
    carry = columns if columns is not None else [
        c for c in readings.columns if c not in POINT_KEY + ["loaded_at", "reading_id"]
    ]
    winner = F.max(F.struct(
        F.col("loaded_at"), F.col("reading_id"), *[F.col(c) for c in carry]
    )).alias("w")
    return (
        timed_readings(readings)
        .groupBy(*POINT_KEY)
        .agg(winner)
        .select(*POINT_KEY, "w.loaded_at", "w.reading_id", *[f"w.{c}" for c in carry])
    )


def fit_points(history: DataFrame, nulls: str = "zero") -> DataFrame:
    """Points (x, y) for a trend fit.

    x is whole epoch seconds times 1000; y is ``disk_space`` as double.  With
    ``nulls="zero"`` a missing reading counts as 0; with ``"drop"`` it is left out.
    """
    if nulls not in ("zero", "drop"):
        raise ValueError(f"nulls must be 'zero' or 'drop', not {nulls!r}")
    points = history
    if nulls == "drop":
        points = points.where(F.col("disk_space").isNotNull())
    return points.withColumn("x", epoch_millis("collectiontime")).withColumn(
        "y", decimal_or_zero("disk_space")
    )
