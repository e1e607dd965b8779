"""Streams: several micro-batches, keys shared across batches, corrections and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetops.plans.forecast import forecast_exhaustion
from fleetops.sources.tables import DISK_READINGS, MESSAGES
from fleetops.streaming import records as srecords

T0 = dt.datetime(2026, 3, 1, 8, 0, 0, tzinfo=dt.timezone.utc)


def _drop(spark, rows, schema, folder, name):
    """Write one file of rows into a landing folder: one file is one micro-batch.

    All stream rows in these tests are made up for the test.
    """
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/.{name}")
    part = [f for f in os.listdir(f"{folder}/.{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/.{name}/{part}", f"{folder}/{name}.parquet")


def _counts(df):
    rows = [(r[0].replace(tzinfo=None), r[1], r[2]) for r in df.collect()]
    return sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))


def _reading(rid, disk, minutes, space, loaded_minutes, per=50):
    return (rid, "h1", disk, T0 + dt.timedelta(minutes=minutes),
            None if space is None else Decimal(str(space)), Decimal(str(per)),
            T0 + dt.timedelta(minutes=loaded_minutes))


def test_top_keys_against_reference_sql(spark, sf_dir):
    from tests.oracle import check_against_sql

    check_against_sql(srecords.top_message_keys_approx(spark, sf_dir),
                      srecords.TOP_MESSAGE_KEYS_APPROX_SQL, sf_dir, ordered=True)


def test_top_keys_counts_each_record_once(spark):
    rows = [("t", 0, i, k, "v", T0) for i, k in enumerate("aabbbc")] + [("t", 0, 0, "a", "v", T0),
                                                                        ("t", 0, 9, None, "v", T0)]
    got = [tuple(r) for r in srecords.top_keys(spark.createDataFrame(rows, MESSAGES), 2).collect()]
    assert got == [(1, "b", 3), (2, "a", 2)]


def midnight_alerts(spark, rows, horizon_days=30):
    """Alerts from a full forecast at every midnight."""
    due, found = {}, []
    for day in sorted({row[-1].date() for row in rows}):
        midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(1)
        lines = forecast_exhaustion(spark.createDataFrame([row for row in rows if row[-1] < midnight], DISK_READINGS))
        for line in lines.collect():
            limit = (midnight.timestamp() + horizon_days * 86400) * 1000
            now = line["trend"] == "depleting" and line["exhaustion_ms"] <= limit
            if now != due.get(line["disk_logic_name"], False):
                found.append((line["disk_logic_name"], midnight.replace(tzinfo=None), "enter" if now else "leave"))
            due[line["disk_logic_name"]] = now
    return sorted(found)
