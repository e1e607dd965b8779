"""Disk history as a table: views, exports, validated ingest, keyed upsert, sketches, plans."""

from __future__ import annotations

import os

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetops.plans import readings as rd
from fleetops.plans.forecast import busiest_host
from fleetops.sources.tables import DISK_READINGS, read_table
from tests.oracle import check_against_sql

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _row(rid, disk, hours, space, per, loaded_hours, host="h"):
    """A disk reading made up for the test."""
    return (rid, host, disk, None if hours is None else T0 + dt.timedelta(hours=hours),
            None if space is None else Decimal(str(space)), None if per is None else Decimal(str(per)),
            T0 + dt.timedelta(hours=loaded_hours))


@pytest.mark.parametrize("name,sql", [
    ("host_disk_points", "HOST_DISK_POINTS_REFERENCE_SQL"),
    ("host_disk_points_global_view", "HOST_DISK_POINTS_REFERENCE_SQL"),
    ("disk_history_lookup", "DISK_HISTORY_LOOKUP_SQL"),
    ("host_reading_count", "HOST_READING_COUNT_SQL"),
    ("readings_per_host_file_sql", "READINGS_PER_HOST_FILE_SQL_SQL"),
    ("readings_parquet_export", "READINGS_PARQUET_EXPORT_SQL"),
    ("evolving_readings_merge", "EVOLVING_READINGS_MERGE_SQL"),
    ("readings_ingest", "READINGS_INGEST_SQL"),
    ("readings_upsert", "READINGS_UPSERT_SQL"),
    ("inventory_drift", "INVENTORY_DRIFT_SQL"),
])
def test_against_reference_sql(spark, sf_dir, name, sql):
    check_against_sql(getattr(rd, name)(spark, sf_dir), getattr(rd, sql), sf_dir)


@pytest.mark.parametrize("name,sql", [
    ("sorted_host_readings", "SORTED_HOST_READINGS_SQL"),
    ("host_readings_preview", "HOST_READINGS_PREVIEW_SQL"),
])
def test_ordered_results(spark, sf_dir, name, sql):
    check_against_sql(getattr(rd, name)(spark, sf_dir), getattr(rd, sql), sf_dir, ordered=True)


def test_points_view_is_ordered_by_name(spark, sf_dir):
    names = [r.name for r in rd.host_disk_points(spark, sf_dir).collect()]
    assert names == sorted(names)
    times = [r.collectiontime for r in rd.disk_history_lookup(spark, sf_dir).collect()]
    known = [t for t in times if t is not None]
    assert known == sorted(known) and times[:len(known)] == known


def test_schema_rows(spark, sf_dir):
    rows = [tuple(r) for r in rd.readings_schema(spark, sf_dir).collect()]
    assert [(p, n, t) for p, n, t, _ in rows] == [
        (1, "reading_id", "bigint"), (2, "ci_code", "string"), (3, "disk_logic_name", "string"),
        (4, "collectiontime", "timestamp"), (5, "disk_space", "decimal(18,3)"),
        (6, "disk_space_per", "decimal(5,2)"), (7, "loaded_at", "timestamp")]


def test_export_refuses_existing_target(spark, sf_dir, scratch):
    target = f"{scratch}/export"
    first = rd.readings_parquet_export(spark, sf_dir, target).count()
    with pytest.raises(Exception):
        rd.readings_parquet_export(spark, sf_dir, target)
    assert spark.read.parquet(target).count() == first


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_documents_parse_back(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    docs = {r.reading_id: json.loads(r.doc) for r in rd.readings_to_documents(spark, sf_dir).collect()}
    source = {r.reading_id: r for r in read_table(spark, sf_dir, "disk_readings").collect()}
    assert docs.keys() == source.keys()
    for rid in list(docs)[:500]:
        d, s = docs[rid], source[rid]
        assert d["ci_code"] == s.ci_code and d["disk_logic_name"] == s.disk_logic_name
        assert (d["disk_space"] is None) == (s.disk_space is None)
        if s.disk_space is not None:
            assert Decimal(str(d["disk_space"])) == s.disk_space
        if s.collectiontime is None:
            assert d["collectiontime"] is None
        else:
            assert d["collectiontime"] == s.collectiontime.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def test_ingest_quarantines_and_is_idempotent(spark, scratch):
    rows = [_row(1, "/", 1, 10, 50, 2), _row(1, "/", 1, 10, 50, 2), _row(2, "/", None, 10, 50, 2),
            _row(3, "/", 2, -1, 50, 3), _row(4, "/", 3, 5, 101, 4), _row(5, "/", 4, None, None, 5),
            _row(6, "/", None, -1, 200, 5)]
    source = spark.createDataFrame(rows, DISK_READINGS)
    target, quarantine = f"{scratch}/clean", f"{scratch}/quarantine"
    rd.ingest_readings(spark, source, target, quarantine)
    rd.ingest_readings(spark, source, target, quarantine)
    good = sorted(r.reading_id for r in spark.read.parquet(target).collect())
    bad = sorted((r.reading_id, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert good == [1, 5]
    assert bad == [(2, "no_time"), (3, "negative_space"), (4, "percent_out_of_range"), (6, "no_time")]
    days = {r.day for r in spark.read.parquet(target).collect()}
    assert days == {dt.date(2026, 1, 1)}


def test_only_later_loads_look_up_their_days(spark, scratch, monkeypatch):
    first = [_row(1, "/", 1, 10, 50, 2), _row(1, "/", 1, 10, 50, 2), _row(2, None, None, None, None, 2)]
    later = [_row(1, "/", 1, 10, 50, 2), _row(3, None, 30, None, None, 31), _row(2, None, None, None, None, 2)]
    looked_up, kind = [], type(spark.range(1))
    collect = kind.collect
    monkeypatch.setattr(kind, "collect", lambda rows: looked_up.append(rows.columns) or collect(rows))
    for load, lookups in ((first, []), (later, [["day"]])):
        rd.ingest_readings(spark, spark.createDataFrame(load, DISK_READINGS), f"{scratch}/clean", f"{scratch}/bad")
        assert looked_up == lookups
    assert sorted(r.reading_id for r in spark.read.parquet(f"{scratch}/clean").collect()) == [1, 3]
    assert [r.reading_id for r in spark.read.parquet(f"{scratch}/bad").collect()] == [2]


def test_upsert_order_and_restart(spark, scratch):
    day0 = [_row(1, "/", 1, 10, 50, 2), _row(2, "/", 2, 20, 50, 3)]
    day1 = [_row(3, "/", 1, 11, 50, 30), _row(2, "/", 2, 20, 50, 3), _row(4, "/", 50, 7, 50, 31)]
    day2 = [_row(5, "/", 1, 12, 50, 29), _row(6, "/", 2, 21, 50, 50), _row(7, "/", 2, 22, 50, 50)]
    all_rows = spark.createDataFrame(day0 + day1 + day2, DISK_READINGS)
    one_by_one = f"{scratch}/a"
    for rows in (day0, day1, day2, day1):
        rd.upsert_pending(spark, spark.createDataFrame(rows, DISK_READINGS), one_by_one,
                          batch_col=F.lit(f"batch-{id(rows)}-{len(rows)}"))
    at_once = f"{scratch}/b"
    merged = rd.upsert_pending(spark, all_rows, at_once)
    assert merged and rd.upsert_pending(spark, all_rows, at_once) == []
    a = sorted(tuple(r) for r in rd.read_upserted(spark, one_by_one).collect())
    b = sorted(tuple(r) for r in rd.read_upserted(spark, at_once).collect())
    assert a == b
    assert sorted(r[0] for r in b) == [3, 4, 7]


def test_sketch_accuracy(spark, sf_dir):
    readings = read_table(spark, sf_dir, "disk_readings")
    hosts = read_table(spark, sf_dir, "hosts").select("ci_code", "datacenter")
    exact = {r.datacenter: r.n for r in readings.select("ci_code", "disk_logic_name").distinct()
             .join(hosts, "ci_code", "left").groupBy("datacenter").agg(F.count("*").alias("n")).collect()}
    est = {r.datacenter: r.disks_est for r in rd.approx_distinct_disks(spark, sf_dir).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (0.05 if n < 100 else 0.10) * n
    values = (readings.where("disk_space_per IS NOT NULL").dropDuplicates(["reading_id"])
              .join(hosts, "ci_code", "left").select("datacenter", F.col("disk_space_per").cast("double").alias("v")))
    groups = {}
    for r in values.collect():
        groups.setdefault(r.datacenter, []).append(r.v)
    for r in rd.approx_free_space_percentiles(spark, sf_dir).collect():
        vals = sorted(groups[r.datacenter])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            want_rank = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * len(vals) + 1


def test_scan_prunes_columns_and_pushes_host_filter(spark, sf_dir):
    host = busiest_host(read_table(spark, sf_dir, "disk_readings"))
    plan = rd.sorted_host_readings(spark, sf_dir, host)._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(ci_code,{host})" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_clean_table_prunes_day_partitions(spark, scratch):
    rows = [_row(1, "/", 1, 10, 50, 2), _row(2, "/", 30, 10, 50, 31)]
    target = f"{scratch}/clean"
    rd.ingest_readings(spark, spark.createDataFrame(rows, DISK_READINGS), target, f"{scratch}/q")
    one_day = spark.read.parquet(target).where(F.col("day") == dt.date(2026, 1, 2))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert [r.reading_id for r in one_day.collect()] == [2]


def test_job_table_and_command_line(spark, sf_small, scratch):
    from fleetops.__main__ import main
    from fleetops.jobs import JOB_NAMES, jobs, run

    assert set(jobs()) == set(JOB_NAMES)
    assert run(spark, "host_reading_count", sf_small).first()["n"] > 0
    assert main(["list"]) == 0


def test_repeat_load_reads_only_its_days(spark, scratch):
    history = [_row(i, "/", 24 * i, 10, 50, 24 * i + 1) for i in range(1, 6)]
    target = f"{scratch}/clean"
    rd.ingest_readings(spark, spark.createDataFrame(history, DISK_READINGS), target, f"{scratch}/q")
    load = spark.createDataFrame([_row(3, "/", 72, 10, 50, 73), _row(9, "/", 72, 11, 50, 80)], DISK_READINGS)
    rows = load.withColumn("day", F.to_date("collectiontime"))
    pending = rd._skip_loaded(spark, rows, target, [dt.date(2026, 1, 4)])
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-01-04" in plan
    assert [r.reading_id for r in pending.collect()] == [9]


def test_a_day_that_arrives_in_two_parts_is_merged_whole(spark, scratch):
    from fleetops.sources.tables import DISK_READINGS, read_table

    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "disk_readings").where(
        "reading_id is not null")
    parts = [rows.where("reading_id % 2 = 0"), rows]
    for part in parts:
        rd.upsert_pending(spark, part, f"{scratch}/parts")
    rd.upsert_pending(spark, rows, f"{scratch}/whole")
    assert sorted(rd.read_upserted(spark, f"{scratch}/parts").collect(), key=str) == sorted(
        rd.read_upserted(spark, f"{scratch}/whole").collect(), key=str)
    assert rows.schema.names == DISK_READINGS.names


def test_second_load_after_a_load_without_bad_rows(spark, scratch):
    from fleetops.sources.tables import read_table

    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "disk_readings")
    clean = rows.where("disk_space > 1 and disk_space_per between 1 and 99 and collectiontime is not null").limit(50)
    for load in (clean, rows):
        rd.ingest_readings(spark, load, f"{scratch}/clean", f"{scratch}/bad")
    assert spark.read.parquet(f"{scratch}/clean").count() > 50
