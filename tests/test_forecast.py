"""Fleet disk forecast: small hand-made series and reference SQL at sf0.01."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetops.plans import forecast as fc
from fleetops.sources.tables import DISK_READINGS
from tests.oracle import check_against_sql

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _at(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def _readings(spark, rows):
    """Rows of (reading_id, host, disk, ms, space, loaded_ms); made up for the test."""
    data = [
        (rid, host, disk, None if ms is None else _at(ms),
         None if space is None else Decimal(str(space)), None, _at(loaded))
        for rid, host, disk, ms, space, loaded in rows
    ]
    return spark.createDataFrame(data, DISK_READINGS)


def test_series_cases(spark):
    rows = [
        (1, "h", "falling", 0, 30, 10), (2, "h", "falling", 1000, 20, 10), (3, "h", "falling", 2000, 10, 10),
        (4, "h", "rising", 10000, 10, 10), (5, "h", "rising", 11000, 20, 10),
        (6, "h", "level", 0, 5, 10), (7, "h", "level", 1000, 5, 10),
        (8, "h", "nullread", 0, 10, 10), (9, "h", "nullread", 1000, None, 10),
        (10, "h", "one", 0, 7, 10),
        (11, "h", "instant", 0, 1, 10), (12, "h", "instant", 0, 3, 20),
        (13, "h", "instant", 0, 3, 20),           # repeated delivery of 12
        (14, "h", "notime", None, 3, 20),
        # correction of the second falling point: later load wins
        (15, "h", "falling", 1000, 20, 50),
    ]
    df = fc.forecast_exhaustion(_readings(spark, rows))
    got = {r["disk_logic_name"]: r for r in df.collect()}
    assert set(got) == {"falling", "rising", "level", "nullread", "one", "instant"}
    assert got["falling"]["n_points"] == 3
    assert got["falling"]["trend"] == "depleting"
    assert got["falling"]["exhaustion_ms"] == pytest.approx(3000)
    assert got["falling"]["slope_per_day"] == pytest.approx(-0.01 * 86_400_000)
    assert got["rising"]["trend"] == "growing"
    assert got["rising"]["exhaustion_ms"] == pytest.approx(9000)
    assert got["level"]["trend"] == "flat" and got["level"]["exhaustion_ms"] is None
    assert got["level"]["r2"] == 1.0 and got["level"]["rmse"] == 0.0
    assert got["nullread"]["exhaustion_ms"] == pytest.approx(1000)
    for unfit in ("one", "instant"):
        assert got[unfit]["trend"] == "unfit"
        assert got[unfit]["rmse"] is None and got[unfit]["r2"] is None
    assert got["instant"]["n_points"] == 1


def test_fraction_of_second_dropped(spark):
    rows = [(1, "h", "d", 1999, 10, 0), (2, "h", "d", 3000, 8, 0)]
    pts = fc.series_trends(_readings(spark, rows))
    r = pts.collect()[0]
    # x = 1000 and 3000 (the .999 s is dropped), so slope = -2/2000
    assert r["slope"] == pytest.approx(-0.001)


def test_exhaustion_text_rounding_and_range(spark):
    from fleetops.functions.time import format_millis

    df = spark.createDataFrame([(0.5,), (-0.5,), (1.4999,), (1e300,), (None,)], "ms double")
    got = [r[0] for r in df.select(format_millis("ms")).collect()]
    assert got == ["1970-01-01T00:00:00.001Z", "1970-01-01T00:00:00.000Z",
                   "1970-01-01T00:00:00.001Z", None, None]


@pytest.mark.parametrize("name", [
    "disk_exhaustion_forecast", "disk_trend_fit", "disk_trend_quality", "disk_trend_residuals",
    "single_disk_forecast", "disk_space_at_offset", "fleet_capacity_report", "disks_at_risk_top",
    "daily_disk_summary", "reading_points", "shift_reading_days", "collect_disk_series",
    "latest_free_space", "late_readings_report", "host_exhaustion_summary", "forecast_backtest",
    "forecast_accuracy_by_datacenter", "disk_fill_rate_change", "host_load_by_disk_state",
])
def test_against_reference_sql(spark, sf_dir, name):
    df = getattr(fc, name)(spark, sf_dir)
    sql = getattr(fc, name.upper() + "_SQL")
    check_against_sql(df, sql, sf_dir, rel=1e-6, abs_tol=1e-6)


def test_single_disk_filter_reaches_scan(spark, sf_dir):
    df = fc.single_disk_forecast(spark, sf_dir, "ci-x", "/")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(ci_code,ci-x)" in plan


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_exhaustion_text_matches_own_millis(spark, request, folder):
    rows = fc.exhaustion_time_text(spark, request.getfixturevalue(folder)).collect()
    assert rows
    for r in rows:
        ms = r["exhaustion_ms"]
        if ms is None or not (-62135596800000 <= ms <= 253402300799999):
            assert r["exhaustion_text"] is None
            continue
        whole = int(__import__("math").floor(ms + 0.5))
        want = (EPOCH + dt.timedelta(milliseconds=whole)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        assert r["exhaustion_text"] == want.rjust(24, "0")


def test_headroom_quantiles_within_rank_error(spark, sf_dir):
    import math as m

    from fleetops.sources.tables import read_table

    now = fc._as_of_ms(fc.DEFAULT_AS_OF)
    forecast = fc.forecast_exhaustion(read_table(spark, sf_dir, "disk_readings")).collect()
    hosts = {r.ci_code: r.datacenter for r in read_table(spark, sf_dir, "hosts").collect()}
    groups = {}
    for r in forecast:
        if r.trend == "depleting" and r.exhaustion_ms >= now:
            groups.setdefault(hosts.get(r.ci_code), []).append((r.exhaustion_ms - now) / 86_400_000)
    got = fc.disk_space_headroom_days(spark, sf_dir).collect()
    assert {r.datacenter for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.datacenter])
        assert r.disks == len(values)
        for q, v in ((0.1, r.p10_days), (0.5, r.p50_days), (0.9, r.p90_days)):
            want = max(1, m.ceil(q * len(values)))
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-9 * max(1.0, abs(x))]
            assert ranks and min(abs(k - want) for k in ranks) <= 0.01 * len(values) + 1


def test_fill_rate_change_on_made_up_rows(spark, scratch):
    from fleetops.sources.tables import HOSTS

    cut = 1_772_323_200_000  # 2026-03-01T00:00:00Z
    day = 86_400_000
    rows = [(1, "h", "d", cut - 2 * day, 100, cut), (2, "h", "d", cut - day, 99, cut),
            (3, "h", "d", cut, 95, cut), (4, "h", "d", cut + day, 91, cut + day),
            (5, "h", "e", cut - day, 5, cut), (6, "h", "e", cut + day, 5, cut + day)]
    folder = f"{scratch}/tables"
    _readings(spark, rows).write.parquet(f"{folder}/disk_readings.parquet")
    spark.createDataFrame([], HOSTS).write.parquet(f"{folder}/hosts.parquet")
    got = {r.disk_logic_name: r for r in fc.disk_fill_rate_change(spark, folder).collect()}
    assert (got["d"].n_before, got["d"].n_after) == (2, 2)
    assert got["d"].slope_before_per_day == pytest.approx(-1.0)
    assert got["d"].slope_after_per_day == pytest.approx(-4.0)
    assert got["d"].ratio == pytest.approx(4.0)
    assert got["e"].slope_before_per_day is None and got["e"].ratio is None


def test_inventory_drift_on_made_up_rows(spark, scratch):
    from fleetops.plans.readings import inventory_drift
    from fleetops.sources.tables import HOSTS

    recent = 1_774_915_200_000  # 2026-03-31T00:00:00Z
    rows = [(1, "known", "/", recent, 10, recent), (2, "stray", "/", recent, 10, recent),
            (3, "quiet", "/", recent - 30 * 86_400_000, 10, recent)]
    folder = f"{scratch}/tables"
    _readings(spark, rows).write.parquet(f"{folder}/disk_readings.parquet")
    inventory = [(i, code, f"{code}.example", "dc", None, None, EPOCH)
                 for i, code in enumerate(["known", "quiet", "silent"])]
    spark.createDataFrame(inventory, HOSTS).write.parquet(f"{folder}/hosts.parquet")
    got = sorted((r.ci_code, r.issue) for r in inventory_drift(spark, folder).collect())
    assert got == [("quiet", "no_recent_readings"), ("silent", "no_recent_readings"),
                   ("stray", "not_in_inventory")]


def test_format_millis_custom_pattern(spark):
    from fleetops.functions.time import format_millis

    df = spark.createDataFrame([(1_700_000_000_000.4,)], "ms double")
    assert df.select(format_millis("ms", "yyyy-MM-dd HH:mm")).first()[0] == "2023-11-14 22:13"
