"""The fleet forecast against a plain-Python statement of the history rules and the fit."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetops.plans.forecast import forecast_exhaustion
from fleetops.sources.tables import DISK_READINGS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BASE_MS = 1_767_225_600_000  # 2026-01-01T00:00:00Z

reading = st.tuples(
    st.sampled_from(["h1", "h2", "H1"]),                       # host, case matters
    st.sampled_from(["/", "/data", "/data "]),                  # disk, trailing space matters
    st.one_of(st.none(), st.integers(0, 40).map(lambda k: k * 3_600_000 + (k % 3) * 250)),
    st.one_of(st.none(), st.integers(-50, 5000).map(lambda v: Decimal(v) / 10)),
    st.integers(0, 5),                                          # load order
)


def reference(rows):
    """History winners per (series, time), then a least-squares line per series."""
    best = {}
    for rid, host, disk, ms, space, loaded in rows:
        if ms is None:
            continue
        key = (host, disk, ms)
        if key not in best or (loaded, rid) > best[key][0]:
            best[key] = ((loaded, rid), space)
    series = {}
    for (host, disk, ms), (_, space) in best.items():
        x = (ms // 1000) * 1000
        series.setdefault((host, disk), []).append((x, 0.0 if space is None else float(space)))
    out = {}
    for key, pts in series.items():
        xs = np.array([p[0] for p in pts], dtype=float)
        ys = np.array([p[1] for p in pts], dtype=float)
        if len(set(xs)) < 2:
            out[key] = (len(pts), None, "unfit", None)
            continue
        slope, intercept = np.polyfit(xs - xs.mean(), ys, 1)
        intercept -= slope * xs.mean()
        trend = "depleting" if slope < 0 else "growing" if slope > 0 else "flat"
        out[key] = (len(pts), slope * 86_400_000, trend, None if slope == 0 else -intercept / slope)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=40))
def test_forecast_matches_reference(spark, drawn):
    rows = [(i % 17, host, disk, None if off is None else BASE_MS + off, space, loaded)
            for i, (host, disk, off, space, loaded) in enumerate(drawn)]
    # Repeat a few rows to mimic repeated deliveries (same reading id, same values).
    rows += rows[:3]
    frame = [(rid, host, disk, None if ms is None else EPOCH + dt.timedelta(milliseconds=ms), space, None,
              EPOCH + dt.timedelta(milliseconds=BASE_MS + loaded * 1000))
             for rid, host, disk, ms, space, loaded in rows]
    got = {(r.ci_code, r.disk_logic_name): r for r in
           forecast_exhaustion(spark.createDataFrame(frame, DISK_READINGS)).collect()}
    want = reference(rows)
    assert got.keys() == want.keys()
    for key, (n, slope_day, trend, exhaustion) in want.items():
        r = got[key]
        assert r.n_points == n
        if trend == "unfit":
            assert r.trend == "unfit" and r.slope_per_day is None and r.rmse is None
            continue
        assert r.slope_per_day == pytest.approx(slope_day, rel=1e-6, abs=1e-9)
        if abs(slope_day) > 1e-6:
            assert r.trend == trend
            assert r.exhaustion_ms == pytest.approx(exhaustion, rel=1e-6)
        assert r.rmse is not None and math.isfinite(r.rmse)
