"""Physical plan shapes the jobs are designed for."""

from __future__ import annotations

from fleetops.operators.history import one_per_reading
from fleetops.plans import forecast as fc
from fleetops.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_has_two_shuffles_and_partial_fits(spark, sf_dir):
    df = fc.forecast_exhaustion(read_table(spark, sf_dir, "disk_readings"))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_regr_slope" in plan and "partial_max(struct(loaded_at" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scan = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "disk_space_per" not in scan


def test_copies_are_removed_by_hash_aggregate(spark, sf_dir):
    rows = one_per_reading(read_table(spark, sf_dir, "disk_readings"), ["collectiontime"])
    plan = _plan(rows)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "ci_code" not in plan.split("ReadSchema: ")[1].split("\n")[0]


def test_forecast_meets_inventory_by_equi_join(spark, sf_dir):
    forecast = fc.forecast_exhaustion(read_table(spark, sf_dir, "disk_readings"))
    hosts = fc.host_datacenters(read_table(spark, sf_dir, "hosts"))
    plan = _plan(forecast.join(hosts, "ci_code", "left"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
