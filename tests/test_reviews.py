"""Daily reviews of hosts against reference SQL and made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fleetops.plans import reviews
from fleetops.sources.tables import SCHEMAS
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_reviews_against_reference_sql(spark, request, folder):
    sf_dir = request.getfixturevalue(folder)
    check_against_sql(reviews.host_daily_review(spark, sf_dir), reviews.HOST_DAILY_REVIEW_SQL, sf_dir)
    check_against_sql(reviews.note_incident_agreement(spark, sf_dir), reviews.NOTE_INCIDENT_AGREEMENT_SQL, sf_dir)


def test_days_that_one_source_knows(spark, scratch):
    day = dt.datetime(2026, 3, 1, 12)
    later = [day + dt.timedelta(at) for at in range(4)]

    def sample(at, when, cpu, incident):
        return (at, 1, when, cpu, 1.0, 1.0, 1.0, 1.0, None, "x", incident, 1.0)

    # All rows are made up: a host without inventory, a corrected reading, and a day for each source.
    tables = {
        "hosts": [(1, "h1", "one", "x", None, None, day)],
        "host_metrics": [sample(1, later[0], float("nan"), 1), sample(2, later[0], 4.0, 0)],
        "alert_notes": [(1, 1, later[1], "critical", "t"), (2, 1, later[1], None, "t"), (3, 9, later[1], "critical", "t")],
        "disk_readings": [(1, "h1", "/", later[2], Decimal(1), Decimal(5), day), (2, "h1", "/", later[2], Decimal(1), Decimal(50), later[3]),
                          (3, "h1", "/a", later[3], Decimal(1), Decimal(5), day), (4, "h1", "/a", later[3].replace(hour=13), Decimal(1), Decimal(6), day),
                          (5, "h1", "/b", later[3], None, None, day)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    found = sorted(tuple(row)[1:] for row in reviews.host_daily_review(spark, scratch).collect())
    assert found == [(when.date(), "one", *counts) for when, counts in zip(later, (
        (2, 4.0, 1, 0, 0), (0, None, 0, 1, 0), (0, None, 0, 0, 0), (0, None, 0, 0, 1)))]
    agreement = reviews.note_incident_agreement(spark, scratch).first()
    assert tuple(agreement) == (1, 0, 0, 1, 0.0)
