"""Low-space episodes, incident training rows and metric documents against reference SQL and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetops.plans import incidents, metric_documents
from fleetops.sources.tables import SCHEMAS
from tests.oracle import check_against_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (incidents.low_space_episodes, incidents.LOW_SPACE_EPISODES_SQL),
    (incidents.incident_training_table, incidents.INCIDENT_TRAINING_TABLE_SQL),
    (metric_documents.index_field_types, metric_documents.INDEX_FIELD_TYPES_SQL),
    (metric_documents.metric_documents_load, metric_documents.METRIC_DOCUMENTS_LOAD_SQL),
])
def test_against_reference_sql(spark, request, folder, job, sql):
    sf_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, sf_dir), sql, sf_dir)


def test_bodies_that_are_no_documents(spark, scratch):
    # The bodies are made up: repeated names, other values, cut-off and trailing text, and times of several forms.
    bodies = ['{"host":"a","host":"b","collectiontime":1000}', '{"host":"a","collectiontime":1000} x', '{"host":"a"',
              '{"host":"a"},{"host":"b"}', '[1]', None, '{"host":1,"collectiontime":1000}', '{"host":" A","collectiontime":1.5}',
              '{"host":" A","collectiontime":"1970-01-01T02:00:01.5+02:00","cpu_status":" 1","mem_status":"2.5"}',
              '{"host":"a","collectiontime":"1970-01-01T00:00:01"}', '{"host":null,"Host":"a"}']
    spark.createDataFrame([(str(at), "i", body) for at, body in enumerate(bodies)], SCHEMAS["metric_docs"]).write.parquet(
        f"{scratch}/metric_docs.parquet")
    found = metric_documents.metric_documents_load(spark, scratch, f"{scratch}/loads", f"{scratch}/unusable").orderBy("doc_id").collect()
    second = dt.timedelta(seconds=1)
    assert [(row[0], row[1], row[2] - dt.datetime(1970, 1, 1), *row[3:]) for row in found] == [
        ("0", "b", second, None, None), ("8", " A", 1.5 * second, None, 2.5)]
    assert sorted(int(row[0]) for row in spark.read.parquet(f"{scratch}/unusable").collect()) == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    types = {row["field"]: tuple(row)[2:] for row in metric_documents.index_field_types(spark, scratch).collect()}
    assert types["host"] == (6, ["number", "string"], 1) and types["Host"] == (1, ["string"], 0)
    assert types["collectiontime"] == (5, ["number", "string"], 2)
