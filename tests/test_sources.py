"""File-format helpers, database write settings and version folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from fleetops.functions.signing import canonical_query, request_signature
from fleetops.sources.jdbc import varchar_types
from fleetops.sources.versions import GenerationTable, read_latest_version, write_version


def test_database_strings_are_varchar(spark):
    df = spark.createDataFrame([("a", 1, "b")], "ci_code string, n int, trend string")
    assert varchar_types(df) == "ci_code VARCHAR(1024), trend VARCHAR(1024)"


def test_signature_of_non_ascii_text(spark):
    # Made-up request parameters with non-ASCII text.
    df = spark.createDataFrame([({"q": "débit ≥ 5", "Z": "x"},)], "params map<string,string>")
    row = df.select(canonical_query("params").alias("c"),
                    request_signature(F.lit(7), canonical_query("params"), "s").alias("s")).first()
    assert row.c == "Z=x&q=débit ≥ 5"
    assert row.s == hashlib.md5(("7" + row.c + "s").encode("utf-8")).hexdigest()


def test_versions_keep_earlier_runs(spark, scratch):
    root = f"{scratch}/table"
    first = write_version(spark.createDataFrame([(1,)], "v int"), root)
    second = write_version(spark.createDataFrame([(2,)], "v int"), root)
    assert first != second
    assert [r.v for r in read_latest_version(spark, root).collect()] == [2]
    assert [r.v for r in spark.read.parquet(first).collect()] == [1]


def test_generation_table_replaces_partitions(spark, scratch):
    table = GenerationTable(f"{scratch}/gen", "part")
    assert table.is_empty(spark) and table.read(spark) is None
    table.replace(spark, spark.createDataFrame([("a", 1), ("b", 2), ("c d/e", 3)], "part string, v int"))
    table.replace(spark, spark.createDataFrame([("b", 20)], "part string, v int"))
    got = sorted((r.part, r.v) for r in table.read(spark).collect())
    assert got == [("a", 1), ("b", 20), ("c d/e", 3)]
    assert sorted(r.v for r in table.read(spark, ["b"]).collect()) == [20]
