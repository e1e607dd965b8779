"""Declared schemas of the operations tables and their Parquet readers.

Jobs read with a declared schema rather than trusting whatever a file footer
says: a collector that starts writing a column with another type then fails
loudly at the scan instead of corrupting a forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DISK_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("ci_code", T.StringType()),
    T.StructField("disk_logic_name", T.StringType()),
    T.StructField("collectiontime", T.TimestampType()),
    T.StructField("disk_space", T.DecimalType(18, 3)),
    T.StructField("disk_space_per", T.DecimalType(5, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])

HOSTS = T.StructType([
    T.StructField("host_id", T.LongType()),
    T.StructField("ci_code", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("datacenter", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("commissioned_at", T.TimestampType()),
])

HOST_METRICS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("sampled_at", T.TimestampType()),
    T.StructField("cpu_pct", T.DoubleType()),
    T.StructField("mem_pct", T.DoubleType()),
    T.StructField("iowait_pct", T.DoubleType()),
    T.StructField("net_mbps", T.DoubleType()),
    T.StructField("load_1m", T.DoubleType()),
    T.StructField("os", T.StringType()),
    T.StructField("datacenter", T.StringType()),
    T.StructField("incident", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
])

ALERT_NOTES = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("severity", T.StringType()),
    T.StructField("text", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

OPERATORS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("favorite_color", T.StringType()),
    T.StructField("address", ADDRESS),
    T.StructField("team", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

METRIC_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

WEB_CELLS = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.BinaryType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("qt", T.LongType()),
    T.StructField("ak", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "disk_readings": DISK_READINGS,
    "hosts": HOSTS,
    "host_metrics": HOST_METRICS,
    "alert_notes": ALERT_NOTES,
    "ratings": RATINGS,
    "operators": OPERATORS,
    "messages": MESSAGES,
    "log_lines": LOG_LINES,
    "metric_docs": METRIC_DOCS,
    "web_cells": WEB_CELLS,
    "api_requests": API_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
