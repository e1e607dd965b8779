"""Exported metric documents: what their JSON bodies hold, and the load history in them.

A body counts as a document if it parses as one JSON object.  Bodies that are
cut off, followed by other text, or hold another kind of value do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.session import prepare_session, run_folder
from fleetops.sources.files import write_parquet
from fleetops.sources.tables import read_table

ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def json_type(value: Column) -> Column:
    """The JSON type of a variant: array, boolean, number, object or string; null for a JSON null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(name.isin("ARRAY", "BOOLEAN", "OBJECT", "STRING"), F.lower(name))
            .when(name.isNotNull() & (name != "VOID"), "number"))


def with_fields(documents: DataFrame) -> DataFrame:
    """The documents with ``fields``, their JSON object, which is null where ``body`` is none.

    Of a name that a body repeats, the last value counts.
    """
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops behind the first value; within brackets it reads on to the end of the body.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    fields = F.try_variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return documents.withColumn("fields", F.when(alone & (json_type(fields) == "object"), fields))


def index_field_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The types in which each search index stores each top-level field.

    ``off_type`` counts the documents whose value has another type than most; they
    break queries on the field.
    """
    documents = with_fields(read_table(spark, sf_dir, "metric_docs")).where("fields is not null").select("index_name", "fields")
    found = documents.lateralJoin(spark.tvf.variant_explode(F.col("fields").outer()))
    typed = found.groupBy("index_name", F.col("key").alias("field"), json_type(F.col("value")).alias("type")).agg(
        F.count("*").alias("n"))
    with_type = F.when(F.col("type").isNotNull(), F.col("n"))
    return typed.groupBy("index_name", "field").agg(
        F.sum("n").alias("documents"), F.sort_array(F.collect_set("type")).alias("types"),
        F.coalesce(F.sum(with_type) - F.max(with_type), F.lit(0)).cast("long").alias("off_type"))


def load_samples(documents: DataFrame) -> DataFrame:
    """Host, time and loads of every document, and the ``reason`` why one is unusable (null: usable).

    Times are whole numbers of milliseconds or ISO 8601 texts with a zone; loads are numbers, or texts of numbers.
    """

    def field(name: str, kind: str) -> Column:
        return F.try_variant_get("fields", f"$.{name}", kind)

    def number(name: str) -> Column:
        text = field(name, "string")
        return F.when(json_type(field(name, "variant")).isin("number", "string") & text.rlike(DECIMAL_NUMBER), text.try_cast("double"))

    time = field("collectiontime", "variant")
    millis = field("collectiontime", "decimal(38,6)")
    text = field("collectiontime", "string")
    whole = F.when(millis == F.floor(millis), millis.try_cast("long"))
    instant = (F.when(json_type(time) == "number", F.timestamp_millis(whole))
               .when((json_type(time) == "string") & text.rlike(ISO_INSTANT), F.translate(text, ",", ".").try_cast("timestamp")))
    samples = with_fields(documents).select(
        "doc_id", "body", F.col("fields").isNotNull().alias("parsed"),
        F.when(json_type(field("host", "variant")) == "string", field("host", "string")).alias("host"),
        instant.alias("collectiontime"), number("cpu_status").alias("cpu_status"), number("mem_status").alias("mem_status"))
    return samples.withColumn("reason", F.when(~F.col("parsed"), "not a JSON object").when(F.col("host").isNull(), "no host")
                              .when(F.col("collectiontime").isNull(), "no usable time")).drop("parsed")


def metric_documents_load(spark: SparkSession, sf_dir: str, target: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Write the documents' load history to ``target``, and unusable documents with a reason to ``quarantine``."""
    prepare_session(spark)
    target, quarantine = target or run_folder(spark, "load_history"), quarantine or run_folder(spark, "unusable_documents")
    samples = load_samples(read_table(spark, sf_dir, "metric_docs"))
    write_parquet(samples.where("reason is not null"), quarantine, cols=["doc_id", "body", "reason"], mode="error")
    write_parquet(samples.where("reason is null"), target,
                  cols=["doc_id", "host", "collectiontime", "cpu_status", "mem_status"], mode="error")
    return spark.read.parquet(target)


# Reference SQL (DuckDB dialect) -----------------------------------------------------

INDEX_FIELD_TYPES_SQL = """
WITH objects AS (
  SELECT index_name, body FROM metric_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), fields AS (
  SELECT index_name, unnest(list_distinct(json_keys(body))) AS field, body FROM objects
), typed AS (
  SELECT index_name, field, CASE json_type(body, '$."' || field || '"') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string'
         WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS type,
         count(*) AS n
  FROM fields GROUP BY ALL
)
SELECT index_name, field, CAST(sum(n) AS BIGINT) AS documents, coalesce(list_sort(list(type) FILTER (type IS NOT NULL)), []) AS types,
       CAST(coalesce(sum(n) FILTER (type IS NOT NULL) - max(n) FILTER (type IS NOT NULL), 0) AS BIGINT) AS off_type
FROM typed GROUP BY ALL
"""

METRIC_DOCUMENTS_LOAD_SQL = """
WITH objects AS (
  SELECT doc_id, body, json_type(body, '$.collectiontime') AS kind, body ->> '$.collectiontime' AS time
  FROM metric_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), loads AS (
  SELECT doc_id, body ->> '$.host' AS host,
         CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(time AS BIGINT) / 1000)
              WHEN kind = 'VARCHAR' AND regexp_matches(time, '(Z|[+-][0-9:]+)$') THEN TRY_CAST(time AS TIMESTAMPTZ) END AS collectiontime,
         TRY_CAST(body ->> '$.cpu_status' AS DOUBLE) AS cpu_status, TRY_CAST(body ->> '$.mem_status' AS DOUBLE) AS mem_status
  FROM objects WHERE json_type(body, '$.host') = 'VARCHAR'
)
SELECT * FROM loads WHERE collectiontime IS NOT NULL
"""
