"""Text lines from the log stream, handled as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.functions.text import single_space_words
from fleetops.session import prepare_session
from fleetops.sources.tables import read_table


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, sf_dir, "log_lines")


def line_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per (line, position) with the word at that position."""
    return lines.select("line_id", F.posexplode(single_space_words(col)).alias("pos", "word"))


def split_log_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every word of every line, splitting at single spaces."""
    return line_words(_lines(spark, sf_dir)).select("line_id", F.col("pos").cast("int"), "word")


def total_length(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines and their total length in Unicode code points."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"),
                     F.coalesce(F.sum(F.char_length(col)), F.lit(0)).cast("bigint").alias("total_chars"))


def total_line_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of lines and total characters of the log stream's lines."""
    return total_length(_lines(spark, sf_dir))


# Reference SQL (DuckDB dialect) -----------------------------------------------------

SPLIT_LOG_WORDS_SQL = """
WITH w AS (
  SELECT line_id,
         CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM log_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
FROM w, range(1, len(words) + 1) AS t(i)
"""

TOTAL_LINE_LENGTH_SQL = """
SELECT count(*) AS n_lines, CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS total_chars FROM log_lines
"""
