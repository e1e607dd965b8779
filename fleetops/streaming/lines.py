"""Word counts per 10-second interval of a text line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.functions.text import single_space_words
from fleetops.session import run_folder
from fleetops.streaming.runner import batch_start, read_batches, run_available, table_stream, write_batch


def word_count_partials(lines: DataFrame) -> DataFrame:
    """Word counts per interval within one micro-batch (summed across batches on read)."""
    words = lines.select(batch_start("received_at").alias("batch_start"),
                         F.explode(single_space_words("value")).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Counts of each word per interval; counts never carry across intervals.

    Each micro-batch writes its own partial counts (map-side combined), and
    the reader sums partials of the same (interval, word).
    """
    run_available(lines, checkpoint,
                  each_batch=lambda batch, batch_id: write_batch(word_count_partials(batch), out, batch_id))
    partials = read_batches(spark, out, "batch_start timestamp, word string, n bigint")
    return partials.groupBy("batch_start", "word").agg(F.sum("n").cast("bigint").alias("n"))


def stream_word_count(spark: SparkSession, sf_dir: str, out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Words of the log-line stream counted per 10-second interval."""
    out = out or run_folder(spark, "stream_word_count")
    checkpoint = checkpoint or run_folder(spark, "stream_word_count-checkpoint")
    return word_counts(spark, table_stream(spark, sf_dir, "log_lines"), out, checkpoint)


STREAM_WORD_COUNT_SQL = """
WITH w AS (
  SELECT to_timestamp(floor(epoch(received_at) / 10) * 10) AS batch_start,
         CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS words
  FROM log_lines)
SELECT batch_start, word, count(*) AS n FROM (SELECT batch_start, unnest(words) AS word FROM w)
GROUP BY ALL
"""
