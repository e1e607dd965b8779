"""Lines that many documents share, found by sorting line hashes.

Every line has a key: the line without white space at its ends, A-Z lower-cased.
The hashes of all keys are dealt to ranges and sorted by document and position
within each hash, so a task streams the first occurrence of a key in every
document.  Ranges may end within a hash: a line that a third of all documents
hold is spread over many tasks.  What comes back per document is not text but a
compressed bitmap of its lines, as run lengths: lines kept, lines dropped, lines
kept, and so on.

Defined results: a null or empty text is one blank line.  Blank lines are never
dropped.  Every row is a document of its own, so repeated rows share all their
lines.  A table without rows gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.llm.words import read_table, with_row_keys
from fleetops.session import run_folder

MIN_DOCUMENTS = 10
#: Keys with more than this part of all lines are broadcast; there are fewer than ``HOT_KEYS`` of them.
HOT_KEYS = 1000
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def write_line_keys(texts: DataFrame, folder: str) -> None:
    """``line_key, uid, line, first`` of ``uid, text``: every line that is not blank, in ranges of keys.

    ``first`` marks the first occurrence of a key in its document.
    """
    occurrence = Window.partitionBy("line_key", "uid").orderBy("line")
    (texts.select("uid", F.posexplode(text_lines(F.translate("text", UPPER, LOWER))).alias("line", "value"))
     .withColumn("value", F.btrim("value", F.lit(WHITE_SPACE))).where("value != ''")
     .select(F.unhex(F.md5("value")).alias("line_key"), "uid", "line")
     .repartitionByRange("line_key", "uid")
     .withColumn("first", F.row_number().over(occurrence) == 1)
     .write.parquet(folder))


def repeated_lines(spark: SparkSession, texts: DataFrame, min_documents: int = MIN_DOCUMENTS,
                   keep_first: bool = False) -> DataFrame:
    """``uid, line`` of all lines of ``uid, text`` that at least ``min_documents`` documents hold.

    ``keep_first`` leaves out the first occurrence of each, by ``uid`` and position.
    """
    lines_folder, keys_folder = run_folder(spark, "line-keys"), run_folder(spark, "repeated-lines")
    write_line_keys(texts, lines_folder)
    lines = spark.read.parquet(lines_folder)
    (lines.where("first").groupBy("line_key")
     .agg(F.count("*").alias("documents"), F.min(F.struct("uid", "line")).alias("start"))
     .where(F.col("documents") >= min_documents).write.parquet(keys_folder))
    repeated = spark.read.parquet(keys_folder)
    hot = F.col("documents") > lines.count() / HOT_KEYS
    hot_keys = F.broadcast(repeated.where(hot))
    found = lines.join(hot_keys, "line_key").unionByName(
        lines.join(hot_keys, "line_key", "left_anti").join(repeated.where(~hot), "line_key"))
    if keep_first:
        found = found.where(F.struct("uid", "line") != F.col("start"))
    return found.select("uid", "line")


def keep_runs(dropped: Column, n_lines: Column) -> Column:
    """Run lengths of lines kept, dropped, kept, ... from the sorted positions of the dropped lines."""
    marks = F.transform(dropped, lambda line, at: F.concat(
        F.repeat(F.lit("1"), line - F.when(at > 0, F.get(dropped, at - 1)).otherwise(-1) - 1), F.lit("0")))
    bits = F.concat(F.array_join(marks, ""), F.repeat(F.lit("1"), n_lines - F.element_at(dropped, -1) - 1))
    runs = F.transform(F.regexp_extract_all(bits, F.lit("1+|0+"), F.lit(0)), F.length)
    return F.when(bits.startswith("0"), F.concat(F.array(F.lit(0)), runs)).otherwise(runs)


def kept_text(text: Column, runs: Column) -> Column:
    """The text without the lines that a bitmap of ``keep_runs`` drops."""
    kept = F.flatten(F.transform(runs, lambda size, at: F.array_repeat(at % 2 == 0, size)))
    pairs = F.arrays_zip(text_lines(text).alias("value"), kept.alias("kept"))
    return F.array_join(F.transform(F.filter(pairs, lambda pair: pair["kept"]), lambda pair: pair["value"]), "\n")


def line_bitmaps(spark: SparkSession, texts: DataFrame, min_documents: int = MIN_DOCUMENTS,
                 keep_first: bool = False) -> DataFrame:
    """``uid, n_dropped, dropped`` of the rows of ``uid, text`` that lose lines; ``dropped`` is sorted."""
    return (repeated_lines(spark, texts, min_documents, keep_first).groupBy("uid")
            .agg(F.count("*").alias("n_dropped"), F.sort_array(F.collect_list("line")).alias("dropped")))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        keep_first: bool = False) -> DataFrame:
    """The documents' ``doc_id`` and ``text`` with ``n_lines, n_dropped, keep_runs`` and their ``kept_text``."""
    rows, key = with_row_keys(spark, documents.select("doc_id", "text"))
    rows = rows.withColumnRenamed(key, "uid")
    marked = rows.join(line_bitmaps(spark, rows.select("uid", "text"), min_documents, keep_first), "uid", "left")
    n_lines = F.size(text_lines(F.col("text")))
    marked = marked.withColumn("n_lines", n_lines.cast("long")).withColumn(
        "keep_runs", F.when(F.col("dropped").isNull(), F.array(n_lines)).otherwise(keep_runs(F.col("dropped"), n_lines)))
    return marked.select(
        "doc_id", "text", "n_lines", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep_runs",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(kept_text(F.col("text"), F.col("keep_runs"))).alias("kept_text"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, the bitmap of its lines, and a digest of what stays."""
    return drop_repeated_lines(spark, read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"), "keep_runs")
