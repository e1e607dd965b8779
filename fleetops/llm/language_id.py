"""Language identification by compression.

A text costs fewer bytes when it is compressed against prose of its own
language.  ``fit_dictionaries`` keeps a bounded sample of labelled text per
language as a raw-content Zstandard dictionary; ``language_of`` encodes every
text against each of them and takes the smallest encoding.  The gap to the
runner-up, relative to its size, is the margin; a narrow one rejects the text.

Defined results: a null text, or one without a letter, is ``und`` with margin
0 and is rejected.  Ties go to the alphabetically first language.  With no
labelled rows at all every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetops.llm.words import frees_memory, id_bucket, raw_text, read_table, small_batches

UNDETERMINED = "und"
#: Texts are encoded in pieces of this many bytes, so that a long text cannot
#: learn its own vocabulary and outgrow the dictionary.
PIECE_BYTES = 8192
#: Texts whose margin is smaller are rejected.
MIN_MARGIN = 0.02


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     sample_texts: int = 256, piece_chars: int = 1024) -> dict[str, bytes]:
    """Per language, ``sample_texts`` distinct openings of texts, as one dictionary.

    The sample is bounded whatever the table's size: texts are taken in the
    order of their hash, ``piece_chars`` characters of each.
    """
    openings = (
        labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.col(lang).cast("string").alias("lang"), F.xxhash64(text).alias("rank"),
                F.lower(F.substring(text, 1, piece_chars)).alias("piece")))
    order = Window.partitionBy("lang").orderBy("rank", "code")
    # Copies have one hash and stand together, so each opening is ranked once.
    chosen = (
        openings.groupBy("lang", F.xxhash64("piece").alias("code")).agg(F.min("rank").alias("rank"))
        .withColumn("position", F.row_number().over(order)).where(F.col("position") <= sample_texts))
    rows = (openings.join(F.broadcast(chosen.select("lang", "rank")), ["lang", "rank"])
            .distinct().orderBy("lang", "rank", "piece").collect())
    pieces: dict[str, list[str]] = {}
    for row in rows:
        pieces.setdefault(row["lang"], []).append(row["piece"])
    return {name: "\n".join(found).encode() for name, found in sorted(pieces.items())}


def encoded_sizes(text: bytes, compressors: dict[str, zstandard.ZstdCompressor]) -> dict[str, int]:
    """Bytes that the whole text takes against each language's dictionary."""
    pieces = [text[at:at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]
    return {name: sum(len(packer.compress(piece)) for piece in pieces)
            for name, packer in compressors.items()}


def language_of(dictionaries: dict[str, bytes]) -> Callable[[Column], Column]:
    """A column function from text bytes to ``struct<lang, margin>``."""

    @pandas_udf("lang string, margin double")
    @frees_memory
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for name, content in dictionaries.items():
            learned = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            learned.precompute_compress(level=3)
            compressors[name] = zstandard.ZstdCompressor(
                dict_data=learned, write_content_size=False, write_dict_id=False)
        for batch in batches:
            found = [_decide(raw, compressors) for raw in batch]
            yield pd.DataFrame(found, columns=["lang", "margin"])

    return classify


def _decide(raw: bytes | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    text = raw.decode("utf-8", "replace").lower() if raw else ""
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    sizes = sorted((size, name) for name, size in encoded_sizes(text.encode(), compressors).items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0]


def confidence(margin: Column) -> Column:
    """A margin as a score from 0 to 1; ``MIN_MARGIN`` maps to one half."""
    return margin / (margin + F.lit(MIN_MARGIN))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 3) == 1
    classify = language_of(fit_dictionaries(documents.where(~held_out)))
    return (
        documents.select("doc_id", held_out.alias("held_out"), classify(raw_text()).alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                confidence(F.col("found.margin")).alias("score"),
                ((F.col("found.lang") != UNDETERMINED) & (F.col("found.margin") >= MIN_MARGIN))
                .alias("accepted")))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is clear; the others are rejected."""
    small_batches(documents.sparkSession)
    classify = language_of(fit_dictionaries(documents))
    found = classify(raw_text())
    return documents.where((found["lang"] != UNDETERMINED) & (found["margin"] >= MIN_MARGIN))
