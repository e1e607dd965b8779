"""Text features from operator alert notes.

Tokenisation, hashed term counts, TF-IDF, word vectors and a naive Bayes
severity classifier, all as ``pyspark.ml`` stages (JVM-side).  The hashed
term counts use Spark's ``HashingTF``: 32-bit x86 MurmurHash3 with seed 42 of
the token's UTF-8 bytes, non-negative remainder by the bucket count.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.functions.vectors import as_array
from fleetops.operators.models import accuracy, split_rows, write_report
from fleetops.operators.word_vectors import learn_word_vectors, mean_vectors
from fleetops.plans.metric_features import restore_labels
from fleetops.session import prepare_session, run_folder
from fleetops.sources.tables import read_table

log = logging.getLogger("fleetops")

NUM_BUCKETS = 20
TOKEN_COUNT_FUNCTION = "count_tokens"


def _notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, sf_dir, "alert_notes").where(F.col("text").isNotNull())


def whitespace_tokens(notes: DataFrame, col: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-case, then split at every white-space character; trailing empty tokens dropped."""
    return Tokenizer(inputCol=col, outputCol=out).transform(notes)


def word_tokens(notes: DataFrame, col: str = "text", out: str = "tokens",
                pattern: str = r"\W") -> DataFrame:
    """Lower-case, then split at every non-word (outside ASCII letters, digits, _) character."""
    return RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, gaps=True,
                          minTokenLength=1, toLowercase=True).transform(notes)


def hashed_counts(tokens: DataFrame, col: str = "tokens", out: str = "tf",
                  num_features: int = NUM_BUCKETS) -> DataFrame:
    """Term counts folded into ``num_features`` hash buckets (a sparse vector)."""
    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features).transform(tokens)


def register_token_counter(spark: SparkSession, name: str = TOKEN_COUNT_FUNCTION) -> str:
    """Register a SQL function ``name(tokens)`` returning the number of tokens.

    It is a SQL-bodied function, so callers use it by name from SQL or
    ``call_function`` and it still compiles into the query (no Python per row).
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(tokens ARRAY<STRING>) "
              "RETURNS INT RETURN size(tokens)")
    return name


# Jobs ----------------------------------------------------------------------------

def tokenize_notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower-case white-space tokens of every note with text."""
    return whitespace_tokens(_notes(spark, sf_dir)).select("note_id", "tokens")


def regex_tokenize_notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower-case word tokens of every note with text; non-ASCII letters separate words."""
    return word_tokens(_notes(spark, sf_dir)).select("note_id", "tokens")


def note_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per note, counted by a function registered by name and called through SQL."""
    name = register_token_counter(spark)
    tokens = whitespace_tokens(_notes(spark, sf_dir))
    return tokens.select("note_id", F.call_function(name, F.col("tokens")).alias("n_tokens"))


def hashed_note_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each note's token counts in 20 hash buckets."""
    tf = hashed_counts(whitespace_tokens(_notes(spark, sf_dir)))
    return tf.select("note_id", as_array("tf").alias("counts"))


def note_tf_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hashed counts weighted by ln((N + 1) / (df + 1)) per bucket."""
    tf = hashed_counts(whitespace_tokens(_notes(spark, sf_dir)))
    model = IDF(inputCol="tf", outputCol="tfidf_v", minDocFreq=0).fit(tf)
    return model.transform(tf).select("note_id", as_array("tfidf_v").alias("tfidf"))


def embed_notes(spark: SparkSession, sf_dir: str, size: int = 3, seed: int = 1) -> DataFrame:
    """Three-dimensional word vectors learnt from all notes, averaged per note.

    The average divides by the note's full token count, and a note without
    tokens gets zeros, as does one whose words never have neighbours.
    """
    tokens = whitespace_tokens(_notes(spark, sf_dir)).select("note_id", "tokens")
    return mean_vectors(tokens, learn_word_vectors(tokens, size, seed), "note_id", size)


def severity_naive_bayes(spark: SparkSession, sf_dir: str, smoothing: float = 1.0,
                         seed: int = 11, report: str | None = None) -> DataFrame:
    """Multinomial naive Bayes of severity from hashed term counts; held-out notes scored.

    Severity codes are fitted on all labelled notes before the 60/40 keyed
    split, so the test side has no unseen class; predictions are mapped back
    from class indices to severity labels.  Test accuracy and error are written as
    rows to the ``report`` folder.
    """
    notes = _notes(spark, sf_dir).where(F.col("severity").isNotNull())
    tf = hashed_counts(whitespace_tokens(notes), out="features")
    indexer = StringIndexer(inputCol="severity", outputCol="label").fit(tf)
    labelled = indexer.transform(tf)
    train, test = split_rows(labelled, "note_id", 0.6, seed)
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(train)
    scored = model.transform(test).select(
        "note_id", "severity",
        restore_labels(F.col("prediction"), list(indexer.labels)).alias("predicted"))
    report = report or run_folder(spark, "severity_naive_bayes-report")
    write_report(spark, report, accuracy(scored, "severity", "predicted").first().asDict())
    log.info("severity naive Bayes: figures in %s", report)
    return scored
