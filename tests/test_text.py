"""Tokenisers, hashed term counts, IDF, word vectors and the registered SQL function."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from fleetops.functions.vectors import as_array
from fleetops.plans import logs, notes
from tests.oracle import check_against_sql


def _notes(spark, texts):
    """Notes with the given texts; all note texts in this module are made up for the test."""
    return spark.createDataFrame(list(enumerate(texts)), "note_id long, text string")


def test_whitespace_tokens_keep_inner_empties(spark):
    df = notes.whitespace_tokens(_notes(spark, ["Hi  there\tYou ", "", "   ", " lead", "Été Fin."]))
    assert [r.tokens for r in df.orderBy("note_id").collect()] == [
        ["hi", "", "there", "you"], [""], [], ["", "lead"], ["été", "fin."]]


def test_word_tokens_are_ascii_words(spark):
    df = notes.word_tokens(_notes(spark, ["Été, disk_1 FULL!!", "故障 only"]))
    assert [r.tokens for r in df.orderBy("note_id").collect()] == [["t", "disk_1", "full"], ["only"]]


def test_token_count_function_by_name(spark):
    name = notes.register_token_counter(spark)
    df = notes.whitespace_tokens(_notes(spark, ["a b c d e", "a b c d e f g", "a,b,c,d,e"]))
    df.createOrReplaceTempView("toks")
    got = [r[0] for r in spark.sql(f"SELECT {name}(tokens) FROM toks ORDER BY note_id").collect()]
    assert got == [5, 7, 1]


def test_hashed_buckets_and_sum(spark):
    df = notes.hashed_counts(notes.whitespace_tokens(_notes(spark, ["hi i heard about spark"])))
    counts = df.select(as_array("tf")).first()[0]
    assert sum(counts) == 5
    nonzero = {i for i, c in enumerate(counts) if c}
    assert nonzero == {8, 16, 13, 6}
    assert counts[16] == 2


def test_idf_formula(spark, sf_dir):
    tf = {r.note_id: r.counts for r in notes.hashed_note_terms(spark, sf_dir).collect()}
    tfidf = {r.note_id: r.tfidf for r in notes.note_tf_idf(spark, sf_dir).collect()}
    n = len(tf)
    df_b = [sum(1 for c in tf.values() if c[b] > 0) for b in range(20)]
    idf = [math.log((n + 1) / (d + 1)) for d in df_b]
    for note_id, counts in list(tf.items())[:200]:
        assert tfidf[note_id] == pytest.approx([c * w for c, w in zip(counts, idf)], rel=1e-9, abs=1e-12)
    token_counts = {r.note_id: len(r.tokens) for r in notes.tokenize_notes(spark, sf_dir).collect()}
    assert all(sum(tf[k]) == token_counts[k] for k in tf)


def test_embeddings_finite(spark, sf_dir):
    rows = notes.embed_notes(spark, sf_dir).collect()
    assert rows and all(len(r.embedding) == 3 and all(math.isfinite(x) for x in r.embedding) for r in rows)


def test_words_with_like_neighbours_get_like_vectors(spark):
    import random

    import numpy as np

    from fleetops.operators.word_vectors import learn_word_vectors, mean_vectors

    # Made-up notes on three subjects that share a filler word; "full" and "short" stand in for each other.
    chance = random.Random(2)
    subjects = [["disk", "space", "volume", "full", "short"], ["cpu", "load", "core", "busy", "hot"], ["net", "link", "port", "slow", "loss"]]
    rows = [(at, ["the"] + chance.choices(subjects[at % 3], k=6)) for at in range(300)] + [(300, []), (301, ["alone"]), (302, ["the", "new"])]
    texts = spark.createDataFrame(rows, "id long, tokens array<string>")
    vectors = {r.word: np.array(r.vector) for r in learn_word_vectors(texts, 2).collect()}
    assert vectors.keys() == {"the", "new", *sum(subjects, [])}
    for subject in subjects:
        centre = np.mean([vectors[word] for word in subject], axis=0)
        others = [vectors[word] for other in subjects if other is not subject for word in other]
        assert max(np.linalg.norm(vectors[word] - centre) for word in subject) < min(
            np.linalg.norm(other - centre) for other in others)
    learned = learn_word_vectors(texts, 2)
    means = {r.id: r.embedding for r in mean_vectors(texts, learned, "id", 2).collect()}
    assert means[300] == means[301] == [0.0, 0.0] and len(means) == 303
    assert means[0] == pytest.approx(list(np.mean([vectors[word] for word in rows[0][1]], axis=0)))
    assert learn_word_vectors(texts.limit(0), 2).count() == 0


def test_total_length_counts_code_points(spark):
    df = spark.createDataFrame([("é故",), ("😀",), ("",)], "value string")
    r = logs.total_length(df).first()
    assert (r.n_lines, r.total_chars) == (3, 3)


@pytest.mark.parametrize("name", ["split_log_words", "total_line_length"])
def test_logs_against_reference_sql(spark, sf_dir, name):
    check_against_sql(getattr(logs, name)(spark, sf_dir), getattr(logs, name.upper() + "_SQL"), sf_dir)


def test_regex_token_counts(spark):
    texts = ["Hi I heard about Spark", "I wish Java could use case classes", "Logistic,regression,models,are,neat"]
    tokens = [r.tokens for r in notes.word_tokens(_notes(spark, texts)).orderBy("note_id").collect()]
    assert [len(t) for t in tokens] == [5, 7, 5]
    ws = [r.tokens for r in notes.whitespace_tokens(_notes(spark, texts)).orderBy("note_id").collect()]
    assert [len(t) for t in ws] == [5, 7, 1]


def _python_words(line):
    trimmed = line.rstrip(" ")
    if trimmed == "" and line != "":
        return []
    return trimmed.split(" ")
