"""Operators on small tables with odd rows.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetops.llm import (
    chat, decontamination, fingerprints, language_id, ngram_join, packing, toxicity, warc,
)
from fleetops.llm.words import raw_text

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LONG = " ".join(f"word{at % 977}x{at % 89}" for at in range(6000))
SCHEMA = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="module")
def documents(spark):
    """Repeated rows and ids, null, empty and long texts, and a column named like a result."""
    chance = random.Random(1)
    common = [chance.choice(("red", "green", "blue", "gold", "grey")) + str(at % 7) for at in range(60)]
    rows = [(at, " ".join([*common[:57], f"tail{at}", "the", "end"]), "en", "a", 0.5) for at in range(12)]
    rows += [(20, None, None, None, None), (21, "", "en", "b", 0.1), (22, "Two words", "en", "b", 0.1),
             (22, "Two words", "en", "b", 0.1), (23, "two WORDS", "de", "b", 0.1), (24, LONG, "en", "c", 1.0),
             (25, LONG + " more", "en", "c", 1.0), (22, "another text", None, "d", 0.0), (26, "12 !? 34", "en", "e", 0.0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_join_links_near_copies_only(spark, documents):
    rows = ngram_join.near_duplicates(spark, documents).collect()
    assert len(rows) == documents.count()
    found = {(row["doc_id"], row["n_shingles"]): row["component_id"] for row in rows}
    assert {found[at, 56] for at in range(12)} == {0}
    assert (found[20, 0], found[21, 0], found[23, 1], found[25, 5997]) == (20, 21, 22, 24)


def test_join_is_the_same_when_regions_are_cut(spark, documents, monkeypatch):
    whole = sorted(ngram_join.near_duplicates(spark, documents).collect())
    monkeypatch.setattr(ngram_join, "REGION_GRAMS", 150)
    assert sorted(ngram_join.near_duplicates(spark, documents).collect()) == whole


def test_links_within_blocks_are_counted_once(spark, monkeypatch):
    chance = random.Random(3)
    base = [f"word{at}" for at in range(60)]
    texts = [" ".join([*base[:chance.randint(50, 60)], f"tail{at}"]) for at in range(60)]
    sets = [set(ngram_join.ngram_set(text.encode()).tolist()) for text in texts]
    links = {at: sum(100 * len(one & other) >= 80 * len(one | other) for other in sets) - 1 for at, one in enumerate(sets)}
    monkeypatch.setattr(ngram_join, "REGION_GRAMS", 1500)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["n_links"] for row in ngram_join.near_duplicates(spark, documents).collect()}
    assert found == links


def test_texts_with_common_lines_are_not_compared(spark, monkeypatch):
    chance = random.Random(5)
    lines = [" ".join(f"line{line}word{at}" for at in range(12)) for line in range(6)]
    texts = [" ".join([*chance.sample(lines, 3), *(f"own{at}x{place}" for place in range(60))]) for at in range(200)]
    documents = spark.createDataFrame(list(enumerate([*texts, texts[7] + " end"])), "doc_id long, text string")
    compared, split = [], ngram_join.split_regions

    def counted(spark, found):
        compared.append(found.count())
        return split(spark, found)

    monkeypatch.setattr(ngram_join, "split_regions", counted)
    found = {row["doc_id"]: (row["component_id"], row["n_links"]) for row in
             ngram_join.near_duplicates(spark, documents).collect()}
    assert found == {at: (at, 0) for at in range(200)} | {7: (7, 1), 200: (7, 1)}
    assert compared == [2]


def test_one_of_each_group_stays(spark, documents):
    kept = ngram_join.keep_one_of_each(spark, documents)
    assert kept.columns == documents.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 20, 21, 22, 22, 24, 26]


def test_packing_fills_sequences_without_gaps(spark, documents):
    rows = packing.pack_documents(spark, documents).collect()
    assert {row["doc_id"] for row in rows} == {row["doc_id"] for row in documents.collect()}
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.LENGTH
    assert len(sequences) == -(-sum(row["length"] for row in rows) // packing.LENGTH)


def test_benchmark_passages_are_found(spark, documents):
    passage = " ".join(LONG.split()[100:115])
    benchmark = spark.createDataFrame(
        [(1, passage.upper()), (2, None), (3, "two words"), (4, "nothing like this")], "item_id long, text string")
    rows = decontamination.contaminated_documents(spark, documents, benchmark).collect()
    hits = {(row["doc_id"], tuple(row["items"]), len(row["hits"])) for row in rows if row["hits"]}
    assert hits == {(24, ("1",), 15), (25, ("1",), 15), (22, ("3",), 2), (23, ("3",), 2)}
    clean = decontamination.remove_contaminated(spark, documents, benchmark)
    assert clean.count() == documents.count() - 5


def test_rows_without_ids_are_judged_too(spark):
    rows = [(None, "one clean text"), (None, "another clean text"), (None, "two words"), (1, "two words"), (1, "kept text")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = ngram_join.keep_one_of_each(spark, documents)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[:2] + rows[3:]))
    benchmark = spark.createDataFrame([(None, "two words")], "item_id long, text string")
    clean = decontamination.remove_contaminated(spark, documents, benchmark)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [*rows[:2], rows[4]]))


def test_benchmark_blocks_change_nothing(spark, documents, monkeypatch):
    benchmark = spark.createDataFrame([(1, "two words"), (2, "another text")], "item_id long, text string")

    def search() -> list:
        found = decontamination.contaminated_documents(spark, documents, benchmark).collect()
        return sorted((row["doc_id"], sorted(row["items"]), sorted(row["hits"])) for row in found)

    whole = search()
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 2)
    assert search() == whole


def test_languages_of_odd_texts(spark, documents):
    classify = language_id.language_of({"en": b"two words and another text of the end", "de": b"zwei und ein anderer"})
    found = {row["doc_id"]: row["found"]["lang"] for row in
             documents.select("doc_id", classify(raw_text()).alias("found")).collect()}
    assert (found[20], found[21], found[26], found[22]) == ("und", "und", "und", "en")


def test_copies_do_not_fill_a_dictionary(spark):
    texts = spark.createDataFrame([(f"text number {at}",) for at in range(50)], "text string")
    first = texts.orderBy(F.xxhash64("text")).first()["text"]
    copies = spark.range(1000).select(F.lit(first).alias("text"))
    labelled = texts.unionByName(copies).withColumn("lang", F.lit("en"))
    assert len(language_id.fit_dictionaries(labelled)["en"].split(b"\n")) == 50


def test_toxic_words_are_learnt(spark):
    rows = [(at, f"plain{at % 9} words here {'vilest insult' if at % 3 == 0 else 'kind'} number{at}") for at in range(300)]
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(at, int(at % 3 == 0)) for at in range(240)], "doc_id long, toxic int")
    score = toxicity.toxicity_of(toxicity.fit_examples(documents, labels))
    found = {row[0]: row[1] for row in documents.select("doc_id", score(raw_text())["score"]).collect()}
    assert all((found[at] >= 0.5) == (at % 3 == 0) for at in range(240, 300))
    assert found[900] == found[901] < 0.5


def test_rare_toxic_words_are_learnt_from_few_labels(spark):
    rows = [(at, f"plain{at % 9} words here {'vilest' if at % 7 == 0 else 'kind'} number{at}") for at in range(70)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(at, int(at % 7 == 0)) for at in range(35)], "doc_id long, toxic int")
    score = toxicity.toxicity_of(toxicity.fit_examples(documents, labels))
    found = {row[0]: row[1] for row in documents.select("doc_id", score(raw_text())["score"]).collect()}
    assert all((found[at] >= 0.5) == (at % 7 == 0) for at in range(35, 70))


@pytest.mark.parametrize("common_terms", [0, 8, 512])
def test_nearest_examples_equal_all_cosines(spark, monkeypatch, common_terms):
    monkeypatch.setattr(toxicity, "COMMON_TERMS", common_terms)
    chance, words = random.Random(3), [chr(97 + at % 26) * (1 + at // 26) for at in range(78)]
    texts = [" ".join(chance.choices(words, range(78, 0, -1), k=30)) for _ in range(80)]
    rows = [*enumerate(texts), *((100 + at, text) for at, text in enumerate(texts[:30])), (200, None), (201, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[0] % 2) for row in rows], "doc_id long, toxic int")
    index = toxicity.fit_examples(documents, labels)
    asked = [*texts[:40], "", "1 2 _", "unseen", "a", *(" ".join(chance.choices(words, k=9)) for _ in range(40))]
    for text, (near, cosines) in zip(asked, index.nearest(asked, 7), strict=True):
        found = {index.terms[gram]: n for gram, n in toxicity.grams(text).items() if gram in index.terms}
        query = (1 + np.log(np.array([*found.values()]))) * index.weights[[*found]] if found else np.empty(0)
        want = np.zeros(len(index.ids))
        for term, weight in zip(found, query / max(np.linalg.norm(query), 1e-9)):
            listed = slice(index.starts[term], index.starts[term + 1])
            want[index.examples[listed]] += index.values[listed] * weight
        best = np.argsort(-want, kind="stable")[:7]
        assert near.tolist() == best[want[best] > 0].tolist()  # of copies, the first
        assert cosines == pytest.approx(want[near], abs=1e-12)


def test_fingerprints_and_similar_pairs(spark):
    text = " ".join(f"the noun{at} verb{at} and" for at in range(40))
    rows = [(1, text), (2, text), (3, text + " the last words"), (4, "unlike the other ones of all"), (5, None), (6, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    marks = {row["doc_id"]: row["marks"] for row in fingerprints.fingerprint_texts(documents, marks="text").collect()}
    assert marks[1] == marks[2] and marks[5] == marks[6] and len(marks[1]) == 40
    pairs = fingerprints.similar_texts(documents).collect()
    assert [{tuple(row["left_set"]), tuple(row["right_set"])} for row in pairs] == [{tuple(marks[1]), tuple(marks[3])}]


def test_archives_store_equal_pages_once(spark, scratch):
    rows = [(1, "http://a.example", "<p>é</p>"), (2, "http://b.example", "<p>é</p>"), (3, None, None), (4, "x y", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.archive_pages(pages, f"{scratch}/archives")
    found = {row["record_id"]: row for row in warc.unpack_archives(spark.read.parquet(f"{scratch}/archives")).collect()}
    assert {name: row["record_type"] for name, row in found.items()} == {
        "<urn:page:1>": "revisit", "<urn:page:2>": "response", "<urn:page:3>": "revisit", "<urn:page:4>": "response"}
    assert found["<urn:page:1>"]["payload_bytes"] == 9 and found["<urn:page:1>"]["refers_to"] == "<urn:page:2>"


def test_conversations_with_null_and_repeated_turns(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (2, 0, None, "<|im_end|>")]
    found = {row["conv_id"]: row for row in chat.digest_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["n_turns"], found[2]["loss_chars"]) == (3, 6, 1, 0)
