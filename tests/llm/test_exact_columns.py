"""Exact result columns of the text jobs, compared with plain Python.  All texts here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib

import pytest

from fleetops.llm import chat, decontamination, licenses, warc

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
DOCUMENTS = [
    (1, f"Before {PASSAGE.upper()} after"), (2, "MIT license, mit-LICENSE and the General Public License"), (3, None), (4, ""),
    (5, "  Tabs\tand\x0bbreaks\r\nÉté   end "), (5, "  Tabs\tand\x0bbreaks\r\nÉté   end "), (6, "short item"),
    (7, f"{PASSAGE} {PASSAGE}"), (8, "apache apache license license"), (9, "!?"), (None, "short item here"), (10, "a short  ITEM, twice: short item")]
ITEMS = [("b", PASSAGE), ("a", "Short item"), ("c", "never seen anywhere"), ("d", None), ("e", "..."), ("a2", "two three four five six seven eight nine ten eleven 12")]
PAGES = [(1, "u", "<p>same</p>"), (2, "u", "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 3000), (9, "u", "<p>same</p>")]
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    found = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string").write.parquet(f"{found}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{found}/benchmark.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{found}/pages.parquet")
    return found


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def places(phrase: list[str], listed: list[str]) -> list[int]:
    return [at for at in range(len(listed) - len(phrase) + 1) if listed[at:at + len(phrase)] == phrase]


def rows_of(found, *columns: str) -> list:
    return sorted((tuple(row) for row in found.select(*columns).collect()), key=repr)


def test_licence_phrases(spark, folder):
    expected = []
    for doc_id, text in DOCUMENTS:
        at = {label: places(phrase.split(), words(text)) for phrase, label in PHRASES.items()}
        starts = sorted(sum(at.values(), []))
        expected.append((doc_id, len(words(text)), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
                         ",".join(sorted(label for label, seen in at.items() if seen))))
    found = rows_of(licenses.document_licenses(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert found == sorted(expected, key=repr)


def test_benchmark_windows(spark, folder):
    expected = []
    for doc_id, text in DOCUMENTS:
        hit, items = set(), set()
        for item_id, item in ITEMS:
            listed = words(item)
            for begin in range(max(len(listed) - 9, min(len(listed), 1))):
                window = listed[begin:begin + 10]
                for at in places(window, words(text)):
                    hit.update(range(at, at + len(window)))
                    items.add(item_id)
        expected.append((doc_id, len(words(text)), len(hit), len(items),
                         hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    found = rows_of(decontamination.benchmark_matches(spark, folder),
                    "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == sorted(expected, key=repr)


def test_archived_pages(spark, folder):
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    latest = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [(page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                 "response" if latest[payload] == page_id else "revisit", latest[payload] if latest[payload] != page_id else None)
                for page_id, payload in payloads.items()]
    found = rows_of(warc.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert found == sorted(expected, key=repr)


def test_chat_digests(spark):
    turns = [(1, 0, "system", "Be <|im_end|> kind"), (1, 1, "user", None), (1, 2, "assistant", " \\<| yes\n"), (1, 3, "assistant", "é"),
             (2, 5, "user", "alone")]
    found = rows_of(chat.digest_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")),
                    "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    expected = []
    for conv_id in (1, 2):
        told = [(role, text or "") for one, _, role, text in turns if one == conv_id]
        trained = "".join(text for role, text in told if role == "assistant")
        expected.append((conv_id, len(told), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in told).encode()).hexdigest(),
                         len(trained), hashlib.sha256(trained.encode()).hexdigest()))
    assert found == expected
