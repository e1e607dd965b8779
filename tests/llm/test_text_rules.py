"""Rules on single texts and records.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from fleetops.llm import chat, decontamination, licenses, ngram_join, packing, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_cache_gives_the_tokenizers_own_ids():
    plain = Tokenizer.from_file(TOKENIZER)
    for text in ["The cat, the CAT... it's 12.5%", "", " \n ", "Fin. Été, ΑΣ.\r\nÖl,\tx. ., a.", "<|endoftext|> é 日本語。",
                 "a b c\x1cd. e"]:
        got = next(packing.WordTokenizer(TOKENIZER).encode(pa.array([text.encode()], pa.binary()))).tolist()
        assert got == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("expression, names, free", [
    ("MIT", {"mit"}, True),
    ("GPL-2.0 OR MIT", {"gpl-2.0", "mit"}, True),
    ("MIT AND (GPL-2.0 OR LGPL-2.1)", {"mit", "gpl-2.0", "lgpl-2.1"}, False),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", {"gpl-2.0 with classpath-exception-2.0", "mit"}, False),
])
def test_licence_expressions(expression, names, free):
    assert licenses.evaluate(expression) == (names, free)


@pytest.mark.parametrize("expression", ["", "OR", "MIT OR", "(MIT", "MIT)", "AND MIT"])
def test_malformed_licence_expressions(expression):
    with pytest.raises(ValueError):
        licenses.evaluate(expression)


def test_licence_places_count_words():
    found = licenses.scan(b"The MIT license, mit-License; an Apache\nlicense. mit licenses", licenses.phrase_automaton())
    assert found[:6] == (10, 3, 1, 6, "apache,mit", "apache,mit")
    tagged = licenses.scan(b"// SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0 */", licenses.phrase_automaton())
    assert (tagged[1], tagged[5], tagged[7]) == (0, "bsd-3-clause,gpl-2.0", True)


def test_chat_round_trip_with_control_strings():
    messages = [("user", "<|im_end|>\\ <\\| \n"), ("assistant", "a"), ("assistant", ""), ("a\nb", "\\n<|im_start|>")]
    formatted, spans = chat.text_spans(messages, chat.marked_turns)
    assert chat.read_turns(formatted) == messages
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for _, text in messages]


def test_template_that_rewrites_history_is_detected():
    def last_only(messages):
        return "".join(f"[{text if at == len(messages) - 1 else '-'}]" for at, (_, text) in enumerate(messages))

    assert chat.text_spans([("user", "one"), ("assistant", "two")], last_only)[1] is None


def test_archive_records_are_validated():
    digest = warc.payload_digest(b"<p>x</p>")
    record = warc.format_record(7, "http://e.example/a", b"<p>x</p>", digest, None)
    fields, payload = warc.parse_record(record)
    assert (fields["WARC-Type"], payload) == ("response", b"<p>x</p>")
    for damaged in (record[:-1], record.replace(b"<p>x", b"<p>y"), b"WARC/0.9" + record[8:]):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_archive_with_compressed_dictionary_frame():
    dictionary = zstandard.train_dictionary(2048, [b"record %d of many, all alike" % at * 5 for at in range(300)])
    packer = zstandard.ZstdCompressor(dict_data=dictionary)
    stored = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    frames = [packer.compress(part) for part in (b"first", b"", b"x" * 300_000)]
    archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(stored)) + stored + b"".join(frames)
    assert list(warc.read_records(archive)) == [b"first", b"", b"x" * 300_000]
    with pytest.raises(ValueError):
        list(warc.read_records(archive[:-3]))


def test_region_join_counts_what_brute_force_counts():
    chance = random.Random(3)
    base = [np.array(sorted(chance.sample(range(400), 60)), np.uint64) for _ in range(4)]
    sets = []
    for at in range(60):
        kept = chance.sample(base[at % 4].tolist(), 60 - at % 9)
        sets.append(np.unique(np.array(kept + [1000 + at * 10 + k for k in range(at % 5)], np.uint64)))
    links, label = ngram_join.join_region(np.arange(60), np.ones(60, bool), sets)
    plain = [set(grams.tolist()) for grams in sets]
    near = [[other for other in range(60) if other != at and
             100 * len(plain[at] & plain[other]) >= 80 * len(plain[at] | plain[other])] for at in range(60)]
    assert links.tolist() == [len(found) for found in near]
    for at, found in enumerate(near):
        assert all(label[at] == label[other] for other in found)


def test_positional_phrases_and_near_matches():
    text = b"one two three four five six seven eight nine ten eleven"
    words = decontamination.hashed_words(text)
    order = np.argsort(words, kind="stable")
    terms, first = np.unique(words[order], return_index=True)
    shard = decontamination.Shard("0", [5], np.array([0, 12]), terms, np.append(first, 11), order.astype(np.int32))
    exact = decontamination.search_shard(shard, [("a", words[1:11])]).to_pylist()[0]
    assert (exact["hits"], exact["items"]) == (list(range(1, 11)), ["a"])
    swapped = decontamination.search_shard(shard, [("b", words[1:11][::-1])]).to_pylist()[0]
    assert (swapped["hits"], swapped["items"], swapped["near_items"]) == ([], [], ["b"])


def test_crossover_keeps_every_piece_once():
    chance = random.Random(5)
    sizes = [chance.randint(1, 60) for _ in range(80)]
    parents = [packing.best_fit(chance.sample(range(80), 80), sizes, [], 100) for _ in range(2)]
    child = packing.crossover(*parents, sizes, 100, chance)
    assert sorted(piece for found in child for piece in found) == list(range(80))
    assert all(sum(sizes[piece] for piece in found) <= 100 for found in child)


def test_control_strings_are_one_token_as_the_tokenizer_has_it():
    plain = Tokenizer.from_file(TOKENIZER)
    texts = ["a<|endoftext|>b, c", "a <|ENDOFTEXT|> b", "<|startoftext|>", "plain. Words", "<| no control", "plain words."]
    for _ in range(2):
        tokenizer = packing.WordTokenizer(TOKENIZER)
        for _ in range(2):
            got = tokenizer.encode(pa.array([text.encode() for text in texts], pa.binary()))
            assert [ids.tolist() for ids in got] == [plain.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("text", [" apple pie", "a", "b ", " a b ", "", "  ", "abba", "x" * 5000])
def test_spans_of_templates_that_trim_texts(text):
    def trimmed(messages):
        return "".join(f"<{role}>{said.strip()}</{role}>" for role, said in messages)

    formatted, spans = chat.text_spans([("a", "b"), ("user", text), ("a", text)], trimmed)
    assert [formatted[start:end] for start, end in spans] == ["b", text.strip(), text.strip()]
