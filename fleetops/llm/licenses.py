"""Licence scan: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton finds every phrase in the word sequence of a text.
Where it finds an ``SPDX-License-Identifier`` tag, the expression behind it is
read with a shunting-yard parser (``with`` binds closest, then ``and``, then
``or``) and evaluated: ``or`` is permissive when one side is, ``and`` when both
are, and ``with`` keeps what its licence says.

Defined results: a null or empty text has no words and no labels, score 0.
An expression that does not parse still contributes the identifiers it names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from fleetops.llm.words import alnum_words, raw_text, read_table

#: Phrases whose places are counted, and the label each stands for.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Further notices; they add labels only.
NOTICE_PHRASES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
PERMISSIVE = ("mit", "apache", "bsd", "isc", "zlib", "unlicense", "cc0", "0bsd")


def postfix(expression: str) -> list[str]:
    """The tokens of a licence expression in postfix order; ValueError if it is malformed."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in TOKEN.findall(expression.lower()):
        if token == "(":
            if not operand_next:
                raise ValueError("operator expected")
            waiting.append(token)
        elif token == ")" or token in PRECEDENCE:
            if operand_next:
                raise ValueError("licence expected")
            while waiting and waiting[-1] != "(" and (
                    token == ")" or PRECEDENCE[waiting[-1]] >= PRECEDENCE[token]):
                output.append(waiting.pop())
            if token != ")":
                waiting.append(token)
                operand_next = True
            elif not waiting:
                raise ValueError("unbalanced parenthesis")
            else:
                waiting.pop()
        elif operand_next:
            output.append(token)
            operand_next = False
        else:
            break  # prose or a comment end behind the expression
    if operand_next or "(" in waiting:
        raise ValueError("incomplete expression")
    return output + waiting[::-1]


def evaluate(expression: str) -> tuple[set[str], bool]:
    """The licences an expression names, and whether permissive terms can be chosen."""
    stack: list[tuple[set[str], bool]] = []
    for token in postfix(expression):
        if token not in PRECEDENCE:
            stack.append(({token}, token.startswith(PERMISSIVE)))
            continue
        (right, right_free), (left, left_free) = stack.pop(), stack.pop()
        if token == "with":
            stack.append(({f"{name} with {extra}" for name in left for extra in right}, left_free))
        else:
            free = left_free or right_free if token == "or" else left_free and right_free
            stack.append((left | right, free))
    return stack.pop()


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG_PHRASE]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(raw: bytes | None, automaton: ahocorasick.Automaton) -> tuple:
    """One text's row of ``SCAN_COLUMNS``."""
    words = alnum_words(raw)
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels = [], set(), set()
    permissive, tagged = None, False
    word, counted = 0, 1
    for end, phrase in automaton.iter(joined):
        if phrase in BASE_PHRASES:
            start = end - len(phrase)
            # Matches come by their ends, so a longer phrase may start before the last one.
            word += joined.count(" ", counted, start) if start >= counted else -joined.count(" ", start, counted)
            counted = start
            starts.append(word)
            base.add(BASE_PHRASES[phrase])
        elif phrase in NOTICE_PHRASES:
            labels.add(NOTICE_PHRASES[phrase])
        else:
            tagged = True
    for found in TAG.findall(raw) if tagged else ():
        expression = found.decode("utf-8", "replace")
        try:
            names, free = evaluate(expression)
            permissive = free if permissive is None else permissive and free
        except ValueError:
            names = {x for x in TOKEN.findall(expression.lower())[:1] if x not in PRECEDENCE and x not in "()"}
        labels |= {name.replace(",", " ") for name in names}
    labels |= base
    score = 1.0 if permissive is not None else 0.9 if base else 0.7 if labels else 0.0
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, permissive)


SCAN_COLUMNS = ("n_words long, n_base long, first_word long, last_word long, "
                "base_labels string, labels string, score double, permissive boolean")


def scan_licenses(text: Column) -> Column:
    """The scan's results for a column of text bytes."""

    @pandas_udf(SCAN_COLUMNS)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = phrase_automaton()
        names = [column.split()[0] for column in SCAN_COLUMNS.split(", ")]
        for batch in batches:
            rows = pd.DataFrame([scan(raw, automaton) for raw in batch], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})

    return apply(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", scan_licenses(raw_text()).alias("found")).select("doc_id", "found.*")
