"""Chat formatting with any template, and the loss mask read off its output.

The template is a black box: a function from messages to text.  Successive
prefixes of a conversation are rendered, and each output is compared with the
one before.  What is new belongs to the last turn; when the old output is no
longer a prefix, the template rewrites history and the conversation is marked.
Rendering the last turn once more with a one-letter text shows where inside
its span the turn's own text stands.

Defined results: a null role or text counts as empty.  Rows with the same turn
number keep the order of role and text; repeated rows are separate turns.  A
conversation whose history is rewritten has no spans, so nothing is trained on.
A conversation is rendered within one task, as one training example.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """Text without control strings; ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text, flags=re.DOTALL)


def marked_turns(messages: list[Message]) -> str:
    """The standard template: every turn between a start and an end mark."""
    return "".join(f"{START}{escape(role).replace('\n', '\\n')}\n{escape(text)}{END}\n"
                   for role, text in messages)


def read_turns(formatted: str) -> list[Message]:
    """The messages behind the standard template's output."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def text_spans(messages: list[Message], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and where each turn's text stands in it.

    The spans are None when the template changes the output of earlier turns.
    """
    before, spans = template([]), []
    for count, (role, text) in enumerate(messages, 1):
        after = template(messages[:count])
        if not after.startswith(before):
            return template(messages), None
        # Two short texts differ from each other where the text begins, whatever the template trims.
        one, other = (template([*messages[:count - 1], (role, letter)]) for letter in "ab")
        start = len(os.path.commonprefix([one, other]))
        tail = len(one) - start - 1
        spans.append((start, max(start, len(after) - tail)))
        before = after
    return before, spans


def render(template: Template = marked_turns, trained_role: str = "assistant") -> Callable[[Column], Column]:
    """A column function from a conversation's ``array<struct<role, text>>``.

    It returns the formatted text, the spans of all turns' texts, those under
    the loss mask, and whether the template rewrites history.  Spans count
    code points.
    """

    @pandas_udf("formatted string, spans array<array<int>>, loss_spans array<array<int>>, rewrites boolean")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for turns in batch:
                messages = [(turn["role"] or "", turn["text"] or "") for turn in turns]
                formatted, spans = text_spans(messages, template)
                trained = [list(span) for span, (role, _) in zip(spans or [], messages)
                           if role == trained_role]
                rows.append((formatted, [list(span) for span in spans or []], trained, spans is None))
            yield pd.DataFrame(rows, columns=["formatted", "spans", "loss_spans", "rewrites"])

    return apply


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of a table ``conv_id, turn, role, text``."""
    ordered = (
        turns.select("conv_id", F.struct("turn", "role", "text").alias("message"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages")))
    return (
        ordered.select("conv_id", render(template, trained_role)("messages").alias("chat"))
        .select("conv_id", "chat.*"))


def read_back(formatted: str, loss_spans: list) -> tuple[int, str, int, str, int]:
    """What a formatted text says when it is read: its turns and its trained text."""
    turns = read_turns(formatted)
    listed = "".join(f"{role}\n{text}\n" for role, text in turns)
    trained = "".join(unescape(formatted[start:end]) for start, end in loss_spans)
    return (len(turns), hashlib.sha256(listed.encode()).hexdigest(), len(trained),
            hashlib.sha256(trained.encode()).hexdigest(), len(formatted))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted text holds."""

    @pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(read_back, formatted, loss_spans), columns=[
            "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    chats = format_conversations(turns)
    return (
        chats.select("conv_id", digest("formatted", "loss_spans").alias("read"), "rewrites")
        .select("conv_id", "read.*", "rewrites"))
