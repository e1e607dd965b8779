"""Repeated lines against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetops.llm.line_dedup import WHITE_SPACE, drop_repeated_lines

TEXTS = [None, "", "\n\n", "Home\nfirst", " HOME \t\nsecond\n", "home\nhome\nthird", "home", "Été\nHome",
         "été\nlast", "a\n" * 3000 + "home", "home", "x" * 100_000]


def line_key(line: str) -> str:
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in line.strip(WHITE_SPACE))


def plain(texts, least, keep_first):
    lines = [(text or "").split("\n") for text in texts]
    counts = Counter(key for found in lines for key in {line_key(line) for line in found} if key)
    seen, kept = set(), []
    for found in lines:
        rest = []
        for line in found:
            key = line_key(line)
            if counts[key] < least or keep_first and key not in seen:
                rest.append(line)
            seen.add(key)
        kept.append((len(found), len(found) - len(rest), "\n".join(rest)))
    return kept


@pytest.mark.parametrize("least, keep_first", [(2, False), (2, True), (7, False), (8, True), (1, False)])
def test_lines_of_many_documents_go(spark, least, keep_first):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    found = drop_repeated_lines(spark, rows, least, keep_first).collect()
    assert [tuple(row[name] for name in ("n_lines", "n_dropped", "kept_text"))
            for row in sorted(found, key=lambda row: row["doc_id"])] == plain(TEXTS, least, keep_first)


def test_bitmaps_are_run_lengths(spark):
    rows = spark.createDataFrame([(1, "a\na\nb\nc\na"), (2, "a"), (3, "c")], "doc_id long, text string")
    found = {row["doc_id"]: row["keep_runs"] for row in drop_repeated_lines(spark, rows, 2).collect()}
    assert found == {1: [0, 2, 1, 2], 2: [0, 1], 3: [0, 1]}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a\nb", 1), (None, "a\nb", 2), (7, "a", 3)], "doc_id long, text string, uid int")
    assert sorted(row["n_dropped"] for row in drop_repeated_lines(spark, rows, 3).collect()) == [1, 1, 1]
    assert drop_repeated_lines(spark, rows.limit(0)).count() == 0


def test_ranges_serve_the_window(spark, scratch, monkeypatch):
    """The sorted ranges are read as they are: one exchange, and none by hash."""
    from fleetops.llm import line_dedup

    plans = []
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.parquet", lambda writer, path: plans.append(
        writer._df._jdf.queryExecution().executedPlan().toString()))
    line_dedup.write_line_keys(spark.createDataFrame([(1, "a")], "uid long, text string"), scratch)
    assert plans[0].count("Exchange") == 1 and "rangepartitioning" in plans[0]
