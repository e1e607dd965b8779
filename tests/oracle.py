"""Compare a Spark result with the rows a DuckDB reference query returns.

Rows compare as multisets.  Floats compare with a relative tolerance,
decimals as numbers, timestamps as UTC instants, structs and lists element
by element.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "disk_readings", "hosts", "host_metrics", "alert_notes", "ratings", "operators", "messages",
    "log_lines", "metric_docs", "web_cells", "api_requests",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.5e}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, repr(v))


def close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-6, abs_tol: float = 1e-6,
                     ordered: bool = False) -> None:
    left = [canon(tuple(r)) for r in spark_rows]
    right = [canon(tuple(r)) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert close(a, b, rel, abs_tol), f"row {i} differs:\n spark     {a}\n reference {b}"


def check_against_sql(df, sql: str, sf_dir: str, **kw) -> None:
    con = duck(sf_dir)
    expected = con.execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, **kw)
