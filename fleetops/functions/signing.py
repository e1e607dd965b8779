"""Request signing for the log-search API, as column expressions.

The canonical query is the parameter map's entries sorted by key
(case-sensitive, code point order), each rendered ``key=value`` with a null
value reading ``null``, joined by ``&`` with no URL encoding; an empty or null
map gives ``""``.  The signature is the lower-case hex MD5 of the UTF-8 text
``<time in ms><canonical><secret>`` with no separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_query(params: Column | str) -> Column:
    """The canonical query string of a parameter map (see the module notes)."""
    params = F.col(params) if isinstance(params, str) else params
    by_key = F.array_sort(F.map_entries(params), lambda a, b: F.when(
        a["key"] < b["key"], F.lit(-1)).when(a["key"] > b["key"], F.lit(1)).otherwise(F.lit(0)))
    pairs = F.transform(by_key, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("null"))))
    return F.coalesce(F.array_join(pairs, "&"), F.lit(""))


def request_signature(qt: Column, canonical: Column, secret: str) -> Column:
    """Lower-case hex MD5 of request time, canonical query and secret, concatenated."""
    return F.md5(F.concat(qt.cast("string"), canonical, F.lit(secret)))
