"""Documents, cells and request signing."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetops.functions.signing import canonical_query, request_signature


def test_signature_example(spark):
    df = spark.createDataFrame([(1700000000000, {"query": "*"})], "qt long, params map<string,string>")
    row = df.select(canonical_query("params").alias("c")).select(
        "c", request_signature(F.lit(1700000000000), F.col("c"), "test-secret").alias("s")).first()
    assert row.c == "query=*"
    assert row.s == "e83695dd9c9d516d04ccb28af2dfa71c"


def test_canonical_sorts_by_key_not_pair(spark):
    # Made-up parameters: case-sensitive keys, a null, an empty value and reserved characters.
    df = spark.createDataFrame([({"a1": "x", "a": None, "B": "y", "c": "", "d": "p&q=r s"},), ({},), (None,)],
                               "params map<string,string>")
    got = [r[0] for r in df.select(canonical_query("params")).collect()]
    assert got == ["B=y&a=null&a1=x&c=&d=p&q=r s", "", ""]
    want = hashlib.md5(("5" + got[0] + "k").encode()).hexdigest()
    assert df.select(request_signature(F.lit(5), canonical_query("params"), "k")).first()[0] == want
