"""Document parsing, the error rule and snapshot path parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.functions import documents as docs

# Made-up texts covering the ways a snapshot file can be broken.
TEXTS = [
    ('{"a": 1}', True),
    ('  \n{"a": 1}\n\n', True),
    ('{"a": 1} trailing', False),
    ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}, {"b": 2}', False),
    ("[1, 2]", False),
    ('"text"', False),
    ('{"a": ', False),
    ("<html><body>502 Bad Gateway</body></html>", False),
    ("", False),
]


def test_exactly_one_object(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "raw_data string")
    got = {r["raw_data"]: r["ok"] for r in docs.with_document(df).select("raw_data", F.col("doc").isNotNull().alias("ok")).collect()}
    assert got == dict(TEXTS)


def test_repeated_keys_are_accepted(spark):
    raw = spark.createDataFrame([('{"a": 1, "a": 2, "b": {"c": null, "c": [3]}}',)], "raw_data string")
    doc = F.col("doc")
    row = docs.with_document(raw).select(docs.get(doc, "$.a", "int"), docs.get(doc, "$.b.c[0]", "int")).first()
    assert tuple(row) == (2, 3)
