"""Profile the fields of feed documents by path and type, to notice when the feed's format changes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.documents import with_document

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", float: "number"}

_COUNTS = "array<struct<path: string, json_type: string, n: long>>"


def count_fields(text: str) -> list[tuple[str, str, int]]:
    """How often each path and type occurs in a JSON object, at any depth; the object itself doesn't count."""
    found: Counter = Counter()
    inside = [("", json.loads(text, parse_int=float))]
    while inside:
        prefix, value = inside.pop()
        if type(value) is dict:
            entered = [(prefix + name, member) for name, member in value.items()]
        else:
            entered = [(prefix, element) for element in value]
        found.update([(path, type(value)) for path, value in entered])
        for path, value in entered:
            if type(value) is dict:
                inside.append((path + ".", value))
            elif type(value) is list:
                inside.append((path + "[]", value))
    # Half of a surrogate pair can stand in a JSON name, but not in a column.
    return [(path.encode("utf-8", "replace").decode(), _TYPES[kind], n) for (path, kind), n in found.items()]


def field_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Occurrences, files and fetch span of each field of all documents, per table, path and type.

    A path joins member names with ``.`` and adds ``[]`` for each array entered.
    Each document is walked once in the task that reads it; only its counts are
    shuffled.
    """
    parts = [with_document(raw).filter("doc is not null").withColumn("table_name", F.lit(name)) for name, raw in tables.items()]
    documents = parts[0]
    for part in parts[1:]:
        documents = documents.unionByName(part)
    counted = F.udf(count_fields, _COUNTS, useArrow=False)("raw_data")  # Arrow would move thousands of texts at once
    fields = documents.select("table_name", "source_file", "snapshot_at", F.inline(counted))
    return fields.groupBy("table_name", "path", "json_type").agg(
        F.sum("n").alias("occurrences"), F.count_distinct("source_file").alias("files"),
        F.min("snapshot_at").alias("first_snapshot_at"), F.max("snapshot_at").alias("last_snapshot_at"),
    )
