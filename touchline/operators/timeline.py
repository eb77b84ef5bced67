"""What was known before an instant: the newest earlier fact for each question, and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def known_before(
    questions: DataFrame, facts: DataFrame, keys: list[str], at: str, found: dict[str, Column]
) -> DataFrame:
    """Add to each question aggregates of the facts that share its keys and lie strictly before its ``at``.

    Questions and facts are put on one time line per key and read by a running
    window, so nothing is joined pair by pair. ``found`` maps new columns to
    aggregates over the columns of ``facts``; questions count as rows whose fact
    columns are all NULL, which the aggregates must ignore.
    """
    carried = [c for c in questions.columns if c not in (*keys, at)]
    own = [c for c in facts.columns if c not in (*keys, at)]
    asked = questions.select(*keys, at, F.struct(*carried).alias("__asked"))
    line = asked.unionByName(facts.select(*keys, at, F.struct(*own).alias("__fact")), allowMissingColumns=True)
    line = line.select("*", *[F.col(f"__fact.{c}").alias(c) for c in own])
    earlier = Window.partitionBy(*keys).orderBy(F.unix_micros(at)).rangeBetween(Window.unboundedPreceding, -1)
    line = line.withColumns({name: value.over(earlier) for name, value in found.items()})
    return line.filter("__asked is not null").select(*keys, at, "__asked.*", *found)
