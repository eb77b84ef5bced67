"""Model assertions: not-null and unique checks, reported as rows.

Each model is scanned once for all of its not-null columns (one aggregate with a
``count_if`` per column); failing checks are reported, never skipped, and an
empty model passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns each model asserts are never NULL, in report order.
NOT_NULL = [
    ("stg_standings", ["team_id"]),
    ("stg_fixtures", ["fixture_id"]),
    ("mart_team_performance", ["team_id", "team_name"]),
    (
        "mart_match_prediction",
        [
            "fixture_id",
            "home_team_id",
            "away_team_id",
            "home_win_index",
            "draw_index",
            "away_win_index",
            "suggested_pick",
        ],
    ),
]
UNIQUE = [("mart_match_prediction", "fixture_id")]


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: model, column_name, nulls, passed."""
    totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(
        *[F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
          for c in columns]
    )
    return totals.select(F.inline(rows)).withColumn("passed", F.col("nulls") == 0)


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` on two or more rows, with their row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def not_null_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """All eleven not-null assertions."""
    parts = [null_counts(models[name], name, cols) for name, cols in NOT_NULL]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def model_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """All twelve assertions: eleven not-null and one unique, failures per assertion."""
    not_null = not_null_checks(models).select(
        "model", "column_name", F.lit("not_null").alias("test"), F.col("nulls").alias("failures")
    )
    out = not_null
    for model, column in UNIQUE:
        dupes = repeated_keys(models[model], column).agg(F.count(F.lit(1)).alias("failures"))
        out = out.unionByName(
            dupes.select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                F.lit("unique").alias("test"), "failures",
            )
        )
    return out.withColumn("passed", F.col("failures") == 0)
