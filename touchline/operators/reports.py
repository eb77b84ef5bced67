"""Report tables for the dashboard and for auditing the prediction mart.

Sorted reports return ordered DataFrames; the caller decides how many rows to
fetch.  Display labels are applied only by :func:`league_table` and
:func:`upcoming_matches`, the two tables shown with labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.fixtures import COMPLETED, MATCH_KEY

LEAGUE_TABLE_LABELS = [
    ("rank", "Rank"),
    ("team_name", "Team"),
    ("played", "Played"),
    ("points", "Points"),
    ("goals_diff", "Goal Difference"),
    ("points_per_game", "Points / Game"),
    ("form", "Form"),
]

UPCOMING_LABELS = [
    ("fixture_date", "Fixture Date"),
    ("home_team_name", "Home Team"),
    ("away_team_name", "Away Team"),
    ("home_win_index", "Home Win %"),
    ("draw_index", "Draw %"),
    ("away_win_index", "Away Win %"),
]


def league_table(performance: DataFrame) -> DataFrame:
    """The current table by the feed's rank, with display labels."""
    return performance.orderBy(F.col("rank").asc_nulls_last()).select(
        *[F.col(c).alias(label) for c, label in LEAGUE_TABLE_LABELS]
    )


def goals_ranking(performance: DataFrame) -> DataFrame:
    """Teams by goals scored, most first, NULL last."""
    return performance.select("team_name", "goals_for").orderBy(F.col("goals_for").desc_nulls_last())


def ppg_ranking(performance: DataFrame) -> DataFrame:
    """Teams by points per game, highest first, NULL last."""
    return performance.select("team_name", "points_per_game").orderBy(
        F.col("points_per_game").desc_nulls_last()
    )


def upcoming_matches(predictions: DataFrame, today: date | None = None) -> DataFrame:
    """Predictions from midnight of ``today`` (session time zone) onward, by kick-off."""
    start = F.current_date() if today is None else F.lit(today)
    return (
        predictions.filter(F.col("fixture_date") >= start.cast("timestamp"))
        .orderBy(F.col("fixture_date").asc_nulls_last())
        .select(*[F.col(c).alias(label) for c, label in UPCOMING_LABELS])
    )


def prediction_index_audit(predictions: DataFrame) -> DataFrame:
    """Index sums and out-of-range counts per (index sum, pick)."""
    indices = [F.col("home_win_index"), F.col("draw_index"), F.col("away_win_index")]
    out_of_range = F.greatest(*[(c < 0) | (c > 100) for c in indices])
    return (
        predictions.withColumn("index_sum", (indices[0] + indices[1] + indices[2]).cast("int"))
        .groupBy("index_sum", "suggested_pick")
        .agg(F.count(F.lit(1)).alias("predictions"), F.count_if(out_of_range).alias("out_of_range"))
    )


def prediction_backtest(predictions: DataFrame, latest: DataFrame) -> DataFrame:
    """Suggested picks against the results the fixtures later reached."""
    finished = latest.filter(
        F.col("status_short").isin(COMPLETED) & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    ).select(
        "fixture_id",
        F.when(F.col("home_goals") > F.col("away_goals"), "HOME")
        .when(F.col("home_goals") < F.col("away_goals"), "AWAY")
        .otherwise("DRAW")
        .alias("actual"),
    )
    return (
        predictions.select("fixture_id", "suggested_pick")
        .join(finished, "fixture_id")
        .groupBy("suggested_pick", "actual")
        .agg(F.count(F.lit(1)).alias("predictions"), F.count_distinct("fixture_id").alias("fixtures"))
    )


def prediction_calibration(predictions: DataFrame, latest: DataFrame) -> DataFrame:
    """How often each pick came true, per 10-point band of the picked index.

    The dashboard shows the indices as percentages; within a band, ``hit_rate``
    is the share of predictions (of fixtures later completed with both scores)
    whose pick matched the result -- a calibrated index would land inside its band.
    """
    finished = latest.filter(
        F.col("status_short").isin(COMPLETED) & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    ).select(
        "fixture_id",
        F.when(F.col("home_goals") > F.col("away_goals"), "HOME")
        .when(F.col("home_goals") < F.col("away_goals"), "AWAY")
        .otherwise("DRAW")
        .alias("actual"),
    )
    picked = (
        F.when(F.col("suggested_pick") == "HOME", F.col("home_win_index"))
        .when(F.col("suggested_pick") == "DRAW", F.col("draw_index"))
        .otherwise(F.col("away_win_index"))
    )
    band = (F.floor(picked / 10) * 10).cast("int")
    scored = predictions.select("fixture_id", "suggested_pick", band.alias("index_band")).join(finished, "fixture_id")
    return (
        scored.groupBy("suggested_pick", "index_band")
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.count_if(F.col("actual") == F.col("suggested_pick")).alias("hits"),
        )
        .withColumn("hit_rate", F.round(F.col("hits") / F.col("predictions"), 6))
    )


def prediction_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Predictions of build ``now`` that build ``before`` lacks or gives other indices."""
    values = ["home_win_index", "draw_index", "away_win_index", "suggested_pick"]
    old = before.select(*[F.col(c).alias(f"key_{c}") for c in MATCH_KEY], *[F.col(c).alias(f"old_{c}") for c in values])
    new = now.select(*MATCH_KEY, *[F.col(c).alias(f"new_{c}") for c in values])
    same = [F.col(c).eqNullSafe(F.col(f"key_{c}")) for c in MATCH_KEY]
    differs = [F.col(f"old_{c}") != F.col(f"new_{c}") for c in values[:3]]
    # Every prediction has a pick.
    change = F.when(F.col("old_suggested_pick").isNull(), "added").when(differs[0] | differs[1] | differs[2], "changed")
    found = new.join(old, same, "left").withColumn("change", change).filter(F.col("change").isNotNull())
    return found.select(*MATCH_KEY, "change", *[f"old_{c}" for c in values], *[f"new_{c}" for c in values])
