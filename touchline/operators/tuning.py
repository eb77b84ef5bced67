"""Try other weights for the three features of the match prediction on past matches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import marts

WEIGHT_COLUMNS = ["points_weight", "goal_diff_weight", "venue_weight"]
# Weights to try for points per game, goal difference per game and the win rate at the venue.
GRID = ((0, 5, 10, 15, 20), (0, 3, 6, 9, 12), (0, 4, 8, 12, 16))


def weight_grid(rows: DataFrame, grid: Sequence[Sequence[int]] = GRID) -> DataFrame:
    """Each row once for every combination of weights."""
    for name, values in zip(WEIGHT_COLUMNS, grid, strict=True):
        rows = rows.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    return rows


def compare_weights(examples: DataFrame, split_at: datetime, grid: Sequence[Sequence[int]] = GRID) -> DataFrame:
    """How well each combination of weights predicts the matches before ``split_at`` (train) and from then on (test).

    ``examples`` holds features known before kick-off and ``actual`` results.
    ``squared_error`` compares the indices with 100 for what happened and 0 for the
    rest. The combination with the least error on the train split is ``chosen``;
    ties go to the smaller weights. Matches are reduced to one row per combination
    before they are shuffled.
    """
    gaps = ["home_points_per_game", "away_points_per_game", "home_goal_diff_per_game", "away_goal_diff_per_game",
            "home_home_win_rate", "away_away_win_rate"]
    split = F.when(F.col("fixture_date") < F.lit(split_at), "train").otherwise("test")
    tried = weight_grid(examples.select(*gaps, "actual", split.alias("split")), grid)
    # Small decimals keep the products exact and cheap.
    scored = marts.add_indices(tried, [F.col(c).cast("decimal(4,0)") for c in WEIGHT_COLUMNS])
    errors = [
        F.pow(F.col(index) - F.when(F.col("actual") == outcome, 100).otherwise(0), 2).cast("bigint")
        for index, outcome in (("home_win_index", "HOME"), ("draw_index", "DRAW"), ("away_win_index", "AWAY"))
    ]
    measured = scored.groupBy(*WEIGHT_COLUMNS, "split").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count_if(F.col("suggested_pick") == F.col("actual")).alias("correct"),
        F.sum(errors[0] + errors[1] + errors[2]).alias("squared_error"),
    )
    splits = F.explode(F.array(F.lit("train"), F.lit("test")))
    every = weight_grid(examples.sparkSession.range(1).select(splits.alias("split")), grid)
    table = every.join(measured, [*WEIGHT_COLUMNS, "split"], "left").fillna(0)
    # The table has two rows per combination, so one window may hold it whole.
    rank = F.struct(F.when(F.col("split") == "train", F.col("squared_error")).alias("error"), *WEIGHT_COLUMNS)
    best = F.min(F.when(F.col("split") == "train", rank)).over(Window.partitionBy(F.lit(0)))
    chosen = [F.col(c) == best[c] for c in WEIGHT_COLUMNS]
    return table.select(
        *WEIGHT_COLUMNS, "split", "fixtures", "correct", "squared_error", (chosen[0] & chosen[1] & chosen[2]).alias("chosen")
    )
