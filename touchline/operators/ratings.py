"""Iterative team strength ratings from completed results.

Within each league and season a team's rating is the average, over its
completed matches, of the goal difference it achieved plus the opponent's
rating -- the least-squares (Massey) rating with a weak prior at the mean,
solved by Jacobi iteration.  Each
iteration is one join of matches to current ratings and one aggregation per
team; ratings are re-centred to mean zero per league and season.  Lineage is cut
by writing the ratings to the work folder every few iterations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.fixtures import COMPLETED


def match_sides(latest: DataFrame) -> DataFrame:
    """Completed matches as two rows each: team, opponent and goal difference."""
    done = latest.filter(
        F.col("status_short").isin(COMPLETED)
        & F.col("league_id").isNotNull()
        & F.col("season").isNotNull()
        & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
        & F.col("home_goals").isNotNull()
        & F.col("away_goals").isNotNull()
    )
    margin = (F.col("home_goals") - F.col("away_goals")).cast("double")
    return done.select(
        "league_id",
        "season",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"),
                         margin.alias("margin")),
                F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"),
                         (-margin).alias("margin")),
            )
        ),
    )


def _centre(ratings: DataFrame) -> DataFrame:
    """Shift ratings to mean zero per league and season (one window; the plan references its input once)."""
    mean = F.avg("rating").over(Window.partitionBy("league_id", "season"))
    return ratings.select("league_id", "season", "team_id", (F.col("rating") - mean).alias("rating"))


def strength_ratings(
    latest: DataFrame,
    iterations: int,
    persist_every: int,
    materialise: Callable[[DataFrame, str], DataFrame],
    tolerance: float = 1e-4,
) -> DataFrame:
    """Ratings per (league, season, team) with the match count and the mean margin.

    ``materialise(df, label)`` stores a table and returns it read back: the match
    sides once (so iterations never re-derive them from the documents) and the
    ratings every ``persist_every`` iterations (so the plan stays short).  At
    each of those points the largest rating change since the previous one is
    measured (a single number) and iteration stops once it is below
    ``tolerance``; ``iterations`` reports how many were run.
    """
    sides = materialise(match_sides(latest), "sides")
    team_key = ["league_id", "season", "team_id"]
    summary = sides.groupBy(*team_key).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("margin").alias("mean_margin")
    )
    # Each team also averages in one prior term: a zero margin against a team
    # rated 0.  Ratings of teams with few matches shrink toward the mean, and
    # the iteration is a contraction, so it converges on every match graph
    # (a lone match between two teams included) instead of oscillating.
    terms = sides.unionByName(
        summary.select("league_id", "season", "team_id", F.lit(None).cast("long").alias("opponent_id"),
                       F.lit(0.0).alias("margin"))
    )
    ratings = materialise(_centre(summary.select(*team_key, F.col("mean_margin").alias("rating"))), "ratings-0")
    previous, done = ratings, 0
    for step in range(1, iterations + 1):
        opponent = ratings.select(
            "league_id", "season", F.col("team_id").alias("opponent_id"), F.col("rating").alias("__opp")
        )
        updated = (
            terms.join(opponent, ["league_id", "season", "opponent_id"], "left")
            .groupBy(*team_key)
            .agg(F.avg(F.col("margin") + F.coalesce(F.col("__opp"), F.lit(0.0))).alias("rating"))
        )
        ratings = _centre(updated)
        done = step
        if step % persist_every == 0 or step == iterations:
            ratings = materialise(ratings, f"ratings-{step}")
            change = (
                ratings.join(previous.withColumnRenamed("rating", "__before"), team_key)
                .agg(F.max(F.abs(F.col("rating") - F.col("__before"))))
                .first()[0]
            )
            previous = ratings
            if change is None or change < tolerance:
                break
    else:
        raise RuntimeError(f"ratings still change by {change} after {iterations} iterations")
    return ratings.join(summary, team_key).select(
        *team_key, F.round("rating", 6).alias("rating"), "matches",
        F.round("mean_margin", 6).alias("mean_margin"), F.lit(done).alias("iterations"),
    )
