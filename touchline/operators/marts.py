"""The two marts: current league table and heuristic match prediction.

Prediction score (exact decimal arithmetic on 6-place features)::

    edge      = 10*(ppg_h - ppg_a) + 6*(gdpg_h - gdpg_a) + 8*(venue_win_rate_h - venue_win_rate_a)
    home_bias = 50 + edge ; away_bias = 50 - edge
    draw      = clamp(round(30 - 0.3*|edge|), 20, 35)
    home      = clamp(round((100 - draw) * home_bias / 100), 15, 70)
    away      = max(15, 100 - home - draw)
    pick      = HOME if home >= draw and home >= away, else DRAW if draw >= both, else AWAY

``round`` is half away from zero.  The biases always sum to 100, so the home share
multiplies by an exact ``0.01`` rather than dividing by their sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.arithmetic import FEATURE_TYPE, clamp, dec, feature_ratio, ratio
from touchline.operators import fixtures as fx
from touchline.operators import standings as st
from touchline.operators.selection import stored
from touchline.sources.workspace import new_run_dir

TEAM_PERFORMANCE_COLUMNS = [
    "season",
    "country",
    "competition_name",
    "team_id",
    "team_name",
    "rank",
    "points",
    "played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goals_diff",
    "home_wins",
    "home_draws",
    "home_losses",
    "away_wins",
    "away_draws",
    "away_losses",
    "form",
    "points_per_game",
    "updated_at",
    "loaded_at",
]

FEATURE_COLUMNS = [
    "home_points",
    "away_points",
    "home_points_per_game",
    "away_points_per_game",
    "home_goal_diff_per_game",
    "away_goal_diff_per_game",
    "home_home_win_rate",
    "away_away_win_rate",
    "home_form",
    "away_form",
]

PREDICTION_COLUMNS = [
    *fx.MATCH_KEY,
    *FEATURE_COLUMNS,
    "home_win_index",
    "draw_index",
    "away_win_index",
    "suggested_pick",
    "loaded_at",
]

# Weights of the feature gaps in the edge, and the score bounds.
WEIGHTS = (10, 6, 8)  # points per game, goal difference per game, win rate at the venue
DRAW_BASE, DRAW_SLOPE, DRAW_MIN, DRAW_MAX = 30, "0.3", 20, 35
HOME_MIN, HOME_MAX, AWAY_MIN = 15, 70, 15


def _clock(loaded_at: datetime | None) -> Column:
    return F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")


def points_per_game(points: Column, played: Column) -> Column:
    """Points per game to 2 places, half away from zero; NULL when no game was played."""
    return ratio(points, played, 2).cast("decimal(15,2)")


def team_performance(
    standings: DataFrame, competition: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Current league table of one competition: one row per team at its newest update."""
    rows = st.current_per_team(st.for_competitions(standings, [competition]))
    return rows.select(
        *[c for c in TEAM_PERFORMANCE_COLUMNS if c not in ("points_per_game", "loaded_at")],
        points_per_game(F.col("points"), F.col("played")).alias("points_per_game"),
        _clock(loaded_at).alias("loaded_at"),
    ).select(*TEAM_PERFORMANCE_COLUMNS)


def team_performance_all(standings: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """The team mart for every competition name at once, each at its own newest update."""
    rows = st.current_per_team(standings)
    return rows.select(
        "competition_name",
        "team_id",
        "season",
        "country",
        "team_name",
        "rank",
        "points",
        "played",
        "goals_for",
        "goals_against",
        "goals_diff",
        "form",
        points_per_game(F.col("points"), F.col("played")).alias("points_per_game"),
        "updated_at",
        _clock(loaded_at).alias("loaded_at"),
    )


# What a standing tells about a team.
STANDING_VALUES = ["points", "played", "goals_diff", "home_wins", "home_draws", "home_losses",
                   "away_wins", "away_draws", "away_losses", "form"]


def _side(latest: DataFrame, prefix: str) -> DataFrame:
    values = [F.col(c).alias(f"{prefix}_{c}") for c in STANDING_VALUES]
    return latest.select(F.col("team_id").alias(f"{prefix}_id"), *values)


def with_features(matches: DataFrame) -> DataFrame:
    """Add the features of both teams to matches that carry their standings as ``h_*`` and ``a_*``."""
    home_games = F.col("h_home_wins") + F.col("h_home_draws") + F.col("h_home_losses")
    away_games = F.col("a_away_wins") + F.col("a_away_draws") + F.col("a_away_losses")
    return matches.withColumns({
        "home_points": F.coalesce(F.col("h_points"), F.lit(0)).cast("bigint"),
        "away_points": F.coalesce(F.col("a_points"), F.lit(0)).cast("bigint"),
        "home_points_per_game": feature_ratio(F.col("h_points"), F.col("h_played")),
        "away_points_per_game": feature_ratio(F.col("a_points"), F.col("a_played")),
        "home_goal_diff_per_game": feature_ratio(F.col("h_goals_diff"), F.col("h_played")),
        "away_goal_diff_per_game": feature_ratio(F.col("a_goals_diff"), F.col("a_played")),
        "home_home_win_rate": feature_ratio(F.col("h_home_wins"), home_games),
        "away_away_win_rate": feature_ratio(F.col("a_away_wins"), away_games),
        "home_form": F.coalesce(F.col("h_form"), F.lit("")),
        "away_form": F.coalesce(F.col("a_form"), F.lit("")),
    })


def add_standings(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Matches with both teams' own latest standing as ``h_*`` and ``a_*``; NULL for a team without one.

    Two left joins against one row per team. The per-team table is stored once in
    the run folder, so the documents are parsed once for both joins; the planner
    broadcasts it when its measured size allows and otherwise shuffles both sides
    on the id.
    """
    latest = st.latest_per_team(standings).filter(F.col("team_id").isNotNull())
    latest = stored(latest, new_run_dir(latest.sparkSession, "latest-per-team"))
    h, a = _side(latest, "h"), _side(latest, "a")
    return matches.join(h, matches["home_team_id"] == h["h_id"], "left").join(
        a, matches["away_team_id"] == a["a_id"], "left"
    )


def match_features(fixtures: DataFrame, standings: DataFrame) -> DataFrame:
    """Per distinct unplayed match: both teams' features from their own latest standing."""
    return with_features(add_standings(fx.unplayed(fixtures), standings)).select(*fx.MATCH_KEY, *FEATURE_COLUMNS)


def edge(features: DataFrame, weights: Sequence[int | Column] = WEIGHTS) -> Column:
    """Weighted home-minus-away feature gap (exact decimal)."""
    f, (points, goal_diff, venue) = features, weights
    gap = (
        F.lit(points) * (f["home_points_per_game"] - f["away_points_per_game"])
        + F.lit(goal_diff) * (f["home_goal_diff_per_game"] - f["away_goal_diff_per_game"])
        + F.lit(venue) * (f["home_home_win_rate"] - f["away_away_win_rate"])
    )
    return gap.cast("decimal(20,6)")


def bias_scores(features: DataFrame) -> DataFrame:
    """Home and away strength: 50 plus and minus the edge."""
    e = edge(features)
    return features.select(
        *fx.MATCH_KEY,
        (F.lit(50) + e).cast(FEATURE_TYPE).alias("home_bias"),
        (F.lit(50) - e).cast(FEATURE_TYPE).alias("away_bias"),
    )


def draw_index(e: Column) -> Column:
    """clamp(round(30 - 0.3*|edge|), 20, 35)."""
    raw = F.round(F.lit(DRAW_BASE) - dec(DRAW_SLOPE) * F.abs(e), 0)
    return clamp(raw, DRAW_MIN, DRAW_MAX).cast("int")


def home_win_index(e: Column, draw: Column) -> Column:
    """clamp(round((100 - draw) * (50 + edge) / 100), 15, 70)."""
    share = (F.lit(100) - draw) * (F.lit(50) + e) * dec("0.01")
    return clamp(F.round(share, 0), HOME_MIN, HOME_MAX).cast("int")


def away_win_index(home: Column, draw: Column) -> Column:
    """max(15, 100 - home - draw): the remainder, floored without renormalising."""
    return F.greatest(F.lit(AWAY_MIN), F.lit(100) - home - draw).cast("int")


def suggested_pick(home: Column, draw: Column, away: Column) -> Column:
    """Largest index; ties go to HOME, then DRAW."""
    return (
        F.when((home >= draw) & (home >= away), F.lit("HOME"))
        .when((draw >= home) & (draw >= away), F.lit("DRAW"))
        .otherwise(F.lit("AWAY"))
    )


def add_indices(features: DataFrame, weights: Sequence[int | Column] = WEIGHTS) -> DataFrame:
    """Add the three indices and the pick to matches with features."""
    scored = features.withColumn("__edge", edge(features, weights))
    scored = scored.withColumn("draw_index", draw_index(F.col("__edge")))
    scored = scored.withColumn("home_win_index", home_win_index(F.col("__edge"), F.col("draw_index")))
    scored = scored.withColumn(
        "away_win_index", away_win_index(F.col("home_win_index"), F.col("draw_index"))
    )
    pick = suggested_pick(F.col("home_win_index"), F.col("draw_index"), F.col("away_win_index"))
    return scored.withColumn("suggested_pick", pick).drop("__edge")


def score(features: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Match features with the indices, the pick and the build time."""
    return add_indices(features).withColumn("loaded_at", _clock(loaded_at)).select(*PREDICTION_COLUMNS)


def match_prediction(
    fixtures: DataFrame, standings: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Prediction mart: indices and pick for every distinct unplayed match."""
    return score(match_features(fixtures, standings), loaded_at)
