"""Project league tables to the end of the season from the matches still to be played."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import fixtures as fx
from touchline.operators import marts

KEY = ["league_id", "season", "team_id"]
# Seasons played out at random. A title chance is then off by more than 0.03 once in 10**15 cases (Hoeffding's bound).
SEASONS, SEASONS_AT_ONCE = 20_000, 2_000

_TITLE_SCHEMA = "league_id string, season string, team_id long, title_chance double"


def remaining_fixtures(latest: DataFrame, standings: DataFrame) -> DataFrame:
    """Unplayed fixtures of known leagues and teams, with the chances of a home win, a draw and an away win.

    The chances are the prediction mart's indices for the two teams, divided by their sum.
    """
    rows = latest.filter(F.col("status_short").isin(fx.UNPLAYED) & (F.col("home_team_id") != F.col("away_team_id")))
    rows = rows.filter(F.col("league_id").isNotNull() & F.col("season").isNotNull())
    scored = marts.add_indices(marts.with_features(marts.add_standings(rows, standings)))
    total = F.col("home_win_index") + F.col("draw_index") + F.col("away_win_index")
    return scored.select(
        "league_id", "season", "fixture_id", "home_team_id", "away_team_id",
        (F.col("home_win_index") / total).alias("home"), (F.col("draw_index") / total).alias("draw"),
        (F.col("away_win_index") / total).alias("away"),
    )


def title_shares(points: np.ndarray, home: np.ndarray, away: np.ndarray, chances: np.ndarray, seed: int) -> np.ndarray:
    """The share of titles per team when the remaining matches are played out at random, again and again.

    ``home`` and ``away`` are positions in ``points``; ``chances`` has a home win's and a draw's for each match.
    Teams level at the top share the title.
    """
    random, shares = np.random.default_rng(seed), np.zeros(len(points))
    hosts, guests = np.eye(len(points))[home], np.eye(len(points))[away]
    for _ in range(SEASONS // SEASONS_AT_ONCE if len(home) else 1):
        drawn = random.random((SEASONS_AT_ONCE if len(home) else 1, len(home)))
        won, level = drawn < chances[:, 0], drawn < chances.sum(1)
        ended = points + (won * 2 + level) @ hosts + (3 - 2 * level - won) @ guests
        best = ended == ended.max(1, keepdims=True)
        shares += (best / best.sum(1, keepdims=True)).mean(0)
    return shares / shares.sum()


def _titles(key: tuple, teams: pa.Table, matches: pa.Table) -> pa.Table:
    league, season = (part.as_py() for part in key)
    teams, matches = teams.sort_by("team_id"), matches.sort_by("fixture_id")
    ids = teams["team_id"].to_numpy()
    home, away = (np.searchsorted(ids, matches[c].to_numpy()) for c in ("home_team_id", "away_team_id"))
    chances = np.stack([matches["home"].to_numpy(), matches["draw"].to_numpy()], 1)
    seed = zlib.crc32(f"{league}/{season}".encode())
    shares = title_shares(teams["points"].to_numpy(), home, away, chances, seed)
    names = ["league_id", "season", "team_id", "title_chance"]
    return pa.table([pa.array([league] * len(ids), pa.string()), pa.array([season] * len(ids), pa.string()), ids, shares], names)


def season_projection(table: DataFrame, remaining: DataFrame) -> DataFrame:
    """Expected points and the chance of the title for each team of each league and season.

    ``table`` has points and matches played so far, ``remaining`` comes from
    :func:`remaining_fixtures`. Expected points are exact. Title chances depend on
    all matches of a season together, so each season is played out at random in
    one task; a season's matches fit there, however many leagues there are.
    """
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), (3 * F.col("home") + F.col("draw")).alias("expected")),
        F.struct(F.col("away_team_id").alias("team_id"), (3 * F.col("away") + F.col("draw")).alias("expected")),
    )
    ahead = remaining.select("league_id", "season", F.inline(sides)).withColumn("remaining", F.lit(1))
    so_far = table.select(*KEY, "played", "points")
    teams = so_far.unionByName(ahead, allowMissingColumns=True).groupBy(*KEY).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("played", "points", "remaining", "expected")
    ])
    season = KEY[:2]
    titles = teams.select(*KEY, "points").groupBy(*season).cogroup(remaining.groupBy(*season)).applyInArrow(
        _titles, _TITLE_SCHEMA
    )
    return teams.join(titles, KEY).select(
        *KEY, "played", "points", "remaining", (F.col("points") + F.col("expected")).alias("expected_points"),
        "title_chance",
    )
