"""Forecast goals from the attack and defence strengths of both teams.

In a league with ``H`` home and ``A`` away goals per match, the home team is expected to score ``H`` times its attack
times the other's defence, the away team ``A`` times its attack times the other's defence. Strengths are fitted to all
results as if each team had also played one goal's worth of an average match, so they are positive and unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators import fixtures as fx

PRECISION = 1e-12
_MOST_STEPS = 200


def results(latest: DataFrame) -> DataFrame:
    """Completed fixtures of a league between two known teams, with goals that are not negative."""
    rows = fx.completed(latest).filter(F.col("home_team_id") != F.col("away_team_id"))
    return rows.filter("league_id is not null and home_goals >= 0 and away_goals >= 0")


def fit_strengths(weights: np.ndarray, scored: np.ndarray, conceded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attack and defence of each team of a league.

    They solve ``attack * (1 + weights @ defence) = 1 + scored`` and ``defence * (1 + weights.T @ attack) = 1 +
    conceded``, where ``weights[i, j]`` sums the league's mean goals over the matches of i against j. In logarithms this
    is the minimum of a strictly convex function, found by Newton's method with shortened steps.
    """
    n = len(scored)
    target = np.concatenate([scored, conceded]) + 1.0

    def value(logs: np.ndarray) -> float:
        strength = np.exp(logs)
        return strength.sum() + strength[:n] @ weights @ strength[n:] - target @ logs

    logs = np.zeros(2 * n)
    for _ in range(_MOST_STEPS):
        strength = np.exp(logs)
        attack, defence = strength[:n], strength[n:]
        expected = strength * (1 + np.concatenate([weights @ defence, weights.T @ attack]))
        gradient = expected - target
        if np.abs(gradient / target).max() < PRECISION:
            break
        cross = attack[:, None] * weights * defence
        step = np.linalg.solve(np.diag(expected) + np.block([[np.zeros((n, n)), cross], [cross.T, np.zeros((n, n))]]), gradient)
        size, now, slope = min(1.0, 2 / np.abs(step).max()), value(logs), gradient @ step
        # Close to the minimum, rounding hides the decrease; full steps are right there.
        while slope > 1e-6 and value(logs - size * step) > now - 1e-4 * size * slope:
            size /= 2
        logs = logs - size * step
    else:
        if np.abs(gradient / target).max() > 1e-9:
            raise RuntimeError("team strengths don't settle")
    return np.exp(logs[:n]), np.exp(logs[n:])


def _strengths(pairs: pa.Table) -> pa.Table:
    home, away, matches, home_goals, away_goals = (
        pairs[c].to_numpy() for c in ("home_team_id", "away_team_id", "matches", "home_goals", "away_goals")
    )
    teams, at = np.unique(np.concatenate([home, away]), return_inverse=True)
    home, away = at[: len(home)], at[len(home) :]
    weights = np.zeros((len(teams), len(teams)))
    np.add.at(weights, (home, away), matches * (home_goals.sum() / matches.sum()))
    np.add.at(weights, (away, home), matches * (away_goals.sum() / matches.sum()))
    scored = np.bincount(home, home_goals, len(teams)) + np.bincount(away, away_goals, len(teams))
    conceded = np.bincount(home, away_goals, len(teams)) + np.bincount(away, home_goals, len(teams))
    attack, defence = fit_strengths(weights, scored, conceded)
    league = pa.repeat(pairs["league_id"][0], len(teams))
    return pa.table([league, pa.array(teams), pa.array(attack), pa.array(defence)], ["league_id", "team_id", "attack", "defence"])


def pair_totals(played: DataFrame) -> DataFrame:
    """Matches and goals per league, home team and away team."""
    return played.groupBy("league_id", "home_team_id", "away_team_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals")
    )


def team_strengths(pairs: DataFrame) -> DataFrame:
    """Attack and defence per league and team.

    A league is solved in one task from the sums of ``pair_totals``: its size depends on its teams, not on how
    many matches or seasons there are.
    """
    return pairs.groupBy("league_id").applyInArrow(_strengths, "league_id string, team_id long, attack double, defence double")


def score_forecast(latest: DataFrame, pairs: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected goals of both sides in every unplayed fixture; NULL in leagues without results.

    A team that is unknown or has no results there counts as average.
    """
    total = F.sum("matches")
    means = pairs.groupBy("league_id").agg((F.sum("home_goals") / total).alias("h"), (F.sum("away_goals") / total).alias("a"))
    rows = latest.filter(F.col("status_short").isin(fx.UNPLAYED)).join(means, "league_id", "left")
    for side in ("home", "away"):
        team = strengths.select("league_id", F.col("team_id").alias(f"{side}_team_id"),
                                F.col("attack").alias(f"{side}_attack"), F.col("defence").alias(f"{side}_defence"))
        rows = rows.join(team, ["league_id", f"{side}_team_id"], "left")

    def strength(name: str) -> Column:
        return F.coalesce(name, F.lit(1.0))

    return rows.select(
        "fixture_id", "league_id", "season", "fixture_date", "home_team_id", "home_team_name", "away_team_id", "away_team_name",
        (F.col("h") * strength("home_attack") * strength("away_defence")).alias("home_expected_goals"),
        (F.col("a") * strength("away_attack") * strength("home_defence")).alias("away_expected_goals"),
    )
