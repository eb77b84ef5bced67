"""Ratings, as-of features and the outcome model, checked against direct computations."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from touchline.operators import outcome, ratings
from touchline.plans import io_jobs

# Made-up results of one league-season: (home, away, home goals, away goals).
RESULTS = [(1, 2, 3, 1), (2, 3, 0, 0), (3, 1, 2, 2), (1, 3, 1, 0), (4, 1, 0, 2), (2, 4, 1, 1), (5, 6, 4, 0)]


def _latest(spark):
    rows = [(i, "7", "2024", "FT", h, a, hg, ag) for i, (h, a, hg, ag) in enumerate(RESULTS)]
    return spark.createDataFrame(
        rows, "fixture_id long, league_id string, season string, status_short string, home_team_id long, "
        "away_team_id long, home_goals long, away_goals long"
    )


def test_ratings_solve_the_least_squares_system(spark, scratch):
    def materialise(df, label):
        df.write.mode("overwrite").parquet(f"{scratch}/{label}")
        return spark.read.parquet(f"{scratch}/{label}")

    got = {r["team_id"]: r["rating"] for r in ratings.strength_ratings(_latest(spark), 200, 5, materialise,
                                                                        tolerance=1e-9).collect()}
    teams = sorted({t for h, a, _, _ in RESULTS for t in (h, a)})
    index = {t: i for i, t in enumerate(teams)}
    system, margins = np.eye(len(teams)), np.zeros(len(teams))
    for h, a, hg, ag in RESULTS:
        i, j = index[h], index[a]
        system[i, i] += 1
        system[j, j] += 1
        system[i, j] -= 1
        system[j, i] -= 1
        margins[i] += hg - ag
        margins[j] += ag - hg
    expected = np.linalg.solve(system, margins)
    for team, value in zip(teams, expected):
        assert abs(got[team] - value) < 1e-5


def test_states_before_uses_only_earlier_updates(spark):
    base = datetime(2024, 1, 1)
    updates = [(1, base + timedelta(days=d), p) for d, p in [(0, 3), (7, 6), (14, 9)]]
    standings = spark.createDataFrame(
        [(t, "7", "2024", at, p, 3, 1, 1, 0, 0, 1, 0, 0, "WDL", at, "f", 0) for t, at, p in updates],
        "team_id long, league_id string, season string, updated_at timestamp, points long, played long, "
        "goals_diff long, home_wins long, home_draws long, home_losses long, away_wins long, away_draws long, "
        "away_losses long, form string, snapshot_at timestamp, source_file string, item_pos int",
    )
    asks = spark.createDataFrame(
        [(1, base - timedelta(days=1)), (1, base + timedelta(days=7)), (1, base + timedelta(days=8)), (2, base)],
        "team_id long, kick_off timestamp",
    )
    got = {(r["team_id"], r["kick_off"]): (None if r["known_state"] is None else r["known_state"]["ppg"])
           for r in outcome.states_before(standings, asks).collect()}
    assert got[(1, base - timedelta(days=1))] is None
    assert got[(1, base + timedelta(days=7))] == 1.0  # the update at kick-off itself is not used
    assert got[(1, base + timedelta(days=8))] == 2.0
    assert got[(2, base)] is None


def test_outcome_model_beats_the_baseline_on_held_out_fixtures(spark, data_dir):
    report = {r["split"]: r for r in io_jobs.outcome_model_training(spark, f"{data_dir}/sf0.1").collect()}
    assert report["test"]["fixtures"] > 0
    assert report["test"]["log_loss"] < report["test"]["baseline_log_loss"]


def test_probabilities_are_distributions(spark, data_dir):
    probs = io_jobs.outcome_probabilities(spark, f"{data_dir}/sf0.01")
    total = F.col("p_home") + F.col("p_draw") + F.col("p_away")
    bad = probs.filter(
        (F.abs(total - 1) > 1e-9) | (F.least("p_home", "p_draw", "p_away") < 0)
        | (F.greatest("p_home", "p_draw", "p_away") > 1)
    )
    assert probs.count() > 0 and bad.count() == 0
