"""Published marts survive stopped builds and reports; reports have the right values and order."""

from __future__ import annotations

from datetime import date

import pytest

from touchline.operators import reports


def test_rankings_put_missing_values_last(spark):
    mart = spark.createDataFrame(
        [("A", 2, 5, 1.5), ("B", None, None, None), ("C", 1, 9, 0.5)],
        "team_name string, rank long, goals_for long, points_per_game double",
    ).selectExpr("*", "1 AS played", "2 AS points", "3 AS goals_diff", "'W' AS form")
    assert [r[0] for r in reports.goals_ranking(mart).collect()] == ["C", "A", "B"]
    assert [r[0] for r in reports.ppg_ranking(mart).collect()] == ["A", "C", "B"]
    assert [tuple(r) for r in reports.league_table(mart).collect()][0] == (1, "C", 1, 2, 3, 0.5, "W")
    assert [r["Team"] for r in reports.league_table(mart).collect()] == ["C", "A", "B"]


def test_upcoming_matches_start_at_midnight(spark):
    kick_offs = ["2025-06-02 12:00:00", "2025-05-31 23:59:59", "2025-06-01 00:00:00"]
    matches = spark.createDataFrame([(k,) for k in kick_offs], "k string").selectExpr(
        "CAST(k AS timestamp) AS fixture_date", "'H' AS home_team_name", "'A' AS away_team_name",
        "40 AS home_win_index", "30 AS draw_index", "30 AS away_win_index",
    )
    found = reports.upcoming_matches(matches, date(2025, 6, 1)).selectExpr("CAST(`Fixture Date` AS string)").collect()
    assert [r[0] for r in found] == ["2025-06-01 00:00:00", "2025-06-02 12:00:00"]
