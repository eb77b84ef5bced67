"""Deterministic top-1 selection, including the text tie-break among same-path texts."""

from __future__ import annotations

from tests.helpers import raw_table, standings_doc, team_row
from touchline.operators import marts, standings, staging
from touchline.operators.selection import ranked

UPDATE = "2024-05-01T06:00:00+00:00"


def _doc(points):
    return standings_doc(7, 2024, "Premier Division", [[team_row(1, "A", points, update=UPDATE),
                                                         team_row(2, "B", 5, update=UPDATE)]])


def test_text_rank_orders_texts_of_one_path(spark):
    # Two fetches in the same second under one path: the greater text wins the tie.
    a, b = _doc(10), _doc(11)
    raw = raw_table(spark, [("p/20240501T060000Z_x.json", "2024-05-01T06:00:00", a),
                            ("p/20240501T060000Z_x.json", "2024-05-01T06:00:00", b),
                            ("p/20240501T060000Z_x.json", "2024-05-01T06:00:00", b)])
    ranks = {r["raw_data"]: r["text_rank"] for r in ranked(lambda rows: rows, raw).collect()}
    greater, lesser = sorted(ranks)[::-1]
    assert ranks[greater] == 1 and ranks[lesser] == 2
    perf = marts.team_performance(ranked(staging.stage_standings, raw), "Premier Division").collect()
    expected_points = 11 if '"points": 11' in greater else 10
    assert {r["team_id"]: r["points"] for r in perf}[1] == expected_points


def test_latest_per_team_prefers_null_update_then_points(spark):
    newer = standings_doc(7, 2024, "L", [[team_row(1, "A", 20, update="2024-06-01T00:00:00+00:00")]])
    null_update = standings_doc(7, 2024, "L", [[team_row(1, "A", 3, update=None)]])
    raw = raw_table(spark, [("a.json", "2024-06-02T00:00:00", newer), ("b.json", "2024-01-01T00:00:00", null_update)])
    row = standings.latest_per_team(ranked(staging.stage_standings, raw)).first()
    assert row["points"] == 3 and row["updated_at"] is None


def test_team_missing_from_newest_update(spark):
    old = standings_doc(7, 2024, "L", [[team_row(1, "A", 3, update="2024-01-01T00:00:00+00:00"),
                                        team_row(2, "B", 4, update="2024-01-01T00:00:00+00:00")]])
    new = standings_doc(7, 2024, "L", [[team_row(1, "A", 6, update="2024-02-01T00:00:00+00:00")]])
    raw = raw_table(spark, [("a.json", "2024-01-02T00:00:00", old), ("b.json", "2024-02-02T00:00:00", new)])
    staged = ranked(staging.stage_standings, raw)
    assert [r["team_id"] for r in marts.team_performance(staged, "L").collect()] == [1]
    assert {r["team_id"]: r["points"] for r in standings.latest_per_team(staged).collect()} == {1: 6, 2: 4}
    missing = standings.teams_missing_from_newest(staged).collect()
    assert [(r["team_id"], r["last_season"]) for r in missing] == [(2, "2024")]


def test_loading_twice_changes_no_mart(spark):
    doc = standings_doc(7, 2024, "L", [[team_row(1, "A", 3), team_row(2, "B", 4)]])
    once = raw_table(spark, [("a.json", "2024-01-02T00:00:00", doc)])
    twice = raw_table(spark, [("a.json", "2024-01-02T00:00:00", doc)] * 2)

    def mart(raw):
        return sorted(tuple(r) for r in marts.team_performance(ranked(staging.stage_standings, raw), "L")
                      .drop("loaded_at").collect())

    assert mart(once) == mart(twice)
