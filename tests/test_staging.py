"""Staging edge cases on invented documents."""

from __future__ import annotations

from datetime import datetime

from tests.helpers import fixture_item, fixtures_doc, raw_table, standings_doc, team_row
from touchline.operators import staging


def test_only_first_group_and_typed_fields(spark):
    doc = standings_doc(7, 2024, "Cup", [[team_row(1, "Ålesund FK ", "7"), team_row(2, "B", 3)], [team_row(3, "C", 1)]])
    doc["response"][0]["league"]["standings"][0][1]["team"]["id"] = None
    rows = staging.stage_standings(raw_table(spark, [("s/20240101T000000Z_a.json", "2024-01-01T00:00:00", doc)])).collect()
    assert [r["item_pos"] for r in rows] == [0, 1]
    assert rows[0]["points"] == 7 and rows[0]["team_name"] == "Ålesund FK "
    assert rows[1]["team_id"] is None
    assert rows[0]["league_id"] == "7" and rows[0]["season"] == "2024" and rows[0]["competition_season"] == 2024
    dropped = staging.dropped_group_rows(raw_table(spark, [("s/20240101T000000Z_a.json", "2024-01-01T00:00:00", doc)]))
    assert [(r["documents"], r["dropped_rows"]) for r in dropped.collect()] == [(1, 1)]


def test_empty_missing_and_broken_give_no_rows(spark):
    empty = standings_doc(1, 2024, "L", [])
    no_array = standings_doc(1, 2024, "L", {"not": "an array"})
    raw = raw_table(spark, [
        ("a.json", "2024-01-01T00:00:00", empty),
        ("b.json", "2024-01-01T00:00:00", no_array),
        ("c.json", "2024-01-01T00:00:00", '{"truncated": '),
        ("d.json", "2024-01-01T00:00:00", {"response": []}),
    ])
    assert staging.stage_standings(raw).count() == 0
    fixtures = raw_table(spark, [
        ("e.json", "2024-01-01T00:00:00", fixtures_doc(1, 2024, [])),
        ("f.json", "2024-01-01T00:00:00", {"response": {"not": "an array"}}),
        ("g.json", "2024-01-01T00:00:00", "<html>error</html>"),
    ])
    assert staging.stage_fixtures(fixtures).count() == 0


def test_fixture_offsets_become_utc_instants(spark):
    item = fixture_item(2**33, "2024-03-02T15:00:00+01:00", "NS", (10, "Home"), (11, "Away"), goals=("2", None))
    row = staging.stage_fixtures(raw_table(spark, [("f.json", "2024-03-01T00:00:00", fixtures_doc(5, 2024, [item]))])).first()
    assert row["fixture_id"] == 2**33
    assert row["fixture_date"] == datetime(2024, 3, 2, 14, 0)
    assert row["home_goals"] == 2 and row["away_goals"] is None


def test_repeats_are_kept(spark):
    doc = standings_doc(7, 2024, "L", [[team_row(1, "A", 3)]])
    raw = raw_table(spark, [("a.json", "2024-01-01T00:00:00", doc)] * 2)
    assert staging.stage_standings(raw).count() == 2


def test_strict_resolution_names_the_misses(spark):
    import pytest

    from touchline.operators import catalogue

    # Made-up catalogue with one league, asked for a league it does not list.
    doc = {"get": "leagues", "parameters": {"country": "Testland", "season": "2024"}, "errors": [],
           "response": [{"league": {"id": 70, "name": "Premier Division"}}]}
    cat = raw_table(spark, [("leagues/20240101T000000Z_leagues_testland_season_2024.json", "2024-01-01T00:00:00", doc)])
    wanted = spark.createDataFrame([("Testland", "premier division", 2024), ("Testland", "Cup ", 2024)],
                                   "country string, league_name string, season int")
    with pytest.raises(ValueError, match="Cup"):
        catalogue.require_resolved(wanted, cat)
    ok = catalogue.require_resolved(wanted.filter("league_name = 'premier division'"), cat).collect()
    assert [(r["league_id"], r["matched_name"]) for r in ok] == [(70, "Premier Division")]
