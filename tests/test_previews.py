"""Previews, pre-match predictions, season trends and projections against plain searches over all rows."""

from __future__ import annotations

import itertools
import json
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.helpers import fixture_item, fixtures_doc, raw_table, standings_doc, team_row
from touchline.operators import fixtures as fx
from touchline.operators import marts, previews, profile, projection, standings, staging
from touchline.operators.selection import ranked
from touchline.plans import jobs
from touchline.sources import raw as R


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _results(rows):
    return [r for r in rows if r.status_short in fx.COMPLETED and None not in (r.fixture_date, r.home_goals, r.away_goals)]


def _preview(match, results):
    earlier = [r for r in results if r.fixture_date < match.fixture_date and None not in (r.home_team_id, r.away_team_id) and r.home_team_id != r.away_team_id]
    out = []
    for team in (match.home_team_id, match.away_team_id):
        own = sorted((r for r in earlier if team is not None and team in (r.home_team_id, r.away_team_id)), key=lambda r: (r.fixture_date, r.fixture_id), reverse=True)
        gaps = [(r.home_goals - r.away_goals) * (1 if r.home_team_id == team else -1) for r in own[:5]]
        out.append(("".join("W" if g > 0 else "L" if g < 0 else "D" for g in gaps), (match.fixture_date - own[0].fixture_date).days if own else None))
    both = [r for r in earlier if {r.home_team_id, r.away_team_id} == {match.home_team_id, match.away_team_id}]
    gaps = [(r.home_goals - r.away_goals) * (1 if r.home_team_id == match.home_team_id else -1) for r in both]
    last = max((r.fixture_date for r in both), default=None)
    return (out[0][0], out[1][0], out[0][1], out[1][1], len(both), sum(g > 0 for g in gaps), sum(g == 0 for g in gaps), sum(g < 0 for g in gaps), last)


def test_previews_match_a_search_over_all_results(spark, root):
    latest = jobs.fixture_latest_state(spark, root).collect()
    results = _results(latest)
    asked = [r for r in latest if r.status_short in fx.UNPLAYED and r.fixture_date is not None]
    found = {r.fixture_id: tuple(r)[7:] for r in jobs.match_preview(spark, root).collect()}
    assert len(found) == len(asked) > 0
    for match in asked:
        assert found[match.fixture_id] == _preview(match, results), match


def test_preview_of_ties_unknown_teams_and_meetings_at_kick_off(spark):
    date = "2024-03-{:02}T15:00:00+00:00".format
    items = [
        fixture_item(1, date(1), "FT", (1, "A"), (2, "B"), (2, 0)),
        fixture_item(3, date(2), "PEN", (2, "B"), (1, "A"), (1, 1)),
        fixture_item(2, date(2), "AET", (1, "A"), (3, "C"), (0, 1)),
        fixture_item(4, date(9), "FT", (1, "A"), (2, "B"), (5, 0)),
        fixture_item(5, date(1), "FT", (1, "A"), (1, "A"), (1, 0)),
        fixture_item(6, date(9), "NS", (2, "B"), (1, "A")),
        fixture_item(7, date(9), "PST", (None, "?"), (3, "C")),
        fixture_item(8, None, "TBD", (1, "A"), (2, "B")),
    ]
    raw = raw_table(spark, [("f/20240310T060000Z_a.json", "2024-03-10T06:00:00", fixtures_doc(7, 2024, items))])
    latest = fx.latest_state(ranked(staging.stage_fixtures, raw))
    found = {r.fixture_id: tuple(r)[7:-1] for r in previews.match_preview(latest).collect()}
    # Equal dates are ordered by fixture id; the match at the same kick-off doesn't count.
    assert found == {6: ("DL", "DLW", 7, 7, 2, 0, 1, 1), 7: ("", "W", None, 7, 0, 0, 0, 0)}


def _large_null(value):
    return (value is None, value or 0)


def test_pre_match_predictions_use_only_earlier_standings(spark, root):
    rows = jobs.staged_standings(spark, root).filter("team_id is not null and updated_at is not null").collect()
    by_team = defaultdict(list)
    for r in rows:
        order = (r.updated_at, _large_null(r.points), _large_null(r.goals_diff), r.snapshot_at, r.source_file, -r.item_pos, -r.text_rank)
        by_team[r.team_id].append((order, r))
    played = _results(jobs.fixture_latest_state(spark, root).collect())
    found = {r.fixture_id: r for r in jobs.pre_match_predictions(spark, root).collect()}
    assert len(found) == len(played) > 0

    def known(match, team):
        own = [x for x in by_team[team] if x[1].updated_at < match.fixture_date]
        return max(own, key=lambda x: x[0])[1] if own else None

    def rate(a, b):
        if a is None or not b:
            return Decimal(0)
        return (Decimal(a) / Decimal(b)).quantize(Decimal("0.000001"), "ROUND_HALF_UP")

    for match in played:
        home, away = known(match, match.home_team_id), known(match, match.away_team_id)
        values = []
        for side, venue in ((home, "home"), (away, "away")):
            games = None if side is None or None in (venues := [side[f"{venue}_{x}"] for x in ("wins", "draws", "losses")]) else sum(venues)
            values.append((rate(side.points, side.played), rate(side.goals_diff, side.played), rate(side[f"{venue}_wins"], games)) if side else (Decimal(0),) * 3)
        edge = sum(w * (h - a) for w, h, a in zip((10, 6, 8), *values, strict=True))
        whole = lambda x: int(x.quantize(Decimal(1), "ROUND_HALF_UP"))
        draw = min(35, max(20, whole(30 - Decimal("0.3") * abs(edge))))
        win = min(70, max(15, whole((100 - draw) * (50 + edge) / 100)))
        row = found[match.fixture_id]
        assert (row.home_updated_at, row.away_updated_at) == (home and home.updated_at, away and away.updated_at)
        assert (row.home_win_index, row.draw_index, row.away_win_index) == (win, draw, max(15, 100 - win - draw))
        assert row.correct == (row.suggested_pick == row.actual)


def test_a_standing_at_kick_off_comes_too_late(spark):
    kick_off = "2024-03-09T15:00:00+00:00"
    match = fixtures_doc(7, 2024, [fixture_item(1, kick_off, "FT", (1, "A"), (None, "?"), (1, 1))])
    fixtures = raw_table(spark, [("f/20240310T060000Z_a.json", "2024-03-10T06:00:00", match)])
    docs = [standings_doc(7, 2024, "L", [[team_row(1, "A", points, update=at)]]) for points, at in ((30, "2024-03-09T14:59:59+00:00"), (0, kick_off), (1, None))]
    table = raw_table(spark, [(f"s/2024031{k}T060000Z_a.json", "2024-03-10T06:00:00", doc) for k, doc in enumerate(docs)])
    latest = fx.latest_state(ranked(staging.stage_fixtures, fixtures))
    row = previews.pre_match_predictions(latest, ranked(staging.stage_standings, table)).first()
    assert row.home_updated_at.minute == 59 and row.away_updated_at is None
    assert row.home_win_index > 35 and (row.suggested_pick, row.actual, row.correct) == ("HOME", "DRAW", False)


def test_season_trend_skips_missing_seasons(spark):
    tables = [(2020, [(1, "A", 1, 30, 10), (2, "B", 2, 20, 10)]), (2022, [(1, "A sponsored", 2, 11, 9), (3, "C", 1, 12, 0)]), (2023, [(2, "B", 1, 3, 1)])]
    rows = []
    for year, teams in tables:
        items = [team_row(t, name, points, played=played, rank=rank, update=f"{year}-05-01T00:00:00+00:00") for t, name, rank, points, played in teams]
        rows.append((f"s/{year}0601T060000Z_a.json", f"{year}-06-01T06:00:00", standings_doc(7, year, "L", [items])))
        older = [team_row(9, "Gone", 1, update=f"{year}-01-01T00:00:00+00:00")] if year == 2023 else items
        rows.append((f"s/{year}0201T060000Z_a.json", f"{year}-02-01T06:00:00", standings_doc(7, year, "L", [older])))
    history = standings.standings_history(ranked(staging.stage_standings, raw_table(spark, rows)))
    got = {(r.season, r.team_id): r for r in standings.season_trend(history).collect()}
    columns = ("previous_season", "previous_rank", "rank_change", "points_per_game", "points_per_game_change", "newcomer", "leaver")
    values = {key: tuple(row[c] for c in columns) for key, row in got.items()}
    two = Decimal("2.00")
    assert values == {
        ("2020", 1): (None, None, None, Decimal("3.00"), None, None, False),
        ("2020", 2): (None, None, None, two, None, None, True),
        ("2022", 1): ("2020", 1, -1, Decimal("1.22"), Decimal("-1.78"), False, True),
        ("2022", 3): ("2020", None, None, None, None, True, True),
        ("2023", 2): ("2022", None, None, Decimal("3.00"), None, True, None),
        ("2023", 9): ("2022", None, None, Decimal("0.10"), None, True, None),
    }


def _all_outcomes(points, home, away, chances):
    """Title shares by counting every combination of results."""
    shares = np.zeros(len(points))
    for outcome in itertools.product(range(3), repeat=len(home)):
        ended, chance = np.array(points), 1.0
        for k, result in enumerate(outcome):
            ended[home[k]] += (3, 1, 0)[result]
            ended[away[k]] += (0, 1, 3)[result]
            chance *= (*chances[k], 1 - sum(chances[k]))[result]
        shares[ended == ended.max()] += chance / (ended == ended.max()).sum()
    return shares


@pytest.mark.parametrize("seed", range(6))
def test_title_chances_match_all_outcomes(seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(20, 26, 5)
    home = rng.integers(0, 5, 8)
    away = (home + rng.integers(1, 5, 8)) % 5
    chances = rng.dirichlet([3, 2, 3], 8)[:, :2]
    found = projection.title_shares(points, home, away, chances, seed)
    assert np.abs(found - _all_outcomes(points, home, away, chances)).max() < 0.03
    assert found.sum() == pytest.approx(1)


def test_season_projection(spark, root):
    latest = jobs.fixture_latest_state(spark, root)
    table = {(r.league_id, r.season, r.team_id): r for r in fx.table_from_results(latest).collect()}
    ahead = [r for r in latest.collect() if r.status_short in fx.UNPLAYED and None not in (r.league_id, r.season, r.home_team_id, r.away_team_id) and r.home_team_id != r.away_team_id]
    picks = {(r.home_team_id, r.away_team_id): r for r in marts.match_prediction(jobs.stage_fixtures(spark, root), jobs.staged_standings(spark, root)).collect()}
    expected, matches = defaultdict(float), Counter()
    for r in ahead:
        p = picks[r.home_team_id, r.away_team_id]
        total = p.home_win_index + p.draw_index + p.away_win_index
        for team, win in ((r.home_team_id, p.home_win_index), (r.away_team_id, p.away_win_index)):
            expected[r.league_id, r.season, team] += (3 * win + p.draw_index) / total
            matches[r.league_id, r.season, team] += 1
    titles, best = defaultdict(float), defaultdict(int)
    found = jobs.season_projection(spark, root).collect()
    assert {(r.league_id, r.season, r.team_id) for r in found} == table.keys() | expected.keys()
    for r in found:
        best[r.league_id, r.season] = max(best[r.league_id, r.season], r.points)
    for r in found:
        key = r.league_id, r.season, r.team_id
        assert (r.played, r.points) == ((table[key].played, table[key].points) if key in table else (0, 0))
        assert r.remaining == matches[key] and r.expected_points == pytest.approx(r.points + expected[key])
        assert r.title_chance == 0 or r.points + 3 * r.remaining >= best[key[:2]]
        titles[key[:2]] += r.title_chance
    assert all(total == pytest.approx(1) for total in titles.values())


def _fields(value, path=None):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if path is not None:
        yield path, kinds.get(type(value), "number")
    inside = [(f"{path}.{k}" if path is not None else k, v) for k, v in value.items()] if isinstance(value, dict) else [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    for own, v in inside:
        yield from _fields(v, own)


def _profile(rows):
    found = defaultdict(lambda: [0, set(), []])
    for table, file, at, text in rows:
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        for field in _fields(doc) if isinstance(doc, dict) else ():
            entry = found[table, *field]
            entry[0] += 1
            entry[1].add(file)
            entry[2].append(at)
    return {key: (count, len(files), min(at), max(at)) for key, (count, files, at) in found.items()}


def test_profile_matches_a_recursive_walk(spark, root):
    rows = [(name, *r) for name, df in R.read_all_raw(spark, root).items() for r in df.collect()]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.feed_field_profile(spark, root).collect()} == _profile(rows)


def test_profile_of_deep_and_changing_documents(spark):
    deep = {"a": 1, "A": {"b": [[[{"c": [1.5, "1.5", None, True]}]]], "": {}}, "": {"x": []}, "d.e": 2, "d": {"e": "2"}}
    for _ in range(12):
        deep = {"in": [deep]}
    docs = [deep, {"in": None}, {"in": "text", "a": {}}, [1], "{broken"]
    raw = raw_table(spark, [(f"p/{k}.json", f"2024-01-0{k + 1}T00:00:00", json.dumps(doc) if isinstance(doc, list) else doc) for k, doc in enumerate(docs)])
    rows = [("t", *r) for r in raw.collect()]
    found = profile.field_profile({"t": raw}).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _profile(rows)


def test_profile_reads_each_document_once(spark):
    # Made-up document: 900 levels deep, with a number of 900 digits inside.
    text = '{"a":' * 900 + "1" * 900 + "}" * 900
    plan = profile.field_profile({"t": raw_table(spark, [("p/1.json", "2024-01-01T00:00:00", text)])})
    assert sum(r.occurrences for r in plan.collect()) == 900
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 2
