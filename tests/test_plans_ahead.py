"""Fixture versions, group tables, fetch plans, forecasts and tried weights against plain searches over all rows."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import fixture_item, fixtures_doc, raw_table
from touchline.operators import fixtures as fx
from touchline.operators import forecast, inventory, marts, previews, standings, staging, tuning
from touchline.operators.selection import ranked
from touchline.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_match_a_walk_through_all_fetches(spark, root):
    fetched = defaultdict(dict)
    for r in jobs.staged_fixtures(spark, root).filter("fixture_id is not null").collect():
        order = (r.source_file, -r.item_pos, -r.text_rank)
        if r.snapshot_at not in fetched[r.fixture_id] or fetched[r.fixture_id][r.snapshot_at][0] < order:
            fetched[r.fixture_id][r.snapshot_at] = order, tuple(r[c] for c in fx.VERSION_VALUES)
    expected = []
    for fixture, states in fetched.items():
        runs = [(state, [at for at, _ in run]) for state, run in groupby(sorted(states.items()), key=lambda item: item[1][1])]
        for k, (state, times) in enumerate(runs):
            expected.append((fixture, k + 1, *state, times[0], runs[k + 1][1][0] if k + 1 < len(runs) else None, len(times)))
    assert _rows(jobs.fixture_versions(spark, root)) == sorted(expected, key=repr)


def test_a_state_that_returns_is_a_new_version(spark):
    states = [("NS", "2024-03-09T15:00:00+00:00"), ("NS", "2024-03-09T17:00:00+02:00"), ("PST", None), ("PST", None), ("NS", "2024-03-09T15:00:00+00:00")]
    docs = [fixtures_doc(7, 2024, [fixture_item(1, date, status, (1, "A"), (None, "?"))]) for status, date in states]
    rows = [(f"f/{k}.json", f"2024-03-0{k + 1}T06:00:00", doc) for k, doc in enumerate(docs)]
    found = fx.versions(ranked(staging.stage_fixtures, raw_table(spark, rows[::-1] + rows[:2]))).orderBy("version").collect()
    assert [(r.version, r.status_short, r.valid_from.day, r.valid_to and r.valid_to.day, r.fetches) for r in found] == [
        (1, "NS", 1, 3, 2), (2, "PST", 3, 5, 2), (3, "NS", 5, None, 1)
    ]


def test_fetch_plan_matches_a_search_over_all_matches(spark, root):
    latest = jobs.fixture_latest_state(spark, root).collect()
    covered = {tuple(r)[:3]: r for r in jobs.ingest_coverage(spark, root).collect()}
    found = {(*tuple(r)[:3], r.endpoint): r for r in jobs.live_fetch_plan(spark, root).collect()}
    manifest = jobs.request_manifest(spark, root).collect()
    assert len(found) == len(manifest) > 0
    for request in manifest:
        row, fixtures = found[(*tuple(request)[:3], request.endpoint)], request.endpoint == "fixtures"
        last = covered[tuple(request)[:3]]["last_fixtures_at" if fixtures else "last_standings_at"]
        own = [m for m in latest if (m.league_id, m.season) == (str(request.league_id), str(request.season)) and m.fixture_date and m.fixture_date < jobs.PLAN_AT.replace(tzinfo=None) and m.status_short != "CANC"]
        waiting = [m for m in own if last is None or m.fixture_date >= last or fixtures and m.status_short not in inventory.SETTLED]
        assert tuple(row)[:8] == tuple(request)
        assert (row.last_fetch_at, row.open_matches, row.due) == (last, len(waiting), last is None or bool(waiting))


def test_tried_weights(spark, root):
    table = {tuple(r)[:4]: r for r in jobs.prediction_weights(spark, root).collect()}
    assert table.keys() == {(*weights, split) for weights in product(*tuning.GRID) for split in ("train", "test")}
    best = min((r.squared_error, key[:3]) for key, r in table.items() if key[3] == "train")[1]
    assert {key[:3] for key, r in table.items() if r.chosen} == {best}
    examples = previews.pre_match_features(jobs.fixture_latest_state(spark, root), jobs.staged_standings(spark, root))
    for weights in ((10, 6, 8), (0, 12, 4)):
        small = {r.split: r for r in tuning.compare_weights(examples, jobs.TRAIN_BEFORE, [[w] for w in weights]).collect()}
        sums = defaultdict(lambda: [0, 0, 0])
        for r in marts.add_indices(examples, weights).collect():
            own = sums["train" if r.fixture_date.replace(tzinfo=timezone.utc) < jobs.TRAIN_BEFORE else "test"]
            indices = {"HOME": r.home_win_index, "DRAW": r.draw_index, "AWAY": r.away_win_index}
            own[0] += 1
            own[1] += r.suggested_pick == r.actual
            own[2] += sum((index - 100 * (outcome == r.actual)) ** 2 for outcome, index in indices.items())
        for split, row in small.items():
            assert [row.fixtures, row.correct, row.squared_error] == sums[split]


def test_weights_without_examples(spark):
    latest = fx.latest_state(ranked(staging.stage_fixtures, raw_table(spark, [("f/1.json", "2024-03-01T06:00:00", fixtures_doc(7, 2024, []))])))
    standings = ranked(staging.stage_standings, raw_table(spark, [("s/1.json", "2024-03-01T06:00:00", "{}")]))
    found = tuning.compare_weights(previews.pre_match_features(latest, standings), datetime(2025, 1, 1, tzinfo=timezone.utc)).collect()
    assert len(found) == 250 and {tuple(r)[4:7] for r in found} == {(0, 0, 0)}
    assert {tuple(r)[:3] for r in found if r.chosen} == {(0, 0, 0)}


@pytest.mark.parametrize("teams, matches", [(2, 1), (5, 12), (40, 3000), (200, 100), (24, 200_000)])
def test_strengths_solve_their_equations(teams, matches):
    rng = np.random.default_rng(teams)
    home = rng.integers(0, teams, matches)
    away = (home + rng.integers(1, teams, matches)) % teams
    goals = rng.poisson(1.4, (2, matches)) * (rng.random(matches) < 0.9)
    mean = goals.mean(axis=1)
    weights = np.zeros((teams, teams))
    np.add.at(weights, (home, away), mean[0])
    np.add.at(weights, (away, home), mean[1])
    scored = np.bincount(home, goals[0], teams) + np.bincount(away, goals[1], teams)
    conceded = np.bincount(home, goals[1], teams) + np.bincount(away, goals[0], teams)
    attack, defence = forecast.fit_strengths(weights, scored, conceded)
    assert attack.min() > 0 and defence.min() > 0
    for k in range(min(teams, 10)):
        meetings = [(away[m], *mean) for m in np.flatnonzero(home == k)] + [(home[m], *mean[::-1]) for m in np.flatnonzero(away == k)]
        assert attack[k] * (1 + sum(m * defence[o] for o, m, _ in meetings)) == pytest.approx(1 + scored[k], rel=1e-8)
        assert defence[k] * (1 + sum(n * attack[o] for o, _, n in meetings)) == pytest.approx(1 + conceded[k], rel=1e-8)


def test_forecast_of_small_and_unknown_leagues(spark):
    date = "2024-03-{:02}T15:00:00+00:00".format
    items = [
        fixture_item(1, date(1), "FT", (1, "A"), (2, "B"), (2, 1)),
        fixture_item(2, date(2), "FT", (1, "A"), (1, "A"), (9, 9)),
        fixture_item(3, date(2), "FT", (1, "A"), (2, "B"), (-1, 0)),
        fixture_item(4, date(9), "NS", (2, "B"), (None, "?")),
        fixture_item(5, date(9), "CANC", (8, "H"), (9, "I")),
    ]
    rows = [("f/1.json", "2024-03-03T06:00:00", fixtures_doc(7, 2024, items)),
            ("f/2.json", "2024-03-03T06:00:00", fixtures_doc(8, 2024, [fixture_item(6, date(9), "NS", (1, "A"), (2, "B"))]))]
    latest = fx.latest_state(ranked(staging.stage_fixtures, raw_table(spark, rows)))
    pairs = forecast.pair_totals(forecast.results(latest))
    found = {r.fixture_id: (r.home_expected_goals, r.away_expected_goals) for r in forecast.score_forecast(latest, pairs, forecast.team_strengths(pairs)).collect()}
    # B lost 2-1 away: attack * (1 + 1 * A's defence) = 2 and A's defence * (1 + 1 * attack) = 2, so both are 1; then
    # A's attack * (1 + 2 * B's defence) = 3 and B's defence * (1 + 2 * A's attack) = 3, so both are 1.
    assert found.keys() == {4, 5, 6} and found[6] == (None, None)
    assert found[4] == pytest.approx((2, 1)) and found[5] == pytest.approx((2, 1))


def test_forecast_covers_all_unplayed_fixtures(spark, root):
    latest = jobs.fixture_latest_state(spark, root).filter(F.col("status_short").isin(fx.UNPLAYED))
    found = jobs.score_forecast(spark, root)
    assert found.count() == latest.count() == found.select("fixture_id").distinct().count() > 0
    assert found.filter("home_expected_goals < 0 or away_expected_goals < 0 or isnan(home_expected_goals)").isEmpty()
