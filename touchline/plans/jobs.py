"""One job per report or model: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the archive tables (``standings_raw.parquet``,
``fixtures_raw.parquet``, ``league_catalogue_raw.parquet``,
``wanted_leagues.parquet``).  Jobs return lazy
plans; small tables that several steps of a plan need (text ranks, latest standings, checked marts) are stored in
the run folder while the plan is built.  The
parameters the reports are usually run with (the competition of the team mart,
the audit clock, the as-of instant) are module constants that callers can
override through the operator functions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import catalogue, fixtures, forecast, gate, inventory, marts, previews, profile, projection, quality, reports
from touchline.operators import staging, tuning
from touchline.operators import standings as st
from touchline.operators.selection import ranked, stored
from touchline.sources import raw as R
from touchline.sources.workspace import new_run_dir

# The competition whose league table the dashboard shows.
COMPETITION = "Premier Division"
# Audit timestamp written into the marts, fixed so that builds are reproducible.
LOADED_AT = datetime(2026, 7, 1, tzinfo=timezone.utc)
# Instant of the point-in-time league tables.
AS_OF = datetime(2024, 6, 1, tzinfo=timezone.utc)
# Models learn from fixtures that kick off before this instant and are tested on the rest.
TRAIN_BEFORE = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Instant for which the next feed requests are planned.
PLAN_AT = datetime(2026, 7, 1, tzinfo=timezone.utc)


# ---------------------------------------------------------------- staged inputs
def staged_standings(spark: SparkSession, root: str) -> DataFrame:
    """Staged standings with the text tie-break column."""
    return ranked(staging.stage_standings, R.read_raw(spark, root, R.STANDINGS))


def staged_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Staged fixtures with the text tie-break column."""
    return ranked(staging.stage_fixtures, R.read_raw(spark, root, R.FIXTURES))


# ---------------------------------------------------------------- gate & staging
def error_gate(spark: SparkSession, root: str) -> DataFrame:
    return gate.error_gate(R.read_all_raw(spark, root))


def stage_standings(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_standings(R.read_raw(spark, root, R.STANDINGS)).select(*staging.STANDINGS_COLUMNS)


def stage_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_fixtures(R.read_raw(spark, root, R.FIXTURES)).select(*staging.FIXTURE_COLUMNS)


def standings_headers(spark: SparkSession, root: str) -> DataFrame:
    return staging.standings_headers(R.read_raw(spark, root, R.STANDINGS))


def dropped_group_rows(spark: SparkSession, root: str) -> DataFrame:
    return staging.dropped_group_rows(R.read_raw(spark, root, R.STANDINGS))


# ---------------------------------------------------------------- catalogue
def catalogue_leagues(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.catalogue_leagues(R.read_raw(spark, root, R.CATALOGUE))


def catalogue_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.name_collisions(catalogue_leagues(spark, root))


def resolve_leagues(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.resolve_leagues(R.read_wanted(spark, root), R.read_raw(spark, root, R.CATALOGUE))


def unresolved_leagues(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.unresolved_leagues(R.read_wanted(spark, root), R.read_raw(spark, root, R.CATALOGUE))


def request_manifest(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.request_manifest(resolve_leagues(spark, root))


# ---------------------------------------------------------------- inventory
def snapshot_path_parts(spark: SparkSession, root: str) -> DataFrame:
    return inventory.path_parts(R.read_all_raw(spark, root))


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.snapshot_inventory(R.read_all_raw(spark, root))


def duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return inventory.duplicate_snapshots(R.read_all_raw(spark, root))


def ingest_coverage(spark: SparkSession, root: str) -> DataFrame:
    return inventory.ingest_coverage(
        resolve_leagues(spark, root), R.read_raw(spark, root, R.STANDINGS), R.read_raw(spark, root, R.FIXTURES)
    )


def live_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The feed requests of the next ingest, with those that are due."""
    resolved = stored(resolve_leagues(spark, root), new_run_dir(spark, "resolved-leagues"))
    coverage = inventory.ingest_coverage(resolved, R.read_raw(spark, root, R.STANDINGS), R.read_raw(spark, root, R.FIXTURES))
    return inventory.live_fetch_plan(catalogue.request_manifest(resolved), coverage, fixture_latest_state(spark, root), PLAN_AT)


def team_dimension(spark: SparkSession, root: str) -> DataFrame:
    return inventory.team_dimension(stage_standings(spark, root), stage_fixtures(spark, root))


def competition_dimension(spark: SparkSession, root: str) -> DataFrame:
    return inventory.competition_dimension(staged_standings(spark, root), staged_fixtures(spark, root))


# ---------------------------------------------------------------- fixtures
def completed_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.completed(stage_fixtures(spark, root))


def unplayed_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.unplayed(stage_fixtures(spark, root))


def fixture_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.latest_state(staged_fixtures(spark, root))


def fixture_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every fixture with the time span in which it held."""
    return fixtures.versions(staged_fixtures(spark, root))


def fixture_reschedules(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.reschedules(staged_fixtures(spark, root))


def fixture_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.status_transitions(stage_fixtures(spark, root))


def competition_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.season_summary(fixture_latest_state(spark, root))


def table_from_results(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.table_from_results(fixture_latest_state(spark, root))


def fixture_sanity_checks(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.sanity_checks(stage_fixtures(spark, root))


# ---------------------------------------------------------------- standings
def standings_for_competitions(spark: SparkSession, root: str) -> DataFrame:
    return st.for_competitions(stage_standings(spark, root), [COMPETITION]).select(
        "league_id", "season", "country", "competition_name", "team_id", "team_name", "points",
        "updated_at", "source_file", "snapshot_at", "item_pos",
    )


def latest_update(spark: SparkSession, root: str) -> DataFrame:
    return st.latest_update(stage_standings(spark, root))


def newest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return st.newest_snapshot(stage_standings(spark, root), COMPETITION).select(
        "league_id", "season", "country", "competition_name", "team_id", "team_name", "rank", "points",
        "updated_at", "source_file", "snapshot_at", "item_pos",
    )


def teams_missing_from_newest(spark: SparkSession, root: str) -> DataFrame:
    return st.teams_missing_from_newest(stage_standings(spark, root))


def latest_per_team(spark: SparkSession, root: str) -> DataFrame:
    return st.latest_per_team(staged_standings(spark, root)).select(
        "team_id", "league_id", "season", "competition_name", "team_name", "points", "played", "goals_diff",
        "home_wins", "home_draws", "home_losses", "away_wins", "away_draws", "away_losses", "form",
        "updated_at", "source_file", "snapshot_at", "item_pos",
    )


def standings_history(spark: SparkSession, root: str) -> DataFrame:
    return st.standings_history(staged_standings(spark, root))


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return st.rank_changes(standings_history(spark, root))


def standings_as_of(spark: SparkSession, root: str) -> DataFrame:
    return st.standings_as_of(standings_history(spark, root), AS_OF)


def update_regressions(spark: SparkSession, root: str) -> DataFrame:
    return st.update_regressions(stage_standings(spark, root))


def standings_sanity_checks(spark: SparkSession, root: str) -> DataFrame:
    return st.standings_sanity_checks(stage_standings(spark, root))


def standings_vs_results(spark: SparkSession, root: str) -> DataFrame:
    """The feed's newest standing per league, season and team against the table rebuilt from results."""
    return st.standings_vs_results(staged_standings(spark, root), table_from_results(spark, root))


def group_tables(spark: SparkSession, root: str) -> DataFrame:
    """The newest table of every league and cup season, with all its groups."""
    return st.group_tables(ranked(lambda raw: staging.stage_groups(gate.accepted(raw)), R.read_raw(spark, root, R.STANDINGS)))


def season_trend(spark: SparkSession, root: str) -> DataFrame:
    """Final standings next to those of each league's previous season."""
    return st.season_trend(standings_history(spark, root))


# ---------------------------------------------------------------- marts
def team_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.team_performance(staged_standings(spark, root), COMPETITION, LOADED_AT)


def team_performance_all_competitions(spark: SparkSession, root: str) -> DataFrame:
    return marts.team_performance_all(staged_standings(spark, root), LOADED_AT)


def match_features(spark: SparkSession, root: str) -> DataFrame:
    return marts.match_features(stage_fixtures(spark, root), staged_standings(spark, root))


def bias_scores(spark: SparkSession, root: str) -> DataFrame:
    return marts.bias_scores(match_features(spark, root))


def match_prediction(spark: SparkSession, root: str) -> DataFrame:
    return marts.match_prediction(stage_fixtures(spark, root), staged_standings(spark, root), LOADED_AT)


# ---------------------------------------------------------------- previews and projections
def _stored_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Every fixture's latest state, stored since several steps of a plan read it."""
    return stored(fixture_latest_state(spark, root), new_run_dir(spark, "latest-state"))


def match_preview(spark: SparkSession, root: str) -> DataFrame:
    """Unplayed fixtures with both teams' form, rest days and earlier meetings."""
    return previews.match_preview(_stored_latest_state(spark, root))


def pre_match_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Completed fixtures with the prediction that was possible before kick-off, and the result."""
    return previews.pre_match_predictions(_stored_latest_state(spark, root), staged_standings(spark, root))


def season_projection(spark: SparkSession, root: str) -> DataFrame:
    """Expected points and title chances at the end of each season."""
    latest = _stored_latest_state(spark, root)
    remaining = projection.remaining_fixtures(latest, staged_standings(spark, root))
    remaining = stored(remaining, new_run_dir(spark, "remaining-fixtures"))
    return projection.season_projection(fixtures.table_from_results(latest), remaining)


def score_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected goals of both sides in every unplayed fixture."""
    latest = _stored_latest_state(spark, root)
    run = new_run_dir(spark, "team-strengths")
    pairs = stored(forecast.pair_totals(forecast.results(latest)), f"{run}/pairs")
    return forecast.score_forecast(latest, pairs, stored(forecast.team_strengths(pairs), f"{run}/strengths"))


def prediction_weights(spark: SparkSession, root: str) -> DataFrame:
    """How well other weights of the prediction's features would have done, before and after the split instant."""
    examples = previews.pre_match_features(_stored_latest_state(spark, root), staged_standings(spark, root))
    return tuning.compare_weights(examples, TRAIN_BEFORE)


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the archived documents by path and type."""
    return profile.field_profile(R.read_all_raw(spark, root))


# ---------------------------------------------------------------- checks & audits
def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four checked models, built from rows that are staged once; all are stored and checked as stored."""
    run = new_run_dir(spark, "checked-marts")
    standings = staged_standings(spark, root)
    fixtures_staged = stored(stage_fixtures(spark, root), f"{run}/fixtures")
    return {
        "stg_standings": standings.select(*staging.STANDINGS_COLUMNS),
        "stg_fixtures": fixtures_staged,
        "mart_team_performance": stored(marts.team_performance(standings, COMPETITION, LOADED_AT), f"{run}/team-performance"),
        "mart_match_prediction": stored(marts.match_prediction(fixtures_staged, standings, LOADED_AT), f"{run}/match-prediction"),
    }


def quality_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_checks(_models(spark, root))


def quality_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_keys(match_prediction(spark, root), "fixture_id")


def model_tests(spark: SparkSession, root: str) -> DataFrame:
    return quality.model_tests(_models(spark, root))


def prediction_index_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.prediction_index_audit(match_prediction(spark, root))


def prediction_backtest(spark: SparkSession, root: str) -> DataFrame:
    return reports.prediction_backtest(match_prediction(spark, root), fixture_latest_state(spark, root))



def prediction_calibration(spark: SparkSession, root: str) -> DataFrame:
    return reports.prediction_calibration(match_prediction(spark, root), fixture_latest_state(spark, root))
