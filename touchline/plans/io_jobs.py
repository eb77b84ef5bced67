"""Jobs that write: archives, published marts, incremental loads and streams.

Each job runs in a fresh folder under the session's checkpoint folder and
returns what it stored, read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from touchline.operators import fixtures, marts, outcome, ratings, reports
from touchline.operators.selection import stored
from touchline.plans import jobs, refresh
from touchline.plans.jobs import COMPETITION, LOADED_AT, TRAIN_BEFORE
from touchline.sources.workspace import current_result, new_run_dir, record_result
from touchline.sources import publish, snapshots
from touchline.sources import raw as R
from touchline.streaming import load, quarantine, staging as streaming_staging, upserts


# Day from which the upcoming-matches report lists fixtures (fixed so reports are reproducible).
REPORT_DAY = date(2025, 6, 1)
# Snapshots fetched from this instant on are the delivery whose effect on the predictions is reported.
DELIVERED_SINCE = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _landing(root: str, names=R.RAW_TABLES) -> dict[str, str]:
    return {name: R.table_path(root, name) for name in names}


def snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive accepted payloads of the three raw tables; report what was written."""
    run = new_run_dir(spark, "snapshot_archive")
    raw = None
    for name in R.RAW_TABLES:
        part = R.read_raw(spark, root, name)
        raw = part if raw is None else raw.unionByName(part)
    snapshots.write_archive(spark, raw, f"{run}/archive", f"{run}/manifest")
    return snapshots.archive_report(spark, f"{run}/archive", f"{run}/manifest")


def incremental_raw_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw tables' landed files into loaded raw tables."""
    run = new_run_dir(spark, "incremental_raw_load")
    load.incremental_load(spark, _landing(root), f"{run}/raw", f"{run}/checkpoint")
    return load.loaded(spark, f"{run}/raw")


def published_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish views and marts and summarise what was read back."""
    run = new_run_dir(spark, "published_marts")
    models = refresh.publish_models(
        spark, R.read_raw(spark, root, R.STANDINGS), R.read_raw(spark, root, R.FIXTURES),
        f"{run}/marts", COMPETITION, LOADED_AT, source=root,
    )
    return refresh.published_summary(spark, models)


def stage_standings(spark: SparkSession, root: str) -> DataFrame:
    """Publish the staged standings as a view."""
    return publish.publish_view(jobs.stage_standings(spark, root), refresh.VIEW_STANDINGS)


def stage_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Publish the staged fixtures as a view."""
    return publish.publish_view(jobs.stage_fixtures(spark, root), refresh.VIEW_FIXTURES)


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    """Build the team mart and publish it as a table."""
    out = new_run_dir(spark, refresh.MART_TEAMS)
    return publish.publish_table(spark, jobs.team_performance(spark, root), refresh.MART_TEAMS, out, root)


def match_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Build the prediction mart and publish it as a table."""
    out = new_run_dir(spark, refresh.MART_PREDICTIONS)
    return publish.publish_table(spark, jobs.match_prediction(spark, root), refresh.MART_PREDICTIONS, out, root)


def _published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current build of a mart for the tables in ``root``; only if none was ever published, it is built."""
    mart = publish.current_build(spark, name, root)
    if mart is None:
        {refresh.MART_TEAMS: team_performance, refresh.MART_PREDICTIONS: match_prediction}[name](spark, root)
        mart = publish.current_build(spark, name, root)
    return mart


def goals_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams of the published team mart by goals."""
    return reports.goals_ranking(_published(spark, root, refresh.MART_TEAMS))


def ppg_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams of the published team mart by points per game."""
    return reports.ppg_ranking(_published(spark, root, refresh.MART_TEAMS))


def league_table(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's league table, read from the published team mart, by the feed's rank."""
    return reports.league_table(_published(spark, root, refresh.MART_TEAMS))


def upcoming_matches(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's upcoming matches from the published prediction mart, from the report day on."""
    return reports.upcoming_matches(_published(spark, root, refresh.MART_PREDICTIONS), REPORT_DAY)


def prediction_changes(spark: SparkSession, root: str, since: datetime = DELIVERED_SINCE) -> DataFrame:
    """Publish the prediction mart with the snapshots fetched since an instant, and list what they changed.

    The build without them is stored beside it. Both come from rows that are staged once.
    """
    run = new_run_dir(spark, "prediction-changes")
    standings = jobs.staged_standings(spark, root)
    fixtures = stored(jobs.stage_fixtures(spark, root), f"{run}/fixtures")
    earlier = F.col("snapshot_at") < F.lit(since)
    before = marts.match_prediction(fixtures.filter(earlier), standings.filter(earlier), LOADED_AT)
    before = stored(before, f"{run}/before")
    now = marts.match_prediction(fixtures, standings, LOADED_AT)
    publish.publish_table(spark, now, refresh.MART_PREDICTIONS, f"{run}/{refresh.MART_PREDICTIONS}", root)
    return reports.prediction_changes(before, publish.current_build(spark, refresh.MART_PREDICTIONS, root))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load what has landed, rebuild and publish the models, and test them."""
    run = new_run_dir(spark, "daily_refresh")
    landing = _landing(root, (R.STANDINGS, R.FIXTURES, R.CATALOGUE))
    return refresh.daily_refresh(spark, landing, run, COMPETITION, LOADED_AT)


def streaming_stage_standings(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_stage_standings")
    streaming_staging.stream_staged(
        spark, R.table_path(root, R.STANDINGS), f"{run}/staged", f"{run}/checkpoint", "standings"
    )
    return streaming_staging.read_staged(spark, f"{run}/staged").select(
        "league_id", "season", "competition_name", "team_id", "team_name", "rank", "points", "played",
        "updated_at", "source_file", "snapshot_at", "item_pos",
    )


def streaming_stage_fixtures(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_stage_fixtures")
    streaming_staging.stream_staged(
        spark, R.table_path(root, R.FIXTURES), f"{run}/staged", f"{run}/checkpoint", "fixtures"
    )
    return streaming_staging.read_staged(spark, f"{run}/staged").select(
        "league_id", "season", "fixture_id", "fixture_date", "status_short", "home_team_id", "away_team_id",
        "home_goals", "away_goals", "competition_name", "source_file", "snapshot_at", "item_pos",
    )


def streaming_latest_standings_upsert(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_latest_standings_upsert")
    upserts.stream_upsert(spark, R.table_path(root, R.STANDINGS), f"{run}/state", f"{run}/checkpoint", "team")
    return upserts.current(spark, f"{run}/state", "team").select(
        "team_id", "league_id", "season", "competition_name", "team_name", "points", "played", "goals_diff",
        "form", "updated_at", "source_file", "snapshot_at", "item_pos",
    )


def streaming_fixture_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_fixture_state_upsert")
    upserts.stream_upsert(spark, R.table_path(root, R.FIXTURES), f"{run}/state", f"{run}/checkpoint", "fixture")
    return upserts.current(spark, f"{run}/state", "fixture").select(
        "fixture_id", "league_id", "season", "fixture_date", "status_short", "home_team_id", "away_team_id",
        "home_goals", "away_goals", "source_file", "snapshot_at",
    )


def streaming_error_quarantine(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_error_quarantine")
    quarantine.stream_gate(
        spark, _landing(root), f"{run}/accepted", f"{run}/quarantine", f"{run}/checkpoint"
    )
    return quarantine.quarantined(spark, f"{run}/quarantine")




# ---------------------------------------------------------------- outcome model and ratings
# An error ends the job if ratings haven't settled by then.
RATING_ITERATIONS = 1000
RATING_PERSIST_EVERY = 5


def _examples(spark: SparkSession, latest: DataFrame, standings: DataFrame, run: str) -> DataFrame:
    """Labelled examples, written once to the run folder so training passes read them cheaply."""
    path = f"{run}/examples"
    outcome.labelled_examples(latest, standings).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


OUTCOME_MODEL = "outcome-model"


def _train(spark: SparkSession, root: str, run: str, examples: DataFrame) -> PipelineModel:
    """Train, save the model in the run's folder and list it for later scoring runs."""
    model = outcome.train(examples.filter(F.col("fixture_date") < F.lit(TRAIN_BEFORE)))
    model.write().save(f"{run}/model")
    record_result(spark, OUTCOME_MODEL, root, f"{run}/model")
    return PipelineModel.load(f"{run}/model")


def _saved_model(spark: SparkSession, root: str) -> PipelineModel | None:
    """The model trained last on the tables in ``root``, if there is one."""
    newest = current_result(spark, OUTCOME_MODEL, root)
    return PipelineModel.load(newest) if newest else None


def outcome_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train on fixtures before the split instant, save the model, report both splits."""
    run = new_run_dir(spark, "outcome_model_training")
    examples = _examples(spark, jobs.fixture_latest_state(spark, root), jobs.stage_standings(spark, root), run)
    return outcome.evaluate(_train(spark, root, run, examples), examples, TRAIN_BEFORE)


def outcome_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score every distinct unplayed match with the saved outcome model; train one first if none is saved.

    Documents are parsed once: training and scoring share the staged rows.
    """
    run = new_run_dir(spark, "outcome_probabilities")
    standings = stored(jobs.stage_standings(spark, root), f"{run}/standings")
    model = _saved_model(spark, root)
    if model is None:
        fixtures_staged = jobs.staged_fixtures(spark, root)
        model = _train(spark, root, run, _examples(spark, fixtures.latest_state(fixtures_staged), standings, run))
    else:
        fixtures_staged = jobs.stage_fixtures(spark, root)
    unplayed = stored(fixtures.unplayed(fixtures_staged), f"{run}/unplayed")
    return outcome.score_unplayed(model, unplayed, standings)


def team_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Iterative least-squares strength ratings per league, season and team."""
    run = new_run_dir(spark, "team_strength_ratings")

    def materialise(df: DataFrame, label: str) -> DataFrame:
        path = f"{run}/{label}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return ratings.strength_ratings(
        jobs.fixture_latest_state(spark, root), RATING_ITERATIONS, RATING_PERSIST_EVERY, materialise
    )
