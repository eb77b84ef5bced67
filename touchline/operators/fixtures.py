"""Operators over staged fixture rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arithmetic import ratio
from touchline.operators.selection import lineage_order, newest_copy_key, top_one

# Status codes of a finished match: full time, after extra time, after penalties.
COMPLETED = ["FT", "AET", "PEN"]
# Status codes of a match still to be played: not started, time to be defined,
# postponed, cancelled.
UNPLAYED = ["NS", "TBD", "PST", "CANC"]

MATCH_KEY = [
    "fixture_id",
    "fixture_date",
    "competition_name",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
]

LATEST_STATE_COLUMNS = [
    "fixture_id",
    "league_id",
    "season",
    "fixture_date",
    "status_short",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
    "home_goals",
    "away_goals",
    "competition_name",
    "source_file",
    "snapshot_at",
]


def completed(fixtures: DataFrame) -> DataFrame:
    """Fixtures whose status is FT, AET or PEN (exact codes), repeats kept."""
    return fixtures.filter(F.col("status_short").isin(COMPLETED))


def unplayed(fixtures: DataFrame) -> DataFrame:
    """Distinct unplayed matches to predict.

    Status is not part of the combination: a match seen as NS and PST on one
    date is one row, a match seen on two dates is two rows.  ``distinct`` is
    aggregated map-side before its shuffle.
    """
    return fixtures.filter(F.col("status_short").isin(UNPLAYED)).select(*MATCH_KEY).distinct()


def latest_state(fixtures: DataFrame) -> DataFrame:
    """Every fixture reduced to its most recently fetched version (both datasets)."""
    keyed = fixtures.filter(F.col("fixture_id").isNotNull())
    return top_one(keyed, ["fixture_id"], lineage_order()).select(*LATEST_STATE_COLUMNS)


def reschedules(fixtures: DataFrame) -> DataFrame:
    """Fixtures whose kick-off instant changed between snapshots, with their latest status.

    One aggregation per fixture: distinct kick-off instants, first and last, and
    (``max_by`` on the lineage key) the status of its most recently fetched row.
    """
    per_fixture = (
        fixtures.filter(F.col("fixture_id").isNotNull())
        .groupBy("fixture_id")
        .agg(
            F.count_distinct("fixture_date").alias("dates"),
            F.min("fixture_date").alias("first_date"),
            F.max("fixture_date").alias("last_date"),
            F.max_by(F.col("status_short"), newest_copy_key()).alias("last_status"),
        )
    )
    return per_fixture.filter(F.col("dates") >= 2)


def status_transitions(fixtures: DataFrame) -> DataFrame:
    """How fixtures move between status codes from one fetch to the next.

    Rows are hashed by fixture once; the de-duplication and the per-fixture
    ordering both run on that partitioning, so the plan has a single shuffle.
    """
    observed = (
        fixtures.filter(F.col("fixture_id").isNotNull() & F.col("status_short").isNotNull())
        .select("fixture_id", "snapshot_at", "status_short")
        .repartition("fixture_id")
        .distinct()
    )
    window = Window.partitionBy("fixture_id").orderBy("snapshot_at", F.col("status_short").asc())
    steps = observed.withColumn("from_status", F.lag("status_short").over(window)).filter(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status_short"))
    )
    return steps.groupBy("from_status", F.col("status_short").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("fixture_id").alias("fixtures")
    )


def _result_columns(df: DataFrame) -> DataFrame:
    home, away = F.col("home_goals"), F.col("away_goals")
    return df.withColumn(
        "__result", F.when(home > away, "HOME").when(home < away, "AWAY").when(home == away, "DRAW")
    )


def season_summary(latest: DataFrame) -> DataFrame:
    """Per league and season: fixture counts by state, goals per game and result shares."""
    status = F.col("status_short")
    done = status.isin(COMPLETED)
    scored = done & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    rows = _result_columns(
        latest.filter(F.col("league_id").isNotNull() & F.col("season").isNotNull())
    )
    result = F.col("__result")
    summary = rows.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count_if(done).alias("completed"),
        F.count_if(status.isin(UNPLAYED)).alias("unplayed"),
        F.count_if(status.isNull() | ~(status.isin(COMPLETED) | status.isin(UNPLAYED))).alias("other"),
        F.count_if(scored).alias("scored"),
        F.count_if(scored & (result == "HOME")).alias("home_wins"),
        F.count_if(scored & (result == "DRAW")).alias("draws"),
        F.count_if(scored & (result == "AWAY")).alias("away_wins"),
        F.coalesce(
            F.sum(F.when(scored, F.col("home_goals") + F.col("away_goals"))), F.lit(0)
        ).cast("bigint").alias("goals"),
    )
    return summary.withColumn(
        "goals_per_game", ratio(F.col("goals"), F.col("scored"), 2).cast("decimal(10,2)")
    )


def table_from_results(latest: DataFrame) -> DataFrame:
    """League tables rebuilt from completed results (one record per side of each match)."""
    played = _result_columns(
        latest.filter(
            F.col("status_short").isin(COMPLETED)
            & F.col("league_id").isNotNull()
            & F.col("season").isNotNull()
            & F.col("home_team_id").isNotNull()
            & F.col("away_team_id").isNotNull()
            & F.col("home_goals").isNotNull()
            & F.col("away_goals").isNotNull()
        )
    )
    sides = played.select(
        "league_id",
        "season",
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team_id").alias("team_id"),
                    F.col("home_goals").alias("gf"),
                    F.col("away_goals").alias("ga"),
                ),
                F.struct(
                    F.col("away_team_id").alias("team_id"),
                    F.col("away_goals").alias("gf"),
                    F.col("home_goals").alias("ga"),
                ),
            )
        ),
    )
    table = sides.groupBy("league_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    )
    return table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", 3 * F.col("wins") + F.col("draws")
    )


def sanity_checks(fixtures: DataFrame) -> DataFrame:
    """Staged fixture rows whose status, goals and teams disagree, per rule, in one pass."""
    home_id, away_id = F.col("home_team_id"), F.col("away_team_id")
    home_goals, away_goals = F.col("home_goals"), F.col("away_goals")
    status = F.col("status_short")
    rules = [
        ("missing_id", F.col("fixture_id").isNull()),
        ("missing_team", home_id.isNull() | away_id.isNull()),
        ("same_team", home_id.isNotNull() & away_id.isNotNull() & (home_id == away_id)),
        ("completed_without_goals", status.isin(COMPLETED) & (home_goals.isNull() | away_goals.isNull())),
        ("unplayed_with_goals", status.isin(UNPLAYED) & (home_goals.isNotNull() | away_goals.isNotNull())),
    ]
    totals = fixtures.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    rows = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name, _ in rules]
    )
    return totals.select(F.inline(rows))


VERSION_VALUES = ["fixture_date", "status_short", "home_team_id", "away_team_id", "home_goals", "away_goals"]


def versions(fixtures: DataFrame) -> DataFrame:
    """The history of every fixture: one row per unbroken run of fetches that agree in ``VERSION_VALUES``.

    Each fetch time counts once, with the row that ``latest_state`` would choose.
    A state that comes back after another one is a new version. Rows are hashed by
    fixture once; all steps run on that partitioning.
    """
    keyed = fixtures.filter(F.col("fixture_id").isNotNull()).repartition("fixture_id")
    states = top_one(keyed, ["fixture_id", "snapshot_at"], lineage_order())
    history = Window.partitionBy("fixture_id").orderBy("snapshot_at")
    state = F.struct(*VERSION_VALUES)
    changed = ~state.eqNullSafe(F.lag(state).over(history))
    numbered = states.withColumn("changed", changed.cast("bigint")).withColumn("version", F.sum("changed").over(history))
    runs = numbered.groupBy("fixture_id", "version", *VERSION_VALUES).agg(
        F.min("snapshot_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches")
    )
    following = F.lead("valid_from").over(Window.partitionBy("fixture_id").orderBy("version"))
    return runs.select("fixture_id", "version", *VERSION_VALUES, "valid_from", following.alias("valid_to"), "fetches")
