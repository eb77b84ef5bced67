"""Operators over staged standings rows.

Two notions of "latest" coexist and must not be merged:

* the *competition's newest update* (team mart): the single greatest
  ``updated_at`` over every row carrying a competition name, all seasons and
  countries pooled; a team absent from that update is absent from the mart;
* *each team's own latest row* (match features): per team id, ordered by
  ``updated_at``, ``points``, ``goals_diff`` descending with NULL as the largest
  value, so a NULL update wins and a team missing from a newer update keeps its
  older row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arithmetic import ratio
from touchline.operators.selection import document_order, lineage_order, newest_copy_key, top_one

HISTORY_KEY = ["league_id", "season", "team_id", "updated_at"]


def for_competitions(standings: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose competition_name equals one of ``names`` exactly (case-sensitive, untrimmed)."""
    return standings.filter(F.col("competition_name").isin(list(names)))


def latest_update(standings: DataFrame) -> DataFrame:
    """Per competition name: newest ``updated_at`` and the number of distinct teams at it.

    Reduced in two aggregations: first per (competition, team) to the team's
    newest update (partial aggregation before the shuffle), then per competition.
    A team is "at max" when its own newest update equals the competition's.
    """
    per_team = (
        standings.filter(F.col("competition_name").isNotNull())
        .groupBy("competition_name", "team_id")
        .agg(F.max("updated_at").alias("team_max"))
    )
    comp_max = F.max("team_max").over(Window.partitionBy("competition_name"))
    return (
        per_team.withColumn("max_updated_at", comp_max)
        .groupBy("competition_name")
        .agg(
            F.max("max_updated_at").alias("max_updated_at"),
            F.count_distinct(
                F.when(
                    (F.col("team_max") == F.col("max_updated_at")) & F.col("team_id").isNotNull(),
                    F.col("team_id"),
                )
            ).alias("teams_at_max"),
        )
    )


def newest_snapshot(standings: DataFrame, competition: str) -> DataFrame:
    """Rows of one competition at its single newest update, repeats kept.

    The newest update is one value per competition name; it is broadcast as a
    one-row table (its size is bounded by the single name asked for).
    """
    rows = for_competitions(standings, [competition])
    newest = rows.groupBy("competition_name").agg(F.max("updated_at").alias("__m"))
    return rows.join(
        F.broadcast(newest),
        (rows["competition_name"] == newest["competition_name"]) & (rows["updated_at"] == newest["__m"]),
        "left_semi",
    )


def current_per_team(standings: DataFrame, by: Sequence[str] = ("competition_name",)) -> DataFrame:
    """One row per team at its competition's newest update (the team-mart rule).

    Each (competition, team) is first cut to its best row -- newest update, then
    the lineage tie-break -- which is a map-side-limited window on the team key.
    Only those few rows per competition then meet the competition's newest
    update, so no wide shuffle is keyed by the competition name alone.
    """
    keys = [*by, "team_id"]
    order = [F.col("updated_at").desc_nulls_last(), *lineage_order()]
    best = top_one(standings.filter(F.col(by[0]).isNotNull()), keys, order)
    newest = F.max("updated_at").over(Window.partitionBy(*by))
    return (
        best.withColumn("__m", newest)
        .filter(F.col("updated_at") == F.col("__m"))
        .drop("__m")
    )


def teams_missing_from_newest(standings: DataFrame) -> DataFrame:
    """Teams seen under a competition name but absent from its newest update."""
    per_team = (
        standings.filter(F.col("competition_name").isNotNull() & F.col("team_id").isNotNull())
        .groupBy("competition_name", "team_id")
        .agg(F.max(F.struct(F.col("updated_at"), F.col("season"))).alias("__last"))
    )
    newest = (
        standings.filter(F.col("competition_name").isNotNull())
        .groupBy("competition_name")
        .agg(F.max("updated_at").alias("__m"))
        .filter(F.col("__m").isNotNull())
    )
    joined = per_team.join(newest, "competition_name")
    last_at = F.col("__last.updated_at")
    return joined.filter(last_at.isNull() | (last_at != F.col("__m"))).select(
        "competition_name",
        "team_id",
        last_at.alias("last_updated_at"),
        F.col("__last.season").alias("last_season"),
    )


def latest_per_team_order() -> list[Column]:
    """The order whose first row is a team's latest standing: NULL counts as the largest value."""
    return [
        F.col("updated_at").desc_nulls_first(),
        F.col("points").desc_nulls_first(),
        F.col("goals_diff").desc_nulls_first(),
        *lineage_order(),
    ]


def latest_per_team(standings: DataFrame) -> DataFrame:
    """Each team's own top row across all competitions and seasons (the match-feature rule)."""
    return top_one(standings, ["team_id"], latest_per_team_order())


def standings_history(standings: DataFrame) -> DataFrame:
    """One row per (league, season, team, feed update), repeat loads removed.

    A single aggregation per key: the number of distinct files that carried it
    and, with ``max_by`` on the lineage key, the values of its newest copy.  Both
    combine map-side, so a key repeated across very many files never gathers
    its rows in one task.
    """
    keyed = standings.filter(
        F.col("league_id").isNotNull()
        & F.col("season").isNotNull()
        & F.col("team_id").isNotNull()
        & F.col("updated_at").isNotNull()
    )
    values = ["competition_name", "team_name", "rank", "points", "played", "goals_diff", "form"]
    return keyed.groupBy(*HISTORY_KEY).agg(
        F.max_by(F.struct(*values), newest_copy_key()).alias("__v"),
        F.count_distinct("source_file").alias("snapshots"),
    ).select(*HISTORY_KEY, *[F.col(f"__v.{c}").alias(c) for c in values], "snapshots")


def rank_changes(history: DataFrame) -> DataFrame:
    """Position trend between consecutive feed updates of a team within a season."""
    window = Window.partitionBy("league_id", "season", "team_id").orderBy("updated_at")
    return (
        history.withColumn("previous_rank", F.lag("rank").over(window))
        .withColumn("previous_points", F.lag("points").over(window))
        .select(
            *HISTORY_KEY,
            "rank",
            "points",
            "previous_rank",
            "previous_points",
            (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
        )
    )


def standings_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """Each team's standing as last updated at or before ``at`` (a point-in-time table)."""
    cutoff = F.lit(at).cast("timestamp")
    before = history.filter(F.col("updated_at") <= cutoff)
    return top_one(
        before, ["league_id", "season", "team_id"], [F.col("updated_at").desc()]
    ).select(*HISTORY_KEY, "rank", "points", "played", "goals_diff", "form")


def update_regressions(standings: DataFrame) -> DataFrame:
    """Snapshots whose feed update is older than one fetched earlier for the same league-season.

    Documents are reduced to (league, season, file, fetch time, newest update).
    The greatest update among strictly earlier fetches is a prefix maximum,
    computed in two levels so that no task holds a whole league-season: the
    maxima of earlier fetch days (a small per-day table and a window over its
    days) and the running maximum of earlier fetches within the same day.
    """
    league = ["league_id", "season"]
    documents = (
        standings.filter(
            F.col("league_id").isNotNull() & F.col("season").isNotNull() & F.col("updated_at").isNotNull()
        )
        .groupBy(*league, "source_file", "snapshot_at")
        .agg(F.max("updated_at").alias("doc_update"))
        .withColumn("__day", F.to_date("snapshot_at"))
    )
    earlier_days = (
        documents.groupBy(*league, "__day")
        .agg(F.max("doc_update").alias("__day_max"))
        .withColumn(
            "__before_day",
            F.max("__day_max").over(
                Window.partitionBy(*league).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*league, "__day", "__before_day")
    )
    same_day = (
        Window.partitionBy(*league, "__day")
        .orderBy(F.unix_micros("snapshot_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        documents.withColumn("__within_day", F.max("doc_update").over(same_day))
        .join(earlier_days, [*league, "__day"])
        .withColumn("previous_max_update", F.greatest("__before_day", "__within_day"))
        .filter(F.col("previous_max_update") > F.col("doc_update"))
        .select(*league, "source_file", "snapshot_at", "doc_update", "previous_max_update")
    )


SANITY_RULES = [
    ("played", ["played", "wins", "draws", "losses"], "played != wins + draws + losses"),
    ("points", ["points", "wins", "draws"], "points != 3 * wins + draws"),
    ("goal_diff", ["goals_diff", "goals_for", "goals_against"], "goals_diff != goals_for - goals_against"),
    ("venue_wins", ["wins", "home_wins", "away_wins"], "wins != home_wins + away_wins"),
    ("venue_draws", ["draws", "home_draws", "away_draws"], "draws != home_draws + away_draws"),
    ("venue_losses", ["losses", "home_losses", "away_losses"], "losses != home_losses + away_losses"),
]


def standings_sanity_checks(standings: DataFrame) -> DataFrame:
    """Rows whose records contradict themselves, per rule, in one pass over the data."""
    aggs = []
    for rule, inputs, broken in SANITY_RULES:
        has_null = F.greatest(*[F.col(c).isNull() for c in inputs])
        aggs.append(F.count_if(~has_null & F.expr(broken)).alias(f"{rule}__violations"))
        aggs.append(F.count_if(has_null).alias(f"{rule}__skipped"))
    totals = standings.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(f"{rule}__violations").alias("violations"),
                F.col(f"{rule}__skipped").alias("skipped"),
            )
            for rule, _, _ in SANITY_RULES
        ]
    )
    return totals.select(F.inline(rows))


def newest_per_league_team(standings: DataFrame) -> DataFrame:
    """Each (league, season, team)'s newest standing: latest update, then the lineage tie-break."""
    keyed = standings.filter(
        F.col("league_id").isNotNull() & F.col("season").isNotNull() & F.col("team_id").isNotNull()
    )
    order = [F.col("updated_at").desc_nulls_last(), *lineage_order()]
    return top_one(keyed, ["league_id", "season", "team_id"], order)


def standings_vs_results(standings: DataFrame, results_table: DataFrame) -> DataFrame:
    """The feed's newest standing next to the table rebuilt from results, with the differences.

    A full outer join on (league, season, team): a team only in the feed or only
    in the results shows NULLs on the other side.  Differences are feed minus
    results.
    """
    key = ["league_id", "season", "team_id"]
    feed = newest_per_league_team(standings).select(
        *key,
        F.col("played").alias("feed_played"),
        F.col("points").alias("feed_points"),
        F.col("goals_diff").alias("feed_goal_diff"),
    )
    results = results_table.select(
        *key,
        F.col("played").alias("results_played"),
        F.col("points").alias("results_points"),
        F.col("goal_diff").alias("results_goal_diff"),
    )
    joined = feed.join(results, key, "full_outer")
    return joined.select(
        *key,
        "feed_played",
        "feed_points",
        "feed_goal_diff",
        "results_played",
        "results_points",
        "results_goal_diff",
        (F.col("feed_played") - F.col("results_played")).alias("played_diff"),
        (F.col("feed_points") - F.col("results_points")).alias("points_diff"),
        (F.col("feed_goal_diff") - F.col("results_goal_diff")).alias("goal_diff_diff"),
    )


def season_trend(history: DataFrame) -> DataFrame:
    """Each team's final standing next to the one in its league's previous season, with newcomers and leavers.

    The previous season is the greatest earlier one that the league has any
    standing of, so a gap between seasons doesn't matter. Teams are matched by id.
    """
    keys = ["league_id", "season", "team_id"]
    final = top_one(history, keys, [F.col("updated_at").desc()]).withColumn(
        "points_per_game", ratio(F.col("points"), F.col("played"), 2).cast("decimal(15,2)")
    )
    by_season = Window.partitionBy("league_id").orderBy("season")
    seasons = final.select("league_id", "season").distinct().select(
        "*", F.lag("season").over(by_season).alias("previous_season"), F.lead("season").over(by_season).alias("__next")
    )
    own = Window.partitionBy("league_id", "team_id").orderBy("season")
    before = F.lag(F.struct("season", "rank", "points_per_game")).over(own)
    rows = final.withColumns({"__before": before, "__after": F.lead("season").over(own)}).join(seasons, keys[:2])
    stayed = F.coalesce(F.col("__before.season") == F.col("previous_season"), F.lit(False))
    stays = F.coalesce(F.col("__after") == F.col("__next"), F.lit(False))
    rows = rows.withColumns({
        "previous_rank": F.when(stayed, F.col("__before.rank")),
        "previous_points_per_game": F.when(stayed, F.col("__before.points_per_game")),
        "newcomer": F.when(F.col("previous_season").isNotNull(), ~stayed),
        "leaver": F.when(F.col("__next").isNotNull(), ~stays),
    })
    change = (F.col("points_per_game") - F.col("previous_points_per_game")).cast("decimal(15,2)")
    return rows.select(
        *keys, "team_name", "rank", "points", "played", "goals_diff", "points_per_game", "previous_season",
        "previous_rank", "previous_points_per_game", (F.col("previous_rank") - F.col("rank")).alias("rank_change"),
        change.alias("points_per_game_change"), "newcomer", "leaver",
    )


def group_tables(groups: DataFrame) -> DataFrame:
    """The newest table of every league and season with all its groups.

    ``groups`` holds the ranked rows of ``stage_groups``. All rows of the newest
    document rank first; the planner cuts older ones before the shuffle.
    """
    newest = F.rank().over(Window.partitionBy("league_id", "season").orderBy(*document_order()))
    rows = groups.withColumn("newest", newest).filter(F.col("newest") == 1)
    key = ["league_id", "season", "group_pos", "item_pos"]
    return rows.dropDuplicates(key).select(
        *key, "competition_name", "group_name", "rank", "team_id", "team_name", "points", "played", "goals_diff",
        "form", "description", "updated_at",
    )
