"""Archive inventory: what was fetched, how often, and what failed.

These reports work on the raw tables' small columns plus the gate verdict; the
document text itself is only hashed or parsed in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import documents as docs
from touchline.functions import paths
from touchline.operators import gate
from touchline.operators.selection import newest_copy_key
from touchline.sources.raw import CATALOGUE


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def path_parts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Dataset, fetch stamp and request name of every distinct snapshot path."""
    located = _union([df.select("source_file", "snapshot_at") for df in tables.values()])
    per_path = located.groupBy("source_file").agg(
        F.min("snapshot_at").alias("__first"), F.max("snapshot_at").alias("__last")
    )
    path = F.col("source_file")
    stamp = paths.stamp_at(path)
    return per_path.select(
        "source_file",
        paths.dataset(path).alias("dataset"),
        stamp.alias("stamp_at"),
        paths.request_name(path).alias("name"),
        F.when(stamp.isNotNull(), (stamp == F.col("__first")) & (stamp == F.col("__last"))).alias(
            "matches_snapshot_at"
        ),
    )


def snapshot_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Files, repeats, rejections and fetch span per dataset, league (or country) and season."""
    parts = []
    for name, df in tables.items():
        scope_path = "$.parameters.country" if name == CATALOGUE else "$.parameters.league"
        classified = gate.classify(df)
        doc = F.col("doc")
        parts.append(
            classified.select(
                paths.dataset(F.col("source_file")).alias("dataset"),
                docs.get(doc, scope_path, "string").alias("scope"),
                docs.get(doc, "$.parameters.season", "string").alias("season"),
                "source_file",
                "snapshot_at",
                "accepted",
            )
        )
    return (
        _union(parts)
        .groupBy("dataset", "scope", "season")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct("source_file").alias("files"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.min("snapshot_at").alias("first_snapshot_at"),
            F.max("snapshot_at").alias("last_snapshot_at"),
        )
    )


def duplicate_snapshots(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Texts stored on two or more rows of a table, grouped by their SHA-256.

    Grouping by the digest instead of the text keeps the shuffle to fixed-size
    keys; the digest is also the reported identity of the text.
    """
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            F.sha2(F.col("raw_data"), 256).alias("content_sha256"),
            "source_file",
            "snapshot_at",
        )
        for name, df in tables.items()
    ]
    return (
        _union(parts)
        .groupBy("table_name", "content_sha256")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("paths"),
            F.min("snapshot_at").alias("first_snapshot_at"),
            F.max("snapshot_at").alias("last_snapshot_at"),
        )
        .filter(F.col("copies") >= 2)
    )


def ingest_coverage(resolved: DataFrame, standings_raw: DataFrame, fixtures_raw: DataFrame) -> DataFrame:
    """Good and failed snapshots per resolved league and season.

    The raw tables are first reduced to one row per (league, season) parameter
    pair; only that small table meets the resolved leagues.
    """
    parts = []
    for kind, df in (("standings", standings_raw), ("fixtures", fixtures_raw)):
        doc = F.col("doc")
        parts.append(
            gate.classify(df).select(
                F.lit(kind).alias("kind"),
                docs.get(doc, "$.parameters.league", "string").alias("league_param"),
                docs.get(doc, "$.parameters.season", "string").alias("season_param"),
                "source_file",
                "snapshot_at",
                "accepted",
            )
        )
    ok = F.col("accepted")
    is_standings = F.col("kind") == "standings"
    per_param = (
        _union(parts)
        .filter(F.col("league_param").isNotNull() & F.col("season_param").isNotNull())
        .groupBy("league_param", "season_param")
        .agg(
            F.count_distinct(F.when(ok & is_standings, F.col("source_file"))).alias("standings_files"),
            F.count_distinct(F.when(ok & ~is_standings, F.col("source_file"))).alias("fixtures_files"),
            F.max(F.when(ok & is_standings, F.col("snapshot_at"))).alias("last_standings_at"),
            F.max(F.when(ok & ~is_standings, F.col("snapshot_at"))).alias("last_fixtures_at"),
            F.count_if(~ok).alias("rejected"),
        )
    )
    cond = (F.col("league_id").cast("string") == F.col("league_param")) & (
        F.col("season").cast("string") == F.col("season_param")
    )
    joined = resolved.join(per_param, cond, "left")
    return joined.select(
        "country",
        "league_name",
        "season",
        "league_id",
        F.coalesce("standings_files", F.lit(0)).cast("bigint").alias("standings_files"),
        F.coalesce("fixtures_files", F.lit(0)).cast("bigint").alias("fixtures_files"),
        "last_standings_at",
        "last_fixtures_at",
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


# Status codes after which a match gets no further result for now: finished, postponed or abandoned.
SETTLED = ["FT", "AET", "PEN", "PST", "ABD"]


def live_fetch_plan(manifest: DataFrame, coverage: DataFrame, latest: DataFrame, at: datetime) -> DataFrame:
    """Each feed request with its last good fetch and whether it is due at the instant ``at``.

    A request is due if it was never fetched well, or if matches of its league and
    season kicked off since. Completed fixtures are also due while an earlier match
    has no result. Cancelled matches never count. The matches meet one row per
    league, season and endpoint, however many wanted leagues share it.
    """
    league = ["country", "league_name", "season"]
    fetched = coverage.select(*league, "last_standings_at", "last_fixtures_at")
    last = F.when(F.col("endpoint") == "standings", F.col("last_standings_at")).otherwise(F.col("last_fixtures_at"))
    requests = manifest.join(fetched, league, "left").withColumn("last_fetch_at", last)
    began = latest.filter(F.col("fixture_date") < F.lit(at)).filter("status_short is null or status_short != 'CANC'")
    matches = began.select(F.col("league_id").alias("match_league"), F.col("season").alias("match_season"), "fixture_date", "status_short")
    asked = requests.select("league_id", "season", "endpoint", "last_fetch_at").distinct()
    same = (F.col("league_id").cast("string") == F.col("match_league")) & (F.col("season").cast("string") == F.col("match_season"))
    unsettled = F.col("status_short").isNull() | ~F.col("status_short").isin(SETTLED)
    is_open = (
        F.col("last_fetch_at").isNull()
        | (F.col("fixture_date") >= F.col("last_fetch_at"))
        | ((F.col("endpoint") == "fixtures") & unsettled)
    )
    counts = asked.join(matches, same).filter(is_open).groupBy("league_id", "season", "endpoint").agg(
        F.count(F.lit(1)).alias("open_matches")
    )
    planned = requests.join(counts, ["league_id", "season", "endpoint"], "left").fillna(0, ["open_matches"])
    return planned.select(
        *league, "league_id", "endpoint", "dataset", "params", "file_name", "last_fetch_at", "open_matches",
        (F.col("last_fetch_at").isNull() | (F.col("open_matches") > 0)).alias("due"),
    )


def team_dimension(standings: DataFrame, fixtures: DataFrame) -> DataFrame:
    """One row per team id: latest name, name variants, competitions, first and last sighting.

    Each fixture row yields its home and away sighting in one projection, so every
    document is parsed once.  One aggregation (partial before the shuffle) reduces
    sightings to one row per (team, name, competition) with its first, last and
    latest sighting; a window over that small table per team then gives the
    counts and the latest name (newest sighting, then greatest path, then the
    smallest name; NULL names last).
    """
    sight = ["team_id", "team_name", "competition_name", "snapshot_at", "source_file"]
    sides = F.inline(
        F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("team_name")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("team_name")),
        )
    )
    variants = (
        _union(
            [
                standings.select(*sight),
                fixtures.select(sides, "competition_name", "snapshot_at", "source_file").select(*sight),
            ]
        )
        .filter(F.col("team_id").isNotNull())
        .groupBy("team_id", "team_name", "competition_name")
        .agg(
            F.min("snapshot_at").alias("first_seen"),
            F.max("snapshot_at").alias("last_seen"),
            F.max(F.struct("snapshot_at", "source_file")).alias("__last"),
        )
    )
    team = Window.partitionBy("team_id")
    ordered = team.orderBy(
        F.col("team_name").isNull().asc(), F.col("__last").desc(), F.col("team_name").asc()
    )
    return (
        variants.withColumn("names", F.size(F.collect_set("team_name").over(team)).cast("bigint"))
        .withColumn("competitions", F.size(F.collect_set("competition_name").over(team)).cast("bigint"))
        .withColumn("first_seen", F.min("first_seen").over(team))
        .withColumn("last_seen", F.max("last_seen").over(team))
        .withColumn("__rn", F.row_number().over(ordered))
        .filter(F.col("__rn") == 1)
        .select("team_id", F.col("team_name").alias("latest_name"), "names", "competitions", "first_seen", "last_seen")
    )


def competition_dimension(standings: DataFrame, fixtures: DataFrame) -> DataFrame:
    """One row per (league id, season): name, country, files, teams and fetch span.

    A single aggregation over standings and fixture rows (each document parsed
    once): file and team counts, the fetch span, and -- with ``max_by`` on the
    lineage key -- the name and country of the newest standings row, or of the
    newest fixture row when the league-season has no standings.
    """
    key = ["league_id", "season"]
    has_key = F.col("league_id").isNotNull() & F.col("season").isNotNull()
    cols = [*key, "kind", "source_file", "snapshot_at", "team_id", "order", "competition_name", "country"]
    s_rows = standings.filter(has_key).select(
        *key, F.lit("s").alias("kind"), "source_file", "snapshot_at", "team_id",
        newest_copy_key().alias("order"), "competition_name", "country",
    )
    f_rows = fixtures.filter(has_key).select(
        *key, F.lit("f").alias("kind"), "source_file", "snapshot_at",
        F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"),
        newest_copy_key().alias("order"), "competition_name", F.lit(None).cast("string").alias("country"),
    )
    is_s = F.col("kind") == "s"
    summary = _union([s_rows.select(*cols), f_rows.select(*cols)]).groupBy(*key).agg(
        F.count_distinct(F.when(is_s, F.col("source_file"))).alias("standings_files"),
        F.count_distinct(F.when(~is_s, F.col("source_file"))).alias("fixtures_files"),
        F.count_distinct("team_id").alias("teams"),
        F.min("snapshot_at").alias("first_snapshot_at"),
        F.max("snapshot_at").alias("last_snapshot_at"),
        F.max(is_s).alias("__has_s"),
        F.max_by(F.struct("competition_name", "country"), F.when(is_s, F.col("order"))).alias("__s"),
        F.max_by(F.col("competition_name"), F.when(~is_s, F.col("order"))).alias("__f"),
    )
    return summary.select(
        *key,
        F.when(F.col("__has_s"), F.col("__s.competition_name")).otherwise(F.col("__f")).alias("competition_name"),
        F.col("__s.country").alias("country"),
        "standings_files",
        "fixtures_files",
        "teams",
        "first_snapshot_at",
        "last_snapshot_at",
    )
