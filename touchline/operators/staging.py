"""Staging: flatten feed documents into typed rows.

Standings documents hold ``response[0].league.standings``, an array of groups of
team rows; only the first group is staged (cups have several groups; the audit
:func:`dropped_group_rows` counts what is left out).  Fixtures documents hold one
match per element of ``response``.  Every raw row counts, repeats included, and no
error gate is applied: a rejected envelope simply has nothing to flatten.

All plans here are narrow (parse, generate, project): no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import documents as docs
from touchline.operators.selection import TEXT_HASH

STANDINGS_ITEMS = "$.response[0].league.standings[0]"
LEAGUE = "$.response[0].league"

# (output column, path inside a standings team row, type)
STANDINGS_FIELDS = [
    ("rank", "$.rank", "bigint"),
    ("team_id", "$.team.id", "bigint"),
    ("team_name", "$.team.name", "string"),
    ("points", "$.points", "bigint"),
    ("goals_diff", "$.goalsDiff", "bigint"),
    ("played", "$.all.played", "bigint"),
    ("wins", "$.all.win", "bigint"),
    ("draws", "$.all.draw", "bigint"),
    ("losses", "$.all.lose", "bigint"),
    ("goals_for", "$.all.goals.for", "bigint"),
    ("goals_against", "$.all.goals.against", "bigint"),
    ("home_wins", "$.home.win", "bigint"),
    ("home_draws", "$.home.draw", "bigint"),
    ("home_losses", "$.home.lose", "bigint"),
    ("away_wins", "$.away.win", "bigint"),
    ("away_draws", "$.away.draw", "bigint"),
    ("away_losses", "$.away.lose", "bigint"),
    ("form", "$.form", "string"),
    ("updated_at", "$.update", "timestamp"),
]

# (output column, path inside a fixtures response element, type)
FIXTURE_FIELDS = [
    ("fixture_id", "$.fixture.id", "bigint"),
    ("fixture_date", "$.fixture.date", "timestamp"),
    ("status_short", "$.fixture.status.short", "string"),
    ("home_team_id", "$.teams.home.id", "bigint"),
    ("home_team_name", "$.teams.home.name", "string"),
    ("away_team_id", "$.teams.away.id", "bigint"),
    ("away_team_name", "$.teams.away.name", "string"),
    ("home_goals", "$.goals.home", "bigint"),
    ("away_goals", "$.goals.away", "bigint"),
    ("fulltime_home_goals", "$.score.fulltime.home", "bigint"),
    ("fulltime_away_goals", "$.score.fulltime.away", "bigint"),
    ("competition_name", "$.league.name", "string"),
]

LINEAGE = ["source_file", "snapshot_at", "item_pos"]

STANDINGS_COLUMNS = (
    ["league_id", "season", "country", "competition_name", "competition_season"]
    + [name for name, _, _ in STANDINGS_FIELDS]
    + LINEAGE
)
FIXTURE_COLUMNS = ["league_id", "season"] + [name for name, _, _ in FIXTURE_FIELDS] + LINEAGE


def _carried(raw: DataFrame) -> list[str]:
    """The text's hash, passed through when present (see ``selection.ranked``)."""
    return [TEXT_HASH] if TEXT_HASH in raw.columns else []


def parsed(raw: DataFrame) -> DataFrame:
    """Raw rows with ``doc``: the parsed envelope, or NULL when the text is not one JSON object."""
    if "doc" in raw.columns:
        return raw
    return docs.with_document(raw)


def request_params(doc) -> list:
    """``parameters.league`` and ``parameters.season`` as text."""
    return [
        docs.get(doc, "$.parameters.league", "string").alias("league_id"),
        docs.get(doc, "$.parameters.season", "string").alias("season"),
    ]


def stage_standings(raw: DataFrame) -> DataFrame:
    """One typed row per team of the first standings group of every document."""
    doc = F.col("doc")
    header = parsed(raw).select(
        *request_params(doc),
        docs.get(doc, f"{LEAGUE}.country", "string").alias("country"),
        docs.get(doc, f"{LEAGUE}.name", "string").alias("competition_name"),
        docs.get(doc, f"{LEAGUE}.season", "bigint").alias("competition_season"),
        "source_file",
        "snapshot_at",
        *_carried(raw),
        F.posexplode(docs.array_at(doc, STANDINGS_ITEMS)).alias("item_pos", "item"),
    )
    item = F.col("item")
    return header.select(
        "league_id",
        "season",
        "country",
        "competition_name",
        "competition_season",
        *[docs.get(item, path, kind).alias(name) for name, path, kind in STANDINGS_FIELDS],
        *LINEAGE,
        *_carried(raw),
    )


def stage_fixtures(raw: DataFrame) -> DataFrame:
    """One typed row per match of every fixtures document (both fixture datasets)."""
    doc = F.col("doc")
    header = parsed(raw).select(
        *request_params(doc),
        "source_file",
        "snapshot_at",
        *_carried(raw),
        F.posexplode(docs.array_at(doc, "$.response")).alias("item_pos", "item"),
    )
    item = F.col("item")
    return header.select(
        "league_id",
        "season",
        *[docs.get(item, path, kind).alias(name) for name, path, kind in FIXTURE_FIELDS],
        *LINEAGE,
        *_carried(raw),
    )


def standings_headers(raw: DataFrame) -> DataFrame:
    """One header row per standings document that is a JSON object, repeats included."""
    doc = F.col("doc")
    return (
        parsed(raw)
        .filter(doc.isNotNull())
        .select(
            "source_file",
            "snapshot_at",
            *request_params(doc),
            docs.get(doc, f"{LEAGUE}.country", "string").alias("country"),
            docs.get(doc, f"{LEAGUE}.name", "string").alias("competition_name"),
            docs.get(doc, f"{LEAGUE}.season", "bigint").alias("competition_season"),
            docs.array_length(doc, f"{LEAGUE}.standings").alias("groups"),
            docs.array_length(doc, STANDINGS_ITEMS).alias("first_group_teams"),
        )
    )


def dropped_group_rows(raw: DataFrame) -> DataFrame:
    """Team rows that staging leaves out, per (league_id, season).

    Counts rows in standings groups after the first and in responses after the
    first, once per distinct (source_file, text).  Per document the count is a
    pure expression (``aggregate`` over the nested arrays); repeats are then
    removed on (source_file, text hash), so only small rows are shuffled.
    """
    doc = F.col("doc")
    responses = docs.array_at(doc, "$.response")

    def group_sizes(league_doc, skip_first: bool):
        groups = F.try_variant_get(league_doc, "$.league.standings", "array<variant>")
        groups = F.coalesce(groups, F.array().cast("array<variant>"))
        sizes = F.transform(
            groups,
            lambda g: F.coalesce(F.size(F.try_variant_get(g, "$", "array<variant>")), F.lit(0)),
        )
        sizes = F.slice(sizes, 2, 1 << 30) if skip_first else sizes
        return F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    def response_rows(pos_and_value):
        return F.when(
            pos_and_value["pos"] == 0, group_sizes(pos_and_value["value"], True)
        ).otherwise(group_sizes(pos_and_value["value"], False))

    per_doc = (
        parsed(raw)
        .filter(doc.isNotNull())
        .select(
            "source_file",
            F.sha2(F.col("raw_data"), 256).alias("text_hash"),
            *request_params(doc),
            F.aggregate(
                F.transform(
                    F.coalesce(responses, F.array().cast("array<variant>")),
                    lambda v, i: response_rows(F.struct(i.alias("pos"), v.alias("value"))),
                ),
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            ).alias("dropped"),
        )
        .filter(F.col("dropped") > 0)
        .dropDuplicates(["source_file", "text_hash"])
    )
    return per_doc.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("dropped").cast("bigint").alias("dropped_rows")
    )


GROUP_FIELDS = [field for field in STANDINGS_FIELDS
                if field[0] in ("rank", "team_id", "team_name", "points", "played", "goals_diff", "form", "updated_at")]
GROUP_FIELDS += [("group_name", "$.group", "string"), ("description", "$.description", "string")]


def stage_groups(raw: DataFrame) -> DataFrame:
    """One typed row per team of every standings group of documents that name their league and season.

    Unlike :func:`stage_standings` this covers all groups, such as those of a cup. A
    group that isn't an array has no rows but keeps its position.
    """
    doc = F.col("doc")
    passed = ["source_file", "snapshot_at", *_carried(raw)]
    groups = parsed(raw).select(
        *request_params(doc),
        docs.get(doc, f"{LEAGUE}.name", "string").alias("competition_name"),
        *passed,
        F.posexplode(docs.array_at(doc, f"{LEAGUE}.standings")).alias("group_pos", "group"),
    )
    header = ["league_id", "season", "competition_name", *passed, "group_pos"]
    teams = groups.filter("league_id is not null and season is not null").select(
        *header, F.posexplode(docs.array_at(F.col("group"), "$")).alias("item_pos", "item")
    )
    return teams.select(*header, "item_pos", *[docs.get(F.col("item"), path, kind).alias(name) for name, path, kind in GROUP_FIELDS])
