"""League catalogue: flatten archived catalogue documents and resolve wanted leagues.

The ingest is told leagues by (country, name, season).  The archived catalogue
for that country and season lists the feed's leagues; the wanted name is matched
ignoring case (no trimming), and the first matching item in array order gives the
league id.  Misses come back as rows with a reason instead of stopping the run,
and resolved leagues expand into the two feed requests the ingest makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import documents as docs
from touchline.operators import gate
from touchline.operators.selection import TEXT_KEY, document_order, ranked, top_one

# Status filter sent with the completed-fixtures request.
COMPLETED_STATUS_PARAM = "FT-AET-PEN"

NO_CATALOGUE = "no_catalogue"
NO_MATCH = "no_match"


def _params(doc):
    return [
        docs.get(doc, "$.parameters.country", "string").alias("country_param"),
        docs.get(doc, "$.parameters.season", "string").alias("season_param"),
    ]


def catalogue_leagues(catalogue_raw: DataFrame) -> DataFrame:
    """One row per listed league per accepted catalogue snapshot, repeats included."""
    doc = F.col("doc")
    items = gate.accepted(catalogue_raw).select(
        "source_file",
        "snapshot_at",
        *_params(doc),
        F.posexplode(docs.array_at(doc, "$.response")).alias("item_pos", "item"),
    )
    item = F.col("item")
    return items.select(
        "source_file",
        "snapshot_at",
        "item_pos",
        "country_param",
        "season_param",
        docs.get(item, "$.league.id", "bigint").alias("league_id"),
        docs.get(item, "$.league.name", "string").alias("league_name"),
        docs.get(item, "$.league.type", "string").alias("league_type"),
        docs.get(item, "$.country.name", "string").alias("country_name"),
        docs.array_length(item, "$.seasons").alias("seasons"),
    )


def name_collisions(leagues: DataFrame) -> DataFrame:
    """Lowered league names listed under two or more ids within one catalogue snapshot."""
    group = ["country_param", "season_param", "name_lower"]
    rows = leagues.filter(F.col("league_name").isNotNull() & F.col("league_id").isNotNull()).withColumn(
        "name_lower", F.lower("league_name")
    )
    per_snapshot = (
        rows.groupBy(*group, "source_file", "snapshot_at")
        .agg(F.collect_set("league_id").alias("__ids"), F.min(F.struct("item_pos", "league_id")).alias("__first"))
        .filter(F.size("__ids") >= 2)
    )
    return per_snapshot.groupBy(*group).agg(
        F.count_distinct("source_file").alias("snapshots"),
        F.size(F.array_distinct(F.flatten(F.collect_list("__ids")))).cast("long").alias("ids"),
        F.max_by("__first.league_id", F.struct("snapshot_at", "source_file")).alias("first_id"),
    )


def chosen_catalogues(catalogue_raw: DataFrame) -> DataFrame:
    """The accepted catalogue per (country, season): newest fetch, then path, then text.

    ``leagues`` lists the position, id and name of its leagues; documents stay behind.
    """

    def league(item: Column, position: Column) -> Column:
        return F.struct(
            position.alias("item_pos"),
            docs.get(item, "$.league.id", "bigint").alias("league_id"),
            docs.get(item, "$.league.name", "string").alias("matched_name"),
        )

    def accepted(raw: DataFrame) -> DataFrame:
        doc = F.col("doc")
        leagues = F.transform(docs.array_at(doc, "$.response"), league).alias("leagues")
        return gate.accepted(raw).select(*_params(doc), *TEXT_KEY, leagues)

    return top_one(ranked(accepted, catalogue_raw), ["country_param", "season_param"], document_order())


def _first_items(chosen: DataFrame) -> DataFrame:
    items = chosen.select("country_param", "season_param", F.inline("leagues")).filter("matched_name is not null")
    items = items.withColumn("name_lower", F.lower("matched_name"))
    return top_one(items, ["country_param", "season_param", "name_lower"], [F.col("item_pos").asc()])


def _wanted_keys(wanted: DataFrame) -> DataFrame:
    return wanted.select("country", "league_name", "season").distinct().select(
        "country",
        "league_name",
        "season",
        F.col("season").cast("string").alias("__season_text"),
        F.lower("league_name").alias("__name_lower"),
    )


def resolve_leagues(wanted: DataFrame, catalogue_raw: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """League id and catalogue spelling for each distinct wanted league that resolves.

    ``chosen`` may pass in :func:`chosen_catalogues` when the caller already has it.
    """
    firsts = _first_items(chosen if chosen is not None else chosen_catalogues(catalogue_raw))
    keys = _wanted_keys(wanted)
    cond = (
        (keys["country"] == firsts["country_param"])
        & (keys["__season_text"] == firsts["season_param"])
        & (keys["__name_lower"] == firsts["name_lower"])
    )
    return keys.join(firsts, cond).select("country", "league_name", "season", "league_id", "matched_name")


def unresolved_leagues(wanted: DataFrame, catalogue_raw: DataFrame) -> DataFrame:
    """Each distinct wanted league that does not resolve, with the reason."""
    documents = chosen_catalogues(catalogue_raw)
    chosen = documents.select("country_param", "season_param")
    resolved = resolve_leagues(wanted, catalogue_raw, documents)
    keys = _wanted_keys(wanted)
    missing = keys.join(resolved, ["country", "league_name", "season"], "left_anti")
    has_doc = missing.join(
        chosen,
        (missing["country"] == chosen["country_param"]) & (missing["__season_text"] == chosen["season_param"]),
        "left",
    )
    return has_doc.select(
        "country",
        "league_name",
        "season",
        F.when(F.col("country_param").isNull(), F.lit(NO_CATALOGUE)).otherwise(F.lit(NO_MATCH)).alias("reason"),
    )


def require_resolved(wanted: DataFrame, catalogue_raw: DataFrame, examples: int = 20) -> DataFrame:
    """Strict resolution: the resolved leagues, or an error naming the leagues that do not resolve.

    For runs that must stop when a wanted league is unknown.  Only a bounded
    sample of misses is fetched for the message.
    """
    misses = unresolved_leagues(wanted, catalogue_raw)
    sample = misses.limit(examples).collect()
    if sample:
        listed = "; ".join(f"{r['country']}/{r['league_name']}/{r['season']}: {r['reason']}" for r in sample)
        raise ValueError(f"wanted leagues do not resolve: {listed}")
    return resolve_leagues(wanted, catalogue_raw)


def league_slug(name: Column) -> Column:
    """Lower-cased name with every space replaced by ``_``."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def request_manifest(resolved: DataFrame) -> DataFrame:
    """The two feed requests per resolved league and season: standings and completed fixtures."""
    league_text = F.col("league_id").cast("string")
    season_text = F.col("season").cast("string")
    suffix = F.concat(league_slug(F.col("league_name")), F.lit("_season_"), season_text)
    standings = F.struct(
        F.lit("standings").alias("endpoint"),
        F.lit("standings").alias("dataset"),
        F.create_map(F.lit("league"), league_text, F.lit("season"), season_text).alias("params"),
        F.concat(F.lit("standings_"), suffix).alias("file_name"),
    )
    fixtures = F.struct(
        F.lit("fixtures").alias("endpoint"),
        F.lit("fixtures_completed").alias("dataset"),
        F.create_map(
            F.lit("league"), league_text, F.lit("season"), season_text,
            F.lit("status"), F.lit(COMPLETED_STATUS_PARAM),
        ).alias("params"),
        F.concat(F.lit("fixtures_completed_"), suffix).alias("file_name"),
    )
    return resolved.select(
        "country", "league_name", "season", "league_id", F.inline(F.array(standings, fixtures))
    )
