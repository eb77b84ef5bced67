"""Previews of unplayed fixtures, and predictions of played ones from what was known before kick-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators import fixtures as fx
from touchline.operators import marts
from touchline.operators.selection import top_one
from touchline.operators.standings import latest_per_team_order
from touchline.operators.timeline import known_before

# Results shown as a team's form.
LAST_RESULTS = 5

PREVIEW_FIELDS = ["fixture_id", "fixture_date", "competition_name", "home_team_id", "home_team_name",
                  "away_team_id", "away_team_name"]


def results(latest: DataFrame) -> DataFrame:
    """Completed fixtures with both goals, two different teams and a date."""
    known = [F.col(c).isNotNull() for c in ("fixture_date", "home_goals", "away_goals")]
    rows = fx.completed(latest).filter(F.col("home_team_id") != F.col("away_team_id"))
    for condition in known:
        rows = rows.filter(condition)
    return rows


def _sides(rows: DataFrame, values: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Two rows per match, one for each team; ``values`` gives each column as seen by the home and the away team."""
    shared = ["fixture_id", "fixture_date"]
    sides = [
        F.struct(F.lit(name).alias("side"), F.col(f"{name}_team_id").alias("team_id"),
                 *[pair[k].alias(column) for column, pair in values.items()])
        for k, name in enumerate(("home", "away"))
    ]
    return rows.select(*shared, F.inline(F.array(*sides)))


def form_before(previewed: DataFrame, played: DataFrame) -> DataFrame:
    """Per previewed match: both teams' last results as letters, newest first, and full days since the latest."""
    home, away = F.col("home_goals"), F.col("away_goals")
    letters = [F.when(a > b, "W").when(a < b, "L").otherwise("D") for a, b in ((home, away), (away, home))]
    own = _sides(played, {"letter": tuple(letters)}).drop("side")
    last = Window.partitionBy("team_id").orderBy("fixture_date", "fixture_id").rowsBetween(1 - LAST_RESULTS, 0)
    newest_first = F.array_join(F.reverse(F.collect_list("letter").over(last)), "")
    fact = F.struct("fixture_date", "fixture_id", newest_first.alias("form"))
    facts = own.select("team_id", "fixture_date", fact.alias("result"))
    asked = _sides(previewed, {}).filter(F.col("team_id").isNotNull())
    found = known_before(asked, facts, ["team_id"], "fixture_date", {"latest": F.max("result")})
    days = F.floor((F.unix_micros("fixture_date") - F.unix_micros("latest.fixture_date")) / F.lit(86_400_000_000))
    found = found.withColumn("rest_days", days.cast("bigint"))

    def of(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    return found.groupBy("fixture_id").agg(
        of("home", "latest.form").alias("home_last5"),
        of("away", "latest.form").alias("away_last5"),
        of("home", "rest_days").alias("home_rest_days"),
        of("away", "rest_days").alias("away_rest_days"),
    )


def _pair(rows: DataFrame) -> DataFrame:
    home, away = F.col("home_team_id"), F.col("away_team_id")
    return rows.withColumns({"low": F.least(home, away), "high": F.greatest(home, away), "home_is_low": home < away})


def meetings_before(previewed: DataFrame, played: DataFrame) -> DataFrame:
    """Per previewed match: how its two teams' earlier matches ended, at either venue."""
    gap = F.col("home_goals") - F.col("away_goals")
    facts = _pair(played).select(
        "low", "high", "fixture_date", F.col("fixture_date").alias("met_at"),
        F.when(F.col("home_is_low"), F.signum(gap)).otherwise(-F.signum(gap)).alias("low_result"),
    )
    both = F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
    asked = _pair(previewed.filter(both)).select("low", "high", "fixture_date", "fixture_id", "home_is_low")
    found = known_before(asked, facts, ["low", "high"], "fixture_date", {
        "meetings": F.count("met_at"),
        "low_wins": F.count_if(F.col("low_result") > 0),
        "draws": F.count_if(F.col("low_result") == 0),
        "high_wins": F.count_if(F.col("low_result") < 0),
        "last_meeting_at": F.max("met_at"),
    })
    low, high = F.col("low_wins"), F.col("high_wins")
    return found.select(
        "fixture_id", "meetings",
        F.when(F.col("home_is_low"), low).otherwise(high).alias("home_team_wins"),
        "draws",
        F.when(F.col("home_is_low"), high).otherwise(low).alias("away_team_wins"),
        "last_meeting_at",
    )


def match_preview(latest: DataFrame) -> DataFrame:
    """Every unplayed fixture with both teams' form, rest days and record against each other.

    Only results strictly before the previewed kick-off count, from any
    competition. A team without an id has no results.
    """
    previewed = latest.filter(F.col("status_short").isin(fx.UNPLAYED) & F.col("fixture_date").isNotNull())
    played = results(latest)
    rows = previewed.select(*PREVIEW_FIELDS)
    rows = rows.join(form_before(previewed, played), "fixture_id", "left")
    rows = rows.join(meetings_before(previewed, played), "fixture_id", "left")
    counts = ["meetings", "home_team_wins", "draws", "away_team_wins"]
    return rows.fillna("", ["home_last5", "away_last5"]).fillna(0, counts).select(
        *PREVIEW_FIELDS, "home_last5", "away_last5", "home_rest_days", "away_rest_days", *counts, "last_meeting_at"
    )


def pre_match_features(latest: DataFrame, standings: DataFrame) -> DataFrame:
    """Each completed fixture with the features known before its kick-off, and how it ended (``actual``).

    A team's known standing is its best row by the order of ``latest_per_team``
    among those updated strictly before kick-off. A standing that arrives later
    never changes a row.
    """
    known = standings.filter(F.col("team_id").isNotNull() & F.col("updated_at").isNotNull())
    best = top_one(known, ["team_id", "updated_at"], latest_per_team_order())
    standing = F.struct("updated_at", *marts.STANDING_VALUES)
    facts = best.select("team_id", F.col("updated_at").alias("fixture_date"), standing.alias("standing"))
    played = fx.completed(latest)
    for column in ("fixture_date", "home_goals", "away_goals"):
        played = played.filter(F.col(column).isNotNull())
    asked = _sides(played, {}).filter(F.col("team_id").isNotNull())
    found = known_before(asked, facts, ["team_id"], "fixture_date", {"known": F.max("standing")})
    teams = found.groupBy("fixture_id").agg(*[
        F.max(F.when(F.col("side") == side, F.col("known"))).alias(side[0]) for side in ("home", "away")
    ])
    rows = played.join(teams, "fixture_id", "left").withColumns({
        f"{side}_{value}": F.col(f"{side}.{value}") for side in "ha" for value in ("updated_at", *marts.STANDING_VALUES)
    })
    home, away = F.col("home_goals"), F.col("away_goals")
    actual = F.when(home > away, "HOME").when(home < away, "AWAY").otherwise("DRAW")
    return marts.with_features(rows).withColumn("actual", actual)


def pre_match_predictions(latest: DataFrame, standings: DataFrame) -> DataFrame:
    """Each completed fixture's prediction from ``pre_match_features``, next to its result."""
    return marts.add_indices(pre_match_features(latest, standings)).select(
        "fixture_id", "league_id", "season", "fixture_date", "home_team_id", "away_team_id",
        F.col("h_updated_at").alias("home_updated_at"), F.col("a_updated_at").alias("away_updated_at"),
        "home_win_index", "draw_index", "away_win_index", "suggested_pick",
        "actual", (F.col("suggested_pick") == F.col("actual")).alias("correct"),
    )
