"""Home / draw / away outcome model from pre-match standings.

Features of a match use only standings updated strictly before kick-off: an
as-of lookup per team, written as one window over the union of the team's
standings updates and the kick-off times asked about (``last`` non-null value
up to the current row), so no pairwise join is formed.  The model is Spark ML's
multinomial logistic regression, trained across the cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arithmetic import ratio
from touchline.operators.fixtures import COMPLETED, MATCH_KEY
from touchline.operators.selection import top_one

LABELS = ["HOME", "DRAW", "AWAY"]
SIDE_FEATURES = ["ppg", "gdpg", "venue_rate", "form_ppg", "long_ppg", "long_gdpg", "played", "known"]
DIFFS = ["ppg", "gdpg", "venue_rate", "form_ppg", "long_ppg", "long_gdpg"]
FEATURES = ["home_known", "away_known"] + [f"diff_{c}" for c in DIFFS]


def _form_ppg(form: Column) -> Column:
    """Points per game over the form string (W=3, D=1, L=0); 0 when empty."""
    wins = F.length(form) - F.length(F.replace(form, F.lit("W"), F.lit("")))
    draws = F.length(form) - F.length(F.replace(form, F.lit("D"), F.lit("")))
    return F.coalesce((3 * wins + draws) / F.nullif(F.length(form), F.lit(0)), F.lit(0.0))


def team_states(standings: DataFrame) -> DataFrame:
    """One state per (team, feed update): the numbers a feature can use from that instant on."""
    rows = standings.filter(F.col("team_id").isNotNull() & F.col("updated_at").isNotNull())
    one = top_one(
        rows,
        ["team_id", "updated_at"],
        [F.col("played").desc_nulls_last(), F.col("league_id").asc(), F.col("season").asc(),
         F.col("snapshot_at").desc(), F.col("source_file").desc(), F.col("item_pos").asc()],
    )
    venue_games_home = F.col("home_wins") + F.col("home_draws") + F.col("home_losses")
    venue_games_away = F.col("away_wins") + F.col("away_draws") + F.col("away_losses")
    ppg = F.coalesce(ratio(F.col("points"), F.col("played")), F.lit(0)).cast("double")
    gdpg = F.coalesce(ratio(F.col("goals_diff"), F.col("played")), F.lit(0)).cast("double")
    # Long-run strength: points and goal difference per game over all of the team's updates so far,
    # weighted by games played, so the noisy first weeks of a season count little.
    history = Window.partitionBy("team_id").orderBy("updated_at").rowsBetween(Window.unboundedPreceding, 0)
    return one.select(
        "team_id",
        F.col("updated_at").alias("t"),
        F.struct(
            ppg.alias("ppg"),
            gdpg.alias("gdpg"),
            F.coalesce(ratio(F.col("home_wins"), venue_games_home), F.lit(0)).cast("double").alias("home_rate"),
            F.coalesce(ratio(F.col("away_wins"), venue_games_away), F.lit(0)).cast("double").alias("away_rate"),
            _form_ppg(F.col("form")).cast("double").alias("form_ppg"),
            (F.sum(F.coalesce(F.col("points"), F.lit(0))).over(history)
             / F.greatest(F.sum(F.coalesce(F.col("played"), F.lit(0))).over(history), F.lit(1))).cast("double")
            .alias("long_ppg"),
            (F.sum(F.coalesce(F.col("goals_diff"), F.lit(0))).over(history)
             / F.greatest(F.sum(F.coalesce(F.col("played"), F.lit(0))).over(history), F.lit(1))).cast("double")
            .alias("long_gdpg"),
            F.coalesce(F.col("played"), F.lit(0)).cast("double").alias("played"),
        ).alias("state"),
    )


def states_before(standings: DataFrame, asks: DataFrame) -> DataFrame:
    """For each (team_id, kick_off) asked, the team's latest state updated strictly before it.

    Standings updates and questions are merged into one time line per team; at
    equal instants questions sort first, so an update at kick-off is not used.
    """
    states = team_states(standings).select("team_id", "t", F.lit(1).alias("kind"), "state")
    questions = asks.select(
        "team_id", F.col("kick_off").alias("t"), F.lit(0).alias("kind"),
        F.lit(None).cast(states.schema["state"].dataType).alias("state"),
    ).distinct()
    line = Window.partitionBy("team_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        states.unionByName(questions)
        .withColumn("known_state", F.last("state", ignorenulls=True).over(line))
        .filter(F.col("kind") == 0)
        .select("team_id", F.col("t").alias("kick_off"), "known_state")
    )


def match_features(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Pre-match features for matches with ``fixture_date``, ``home_team_id`` and ``away_team_id``."""
    asks = matches.select(F.col("home_team_id").alias("team_id"), F.col("fixture_date").alias("kick_off")).unionByName(
        matches.select(F.col("away_team_id").alias("team_id"), F.col("fixture_date").alias("kick_off"))
    ).filter(F.col("team_id").isNotNull() & F.col("kick_off").isNotNull())
    known = states_before(standings, asks)
    home = known.select(F.col("team_id").alias("__h_id"), F.col("kick_off").alias("__h_t"), F.col("known_state").alias("__h"))
    away = known.select(F.col("team_id").alias("__a_id"), F.col("kick_off").alias("__a_t"), F.col("known_state").alias("__a"))
    joined = matches.join(
        home, (matches["home_team_id"] == home["__h_id"]) & (matches["fixture_date"] == home["__h_t"]), "left"
    ).join(away, (matches["away_team_id"] == away["__a_id"]) & (matches["fixture_date"] == away["__a_t"]), "left")

    def side(prefix: str, state: str, venue: str) -> list[Column]:
        s = F.col(state)
        return [
            F.coalesce(s["ppg"], F.lit(0.0)).alias(f"{prefix}_ppg"),
            F.coalesce(s["gdpg"], F.lit(0.0)).alias(f"{prefix}_gdpg"),
            F.coalesce(s[venue], F.lit(0.0)).alias(f"{prefix}_venue_rate"),
            F.coalesce(s["form_ppg"], F.lit(0.0)).alias(f"{prefix}_form_ppg"),
            F.coalesce(s["long_ppg"], F.lit(0.0)).alias(f"{prefix}_long_ppg"),
            F.coalesce(s["long_gdpg"], F.lit(0.0)).alias(f"{prefix}_long_gdpg"),
            F.log1p(F.coalesce(s["played"], F.lit(0.0))).alias(f"{prefix}_played"),
            F.when(s.isNull(), 0.0).otherwise(1.0).alias(f"{prefix}_known"),
        ]

    out = joined.select(*matches.columns, *side("home", "__h", "home_rate"), *side("away", "__a", "away_rate"))
    for name in DIFFS:
        out = out.withColumn(f"diff_{name}", F.col(f"home_{name}") - F.col(f"away_{name}"))
    return out


def labelled_examples(latest: DataFrame, standings: DataFrame) -> DataFrame:
    """Completed fixtures with a result label (0 HOME, 1 DRAW, 2 AWAY) and pre-match features."""
    done = latest.filter(
        F.col("status_short").isin(COMPLETED)
        & F.col("fixture_date").isNotNull()
        & F.col("home_goals").isNotNull()
        & F.col("away_goals").isNotNull()
    ).select(
        "fixture_id", "fixture_date", "home_team_id", "away_team_id",
        F.when(F.col("home_goals") > F.col("away_goals"), 0.0)
        .when(F.col("home_goals") == F.col("away_goals"), 1.0)
        .otherwise(2.0)
        .alias("label"),
    )
    return match_features(done, standings)


def train(examples: DataFrame) -> PipelineModel:
    """Fit the multinomial model (standardised features, L2 penalty)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(
        family="multinomial", regParam=0.1, elasticNetParam=0.0, maxIter=100, standardization=True
    )
    return Pipeline(stages=[assembler, model]).fit(examples)


def _chance(label: int) -> Column:
    return F.coalesce(F.get("__p", F.lit(label)), F.lit(0.0))


def probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with p_home, p_draw, p_away (they sum to 1); a result that the training data lacks has probability 0."""
    scored = model.transform(rows).withColumn("__p", vector_to_array("probability"))
    return scored.select(
        *rows.columns,
        _chance(0).alias("p_home"),
        _chance(1).alias("p_draw"),
        _chance(2).alias("p_away"),
    )


def evaluate(model: PipelineModel, examples: DataFrame, split_at: datetime) -> DataFrame:
    """Per split: examples, baseline log loss (train label shares), model log loss and accuracy."""
    split = F.when(F.col("fixture_date") < F.lit(split_at), "train").otherwise("test")
    scored = probabilities(model, examples).withColumn("split", split)
    # Train label shares: three numbers, the whole "baseline model".
    shares = scored.filter(F.col("split") == "train").agg(
        *[F.avg((F.col("label") == i).cast("double")).alias(f"share{i}") for i in range(3)]
    ).first()
    prior = [float(shares[f"share{i}"] or 0.0) for i in range(3)]
    label = F.col("label")
    p_label = F.when(label == 0, F.col("p_home")).when(label == 1, F.col("p_draw")).otherwise(F.col("p_away"))
    prior_label = F.when(label == 0, F.lit(prior[0])).when(label == 1, F.lit(prior[1])).otherwise(F.lit(prior[2]))
    best = F.when((F.col("p_home") >= F.col("p_draw")) & (F.col("p_home") >= F.col("p_away")), 0.0).when(
        F.col("p_draw") >= F.col("p_away"), 1.0
    ).otherwise(2.0)
    eps = F.lit(1e-15)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.avg(-F.log(F.greatest(prior_label, eps))).alias("baseline_log_loss"),
        F.avg(-F.log(F.greatest(p_label, eps))).alias("log_loss"),
        F.avg((best == label).cast("double")).alias("accuracy"),
    )


def score_unplayed(model: PipelineModel, unplayed: DataFrame, standings: DataFrame) -> DataFrame:
    """Outcome probabilities for distinct unplayed matches."""
    features = match_features(unplayed, standings)
    return probabilities(model, features).select(*MATCH_KEY, "p_home", "p_draw", "p_away")
