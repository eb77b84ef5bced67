"""Latest standing per team and latest state per fixture, kept up to date by a stream.

Each micro-batch reduces its own rows to one per key and writes those to a partition of its own; a batch repeated after
a stop overwrites its earlier attempt. Reading takes the first row per key over all batches, under the same total order as
the batch reports (``latest_per_team``, ``fixture_latest_state``), so files that arrive late never displace a better row.

The order ends in the document text. Rows keep only a hash of it, and the texts that they name are stored once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import staging
from touchline.operators.selection import TEXT_HASH, TEXT_KEY, lineage_order, ranked, text_ranked, top_one, with_text_hash
from touchline.operators.standings import latest_per_team_order
from touchline.sources.raw import RAW_COLUMNS, RAW_SCHEMA
from touchline.streaming.load import FILES_PER_BATCH
from touchline.streaming.sources import raw_stream, run_to_completion

TEAM_COLUMNS = [
    "team_id", "league_id", "season", "competition_name", "team_name", "points", "played", "goals_diff",
    "home_wins", "home_draws", "home_losses", "away_wins", "away_draws", "away_losses", "form",
    "updated_at", "source_file", "snapshot_at", "item_pos",
]
FIXTURE_COLUMNS = [
    "fixture_id", "league_id", "season", "fixture_date", "status_short", "home_team_id", "home_team_name",
    "away_team_id", "away_team_name", "home_goals", "away_goals", "competition_name",
    "source_file", "snapshot_at", "item_pos",
]


# For each kind: how documents are staged, the key, the columns kept and the order whose first row counts.
KINDS = {
    "team": (staging.stage_standings, "team_id", TEAM_COLUMNS, latest_per_team_order),
    "fixture": (staging.stage_fixtures, "fixture_id", FIXTURE_COLUMNS, lineage_order),
}


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _write_batch(spark: SparkSession, state: str, kind: str):
    """Write a batch's first row per key to ``rows`` and the texts that these rows name to ``texts``."""
    stage, key, columns, order = KINDS[kind]

    def write(batch: DataFrame, batch_id: int) -> None:
        raw = with_text_hash(batch.select(*RAW_COLUMNS))
        staged = ranked(stage, raw)
        if kind == "fixture":
            staged = staged.filter(F.col(key).isNotNull())
        _write(top_one(staged, [key], order()).select(*columns, TEXT_HASH), f"{state}/rows", batch_id)
        named = spark.read.parquet(f"{state}/rows").filter(F.col("batch_id") == batch_id).select(*TEXT_KEY).distinct()
        _write(raw.join(named, TEXT_KEY, "left_semi").dropDuplicates(TEXT_KEY), f"{state}/texts", batch_id)

    return write


def _create(spark: SparkSession, state: str, kind: str) -> None:
    """Make both tables readable before the first batch."""
    stage, _, columns, _ = KINDS[kind]
    none = with_text_hash(spark.createDataFrame([], RAW_SCHEMA))
    for name, df in (("rows", stage(none).select(*columns, TEXT_HASH)), ("texts", none)):
        df.withColumn("batch_id", F.lit(0).cast("long")).write.mode("append").partitionBy("batch_id").parquet(f"{state}/{name}")


def stream_upsert(
    spark: SparkSession, source: str, state: str, checkpoint: str, kind: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
):
    """Bring the table at ``state`` up to date with a raw table's landed files; ``kind`` is 'team' or 'fixture'."""
    _create(spark, state, kind)
    stream = raw_stream(spark, source, max_files_per_trigger)
    return run_to_completion(spark, stream.writeStream.foreachBatch(_write_batch(spark, state, kind)), checkpoint)


def current(spark: SparkSession, state: str, kind: str) -> DataFrame:
    """The first row per key over all batches."""
    stage, key, columns, order = KINDS[kind]
    none = with_text_hash(spark.createDataFrame([], RAW_SCHEMA))
    schema = stage(none).select(*columns, TEXT_HASH).schema.add("batch_id", "long")
    rows = spark.read.schema(schema).parquet(f"{state}/rows")
    texts = spark.read.schema(none.schema.add("batch_id", "long")).parquet(f"{state}/texts")
    return top_one(text_ranked(rows, texts), [key], order()).select(*columns)
