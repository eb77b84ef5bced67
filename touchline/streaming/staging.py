"""Streaming staging: each newly landed snapshot's rows appended to a stored staging table.

Staging is a narrow transformation (parse, flatten, project), so it runs per
micro-batch unchanged and writes through the Parquet file sink, whose commit log
makes the append exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import staging
from touchline.streaming.load import FILES_PER_BATCH
from touchline.streaming.sources import raw_stream, run_to_completion


def stream_staged(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    kind: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
):
    """Stage a raw table's landed files into ``target``; ``kind`` is 'standings' or 'fixtures'."""
    stage = {"standings": staging.stage_standings, "fixtures": staging.stage_fixtures}[kind]
    columns = staging.STANDINGS_COLUMNS if kind == "standings" else staging.FIXTURE_COLUMNS
    staged = stage(raw_stream(spark, source, max_files_per_trigger)).select(*columns)
    writer = staged.writeStream.format("parquet").outputMode("append").option("path", target)
    return run_to_completion(spark, writer, checkpoint)


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """The stored staging table (only files committed by the sink)."""
    return spark.read.parquet(target)
