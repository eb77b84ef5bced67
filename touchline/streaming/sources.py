"""Streaming sources: raw tables read as streams of landed Parquet or JSON files."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.raw import RAW_SCHEMA
from touchline.sources.snapshots import located
from touchline.sources.workspace import settings

# A batch lists its files in this many tasks; one task per file would send the driver ten times as much.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}


def as_glob(path: str) -> str:
    """The same location written as a glob pattern (last character in brackets).

    The file stream source treats a plain path as the partition base folder,
    which must be a directory; a glob lifts that restriction, so one landed file
    and a folder of landed files can both be streamed.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table's landed files (one file or a folder) as a stream; schema fixed, never inferred."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def json_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of JSON snapshot files, or an archive of them, as a stream of raw rows."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return located(reader.text(path, wholetext=True), path)


def tagged_raw_streams(
    spark: SparkSession,
    paths: Mapping[str, str],
    max_files_per_trigger: int | None = None,
    read: Callable[[SparkSession, str, int | None], DataFrame] = raw_stream,
) -> DataFrame:
    """Several raw tables as one stream with a ``table_name`` column."""
    parts = [
        read(spark, path, max_files_per_trigger).select(F.lit(name).alias("table_name"), "*")
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_to_completion(spark: SparkSession, writer, checkpoint: str, available_now: bool = True):
    """Start a stream writer with a checkpoint, process what is available, and wait."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with settings(spark, LISTING):
        query = writer.start()
        query.awaitTermination()
    return query
