"""The raw tables: one row per loaded snapshot file.

Each of ``standings_raw``, ``fixtures_raw`` and ``league_catalogue_raw`` holds
``source_file`` (landing path), ``snapshot_at`` (fetch time) and ``raw_data`` (the
whole file text).  ``wanted_leagues`` lists the leagues the ingest follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STANDINGS = "standings_raw"
FIXTURES = "fixtures_raw"
CATALOGUE = "league_catalogue_raw"
WANTED = "wanted_leagues"
RAW_TABLES = (STANDINGS, FIXTURES, CATALOGUE)

RAW_COLUMNS = ("source_file", "snapshot_at", "raw_data")
RAW_SCHEMA = "source_file string, snapshot_at timestamp, raw_data string"
WANTED_SCHEMA = "country string, league_name string, season int"


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table (only the three raw columns, so the scan prunes the rest)."""
    return spark.read.parquet(table_path(root, name)).select(*RAW_COLUMNS)


def read_wanted(spark: SparkSession, root: str) -> DataFrame:
    """Scan the wanted-leagues table."""
    return spark.read.parquet(table_path(root, WANTED)).select("country", "league_name", "season")


def read_all_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three raw tables by name."""
    return {name: read_raw(spark, root, name) for name in RAW_TABLES}
