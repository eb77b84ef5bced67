"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps never recompute it."""
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b: long), the smallest node reachable from it, as (node, root).

    Each round links every node's larger neighbours to its smallest neighbour, then every node and its
    smaller neighbours to the smallest of them. Minima are combined before they are shuffled, so a node
    with very many edges costs no task more than its share. Rounds end when no edge changes; each is
    stored in the shared folder.
    """
    both = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(both, "links"), None
    while True:
        pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(small.unionByName(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return roots.unionByName(tops)
