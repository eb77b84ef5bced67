"""Prepare a corpus for training: filter, remove duplicates and benchmark passages, and tokenize.

Each stage takes (spark, documents, folder of tables) and returns the documents that go on. ``run`` writes what a
stage returns to the shared folder and hands it to the next one, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, near_dedup, pieces, quality_classifier, substring_dedup
from touchline.llm.columns import column
from touchline.llm.components import stored
from touchline.llm.queries import PIECE_MODEL, table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, learned on all of them, accepts."""
    scored = quality_classifier.score_quality(docs, quality_classifier.train(docs))
    return scored.where("quality_score >= 0.5").select(*map(column, docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*map(column, docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur earlier; one of which nothing is left goes."""
    found = substring_dedup.remove_repeated_passages(docs)
    left = found.where("n_removed < n_words or n_words = 0")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*map(column, docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, table(spark, root, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document with its piece ids, and whether decoding them gives the text again."""
    found = pieces.encode_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select(*map(column, docs.columns), "piece_ids", F.size("piece_ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("piece encoding", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
