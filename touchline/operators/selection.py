"""Deterministic "keep one row per key" selection.

Feed data repeats itself: the same file is loaded twice, a file is re-fetched
unchanged, two fetches land in the same second under one path.  Every reduction
to one row per key therefore ends its ordering with the same lineage tie-break:

    newest snapshot_at, then greatest source_file, then lowest item_pos,
    then the greatest raw document text.

Carrying the document text on every flattened row would multiply its size by the
number of items per document, so flattened rows carry a hash of it.  Texts are
fetched and compared only where rows show that one path holds different ones;
their ranks meet the flattened rows by that hash.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.workspace import new_run_dir

TEXT_RANK = "text_rank"
TEXT_HASH = "text_hash"
#: What a text is known by once it no longer travels with its rows.
TEXT_KEY = ["source_file", "snapshot_at", TEXT_HASH]


def lineage_order() -> list[Column]:
    """The lineage tie-break, newest copy first."""
    return [
        F.col("snapshot_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("item_pos").asc_nulls_last(),
        F.col(TEXT_RANK).asc_nulls_last(),
    ]


def document_order() -> list[Column]:
    """The lineage tie-break for whole documents (no item position)."""
    return [
        F.col("snapshot_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col(TEXT_RANK).asc_nulls_last(),
    ]


def newest_copy_key() -> Column:
    """A struct whose maximum is the row that :func:`lineage_order` puts first.

    For ``max_by`` inside an aggregation: newest snapshot_at, greatest
    source_file, lowest item_pos, lowest text_rank (greatest text).
    """
    return F.struct(
        F.col("snapshot_at"),
        F.col("source_file"),
        (-F.col("item_pos")).alias("neg_item_pos"),
        (-F.col(TEXT_RANK)).alias("neg_text_rank"),
    )


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; NULL keys form one group.

    Written as ``row_number() = 1`` so that Spark plans a partial window group
    limit before the shuffle: a hot key is cut to one row per input partition on
    the map side and cannot overload a reducer.
    """
    rn = "__rn"
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(window)).filter(F.col(rn) == 1).drop(rn)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a fresh folder and read it back, so that no later step computes it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_hash(raw: DataFrame) -> DataFrame:
    """Add ``text_hash``, the SHA-256 of each raw row's text, if it isn't there."""
    return raw if TEXT_HASH in raw.columns else raw.withColumn(TEXT_HASH, F.sha2(F.col("raw_data"), 256))


def text_ranked(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``text_rank`` (1: greatest) to stored rows that carry the columns of ``TEXT_KEY``.

    Only texts that share path and fetch time with a different one need a rank.
    The rows themselves tell which these are; ``raw`` is read for them alone, and
    not at all when there are none.
    """
    path = TEXT_KEY[:2]
    work = new_run_dir(raw.sparkSession, "text-rank")
    shared = rows.groupBy(*path).agg(F.min(TEXT_HASH).alias("__least"), F.max(TEXT_HASH).alias("__greatest"))
    shared = stored(shared.filter("__least != __greatest").select(*path), f"{work}/shared-paths")
    if shared.isEmpty():
        return rows.withColumn(TEXT_RANK, F.lit(1))
    texts = with_text_hash(raw.join(shared, path, "left_semi")).select(*TEXT_KEY, "raw_data").dropDuplicates(TEXT_KEY)
    rank = F.row_number().over(Window.partitionBy(*path).orderBy(F.col("raw_data").desc()))
    ranks = stored(texts.select(*TEXT_KEY, rank.alias(TEXT_RANK)), f"{work}/ranks")
    joined = rows.join(ranks, TEXT_KEY, "left")
    return joined.select(*rows.columns, F.coalesce(TEXT_RANK, F.lit(1)).alias(TEXT_RANK))


def ranked(flatten: Callable[[DataFrame], DataFrame], raw: DataFrame) -> DataFrame:
    """The rows that ``flatten`` makes of ``raw``, with ``text_hash`` and ``text_rank``.

    ``flatten`` passes ``source_file``, ``snapshot_at`` and ``text_hash`` on. Its
    narrow rows are stored in the run folder, so the documents are read and parsed
    once, however many steps of a plan use the rows.
    """
    rows = flatten(with_text_hash(raw))
    return text_ranked(stored(rows, f"{new_run_dir(raw.sparkSession, 'flattened')}/rows"), raw)
