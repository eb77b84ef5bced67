"""Where jobs that write (archives, marts, streaming state) keep their files.

Files go under the session's ``spark.checkpoint.dir`` -- on a cluster a shared,
fault-tolerant folder -- in a fresh sub-folder per run, so runs never collide and
nothing outside the run's own folder is touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Text of feed documents that one task sorts or writes, in bytes.
TEXT_PER_TASK = 256_000_000
# Feed documents shrink to about a thirtieth in Parquet files, so a task reads few bytes of them.
TEXT_SCANS = {"spark.sql.files.maxPartitionBytes": "16m"}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when the session names none."""
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a Connect session has no SparkContext
            root = None
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a shared folder for job outputs and streaming state")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/touchline/{job}-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the steps that run inside; the earlier values come back afterwards."""
    earlier = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)


def text_parts(size: int | None) -> int:
    """Into how many partitions ``size`` bytes of text are dealt, so that a task's share doesn't grow with them."""
    return (size or 0) // TEXT_PER_TASK + 1


_RESULTS = "source string, path string, made_at timestamp"


def _results(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_root(spark)}/touchline/results/{kind}"


def record_result(spark: SparkSession, kind: str, source: str, path: str) -> None:
    """Note that ``path`` now holds what was made of the tables in ``source``; later sessions find it again."""
    row = spark.range(1).select(F.lit(source).alias("source"), F.lit(path).alias("path"), F.current_timestamp().alias("made_at"))
    row.write.mode("append").parquet(_results(spark, kind))


def current_result(spark: SparkSession, kind: str, source: str) -> str | None:
    """Where the newest result of this kind for the tables in ``source`` lies, if there is one."""
    try:
        made = spark.read.schema(_RESULTS).parquet(_results(spark, kind))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return made.filter(F.col("source") == source).agg(F.max_by("path", "made_at")).first()[0]
