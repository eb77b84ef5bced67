"""Tables with any column names: dots, blanks and names that a step itself uses."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """The column with exactly this name."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_batches(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], out: StructType | str) -> DataFrame:
    """``DataFrame.mapInArrow``, which by itself takes a dot in a column name for the field of a struct."""
    names = rows.columns

    def named(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return work(batch.rename_columns(names) for batch in batches)

    return rows.toDF(*[f"c{k}" for k in range(len(names))]).mapInArrow(named, out)
