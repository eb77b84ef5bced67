"""Small helpers for models that are fitted on a bounded sample and applied to every row."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minimise(gradients: Callable[[list[np.ndarray]], list[np.ndarray]], weights: list[np.ndarray], steps: int, rate: float) -> list[np.ndarray]:
    """Adam on full gradients, from the given weights."""
    weights = [w.astype(np.float64) for w in weights]
    mean, power = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for k, g in enumerate(gradients(weights)):
            mean[k] += 0.1 * (g - mean[k])
            power[k] += 0.01 * (g * g - power[k])
            weights[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def sample(docs: DataFrame, labels: DataFrame, most: int, id_column: str = "doc_id", text_column: str = "text") -> pa.Table:
    """Texts and labels (text, label) of up to ``most`` documents of each label, chosen by a hash of their ids.

    ``labels`` has the id and ``label``, of which there must be few different ones. Only the chosen ids are sent to the tasks, so no text is shuffled.
    """
    kinds = [row.label for row in labels.select("label").where("label is not null").distinct().collect()]
    order = [F.xxhash64(id_column), F.col(id_column)]
    chosen = [labels.where(F.col("label") == kind).select(id_column, "label").orderBy(*order).limit(most) for kind in kinds]
    chosen = reduce(DataFrame.unionByName, chosen or [labels.select(id_column, "label").limit(0)])
    texts = docs.select(id_column, F.col(text_column).alias("text")).where("text is not null")
    table = texts.join(F.broadcast(chosen), id_column).select(id_column, "text", "label").toArrow()
    return table.sort_by([(id_column, "ascending"), ("text", "ascending")]).select(["text", "label"])
