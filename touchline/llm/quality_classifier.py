"""A quality classifier that needs no labels: heuristics vote, a model learns from their weighted votes.

1. Several heuristics look at each document and vote good, bad or nothing.
2. Expectation-maximisation over the counts of all vote patterns estimates how accurate each heuristic is for
   good documents and for kinds of bad ones, and with that the probability that a document with given votes is good.
3. A linear scorer on hashed features learns these probabilities from a sample. It sees more of the text than the
   heuristics and also scores documents on which they are silent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import stored
from touchline.llm.training import minimise, sample
from touchline.llm.words import grams, mix, slices, split_words

#: Measures of a document, and the limits up to which they speak for it and from which on against it.
LIMITS = {
    "symbols per word": (0.05, 0.4),  # of # * $ % & | < > = ^ ~
    "share of capitals": (0.15, 0.4),
    "share of words like the one before": (0.04, 0.2),
    "exclamation marks per word": (0.1, 0.5),
    "share of repeated runs of five words": (0.3, 0.6),
    "characters per word": (12.0, 20.0),
}
#: The largest share of good documents that a heuristic is taken to reject.
WRONG = 0.01
DIMENSIONS = 1024
#: Documents of each likelier class from which the scorer learns.
SAMPLE = 2500
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>=^~"))
_UPPER, _LOWER = (np.isin(np.arange(256), list(range(a, a + 26))) for a in (65, 97))
#: Characters by kind: letters, capitals, digits, other alphabets and white space; punctuation as it is.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[_UPPER], _SHAPE[_LOWER], _SHAPE[48:58], _SHAPE[128:], _SHAPE[:33] = 65, 97, 48, 97, 32


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Whether a character of a script that sets no spaces between words begins at each byte of a UTF-8 text.

    These are the Chinese and Japanese scripts (U+3000 to U+9FFF), Thai, Lao, Burmese and Khmer.
    """
    after = np.roll(data, -1)
    thai = (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
    burmese = (data == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after >= 0x9E) & (after <= 0x9F))
    return (data >= 0xE3) & (data <= 0xE9) | thai | burmese


def _measured(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The measures of LIMITS, a row for each text (NaN: too short to tell), and the features of the scorer."""
    words = split_words(texts)
    count, n = len(texts), np.diff(words.bounds)
    owner = np.repeat(np.arange(count), np.diff(words.offsets))
    doc = np.repeat(np.arange(count), n)

    def total(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of[flags], minlength=count)

    # Where words aren't set apart by spaces, two characters count as one.
    some = np.maximum(np.maximum(1, n), total(_unspaced(words.data), owner) / 2)
    capitals, small = total(_UPPER[words.data], owner), total(_LOWER[words.data], owner)
    same = np.zeros(len(doc), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    at = np.flatnonzero(words.windows(5))
    runs = mix(grams(words.hashes, 5)[at] + doc[at].astype(np.uint64))
    distinct = np.bincount(doc[at][np.unique(runs, return_index=True)[1]], minlength=count)
    all_runs = np.bincount(doc[at], minlength=count)
    before = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])  # characters before each byte
    characters = np.bincount(doc, before[words.ends] - before[words.starts], minlength=count)
    measures = np.stack(
        [
            total(_SYMBOL[words.data], owner) / some,
            capitals / np.maximum(1, capitals + small),
            np.bincount(doc[same], minlength=count) / some,
            total(words.data == 33, owner) / some,
            np.where(all_runs > 0, 1 - distinct / np.maximum(1, all_runs), np.nan),
            characters / some,
        ],
        axis=1,
    )
    shape = _SHAPE[words.data]
    runs = shape.copy()
    for k in (1, 2):
        runs[k:] = runs[k:] * np.uint64(257) + shape[:-k]
    slot = (mix(runs) % np.uint64(DIMENSIONS)).astype(np.int64)
    features = np.bincount(owner * DIMENSIONS + slot, minlength=count * DIMENSIONS).reshape(count, DIMENSIONS)
    features = features / np.maximum(1, np.diff(words.offsets))[:, None]
    # The measures count as well, each by the tenth of its range that it falls into; the first if it can't tell.
    tenth = np.nan_to_num(np.minimum(9, measures / [high for _, high in LIMITS.values()] * 5)).astype(np.uint64)
    slot = (mix(tenth + np.arange(1, len(LIMITS) + 1, dtype=np.uint64) * np.uint64(1000)) % np.uint64(DIMENSIONS)).astype(np.int64)
    np.add.at(features, (np.arange(count)[:, None], slot), 0.2)
    return measures, np.sqrt(features).astype(np.float32)


def _votes(measures: np.ndarray) -> np.ndarray:
    """1: good, 2: bad, 0: no vote."""
    low, high = np.array(list(LIMITS.values())).T
    return np.where(measures >= high, 2, (measures <= low).astype(int))


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability that documents with each pattern of votes are good.

    Expectation-maximisation over good documents and as many kinds of bad ones as there are heuristics: a heuristic
    has a chance of each vote for each kind, and errs independently of the others within a kind. Kinds start from
    the documents that one heuristic rejects. A heuristic is taken to reject at most WRONG of the good documents.
    """
    votes = np.eye(3)[patterns]  # pattern, heuristic, vote
    rejected = votes[:, :, 2]
    none = (rejected.sum(axis=1, keepdims=True) == 0).astype(float)
    kinds = np.concatenate([0.05 + 0.9 * none, rejected + 0.01], axis=1)
    for _ in range(steps):
        kinds /= kinds.sum(axis=1, keepdims=True)
        weight = kinds * counts[:, None]
        chance = np.einsum("pk,phv->khv", weight, votes) + 0.1
        chance /= chance.sum(axis=2, keepdims=True)
        chance[0, :, 2] = np.minimum(chance[0, :, 2], WRONG)
        logs = np.log(weight.sum(axis=0) + 0.1) + np.einsum("phv,khv->pk", votes, np.log(chance))
        kinds = np.exp(logs - logs.max(axis=1, keepdims=True))
    return kinds[:, 0] / kinds.sum(axis=1)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -50, 50)))


def train(docs: DataFrame, most: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Weigh the votes over all of ``docs`` and fit the scorer on up to ``most`` documents of each likelier class."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                pattern = _votes(_measured(part["text"])[0]) @ (3 ** np.arange(len(LIMITS)))
                yield pa.record_batch([part["doc_id"], pa.array(pattern)], names=["doc_id", "pattern"])

    kind = docs.schema[id_column].dataType.simpleString()
    voted = rows.where(r"text rlike '[^\\x20\\x09-\\x0D]'").mapInArrow(vote, f"doc_id {kind}, pattern long")
    voted = stored(voted, "votes")
    # There are at most 3 ** 6 patterns.
    found = voted.groupBy("pattern").agg(F.count("*").alias("n")).toArrow()
    codes, counts = found["pattern"].to_numpy(), found["n"].to_numpy()
    if not len(codes):
        return QualityModel(np.zeros(DIMENSIONS), 0.0)
    good = estimate(codes[:, None] // 3 ** np.arange(len(LIMITS)) % 3, counts)
    likely = [int(code) for code, p in zip(codes, good, strict=True) if p >= 0.5]
    table = sample(rows, voted.select("doc_id", F.when(F.col("pattern").isin(likely), F.lit(1)).otherwise(0).alias("label")), most)
    features = np.concatenate([_measured(part["text"])[1] for part in slices(table, "text")])
    target = np.concatenate([_votes(_measured(part["text"])[0]) for part in slices(table, "text")]) @ (3 ** np.arange(len(LIMITS)))
    order = np.argsort(codes)
    target = good[order][np.searchsorted(codes[order], target)]

    def gradients(weights: list[np.ndarray]) -> list[np.ndarray]:
        w, bias = weights
        error = (1 / (1 + np.exp(-np.clip(features @ w + bias[0], -50, 50))) - target) / len(target)
        return [features.T @ error + 1e-5 * w, np.array([error.sum()])]

    w, bias = minimise(gradients, [np.zeros(DIMENSIONS), np.zeros(1)], 300, 0.1)
    return QualityModel(w, float(bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to each row; it replaces a column of that name.

    A null text or one without words scores 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = pa.table({"text": texts})
        out = []
        for part in slices(table, "text"):
            blank = pc.fill_null(pc.invert(pc.match_substring_regex(part["text"], r"[^\x20\x09-\x0D]")), True).to_numpy()
            out.append(np.where(blank, 0.0, model.scores(_measured(part["text"])[1])))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn("quality_score", score(text_column))
