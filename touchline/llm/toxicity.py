"""Toxicity by multiple-instance learning: labels of whole documents teach a score for single sentences.

A sentence's probability is a logistic function of hashed words and word beginnings. A document is toxic if
any sentence is: its probability is the noisy-or, 1 - product(1 - p). The model is fitted on document labels
through that formula, so it finds out by itself which sentences the labels come from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.training import minimise, sample
from touchline.llm.words import PLAIN, Words, mix, prefixes, slices, split_words

FEATURE_BITS = 18
#: Documents of each label that the model is fitted on.
SAMPLE = 2500
#: A feature counts if the shares of toxic and other documents that have it differ by so many standard errors.
LEAST_DIFFERENCE = 4.0
_ENDS = np.isin(np.arange(256), list(b".!?\n\r"))


def sentences(words: Words, raw: np.ndarray) -> np.ndarray:
    """The number of each word's sentence; sentences end at . ! ? or a line's end, and with their text."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    ended = np.concatenate([[0], np.cumsum(_ENDS[raw])])[words.starts]
    new = np.zeros(len(ended), bool)
    new[1:] = ended[1:] != ended[:-1]
    new[words.bounds[:-1][words.bounds[:-1] < len(new)]] = True
    return np.cumsum(new) - 1 if new[0] else np.cumsum(new)


def features(words: Words) -> np.ndarray:
    """Three hashed features for each word: itself, and its first four and five bytes."""
    own = [words.hashes, *(mix(prefixes(words, k) + np.uint64(k)) for k in (4, 5))]
    return np.stack([(h >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for h in own], axis=1)


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float

    def logits(self, feature: np.ndarray, sentence: np.ndarray) -> np.ndarray:
        return self.bias + np.bincount(sentence, self.weights[feature].sum(axis=1)) if len(sentence) else np.zeros(0)


def _owners(words: Words, sentence: np.ndarray) -> np.ndarray:
    """The text of each sentence."""
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    return np.searchsorted(words.bounds, first, "right") - 1


def fit(texts: pa.ChunkedArray, labels: np.ndarray, steps: int = 80) -> SentenceModel:
    """Fit the sentence model to documents and their labels (1: toxic)."""
    words = split_words(texts, PLAIN)
    raw = split_words(texts).data
    sentence, feature = sentences(words, raw), features(words)
    owner = _owners(words, sentence)
    doc = np.repeat(np.arange(len(labels)), np.diff(words.bounds))
    pairs = np.unique(np.repeat(doc, 3).astype(np.int64) << FEATURE_BITS | feature.ravel())
    toxic = labels[pairs >> FEATURE_BITS] == 1
    counts = [np.bincount(pairs[own] & (1 << FEATURE_BITS) - 1, minlength=1 << FEATURE_BITS) for own in (toxic, ~toxic)]
    sizes = [max(1, (labels == 1).sum()), max(1, (labels != 1).sum())]
    share = (counts[0] + counts[1]) / len(labels)
    error = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) + 1e-9
    telling = np.abs(counts[0] / sizes[0] - counts[1] / sizes[1]) > LEAST_DIFFERENCE * error
    at, which = np.nonzero(telling[feature])
    used, number = np.unique(feature[at, which], return_inverse=True)
    where = sentence[at]

    def gradients(weights: list[np.ndarray]) -> list[np.ndarray]:
        w, bias = weights
        z = bias[0] + np.bincount(where, w[number], minlength=len(owner))
        total = np.bincount(owner, np.logaddexp(0, z), minlength=len(labels))  # -log(1 - probability)
        slope = np.where(labels == 1, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        by_sentence = np.maximum(slope, -1e3)[owner] / (1 + np.exp(-z)) / len(labels)
        return [np.bincount(number, by_sentence[where], minlength=len(used)) + 1e-5 * w, np.array([by_sentence.sum()])]

    w, bias = minimise(gradients, [np.zeros(len(used)), np.array([-6.0])], steps, 0.2)
    out = np.zeros(1 << FEATURE_BITS, np.float32)
    out[used] = w
    return SentenceModel(out, float(bias[0]))


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> SentenceModel:
    """Fit on up to ``most`` documents of each label; ``labels`` has ``doc_id`` and ``label`` (0 or 1)."""
    table = sample(docs, labels, most)
    return fit(table["text"], table["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: SentenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text: the id, ``score`` (0 to 1), and ``sentences``, those that are likelier toxic than not.

    A null text or one without words scores 0.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"], PLAIN)
                raw = split_words(part["text"]).data
                sentence = sentences(words, raw)
                z, owner = model.logits(features(words), sentence), _owners(words, sentence)
                total = np.bincount(owner, np.logaddexp(0, z), minlength=len(part))
                bad: list[list[str]] = [[] for _ in range(len(part))]
                for s in np.flatnonzero(z >= 0):
                    first, last = np.searchsorted(sentence, [s, s + 1])
                    bad[owner[s]].append(raw[words.starts[first] : words.ends[last - 1]].tobytes().decode())
                yield pa.record_batch([part["id"], pa.array(-np.expm1(-total)), pa.array(bad, pa.list_(pa.string()))], names=["id", "score", "sentences"])

    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, sentences array<string>").withColumnRenamed("id", id_column)
