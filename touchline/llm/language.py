"""Language of texts, word by word, with a linear-chain conditional random field.

Each word is described by hashed features: itself (a lexicon), its first and last letters (affixes) and the
character n-grams at its start. The field adds learned transitions between the languages of neighbouring
words, so a word that exists in several languages follows its context, and a text that switches languages gets
a label for each part. It is trained by likelihood on sequences spliced from documents of known languages, which
makes switches occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.toxicity import sentences
from touchline.llm.training import minimise, sample
from touchline.llm.words import PLAIN, Words, loads, mix, prefixes, slices, split_words, suffixes

FEATURE_BITS = 16
#: Documents of each language that the field is trained on.
SAMPLE = 600
#: Spliced training sequences, and their words and words before a possible switch.
SEQUENCES, LENGTH, SPAN = 3000, 36, 12
_LETTER = regex.compile(r"\p{L}")


def features(words: Words) -> np.ndarray:
    """Eight hashed features for each word."""
    size = words.ends - words.starts
    inner = loads(words, np.minimum(words.starts + 1, words.ends - 1)) & np.uint64(0xFFFFFF)
    own = [words.hashes, *(prefixes(words, k) for k in (2, 3, 4)), *(suffixes(words, k) for k in (2, 3, 4)), np.where(size > 3, inner, 0)]
    return np.stack([(mix(h + np.uint64((k + 1) << 40)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for k, h in enumerate(own)], axis=1)


def forward_backward(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and the expected number of each transition.

    ``scores`` (sequence, place, label) are log scores of words and ``moves`` of transitions; ``lengths`` must fall.
    """
    n, places, labels = scores.shape
    words = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(words), np.ones_like(words)
    ahead[:, 0] = words[:, 0] / words[:, 0].sum(axis=1, keepdims=True)
    active = np.searchsorted(-lengths, -np.arange(places), "left")  # sequences longer than the place
    for t in range(1, places):
        now = (ahead[: active[t], t - 1] @ step) * words[: active[t], t]
        ahead[: active[t], t] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(places - 1, 0, -1):
        later = words[: active[t], t] * back[: active[t], t]
        now = later @ step.T
        total = (ahead[: active[t], t - 1] * now).sum(axis=1, keepdims=True)
        expected += step * ((ahead[: active[t], t - 1] / total).T @ later)
        back[: active[t], t - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), expected


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def words(self, words: Words, raw: np.ndarray) -> np.ndarray:
        """The probability of each language for each word; a sentence is one sequence."""
        out = np.empty((len(words.hashes), len(self.languages)))
        sentence = sentences(words, raw)
        first = np.flatnonzero(np.diff(sentence, prepend=-1))
        lengths = np.diff(np.append(first, len(sentence)))
        scores = self.weights[features(words)].sum(axis=1)
        order = np.argsort(-lengths, kind="stable")
        # Sequences of similar lengths go together, to pad little.
        while len(order):
            some = order[: np.searchsorted(-lengths[order], -(lengths[order[0]] // 2), "right")]
            at = first[some][:, None] + np.arange(lengths[some[0]])
            real = np.arange(lengths[some[0]]) < lengths[some][:, None]
            padded = scores[np.where(real, at, first[some][:, None])]
            out[at[real]] = forward_backward(padded, self.moves, lengths[some])[0][real]
            order = order[len(some) :]
        return out


def fit(texts: pa.ChunkedArray, labels: list[str], steps: int = 80) -> LanguageModel:
    """Train the field on texts of one language each."""
    languages = sorted(set(labels))
    words = split_words(texts, PLAIN)
    n = np.diff(words.bounds)
    rng = np.random.default_rng(1)
    enough = np.flatnonzero(n > 0)
    if not len(enough):
        return LanguageModel(languages, np.zeros((1 << FEATURE_BITS, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    # Each span of a sequence goes on with the text before it, or switches to another one.
    spans = LENGTH // SPAN
    doc = enough[rng.integers(0, len(enough), (SEQUENCES, spans))]
    for k in range(1, spans):
        doc[:, k] = np.where(rng.random(SEQUENCES) < 0.7, doc[:, k - 1], doc[:, k])
    begin = rng.integers(0, n[doc])
    at = words.bounds[:-1][doc][..., None] + (begin[..., None] + np.arange(SPAN)) % n[doc][..., None]
    at = at.reshape(SEQUENCES, LENGTH)
    number = {language: k for k, language in enumerate(languages)}
    truth = np.array([number[label] for label in labels])[np.repeat(doc, SPAN, axis=1)]
    target = np.eye(len(languages))[truth]
    seen = np.zeros((len(languages),) * 2)
    np.add.at(seen, (truth[:, :-1], truth[:, 1:]), 1)
    feature = features(words)[at]
    used, index = np.unique(feature, return_inverse=True)
    index = index.reshape(feature.shape)
    lengths = np.full(SEQUENCES, LENGTH)

    def gradients(weights: list[np.ndarray]) -> list[np.ndarray]:
        w, moves = weights
        chance, expected = forward_backward(w[index].sum(axis=2), moves, lengths)
        error = (chance - target).reshape(-1, len(languages)) / SEQUENCES
        flat = index.reshape(-1, index.shape[-1])
        own = np.stack([sum(np.bincount(flat[:, f], error[:, k], minlength=len(used)) for f in range(flat.shape[1])) for k in range(len(languages))], axis=1)
        return [own + 1e-4 * w, (expected - seen) / SEQUENCES + 1e-4 * moves]

    w, moves = minimise(gradients, [np.zeros((len(used), len(languages))), np.zeros((len(languages),) * 2)], steps, 0.1)
    out = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    out[used] = w
    return LanguageModel(languages, out, moves)


def train(docs: DataFrame, most: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Train on up to ``most`` documents of each language in ``language_column``; rows without one don't count."""
    labels = docs.select(id_column, F.col(language_column).alias("label"))
    table = sample(docs, labels, most, id_column, text_column)
    return fit(table["text"], table["label"].to_pylist())


def detect_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Label each text and its parts: the id, ``language``, ``score`` and ``parts``.

    ``language`` is the one with most words by probability and ``score`` its share of the words. ``parts`` are the
    stretches of words that are likeliest in one language (language, first word, number of words). A text that is
    null or has no letter gets ``und``, a score of 0 and no parts; so does every text if the model learned no language.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = np.array(model.languages, object)
    part_type = pa.list_(pa.struct([("language", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"], PLAIN)
                chance = model.words(words, split_words(part["text"]).data)
                doc = np.repeat(np.arange(len(part)), np.diff(words.bounds))
                total = np.stack([np.bincount(doc, own, minlength=len(part)) for own in chance.T], axis=1)
                best = total.argmax(axis=1)
                score = total.max(axis=1) / np.maximum(1, np.diff(words.bounds))
                label = chance.argmax(axis=1)
                new = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
                size = np.diff(np.append(new, len(label)))
                parts: list[list[tuple]] = [[] for _ in range(len(part))]
                for at, n in zip(new.tolist(), size.tolist(), strict=True):
                    parts[doc[at]].append((names[label[at]], at - int(words.bounds[doc[at]]), n))
                letters = np.array([bool(text and _LETTER.search(text)) for text in part["text"].to_pylist()], bool)
                yield pa.record_batch(
                    [
                        part["id"],
                        pa.array(np.where(letters, names[best], "und"), pa.string()),
                        pa.array(np.where(letters, np.minimum(score, 1), 0.0)),
                        pa.array([own if known else [] for own, known in zip(parts, letters, strict=True)], part_type),
                    ],
                    names=["id", "language", "score", "parts"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    parts_kind = "array<struct<language: string, first_word: int, n_words: int>>"
    if not model.languages:
        return docs.select(id_column, F.lit("und").alias("language"), F.lit(0.0).alias("score"), F.array().cast(parts_kind).alias("parts"))
    out = f"id {kind}, language string, score double, parts {parts_kind}"
    return rows.mapInArrow(detect, out).withColumnRenamed("id", id_column)
