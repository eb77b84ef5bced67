"""Find passages of benchmark items in training documents, exact or edited.

1. The corpus is counted for every word pair of the items. A passage that scores s has s - 1 pairs of its item
   intact, since each replaced, added or dropped word costs one point and parts one pair of equal words. So an
   item can do without its most frequent pairs: of the others, its seeds, every such passage still holds some.
2. Where enough seeds of an item stand close together in a document, the words around them are aligned with the
   item (Smith-Waterman). The seeds only save alignments; they never lose a passage.

Only the items' word pairs travel to the tasks. Items are handled in slices of bounded size, one pass over the
corpus for each, so a benchmark of any size works.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import map_batches
from touchline.llm.words import PLAIN, Words, grams, slices, split_words

SEED_WORDS = 2
#: Seeds that must stand close together, where an item is long enough. More of them save alignments, but need more frequent seeds.
SEEDS_TOGETHER = 3
#: Bytes of item text whose seeds are sent to the tasks at once.
SLICE_BYTES = 20_000_000
#: Alignments made together.
ALIGNED = 1024
_START = 1 << 20  # an alignment state is its score times this, plus a code for its first word


def _found(keys: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each occurrence of one of the sorted ``keys``: its word in ``words`` and the number of the key."""
    hashes = grams(words.hashes, SEED_WORDS)
    maybe = np.zeros(1 << 20, bool)
    maybe[keys & np.uint64(0xFFFFF)] = True
    at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFFF)] & words.windows(SEED_WORDS))
    first, last = (np.searchsorted(keys, hashes[at], side) for side in ("left", "right"))
    count = last - first
    return np.repeat(at, count), np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


@dataclass
class Items:
    """Some benchmark items: their words, and the seeds with the item and the place each comes from.

    A passage that counts scores ``score`` of its item or more, and holds ``together`` of its seeds.
    """

    ids: pa.Array
    words: Words
    score: np.ndarray
    together: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def near(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and the word where the item would begin, for seeds that begin a stretch with enough of them."""
        at, seed = _found(self.keys, words)
        item = self.item[seed]
        order = np.lexsort((at, item))
        at, seed, item = at[order], seed[order], item[order]
        text = np.searchsorted(words.bounds, at, "right") - 1
        new = np.ones(len(at), bool)  # a word counts once, even if several places of the item have its pair
        new[1:] = (at[1:] != at[:-1]) | (item[1:] != item[:-1])
        one, number = np.flatnonzero(new), np.cumsum(new) - 1
        end = number + self.together[item] - 1
        last = one[np.minimum(end, len(one) - 1)] if len(one) else end
        longest = 2 * np.diff(self.words.bounds)[item] - self.score[item]
        enough = (end < len(one)) & (item[last] == item) & (text[last] == text) & (at[last] - at < longest)
        return text[enough], item[enough], (at - self.place[seed] + self.words.bounds[item])[enough]


def _seeded(docs: DataFrame, ids: pa.Array, texts: pa.Array, least: float) -> Items:
    """The items with their seeds: all word pairs but the most frequent ones in ``docs``, as far as each can do without."""
    words = split_words(texts, PLAIN)
    size = np.diff(words.bounds)
    score = np.ceil(least * size - 1e-9).astype(np.int64)
    intact = np.maximum(1, score - 1)
    together = np.minimum(intact, SEEDS_TOGETHER)
    owner = np.repeat(np.arange(len(size)), size)
    place = np.flatnonzero(words.windows(SEED_WORDS))
    place = place[size[owner[place]] >= 3]
    pairs = grams(words.hashes, SEED_WORDS)[place]
    keys, key = np.unique(pairs, return_inverse=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_found(keys, split_words(part["text"], PLAIN))[1], minlength=len(keys))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["key", "n"])

    counts = np.zeros(len(keys), np.int64)
    for k, n in docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n")).collect():
        counts[k] = n
    item = owner[place]
    order = np.lexsort((counts[key], item))  # from the rarest pair of each item to the most frequent
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    keep = order[rank < (size - 1 - intact + together)[item[order]]]
    keep = keep[counts[key[keep]] > 0]
    keep = keep[np.argsort(pairs[keep], kind="stable")]
    return Items(ids, words, score, together, pairs[keep], item[keep], place[keep])


def align(texts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``texts`` with the same row of ``items`` (word hashes, 0: no word).

    An equal word counts 1; a replaced, added or dropped word costs 1. Returns the score and the first and last
    aligned word of the text.
    """
    column = np.arange(texts.shape[1], dtype=np.int64)
    nothing = np.broadcast_to(_START - 1 - column, texts.shape)
    state = nothing
    best, last = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for k in range(items.shape[1]):
        word = items[:, k : k + 1]
        before = np.concatenate([nothing[:, :1], state[:, :-1]], axis=1)
        # A match after an empty alignment begins here.
        before = np.where(before < _START, nothing, before)
        state = np.maximum(np.where((texts == word) & (word != 0), before + _START, before - _START), state - _START)
        state = np.maximum.accumulate(np.maximum(state, nothing) + column * _START, axis=1) - column * _START
        state = np.where(state < _START, nothing, state)
        at = state.argmax(axis=1)
        top = state[np.arange(len(texts)), at]
        better = top // _START > best // _START
        best, last = np.where(better, top, best), np.where(better, at, last)
    return best // _START, _START - 1 - best % _START, last


def _matches(words: Words, items: Items, least: float) -> dict[tuple[int, int], tuple[float, int, int]]:
    """The best passage of each text and item, if it scores ``least`` or more of the item's words."""
    text, item, where = items.near(words)
    size = np.diff(items.words.bounds)
    spare = np.maximum(1, size - items.score)  # the words that a passage can have besides its item's
    cases = np.unique(np.stack([text, item, (where - words.bounds[text]) // spare[item] * spare[item] + words.bounds[text]]), axis=1).T
    out: dict[tuple[int, int], tuple[float, int, int]] = {}
    cases = cases[np.argsort(size[cases[:, 1]], kind="stable")]
    for some in np.split(cases, range(ALIGNED, len(cases), ALIGNED)):
        if not len(some):
            continue
        text, item, where = some.T
        low = np.maximum(where - spare[item], words.bounds[text])
        high = np.minimum(where + 2 * spare[item] + size[item], words.bounds[text + 1])
        scores = align(_rows(words.hashes, low, high), _rows(items.words.hashes, items.words.bounds[item], items.words.bounds[item + 1]))
        for t, i, score, first, last in zip(text.tolist(), item.tolist(), scores[0] / size[item], scores[1] + low, scores[2] + low, strict=True):
            if score >= least and score > out.get((t, i), (0.0,))[0]:
                out[t, i] = float(score), int(first - words.bounds[t]), int(last - words.bounds[t])
    return out


def _rows(hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    at = low[:, None] + np.arange((high - low).max())
    return np.where(at < high[:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))


def _slices(docs: DataFrame, benchmark: DataFrame, least: float, text_column: str) -> Iterator[Items]:
    texts = benchmark.select(F.col(benchmark.columns[0]).alias("id"), F.col("text")).where("text is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // SLICE_BYTES + 1
    corpus = docs.select(F.col(text_column).alias("text"))
    for k in range(parts):
        table = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k).toArrow()
        yield _seeded(corpus, table["id"].combine_chunks(), table["text"].combine_chunks(), least)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row per document and item.

    ``benchmark`` has an id as its first column, and ``text``. Words are compared without case (A-Z) and ASCII
    punctuation. Returns the document's id, ``item_id``, ``similarity`` (the alignment's score by the item's
    number of words, ``least`` or more) and ``first_word`` and ``last_word``, counted from 0, of the best passage.
    Null and empty texts match nothing, nor do items of fewer than three words. Rows that share an id each count.
    """
    item_type = benchmark.schema[0].dataType.simpleString()
    out = f"id {docs.schema[id_column].dataType.simpleString()}, item_id {item_type}, similarity double, first_word long, last_word long"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def search(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    found = sorted(_matches(split_words(part["text"], PLAIN), items, least).items())
                    if found:
                        text, item = (pa.array([k[n] for k, _ in found]) for n in range(2))
                        rest = [pa.array([v[n] for _, v in found]) for n in range(3)]
                        yield pa.record_batch([part["id"].take(text), items.ids.take(item), *rest], names=["id", "item_id", "similarity", "first_word", "last_word"])

        return find

    found = [rows.mapInArrow(search(items), out) for items in _slices(docs, benchmark, least, text_column)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_column)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, without those in which ``benchmark_passages`` would find an item."""

    def clean(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text_column):
                    held = np.ones(len(part), bool)
                    held[[text for text, _ in _matches(split_words(part[text_column], PLAIN), items, least)]] = False
                    yield part.filter(pa.array(held))

        return keep

    for items in _slices(docs, benchmark, least, text_column):
        docs = map_batches(docs, clean(items), docs.schema)
    return docs
