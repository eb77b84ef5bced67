"""Remove passages that repeat across or within documents, found by level-wise doubling.

A window is ``window`` consecutive words of one document. Short windows are looked up first; only where
one repeats is the next length, twice as long, looked up, until the full window length is reached. Each
look-up runs in the same three steps:

1. Documents are dealt into groups by their id. A group asks about the hashes of its windows, each once,
   so a passage that stands in any number of documents costs one question per group.
2. The questions are dealt by hash. Equal hashes of all groups meet, and the answers go back as bits.
3. The group keeps the windows whose short window repeats and asks about the next length.

Short lengths are not looked up at every word: of the short windows inside a full window, the one with the
smallest hash stands for it. Equal full windows choose the same one, so no repeat is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.columns import column
from touchline.llm.words import Words, grams, split_words

#: Groups of documents, and buckets of hashes, per shuffle partition. A group must fit a worker's memory; each group asks
#: each bucket, so that one more of these means fewer of the others.
GROUPS, BUCKETS = 2.0, 0.5
_ASKED = "group int, bucket int, size int, hashes binary, ids binary, alive binary"
_ANSWERED = "group int, bucket int, size int, bits binary"


def levels(window: int, first: int) -> list[int]:
    """The window lengths looked up, each at most twice the one before: 5, 10 and 20 for 20 and 5."""
    lengths = [window]
    while lengths[0] > first:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest (then leftmost) of each ``width`` neighbouring values."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        here, there = best[: max(0, len(best) - step)], best[step:]
        best = np.where(values[there] < values[here], there, here)
        covered += step
    return best


def _pack(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _unpack(bits: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)


class _Group:
    """The documents of one group in order of id, then text, with their words."""

    def __init__(self, table: pa.Table, id_column: str, text_column: str):
        rows = table["row"].combine_chunks()
        rows = pa.table(rows.flatten(), names=[f.name for f in rows.type])
        keys = pa.table({"id": rows[id_column], "text": rows[text_column]})
        self.rows = rows.take(pc.sort_indices(keys, sort_keys=[("id", "ascending"), ("text", "ascending")]))
        self.words: Words = split_words(self.rows[text_column])
        ids = pc.fill_null(self.rows[id_column].cast(pa.int64()), np.iinfo(np.int64).max)
        self.ids = np.repeat(ids.to_numpy(), np.diff(self.words.bounds))

    def stand_ins(self, alive: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``length`` words, and which of them stands for each living full window."""
        hashes = grams(self.words.hashes, length)
        return hashes, smallest_within(hashes, window - length + 1)[alive]


def _questions(group: int, docs: _Group, alive: np.ndarray, length: int, window: int, buckets: int) -> pa.Table:
    hashes, at = docs.stand_ins(np.flatnonzero(alive), length, window)
    keys, first = np.unique(hashes[np.unique(at)], return_index=True)
    ids = docs.ids[np.unique(at)][first]
    cuts = np.searchsorted(keys, (np.arange(1, buckets, dtype=object) * 2**64 // buckets).astype(np.uint64))
    rows = [(b, k.tobytes(), i.tobytes(), len(k)) for b, (k, i) in enumerate(zip(np.split(keys, cuts), np.split(ids, cuts), strict=True)) if len(k)]
    bucket, hashes, ids, size = map(list, zip(*rows, strict=True)) if rows else ([], [], [], [])
    # The living windows travel with the questions, in a bucket of their own.
    columns = [[group] * (len(rows) + 1), [*bucket, buckets + group], [*size, len(alive)], [*hashes, None], [*ids, None], [*([None] * len(rows)), _pack(alive)]]
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["group", "bucket", "size", "hashes", "ids", "alive"])


def _answers(asked: pa.Table, last: bool) -> pa.Table:
    """Bits for each row's hashes: whether it occurs in another group too or, at the last length, in an earlier document."""
    if asked["alive"][0].as_py() is not None:
        return asked.select(["group", "bucket", "size", "alive"]).rename_columns(["group", "bucket", "size", "bits"])
    keys = np.frombuffer(b"".join(asked["hashes"].to_pylist()), np.uint64)
    order = np.lexsort((np.frombuffer(b"".join(asked["ids"].to_pylist()), np.int64), keys))
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] = same
    if not last:
        found[order[:-1]] |= same
    parts = np.split(found, np.cumsum(asked["size"].to_numpy())[:-1])
    return asked.select(["group", "bucket", "size"]).append_column("bits", pa.array([_pack(p) for p in parts], pa.binary()))


def _survivors(docs: _Group, answers: pa.Table, length: int, window: int) -> np.ndarray:
    """Full windows whose stand-in of ``length`` words repeats; at full length, those that occur earlier too."""
    answers = answers.sort_by("bucket")
    parts = [_unpack(b, n) for b, n in zip(answers["bits"].to_pylist(), answers["size"].to_pylist(), strict=True)]
    alive, elsewhere = parts[-1], np.concatenate([np.zeros(0, bool), *parts[:-1]])
    windows = np.flatnonzero(alive)
    hashes, at = docs.stand_ins(windows, length, window)
    asked, which = np.unique(at, return_inverse=True)
    _, first, key, count = np.unique(hashes[asked], return_index=True, return_inverse=True, return_counts=True)
    here = first[key] != np.arange(len(asked)) if length == window else count[key] > 1
    out = np.zeros(len(alive), bool)
    out[windows[(here | elsewhere[key])[which]]] = True
    return out


def _cut(docs: _Group, repeated: np.ndarray, window: int, text_column: str) -> pa.Table:
    """The group's rows without the words that repeated windows cover, and both word counts."""
    w = docs.words
    ends = np.zeros(len(w.hashes) + 1, np.int32)
    at = np.flatnonzero(repeated)
    ends[at] += 1
    np.subtract.at(ends, at + window, 1)
    gone = np.cumsum(ends[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(gone)])
    # A removed word goes with the white space up to the next word or the end of its text.
    text_end = np.repeat(w.offsets[1:], np.diff(w.bounds))
    until = np.minimum(np.append(w.starts[1:], len(w.data)), text_end)
    marks = np.zeros(len(w.data) + 1, np.int32)
    np.add.at(marks, w.starts[gone], 1)
    np.subtract.at(marks, until[gone], 1)
    keep = np.cumsum(marks[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(keep)])
    texts = pa.LargeStringArray.from_buffers(len(docs.rows), pa.py_buffer(left[w.offsets].astype(np.int64)), pa.py_buffer(w.data[keep])).cast(pa.string())
    texts = pc.if_else(pc.is_valid(docs.rows[text_column].combine_chunks()), texts, None)
    rows = docs.rows.set_column(docs.rows.column_names.index(text_column), text_column, texts)
    return rows.append_column("n_words", pa.array(np.diff(w.bounds), pa.int64())).append_column("n_removed", pa.array(np.diff(total[w.bounds]), pa.int64()))


def remove_repeated_passages(docs: DataFrame, window: int = 20, first: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word that a repeated window covers; the first occurrence of a passage stays.

    A window is removed if the same words also start earlier: in a document with a smaller id, or earlier in
    the same document. All windows are judged on the input. Other text, white space included, stays as it is.

    Returns the columns of ``docs`` with the remaining text, and ``n_words`` and ``n_removed`` (before the cut;
    they replace columns of the same names). A null text stays null and has no words; a null id counts as the
    largest. Rows that share an id are ordered by their text. Ids must be integers.
    """
    docs = docs.drop("n_words", "n_removed")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups, buckets = int(GROUPS * partitions), max(1, int(BUCKETS * partitions))
    dealt = docs.select(F.pmod(F.xxhash64(id_column), F.lit(groups)).cast("int").alias("group"), F.struct(*map(column, docs.columns)).alias("row"))
    lengths = levels(window, first)

    def ask_first(key: tuple, table: pa.Table) -> pa.Table:
        group = _Group(table, id_column, text_column)
        return _questions(key[0].as_py(), group, group.words.windows(window), lengths[0], window, buckets)

    def ask_next(length: int, longer: int):
        def ask(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
            group = _Group(table, id_column, text_column)
            return _questions(key[0].as_py(), group, _survivors(group, answers, length, window), longer, window, buckets)

        return ask

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, id_column, text_column)
        return _cut(group, _survivors(group, answers, window, window), window, text_column)

    def answer(last: bool):
        return lambda table: _answers(table, last)

    asked = dealt.groupBy("group").applyInArrow(ask_first, _ASKED)
    for length, longer in zip(lengths, lengths[1:], strict=False):
        answers = asked.groupBy("bucket").applyInArrow(answer(False), _ANSWERED)
        asked = dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(ask_next(length, longer), _ASKED)
    answers = asked.groupBy("bucket").applyInArrow(answer(True), _ANSWERED)
    out = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(cut, out)
