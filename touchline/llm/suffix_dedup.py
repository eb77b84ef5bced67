"""Remove byte strings that repeat from earlier documents, as a suffix array built by prefix doubling would find them.

Each position of a text has a rank for the bytes that follow it. The rank for twice the length joins the ranks of a position
and of the one that far behind it. Spark sorts ranks of all documents in three rounds, at growing lengths, and only positions
whose rank isn't unique go on:

1. Half the full length. Only some positions are ranked: in each full window, the one with the smallest rank among those at
   which half a window still fits. Equal windows choose the same one, so no repeat is lost.
2. Blocks: all neighbouring windows that chose one position, as one string. A block that an earlier document has too is
   removed at once. If its position has the same block everywhere, nothing else can hold its windows.
3. The full length, for each window of the other blocks. These lie where copies begin, end or differ.

Ranks are 64-bit hashes, which need no numbering across tasks. Documents are dealt into groups. A group sends each rank once
a round, so that one common passage costs a question for each group, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.columns import column
from touchline.llm.words import _32, _A, _B, _FIRST, slices, text_bytes

#: Bytes of text in a group of documents and, per bucket of ranks, in the whole table. A worker needs about ten times as much.
GROUP, BUCKET = 16_000_000, 8_000_000
#: Bytes of text whose positions are ranked at once.
_SLICE = 300_000
_LAST = np.iinfo(np.int64).max
_ASKED = "group int, bucket int, size int, ranks binary, values binary, state binary"
_ANSWERED = "group int, bucket int, size int, smaller binary, other binary, state binary"


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of two strings one after the other, from their own ranks."""
    out = first * _A
    out += second
    out ^= out >> _32
    out *= _B
    out ^= out >> _32
    return out


class Ranks:
    """Ranks of all positions of some bytes, for lengths up to ``most``. Past the end, zeros follow."""

    def __init__(self, data: np.ndarray, most: int):
        self.size = len(data)
        padded = np.concatenate([data, np.zeros(2 * most + 8, np.uint8)])
        loads = np.ndarray(len(data) + 2 * most, "<u8", padded, strides=(1,))
        self.of = {length: loads & _FIRST[length] if length < 8 else loads for length in (1, 2, 4, 8) if length <= most}
        length = 8
        while 2 * length <= most:
            self.of[2 * length] = joined(self.of[length][:-length], self.of[length][length:])
            length *= 2

    def at(self, positions: np.ndarray | slice, length: int) -> np.ndarray:
        """Ranks for any length, from those of the longest power of two that fits, at its begin and at its end."""
        power = 1 << length.bit_length() - 1
        if isinstance(positions, slice):
            return joined(self.of[power][: self.size], self.of[power][length - power :][: self.size])
        return joined(self.of[power][positions], self.of[power][positions + length - power])


def smallest_within(ranks: np.ndarray, width: int) -> np.ndarray:
    """The position of a smallest of each ``width`` neighbouring ranks.

    The last bits of a rank give way to those of its position, so that the minimum tells where it is. Among equal ranks any
    may be chosen: the strings they stand for are equal, and are then compared window by window.
    """
    bits = np.uint64((1 << width.bit_length()) - 1)
    places = np.arange(len(ranks), dtype=np.uint64)
    best, covered = ranks & ~bits, 1
    best |= places & bits
    while covered < width:
        step = min(covered, width - covered)
        best = np.minimum(best[:-step], best[step:])
        covered += step
    best -= places[: len(best)]
    best &= bits
    best += places[: len(best)]
    return best.view(np.int64)


@dataclass
class Blocks:
    """Blocks of neighbouring windows: first and last window, the position they chose, and the document's id."""

    ranks: Ranks
    first: np.ndarray
    last: np.ndarray
    chosen: np.ndarray
    ids: np.ndarray

    def windows(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All windows of the blocks marked in ``some``, and the block of each."""
        block = np.flatnonzero(some)
        many = self.last[block] - self.first[block] + 1
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(self.first[block], many) + within, np.repeat(block, many)

    def spots(self, some: np.ndarray | slice, half: int) -> np.ndarray:
        """The rank of what follows the chosen positions of some blocks, for half a window.

        Positions are chosen for their small ranks, which would crowd into the first buckets. The product with an odd number
        spreads them evenly and keeps different ones different.
        """
        return self.ranks.at(self.chosen[some], half) * _A


def find_blocks(texts: pa.Table, window: int) -> tuple[Blocks, np.ndarray, np.ndarray]:
    """The blocks of some texts, their bytes, and where each text begins."""
    data, offsets = text_bytes(texts["text"])
    half, ranks = window // 2, Ranks(data, window)
    fits = np.ones(len(data), bool)
    for end in range(1, window):  # too close to the end of a text
        fits[np.maximum(offsets[1:] - end, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
    windows = np.flatnonzero(fits)
    chosen = smallest_within(ranks.at(slice(None), half), window - half + 1)[windows] if len(windows) else windows
    edge = np.flatnonzero(chosen[1:] != chosen[:-1])
    first, last = np.append(windows[:1], windows[edge + 1]), np.append(windows[edge], windows[-1:])
    ids = pc.fill_null(texts["id"], _LAST).to_numpy()[np.searchsorted(offsets, first, "right") - 1]
    return Blocks(ranks, first, last, np.append(chosen[:1], chosen[edge + 1]), ids), data, offsets


def least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, the smallest value of each, and the place of each given key among them."""
    unique, place = np.unique(keys, return_inverse=True)
    out = np.full(len(unique), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(out, place, values)
    return unique, out, place


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)


def _questions(group: int, buckets: int, ranks: np.ndarray, values: np.ndarray | None, state: bytes) -> pa.Table:
    """A group's ranks (different ones, in order), each with a value; without values, the group's number counts as value."""
    cuts = np.searchsorted(ranks, (np.arange(1, buckets, dtype=object) * 2**64 // buckets).astype(np.uint64))
    parts = np.split(ranks, cuts)
    own = [None] * buckets if values is None else [v.tobytes() for v in np.split(values, cuts)]
    rows = [(group, b, len(r), r.tobytes(), v, None) for b, (r, v) in enumerate(zip(parts, own, strict=True)) if len(r)]
    rows.append((group, buckets + group, 0, None, None, state))  # what the group has found so far travels along
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["group", "bucket", "size", "ranks", "values", "state"])


def _answers(asked: pa.Table) -> pa.Table:
    """For each rank of each group: whether some group has a smaller value for it, and whether some has another one."""
    rows = asked.select(["group", "bucket", "size"])
    if asked["ranks"][0].as_py() is None:
        none = pa.nulls(len(asked), pa.binary())
        return rows.append_column("smaller", none).append_column("other", none).append_column("state", asked["state"])
    ranks = np.frombuffer(b"".join(asked["ranks"].to_pylist()), np.uint64)
    sizes = asked["size"].to_numpy()
    groups = zip(asked["values"].to_pylist(), asked["group"].to_pylist(), sizes.tolist(), strict=True)
    values = np.concatenate([np.full(n, g, np.int64) if v is None else np.frombuffer(v, np.int64) for v, g, n in groups])
    order = np.lexsort((values, ranks))
    ranked, sorted_values = ranks[order], values[order]
    begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    many = np.diff(np.append(begins, len(order)))
    lowest, highest = np.repeat(sorted_values[begins], many), np.repeat(sorted_values[begins + many - 1], many)
    smaller, other = np.empty(len(order), bool), np.empty(len(order), bool)
    smaller[order], other[order] = lowest < sorted_values, lowest != highest
    cuts = np.cumsum(sizes)[:-1]
    for name, flags in (("smaller", smaller), ("other", other)):
        rows = rows.append_column(name, pa.array([_bits(part) for part in np.split(flags, cuts)], pa.binary()))
    return rows.append_column("state", pa.nulls(len(asked), pa.binary()))


class _Group:
    """A group's documents in slices, and what was answered about its ranks."""

    def __init__(self, table: pa.Table, window: int, answers: pa.Table | None = None):
        # Each round may get the rows in another order.
        self.table, self.window = table.take(pc.sort_indices(table, sort_keys=[("id", "ascending"), ("text", "ascending")])), window
        if answers is not None:
            answers = answers.sort_by("bucket").to_pylist()
            self.state = answers.pop()["state"]
            self.smaller, self.other = (np.concatenate([np.zeros(0, bool), *(_flags(row[name], row["size"]) for row in answers)]) for name in ("smaller", "other"))

    def blocks(self) -> Iterator[tuple[Blocks, np.ndarray, np.ndarray]]:
        for part in slices(self.table, "text", _SLICE):
            yield find_blocks(part, self.window)

    def half_ranks(self) -> np.ndarray:
        half = self.window // 2
        return np.concatenate([b.spots(slice(None), half) for b, _, _ in self.blocks()])

    def block_ranks(self, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each living block: the rank of its chosen position, its own rank, and its document."""
        out, at = [], 0
        for b, _, _ in self.blocks():
            some = np.flatnonzero(alive[at : at + len(b.first)])
            at += len(b.first)
            first, last, chosen = b.first[some], b.last[some], b.chosen[some]
            shape = ((chosen - first) * self.window + last - first).astype(np.uint64)
            own = joined(joined(b.ranks.at(first, self.window), b.ranks.at(last, self.window)), shape)
            out.append((b.spots(some, self.window // 2), own, b.ids[some]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    def window_ranks(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and document of each window in the blocks asked about."""
        out, at = [], 0
        for b, _, _ in self.blocks():
            windows, block = b.windows(asked[at : at + len(b.first)])
            at += len(b.first)
            out.append((b.ranks.at(windows, self.window), b.ids[block]))
        return tuple(map(np.concatenate, zip(*out, strict=True)))


def _block_questions(half: np.ndarray, own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One sorted list of questions for blocks (value: first document) and chosen positions (value: their one block).

    Returns ranks and values; for each block, the places of its two questions and its group's first document.
    """
    blocks, first_doc, block = least(own, ids)
    signed = own.view(np.int64)
    spots, lowest, spot = least(half, signed)
    highest = -least(half, ~signed)[1] - 1
    lowest[lowest != highest] = 0  # several blocks here already, which differ from any single one elsewhere
    ranks = np.concatenate([blocks, spots])
    order = np.argsort(ranks, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    several = lowest == 0
    return ranks[order], np.concatenate([first_doc, lowest])[order], np.stack([place[: len(blocks)][block], place[len(blocks) :][spot]]), first_doc[block], several[spot]


def remove_repeated_bytes(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the bytes of each text that a string of ``window`` bytes covers which also starts in an earlier document.

    Texts are UTF-8 bytes; strings never cross documents. Earlier means a smaller id (an integer; null counts as the largest
    one), so rows that share an id keep what they share. All strings are judged on the input. A null text counts as empty.

    Returns for each row its id as ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the
    bytes that are left, as binary since a cut may fall within a character. ``window`` is at least 2.
    """
    rows = docs.select(column(id_column).cast("long").alias("id"), column(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups, buckets = max(partitions, size // GROUP), max(1, partitions // 2, size // BUCKET)
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(groups)).cast("int"))

    def ask_halves(key: tuple, table: pa.Table) -> pa.Table:
        return _questions(key[0].as_py(), buckets, np.unique(_Group(table, window).half_ranks(), return_counts=True)[0], None, b"")

    def ask_blocks(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, window, answers)
        _, place, count = np.unique(group.half_ranks(), return_inverse=True, return_counts=True)
        alive = (group.other | (count > 1))[place]
        ranks, values, _, _, _ = _block_questions(*group.block_ranks(alive))
        return _questions(key[0].as_py(), buckets, ranks, values, _bits(alive))

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, window, answers)
        alive = _flags(group.state, len(group.state) * 8)
        half, own, ids = group.block_ranks(alive)
        _, _, (block, spot), first_doc, several = _block_questions(half, own, ids)
        repeated = group.smaller[block] | (first_doc < ids)
        removed, asked = np.zeros(len(alive), bool), np.zeros(len(alive), bool)
        removed[alive], asked[alive] = repeated, ~repeated & (group.other[spot] | several)
        ranks, values, _ = least(*group.window_ranks(asked))
        return _questions(key[0].as_py(), buckets, ranks, values, _bits(removed) + _bits(asked))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, window, answers)
        half = len(group.state) // 2
        removed, asked = (_flags(part, half * 8) for part in (group.state[:half], group.state[half:]))
        ranks, ids = group.window_ranks(asked)
        _, first_doc, place = least(ranks, ids)
        repeated = group.smaller[place] | (first_doc[place] < ids)
        out, at, seen = [], 0, 0
        for b, data, offsets in group.blocks():
            here = slice(at, at + len(b.first))
            at += len(b.first)
            windows, _ = b.windows(asked[here])
            gone = np.concatenate([b.windows(removed[here])[0], windows[repeated[seen : seen + len(windows)]]])
            seen += len(windows)
            marks = np.zeros(len(data) + 1, np.int32)
            marks[gone] += 1
            marks[gone + window] -= 1
            out.append(_left(data, offsets, np.cumsum(marks[:-1]) > 0))
        return pa.concat_tables(out).add_column(0, "id", group.table["id"])

    out = T.StructType([T.StructField(name, T.LongType()) for name in ("id", "n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())])
    asked = dealt.groupBy("group").applyInArrow(ask_halves, _ASKED)
    for ask in (ask_blocks, ask_windows):
        answers = asked.groupBy("bucket").applyInArrow(_answers, _ANSWERED)
        asked = dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(ask, _ASKED)
    answers = asked.groupBy("bucket").applyInArrow(_answers, _ANSWERED)
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(cut, out)


def _left(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Table:
    """What is left of each text once the marked bytes are gone."""
    begins = gone & ~np.append(False, gone[:-1])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
    removed, spans = (np.concatenate([[0], np.cumsum(flags)])[offsets] for flags in (gone, begins))
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])])
    return pa.table({"n_bytes": np.diff(offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans), "kept": kept.cast(pa.binary())})
