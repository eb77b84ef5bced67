"""Align the tokens of two tokenizers over the same texts, and count across the corpus which tokens meet.

Each token ends at a byte of its text. Where tokens of both sides end at the same byte, the text is cut into groups; all
tokens of one side in a group are linked with all of the other. Ends are compared along diagonals: as long as both sides
have one token a group, the same shift between their positions holds, so runs are found by comparing stretches of 4, 8
and more ends at once. Only where that breaks off are ends compared one by one, up to the next shared one, which gives the
new shift.

``align`` returns groups. ``link_counts`` tells for each document how common its links are in all documents. For that,
links are gathered in chunks of some megabytes of text, and each chunk asks once about each different link it holds.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from touchline.llm.columns import column, map_batches
from touchline.llm.components import stored
from touchline.llm.pieces import SPACE
from touchline.llm.token_files import Encoder, _BYTE_LEVEL, _Unsafe
from touchline.llm.words import slices

#: Bytes of text in a chunk. A worker needs about fifty times as much.
CHUNK = 4_000_000


class TwoEncoders:
    """Encodes texts with a byte-level tokenizer file (first) and a SentencePiece model (second).

    The second puts a space before each text, so the first gets one too.
    """

    def __init__(self, first: str, second: str):
        self.first, self.second = Encoder(first), SentencePieceProcessor(model_file=second)
        self.first.tokenizer.encode_special_tokens = True
        back = {char: byte for byte, char in _BYTE_LEVEL.items()}
        vocabulary = self.first.tokenizer.get_vocab(with_added_tokens=True)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.first_bytes[k] = bytes(back.get(ord(c), ord(c) & 255) for c in token)
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(x[3:5], 16)]) if self.second.is_byte(k) else x.replace(SPACE, " ").encode() for k, x in enumerate(pieces)]
        self.sizes = [np.array([len(x) for x in table], np.int32) for table in (self.first_bytes, self.second_bytes)]
        single = {x for x in self.first_bytes if len(x) == 1}
        #: Whether both sides spell every text that normalisation leaves alone.
        self.complete = self.first.by_word and len(single) == 256 and any(map(self.second.is_byte, range(len(pieces))))

    def _first(self, text: str) -> bytes:
        try:
            return b"".join(map(self.first.after_space.__getitem__, text.split(" ")))
        except _Unsafe:
            return self.first(" " + text)

    def _spelled(self, text: str, first: bytes, second: bytes) -> bool:
        if self.complete and SPACE not in text and self.second.normalize(text) == SPACE + text.replace(" ", SPACE):
            return True
        sides = (first, self.first_bytes), (second, self.second_bytes)
        return all(b"".join(map(table.__getitem__, np.frombuffer(ids, np.int32).tolist())) == b" " + text.encode() for ids, table in sides)

    def __call__(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """32-bit ids of both sides; none if there is no text or if the tokens of a side don't spell it."""
        texts, out = [text or "" for text in texts], []
        for text, ids in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            pair = (self._first(text) if self.first.by_word else self.first(" " + text)), array("i", ids).tobytes()
            out.append(pair if text and self._spelled(text, *pair) else (b"", b""))
        return out


@lru_cache(maxsize=1)
def _encoders(first: str, second: str) -> TwoEncoders:
    """One pair of encoders for each worker process, with what it remembers."""
    return TwoEncoders(first, second)


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group begins on both sides, given the rising ends of all tokens; both sides end at the same byte."""
    first, second = np.append(first, -1), np.append(second, -2)  # so that no stretch goes on past the end
    ends_a, ends_b, width = first.tolist(), second.tolist(), first.itemsize
    a, b = first.tobytes(), second.tobytes()
    i, j, last = 0, 0, len(ends_a) - 1
    runs, loose = [], []
    while i < last:
        x, y = ends_a[i], ends_b[j]
        if x == y:
            at, shift, step = i + 1, (j - i) * width, 4
            while a[(here := at * width) : (to := here + step * width)] == b[here + shift : to + shift]:
                at += step
                step *= 2
            while step > 4:
                step //= 2
                if a[(here := at * width) : (to := here + step * width)] == b[here + shift : to + shift]:
                    at += step
            j += at - i
            while ends_a[at] == ends_b[j]:
                at += 1
                j += 1
            runs.append((i, j - at + i, at - i))
            i = at
        else:
            loose.append((i, j))
            while x != y:
                if x < y:
                    i += 1
                    x = ends_a[i]
                else:
                    j += 1
                    y = ends_b[j]
            i += 1
            j += 1
    runs, loose = np.array(runs, np.int64).reshape(-1, 3), np.array(loose, np.int64).reshape(-1, 2)
    length = runs[:, 2]
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return tuple(np.sort(np.concatenate([np.repeat(runs[:, side], length) + within, loose[:, side]])) for side in (0, 1))


@dataclass
class Aligned:
    """The tokens of some texts, one text after another: ids of both sides, and where groups begin (with a last end).

    ``tokens`` and ``groups`` hold, for each text, where its tokens (of both sides) and groups begin.
    """

    ids: tuple[np.ndarray, np.ndarray]
    starts: tuple[np.ndarray, np.ndarray]
    tokens: tuple[np.ndarray, np.ndarray]
    groups: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first and second id of each link, and the group it stands in."""
        many = [np.diff(starts) for starts in self.starts]
        count = many[0] * many[1]
        group = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count)
        row, place = np.divmod(at, many[1][group])
        return self.ids[0][self.starts[0][group] + row], self.ids[1][self.starts[1][group] + place], group


def align_texts(encoders: TwoEncoders, texts: list[str | None]) -> Aligned:
    """All texts aligned at once: a text's end is an end on both sides."""
    pairs = encoders(texts)
    ids = tuple(np.frombuffer(b"".join(pair[side] for pair in pairs), np.int32) for side in (0, 1))
    tokens = tuple(np.cumsum([0, *(len(pair[side]) // 4 for pair in pairs)]) for side in (0, 1))
    starts = shared_ends(*(np.cumsum(sizes[own], dtype=np.int64) for sizes, own in zip(encoders.sizes, ids, strict=True)))
    groups = np.searchsorted(starts[0], tokens[0])
    return Aligned(ids, tuple(np.append(s, len(own)) for s, own in zip(starts, ids, strict=True)), tokens, groups)


def align(docs: DataFrame, first: str, second: str, text_column: str = "text") -> DataFrame:
    """Add ``groups`` to each row: an array of (``first``: ids, ``second``: ids) whose tokens cover the same bytes.

    ``first`` is a byte-level tokenizer file, ``second`` a SentencePiece model file; each worker must be able to read them.
    Texts that are null or empty, or that the tokens of a side don't spell, have no groups. ``groups`` replaces a column
    of that name; other columns and all rows stay.
    """
    docs = docs.drop("groups")
    ids = T.ArrayType(T.IntegerType())
    group = T.StructType([T.StructField("first", ids), T.StructField("second", ids)])
    out = T.StructType([*docs.schema.fields, T.StructField("groups", T.ArrayType(group))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, CHUNK):
                found = align_texts(_encoders(first, second), part[text_column].to_pylist())
                sides = [pa.ListArray.from_arrays(pa.array(s, pa.int32()), pa.array(own)) for s, own in zip(found.starts, found.ids, strict=True)]
                groups = pa.ListArray.from_arrays(pa.array(found.groups, pa.int32()), pa.StructArray.from_arrays(sides, ["first", "second"]))
                yield pa.RecordBatch.from_arrays([*part.columns, groups], names=out.names)

    return map_batches(docs, work, out)


class _Digests:
    """SHA-256 of each text's groups, written as ``1,2|3;4|5,6``: ids in order, first side before second."""

    def __init__(self, encoders: TwoEncoders):
        self.size = max(map(len, encoders.sizes))
        self.written = pa.array([f"{k}{mark}" for mark in ",|;" for k in range(self.size)], pa.large_binary())

    def __call__(self, found: Aligned) -> list[str]:
        (a, b), (at_a, at_b) = found.ids, found.starts
        order = np.empty(len(a) + len(b), np.int64)
        marked = a.astype(np.int64), b.astype(np.int64)
        marked[0][at_a[1:] - 1] += self.size  # the last of the first side is followed by a bar
        marked[1][at_b[1:] - 1] += 2 * self.size
        order[np.arange(len(a)) + np.repeat(at_b[:-1], np.diff(at_a))] = marked[0]
        order[np.arange(len(b)) + np.repeat(at_a[1:], np.diff(at_b))] = marked[1]
        text = self.written.take(pa.array(order))
        ends = np.frombuffer(text.buffers()[1], np.int64)[found.tokens[0] + found.tokens[1]] if len(order) else np.zeros(len(found.groups), np.int64)
        data = memoryview(text.buffers()[2] or b"")
        return [sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends.tolist(), ends[1:].tolist(), strict=False)]


_DOC = "struct<id: long, n_first: long, n_second: long, n_groups: long, n_links: long, digest: string, kinds: int>"
_CHUNKS = f"chunk long, keys binary, held binary, docs array<{_DOC}>, kinds binary, times binary"
_COUNTED = "id long, n_first long, n_second long, n_groups long, n_links long, n_best long, count_sum long, digest string"


def _chunk(number: int, ids: list, found: Aligned, digests: list[str]) -> dict:
    """A chunk's different links, how many of its documents hold each, and the links of each document."""
    first, second, group = found.links()
    coded = pa.array(first.astype(np.int64) << 32 | second).dictionary_encode()
    keys, places = np.unique(coded.dictionary.to_numpy(), return_inverse=True)
    kind = places[coded.indices.to_numpy()]
    doc = np.searchsorted(found.groups, group, "right") - 1
    own, times = np.unique(doc * len(keys) + kind, return_counts=True)
    doc_of, kind_of = np.divmod(own, max(1, len(keys)))
    per_doc = [np.diff(found.tokens[0]), np.diff(found.tokens[1]), np.diff(found.groups), np.bincount(doc, minlength=len(ids))]
    names = ["id", "n_first", "n_second", "n_groups", "n_links", "digest", "kinds"]
    columns = [ids, *(x.tolist() for x in per_doc), digests, np.bincount(doc_of, minlength=len(ids)).tolist()]
    pack = zstandard.ZstdCompressor(level=1).compress
    return {
        "chunk": number,
        "keys": keys.tobytes(),
        "held": np.bincount(kind_of, minlength=len(keys)).tobytes(),
        "docs": [dict(zip(names, row, strict=True)) for row in zip(*columns, strict=True)],
        "kinds": pack(kind_of.astype(np.uint32).tobytes()),
        "times": pack(times.astype(np.uint32).tobytes()),
    }


def link_counts(docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document: its tokens of both sides, groups and links, and how common its links are.

    A link's count is the number of documents that hold its two ids linked. ``count_sum`` adds the counts of all of a
    document's links; ``n_best`` tells how many of them no link of the same first id beats. ``digest`` is the SHA-256 of the
    groups (``1,2|3;4|5,6``), empty without tokens. See ``align`` for the files and for texts without tokens, whose numbers
    are 0. Ids are integers and may be null or repeat; each row counts as a document.
    """
    kind = pa.schema([("chunk", pa.int64()), ("keys", pa.binary()), ("held", pa.binary()), ("docs", pa.list_(pa.struct([(n, pa.int64()) for n in ("id", "n_first", "n_second", "n_groups", "n_links")] + [("digest", pa.string()), ("kinds", pa.int32())]))), ("kinds", pa.binary()), ("times", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, number = _encoders(first, second), TaskContext.get().partitionId() << 32
        digests = _Digests(encoders)
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                found = align_texts(encoders, part["text"].to_pylist())
                yield pa.RecordBatch.from_pylist([_chunk(number, part["id"].to_pylist(), found, digests(found))], kind)
                number += 1

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, keys, held in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys = np.frombuffer(keys, np.int64)
                yield pa.record_batch([pa.array(np.full(len(keys), chunk)), pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(np.frombuffer(held, np.int64))], names=["chunk", "a", "b", "held"])

    def answer(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        keys = np.frombuffer(row["keys"], np.int64)
        at = np.searchsorted(keys, answers["a"].to_numpy() << 32 | answers["b"].to_numpy())
        count, best = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        count[at], best[at] = answers["count"].to_numpy(), answers["best"].to_numpy(zero_copy_only=False)
        unpack = zstandard.ZstdDecompressor().decompress
        kinds, times = (np.frombuffer(unpack(row[c]), np.uint32).astype(np.int64) for c in ("kinds", "times"))
        ends = np.cumsum([0, *(doc["kinds"] for doc in row["docs"])])
        sums = [np.diff(np.concatenate([[0], np.cumsum(table[kinds] * times)])[ends]) for table in (best, count)]
        docs = pa.Table.from_pylist(row["docs"], pa.schema(list(kind.field("docs").type.value_type)))
        docs = docs.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))
        return docs.select(["id", "n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum", "digest"])

    texts = docs.select(column(id_column).cast("long").alias("id"), column(text_column).alias("text"))
    chunks = stored(texts.mapInArrow(gather, _CHUNKS), "token-links")
    links = chunks.select("chunk", "keys", "held").mapInArrow(asked, "chunk long, a long, b long, held long")
    counts = links.groupBy("a", "b").agg(F.sum("held").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    judged = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = links.select("chunk", "a", "b").join(judged, ["a", "b"])
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(answer, _COUNTED)
