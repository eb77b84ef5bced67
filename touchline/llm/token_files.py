"""Token ids of documents as compact binary tables that can be read back from any id on.

The ids of all documents, in order of document id, form one sequence; it is cut into shards (one per file),
stripes of whole documents, and blocks of ``BLOCK`` ids. The four bytes of a block's ids are transposed into
byte planes, since high bytes repeat much more than low ones, and each plane is compressed with zstandard.

A file set is a Parquet folder with one row per stripe. Its small columns are the index: ``shard``, ``stripe``,
``first`` (ids in the shard before the stripe), ``size``, and ``doc_ids`` and ``doc_sizes`` of its documents.
``blocks`` holds, for each block, its planes from the lowest byte up to the last that isn't all zero. Spark
writes and commits the files, so a task that is run again leaves no half or double file, on any file system.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.units import Units
from touchline.llm.words import slices

BLOCK = 1 << 16
STRIPE = 1 << 20
_STRIPES = "shard int, stripe int, first long, size long, doc_ids array<long>, doc_sizes array<long>, blocks array<array<binary>>"
#: A single space between two characters that aren't white space.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = regex.compile(r"\p{L}+")
#: Byte-level tokenizers write bytes as characters; those that aren't printable come after 255, in order.
_BYTE_LEVEL = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}
_ALPHABET = "".join(chr(_BYTE_LEVEL.get(byte, byte)) for byte in range(256))


class _Unsafe(Exception):
    """A word borders on more white space, so it can't be encoded apart from it."""


class Encoder:
    """Encodes whole texts with a tokenizer file, giving little-endian 32-bit ids.

    Byte-level tokenizers split a text at each single space or newline and after each run of letters anyway. So its words
    are encoded apart, each new one once, and remembered; that never changes a result. Other tokenizers get each
    text whole.
    """

    MOST = 500_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize  # asking for the model takes as long as a short word
        settings = json.loads(self.tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        self.by_word = settings["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.after_space = Units(self._after_space, self.MOST)
        self.line_start = Units(self._line_start, self.MOST // 10)
        self.rest = Units(self.whole, self.MOST // 10)
        self.newline = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Letters, with or without a space before: one unit of merging, which the model takes in the byte-level alphabet."""
        unit = charmap_decode(word.encode(), "strict", _ALPHABET)[0]
        return array("I", [token.id for token in self.merge(unit)]).tobytes()

    def _line_start(self, word: str) -> bytes:
        return self._letters(word) if _LETTERS.fullmatch(word) else self.whole(word)

    def _after_space(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._letters(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsafe
        line, newline, following = word.partition("\n")
        if newline and not line[-1].isspace() and not following[0].isspace():
            return self.after_space[line] + self.newline + self.line_start[following]
        head = _LETTERS.match(word)
        if not head:
            return self.whole(" " + word)
        if head.end() == len(word):
            return self._letters(" " + word)
        return self.after_space[head[0]] + self.rest[word[head.end() :]]

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(token in text for token in self.special):
            return self.whole(text)
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.whole(first) + b"".join(map(self.after_space.__getitem__, rest))
            except _Unsafe:
                pass
        first, *rest = _GAP.split(text)
        return self.whole(first) + b"".join(self.after_space.get(word) or self.whole(" " + word) for word in rest)


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder for each worker process, with what it remembers."""
    return Encoder(path)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block of 32-bit ids, without high planes that are all zero."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    used = max((k + 1 for k in range(4) if planes[k].any()), default=1)
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(plane.tobytes()) for plane in planes[:used]]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    parts = [np.frombuffer(unpack(plane), np.uint8) for plane in planes]
    out = np.zeros((len(parts[0]), 4), np.uint8)
    for k, part in enumerate(parts):
        out[:, k] = part
    return out.reshape(-1).view("<u4")


def _stripe(shard: int, stripe: int, first: int, docs: list[tuple[int | None, bytes]]) -> dict:
    ids = np.frombuffer(b"".join(own for _, own in docs), "<u4")
    return {
        "shard": shard,
        "stripe": stripe,
        "first": first,
        "size": len(ids),
        "doc_ids": [doc for doc, _ in docs],
        "doc_sizes": [len(own) // 4 for _, own in docs],
        "blocks": [to_planes(ids[k : k + BLOCK]) for k in range(0, len(ids), BLOCK)],
    }


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts with the tokenizer file ``tokenizer``, end each with ``end_id`` and write them to ``path``.

    A null text counts as empty. Rows are ordered by document id (an integer), null first; rows that share an
    id are all written, in the order of their texts. ``path`` must not exist; ``tokenizer`` must be readable
    by every worker.
    """
    kind = pa.schema([("shard", pa.int32()), ("stripe", pa.int32()), ("first", pa.int64()), ("size", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())), ("blocks", pa.list_(pa.list_(pa.binary())))])
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard = _encoder(tokenizer), TaskContext.get().partitionId()
        docs, held, stripe, first = [], 0, 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                for doc, text in zip(part["id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    docs.append((doc, ids_of(text or "") + end))
                    held += len(docs[-1][1]) // 4
                    if held >= STRIPE:
                        yield pa.RecordBatch.from_pylist([_stripe(shard, stripe, first, docs)], kind)
                        docs, held, stripe, first = [], 0, stripe + 1, first + held
        if docs:
            yield pa.RecordBatch.from_pylist([_stripe(shard, stripe, first, docs)], kind)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(encode, _STRIPES).write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back from ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and
    ``ids`` (little-endian 32-bit ids as binary)."""
    stripes = spark.read.schema(_STRIPES).parquet(path)
    sizes = stripes.groupBy("shard").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = np.concatenate([from_planes(planes) for planes in row["blocks"]])
                ends = np.cumsum(row["doc_sizes"])
                own = [part.tobytes() for part in np.split(ids, ends[:-1])]
                starts = row["first"] + ends - row["doc_sizes"]
                yield pa.record_batch([pa.array([row["shard"]] * len(own), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["doc_sizes"], pa.int64()), pa.array(own, pa.binary())], names=["shard", "doc_id", "at", "n_tokens", "ids"])

    docs = stripes.select("shard", "first", "doc_ids", "doc_sizes", "blocks").mapInArrow(decode, "shard int, doc_id long, at long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("at") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
