"""Word boundaries and word hashes of whole Arrow text columns, without a loop over words.

A word is a run of bytes other than the space and the control characters 9 to 13. All words of a
column slice are hashed together with NumPy, so the cost per word does not depend on Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Byte tables for ``split_words``: A-Z folded, and with ASCII punctuation as white space besides.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = LOWER.copy()
PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
#: Keeps the first n bytes of an 8-byte little-endian load.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_32 = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> _32)) * _B
    x = (x ^ (x >> _32)) * _B
    return x ^ (x >> _32)


@dataclass
class Words:
    """The words of some texts, one after another: hash, first byte and end byte of each.

    ``bounds[i]:bounds[i + 1]`` are the words of text i, ``offsets`` its bytes in ``data``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """Whether ``length`` words of one text begin at each word (for the words that can begin any)."""
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hashes))
        return (room >= length)[: max(0, len(self.hashes) - length + 1)]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the byte at which each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array | pa.ChunkedArray, fold: np.ndarray | None = None) -> Words:
    """Find and hash all words of a text column, after replacing its bytes by the table ``fold``."""
    data, offsets = text_bytes(texts)
    if fold is not None:
        data = fold[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text ends a word even if no space does
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & ~(before & ~edge[:-1]))
    ends = np.flatnonzero(inside & ~(after & ~edge[1:])) + 1
    return Words(_hash(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from each byte on
    length = ends - starts
    hashes = mix(length.astype(np.uint64) * _A)
    left, step = np.arange(len(starts)), 0
    while len(left):
        some = loads[starts[left] + step] & _FIRST[np.minimum(length[left] - step, 8)]
        hashes[left] = mix((hashes[left] ^ some) + _A)
        step += 8
        left = left[length[left] > step]
    return hashes


def loads(words: Words, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each given byte on, as one number."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    return np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))[at]


def prefixes(words: Words, length: int) -> np.ndarray:
    """The first ``length`` bytes (8 at most) of each word, as one number."""
    return loads(words, words.starts) & _FIRST[np.minimum(words.ends - words.starts, length)]


def suffixes(words: Words, length: int) -> np.ndarray:
    """The last ``length`` bytes (8 at most) of each word, as one number."""
    size = np.minimum(words.ends - words.starts, length)
    return loads(words, words.ends - size) & _FIRST[size]


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two word sequences, one after the other."""
    return mix(first * _A + second)


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each word on, built from halves."""
    if length == 1:
        return hashes
    half = length // 2
    part = grams(hashes, half)
    whole = joined(part[: len(part) - half], part[half:]) if len(part) > half else part[:0]
    return joined(whole[:-1], hashes[2 * half :]) if length % 2 and len(whole) else whole


def slices(table: pa.Table | pa.RecordBatch, column: str, most: int = 2_000_000) -> Iterator[pa.Table | pa.RecordBatch]:
    """Consecutive row slices with about ``most`` bytes of text each (one row at least), to bound memory."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(table[column]), 0), np.int64))
    at = 0
    while at < len(size):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
        yield table.slice(at, end - at)
        at = end
