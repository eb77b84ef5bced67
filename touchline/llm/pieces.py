"""Exact SentencePiece byte-pair encoding by backtracking, and decoding.

Merging pair by pair is replaced by a search from left to right: take the longest piece that fits (found for
all places at once by an Aho-Corasick automaton); keep it if the pair it forms with the piece before is
stable, that is, if merging the text of both again gives the same two pieces. Otherwise try shorter pieces,
and go back when none is left. Places from which the rest can't be encoded are marked in a bitfield and not
tried again. A sequence whose neighbours are all stable is the one that merging would have given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from touchline.llm.columns import map_batches
from touchline.llm.units import Units
from touchline.llm.words import slices

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceEncoder:
    """Encodes texts like the library does with the same model (byte-pair models without user-defined pieces)."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        normal = [k for k in all_ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        self.ids = {model.id_to_piece(k): k for k in normal}
        self.scores = {piece: model.get_score(k) for piece, k in self.ids.items()}
        self.bytes = {int(model.id_to_piece(k)[3:5], 16): k for k in all_ids if model.is_byte(k)}
        self.unknown = model.unk_id()
        #: For each piece that merging can give, the two it was last merged from (none for a character).
        self.halves = {piece: parts for piece in self.ids if (parts := self.last_merge(piece)) is not None}
        self.automaton = ahocorasick.Automaton()
        for piece in self.halves:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.halves), None) for piece in self.halves}
        self.stable: dict[tuple[str, str], bool] = {}
        # Where no piece goes on past a space, the words of a text are encoded apart.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.units = Units(self.encode_unit)

    def last_merge(self, piece: str) -> tuple[str, ...] | None:
        """Merge the neighbours with the best score, again and again; None if other pieces than this one are left."""
        parts, last = list(piece), ()
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                return None
            last = (parts[-at], parts[1 - at])
            parts[-at : 2 - at] = ["".join(last)]
        return last

    def is_stable(self, first: str, second: str) -> bool:
        """Whether merging the text of two pieces gives these two again.

        Merges are undone from the last to the first, on both sides of the border. The pieces that face each other
        then must not form a piece that would have been merged before the merge just undone.
        """
        key = first, second
        found = self.stable.get(key)
        if found is None:
            scores, until, found = self.scores, -np.inf, True
            equal_counts = False  # of two merges with one score, the left one comes first
            while True:
                both = scores.get(first + second)
                if both is not None and (both > until or equal_counts and both == until):
                    found = False
                    break
                left, right = self.halves[first], self.halves[second]
                if left and (not right or scores[first] < scores[second]):
                    until, equal_counts, first = scores[first], False, left[1]
                elif right:
                    until, equal_counts, second = scores[second], True, right[0]
                else:
                    break
            if len(self.stable) >= 300_000:
                self.stable.clear()
            self.stable[key] = found
        return found

    def backtrack(self, text: str) -> list[str]:
        """The pieces of a text in which every character is a piece."""
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, (back, piece) in self.automaton.iter(text):
            longest[end - back] = piece  # longer ones come later
        failed, pieces, at, piece = bytearray(len(text) + 1), [], 0, longest[0]
        while at < len(text):
            while piece and (failed[at + len(piece)] or pieces and not self.is_stable(pieces[-1], piece)):
                piece = self.shorter[piece]
            if piece:
                pieces.append(piece)
                at += len(piece)
                piece = longest[at]
            else:
                failed[at] = 1
                last = pieces.pop()
                at -= len(last)
                piece = self.shorter[last]
        return pieces

    def encode_unit(self, text: str) -> bytes:
        if self.ids.keys() >= set(text):
            return np.array([self.ids[piece] for piece in self.backtrack(text)], np.int32).tobytes()
        out: list[int] = []
        known: list[str] = []
        for char in [*text, None]:
            if char is not None and char in self.ids:
                known.append(char)
                continue
            if known:
                out.extend(map(self.ids.__getitem__, self.backtrack("".join(known))))
                known = []
            if char is not None:
                out.extend(map(self.bytes.__getitem__, char.encode()) if self.bytes else [self.unknown])
        return np.array(out, np.int32).tobytes()

    def __call__(self, text: str) -> bytes:
        """32-bit ids of a whole text."""
        text = self.model.normalize(text)
        if not self.by_word:
            return self.encode_unit(text)
        return b"".join(map(self.units.__getitem__, _UNIT.findall(text)))


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process, with what it remembers."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, ids_column: str = "piece_ids", decoded_column: str = "decoded", text_column: str = "text") -> DataFrame:
    """Add the piece ids of each text (without begin and end ids) and the text that they decode to.

    ``model`` is a SentencePiece model file that every worker can read. A null text counts as empty: no ids,
    decoded as an empty text. The two columns replace any of the same names; other columns and rows stay.
    """
    docs = docs.drop(ids_column, decoded_column)
    out = T.StructType([*docs.schema.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType())), T.StructField(decoded_column, T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoder(model)
        for batch in batches:
            for part in slices(batch, text_column):
                own = [ids_of(text or "") for text in part[text_column].to_pylist()]
                ends = np.cumsum([0, *map(len, own)]) // 4
                ids = np.frombuffer(b"".join(own), np.int32)
                decoded = ids_of.model.decode([ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)], num_threads=1)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(decoded, pa.string())], names=out.names)

    return map_batches(docs, encode, out)
