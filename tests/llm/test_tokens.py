import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from touchline.llm import token_files
from touchline.llm.pieces import PieceEncoder, encode_pieces
from touchline.llm.token_files import Encoder, from_planes, read_token_ids, to_planes, write_token_ids

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
ODD = ["", " ", "  ", "a", " a", "a ", "\n", "a\n b", "a \nb", "a  b   c", "don't 'll 12 345", "▁x▁▁ y", "é　b", "\x00\x1f x", "日本語 テスト", "😀😀 ok", "<s></s> <|endoftext|> b", "a\xa0 b", "x" * 3000, " " * 37 + "end", "\t\t tab", "a\r\n b ", "ﬁ ½ ①"]


def texts(count):
    rng = random.Random(count)
    letters = "etaoinshrdlu   \n,.'AZéß日😀▁%0123"
    words = ["the", "and", "tion", "of", "ing", "ändern", "l'été", "  ", "\n", "https://x.org/a?b=1", "AKIA5BA", "mañana"]
    made = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(count)]
    return [*ODD, *made, *(rng.choice([" ", ""]).join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(count))]


def test_encoder_matches_the_tokenizer():
    encode, library = Encoder(BYTES), Tokenizer.from_file(BYTES)
    assert encode.by_word
    for text in texts(1500):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_after_a_newline_are_remembered_apart():
    encode, library = Encoder(BYTES), Tokenizer.from_file(BYTES)
    text = "one two.\nThree four.\nÉté five\nsix.\n\nSeven"
    assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert encode.line_start.keys() == {"Three", "Été", "six.\n\nSeven"}
    assert encode.rest.keys() == {"."}


def test_backtracking_matches_the_library():
    encode, library = PieceEncoder(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert encode.by_word
    for text in texts(1500):
        assert np.frombuffer(encode(text), np.int32).tolist() == library.encode(text), repr(text)


def test_planes_round_trip():
    for ids in (np.zeros(5, "<u4"), np.arange(70_000, dtype="<u4"), np.array([2**32 - 1, 0, 256], "<u4")):
        assert (from_planes(to_planes(ids)) == ids).all()
    assert len(to_planes(np.arange(50_000, dtype="<u4"))) == 2


@pytest.mark.parametrize("block,stripe", [(1 << 16, 1 << 20), (7, 50)])
def test_files_round_trip(spark, scratch, monkeypatch, block, stripe):
    monkeypatch.setattr(token_files, "BLOCK", block)
    monkeypatch.setattr(token_files, "STRIPE", stripe)
    rows = [(3 * k % 1009, text) for k, text in enumerate(texts(60))] + [(5000, None), (-4, "first")]
    write_token_ids(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/ids", BYTES)
    library, at = Tokenizer.from_file(BYTES), 0
    found = {r.doc_id: r for r in read_token_ids(spark, f"{scratch}/ids").collect()}
    assert len(found) == len(rows)
    for doc, text in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[doc].start, found[doc].n_tokens, zlib.crc32(found[doc].ids)) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_pieces_of_a_table(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = [(k, text, "x") for k, text in enumerate([*texts(30), None])]
    found = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), PIECES).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "")
        assert (row.piece_ids, row.decoded) == (ids, library.decode(ids))


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_ids(none, f"{scratch}/ids", BYTES)
    assert read_token_ids(spark, f"{scratch}/ids").count() == 0
    assert encode_pieces(none, PIECES).count() == 0
