import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.test_tokens import texts
from touchline.llm import alignment
from touchline.llm.alignment import align, link_counts, shared_ends

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHARS = {chr(b): b for b in PRINTED} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in PRINTED)}


def plain_groups(text, first, second):
    """Both libraries on the whole text, and one pass over all bytes."""
    if not text:
        return []
    sides = []
    for ids, spell in ((first.encode(" " + text, add_special_tokens=False).ids, lambda k: bytes(CHARS[c] for c in first.id_to_token(k))), (second.encode(text), lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode())):
        spelled = [spell(k) for k in ids]
        if b"".join(spelled) != (" " + text).encode():
            return []
        sides.append(dict(zip(np.cumsum([len(s) for s in spelled]).tolist(), ids, strict=True)))
    out, group = [], ([], [])
    for end in sorted(sides[0].keys() | sides[1].keys()):
        for own, side in zip(group, sides, strict=True):
            own.extend([side[end]] if end in side else [])
        if end in sides[0] and end in sides[1]:
            out.append(group)
            group = ([], [])
    return out


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


@pytest.mark.parametrize("seed", range(5))
def test_shared_ends(seed):
    rng = np.random.default_rng(seed)
    size, chance = 3000, (0.02, 0.3, 0.7, 0.95, 1)[seed]
    shared = rng.random(size) < chance
    shared[-1] = True
    first, second = (np.flatnonzero(shared | (rng.random(size) < 0.3)) for _ in range(2))
    both = np.intersect1d(first, second)
    found = shared_ends(first, second)
    for starts, ends in zip(found, (first, second), strict=True):
        assert starts.tolist() == [0, *(np.searchsorted(ends, both[:-1]) + 1)]


def test_groups_match_the_libraries(spark, libraries):
    rows = [(k, text, "x") for k, text in enumerate([*texts(400), None])]
    found = align(spark.createDataFrame(rows, "id long, text string, `a.b` string"), *FILES).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [(g.first, g.second) for g in row.groups] == plain_groups(row.text, *libraries), repr(row.text)


def test_counts_over_all_documents(spark, libraries, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 700)
    rows = [(k, text) for k, text in enumerate([*texts(60), None])]
    rows += [(7, rows[7][1]), (None, "the end of the corpus"), (900, "the end of the corpus")]
    groups = [plain_groups(text, *libraries) for _, text in rows]
    links = [[(a, b) for g in own for a in g[0] for b in g[1]] for own in groups]
    count = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    expected = Counter()
    for (doc, _), own, linked in zip(rows, groups, links, strict=True):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        numbers = sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(linked), sum(count[x] == most[x[0]] for x in linked), sum(count[x] for x in linked)
        expected[doc, *numbers, sha256(written.encode()).hexdigest() if own else ""] += 1
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert Counter(map(tuple, link_counts(table, *FILES).collect())) == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align(none, *FILES).count() == 0 and link_counts(none, *FILES).count() == 0
    bare = link_counts(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), *FILES)
    assert sorted(map(tuple, bare.collect())) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
