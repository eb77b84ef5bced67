import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm import suffix_dedup
from touchline.llm.suffix_dedup import remove_repeated_bytes


def expected(rows, window):
    """Every string of each document looked up among those of all earlier ids."""
    first = {}
    key = lambda doc: float("inf") if doc is None else doc
    for doc, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - window + 1):
            own = data[at : at + window]
            first[own] = min(first.get(own, key(doc)), key(doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - window + 1):
            if first[data[at : at + window]] < key(doc):
                gone[at : at + window] = [True] * window
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc, len(data), sum(gone), sum(g for g, _ in groupby(gone)), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [50, 17, 8, 2])
def test_matches_a_search_of_all_strings(spark, monkeypatch, window):
    monkeypatch.setattr(suffix_dedup, "_SLICE", 900)
    rng = random.Random(window)
    letters = "abcdefghij é日\n" if window > 8 else "abcdefghijklmnopqrstuvwxyz0123456789é日\n"
    make = lambda size: "".join(rng.choices(letters, k=size))
    passages = [make(rng.randint(window - 3, 4 * window)) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "x" * 3 * window), (3, "x" * 2 * window), (4, "ab" * window), (None, passages[0]), (None, passages[0])]
    for doc in range(5, 90):
        text = make(rng.randint(0, window)) + rng.choice(passages) + make(rng.randint(0, window)) + rng.choice(passages)
        if doc % 5 == 0:  # a near copy: some letters changed
            text = "".join(rng.choice(letters) if rng.random() < 0.02 else c for c in rows[-1][1])
        rows.append((doc, text))
    rows += [(doc + 1000, text) for doc, text in rows[30:50]] + [rows[20], (21, rows[20][1])]
    rng.shuffle(rows)
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), window).collect()
    assert sorted([(*r[:4], bytes(r.kept)) for r in found], key=str) == expected(rows, window)


def test_empty_and_short_texts(spark):
    kind = "doc_id long, text string, `a.b` string"
    assert remove_repeated_bytes(spark.createDataFrame([], kind)).count() == 0
    found = remove_repeated_bytes(spark.createDataFrame([(1, None, "x"), (2, "short", None), (3, "short", "y")], kind)).collect()
    assert sorted((r.id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == [(1, 0, 0, b""), (2, 5, 0, b"short"), (3, 5, 0, b"short")]


def test_ranks_spread_evenly_over_buckets():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdefghij ", k=2000)) for _ in range(40)]
    group, buckets = suffix_dedup._Group(pa.table({"id": range(40), "text": texts}), 50), 16
    halves = np.unique(group.half_ranks())
    blocks, _, _, _, _ = suffix_dedup._block_questions(*group.block_ranks(np.ones(len(group.half_ranks()), bool)))
    for ranks in (halves, blocks):
        sizes = suffix_dedup._questions(0, buckets, ranks, None, b"")["size"].to_numpy()[:-1]
        assert len(sizes) == buckets and sizes.max() < 1.3 * sizes.mean()
