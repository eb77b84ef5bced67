import random
import re

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm import near_dedup
from touchline.llm.components import smallest_reachable
from touchline.llm.near_dedup import near_duplicates, odd_sketches, sketch_similarity
from touchline.llm.words import LOWER, split_words


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(rows, n, percent):
    """All pairs compared."""
    sets, root = {i: shingles(t, n) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block", [4096, 20])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "Ab cd", "ab CD", "É x", "é x", "ab cd ef"]
    for size in (60, 200, 30):
        base = rng.choices(words, k=size)
        for _ in range(40):
            copy = list(base)
            for at in rng.sample(range(size), rng.randint(0, size // 25)):
                copy[at] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    texts += [" ".join(rng.choices(words, k=80)) for _ in range(100)]
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_near_copies_among_many_longer_documents_that_hold_them(spark):
    """The copy is chosen to share only bands with the passage that many longer documents share too."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(100_000)]
    passage = rng.choices(words, k=60)
    copies = [[*passage[:-6], *rng.choices(words, k=6)] for _ in range(1000)]
    longer = [[*passage, *rng.choices(words, k=85)] for _ in range(4000)]

    def shared(texts):
        samples = near_dedup.min_hashes(*near_dedup.shingle_sets(split_words(pa.array([" ".join(t) for t in [passage, *texts]]), LOWER), 4))
        bands = samples.reshape(len(samples), near_dedup.BANDS, near_dedup.BAND_ROWS)
        return (bands[1:] == bands[0]).all(axis=2)

    crowd, own = shared(longer).sum(axis=0), shared(copies)
    copy = copies[np.where(own.any(axis=1), np.where(own, crowd / (crowd + 2), 1).prod(axis=1), 0).argmax()]
    rows = [(k, " ".join(text)) for k, text in enumerate([passage, copy, *longer])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4)
    assert [(r.doc_id, r.component_id) for r in found.where("not kept").collect()] == [(1, 0)]


def test_sketches_estimate_the_share_of_equal_samples():
    rng = np.random.default_rng(1)
    first = rng.integers(0, 2**63, (200, near_dedup.SAMPLES)).astype(np.uint64)
    for alike in (1.0, 0.9, 0.7):
        second = np.where(rng.random(first.shape) < alike, first, first + np.uint64(1))
        odd = np.bitwise_count(odd_sketches(first) ^ odd_sketches(second)).sum(axis=1)
        assert abs(sketch_similarity(odd).mean() - alike) < 0.02


def test_long_chain_has_one_root(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (3, 2)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_no_rows_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    found = near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "a b c")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.kept) for r in found.collect()) == [(0, True), (0, True), (5, True)]
