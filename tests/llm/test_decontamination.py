import random

import numpy as np

from touchline.llm import decontamination
from touchline.llm.decontamination import align, benchmark_passages, without_benchmark_passages


def best_score(text, item):
    """Smith-Waterman, cell by cell."""
    rows, best = [[0] * (len(text) + 1)], 0
    for word in item:
        row = [0]
        for k, other in enumerate(text):
            row.append(max(0, rows[-1][k] + (1 if word == other else -1), rows[-1][k + 1] - 1, row[-1] - 1))
        rows.append(row)
        best = max(best, *row)
    return best


def test_alignment_scores():
    rng = random.Random(5)
    texts = [[rng.randint(1, 6) for _ in range(30)] for _ in range(100)]
    items = [[rng.randint(1, 6) for _ in range(12)] for _ in range(100)]
    score, first, last = align(np.array(texts, np.uint64), np.array(items, np.uint64))
    assert score.tolist() == [best_score(t, i) for t, i in zip(texts, items, strict=True)]
    for k in range(100):  # the passage alone reaches the same score
        assert best_score(texts[k][first[k] : last[k] + 1], items[k]) == score[k]


def corpus():
    rng = random.Random(1)
    words = [f"word{i}" for i in range(5000)]
    common = ["of", "the", "and"] * 3000
    items = [(i, " ".join(rng.choices(words + common, k=rng.randint(15, 50)))) for i in range(30)]
    docs, expected = [(0, None), (1, ""), (2, "of the and " * 400), (3, "of")], set()
    for doc in range(10, 130):
        text = rng.choices(words + common, k=rng.randint(0, 300))
        if doc % 2:
            item, passage = rng.choice(items)
            passage = passage.split()
            for _ in range(len(passage) // 8 if doc % 4 == 1 else 0):
                at = rng.randrange(len(passage))
                passage[at : at + 1] = rng.choice([[], ["other"], [passage[at].upper() + ",", "more"]])
            at = rng.randint(0, len(text))
            text[at:at] = passage
            expected.add((doc, item))
        docs.append((doc, " ".join(text)))
    return docs, [*items, (98, None), (99, "")], expected


def test_finds_exact_and_edited_passages_only(spark, monkeypatch):
    docs, items, expected = corpus()
    table = spark.createDataFrame([(d, t, d) for d, t in docs], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(table, benchmark).collect()}
    assert set(found) == expected
    texts, wanted = dict(docs), dict(items)
    for (doc, item), row in found.items():
        if row.similarity == 1:
            assert " ".join(texts[doc].split()[row.first_word : row.last_word + 1]) == wanted[item]
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 4000)
    left = without_benchmark_passages(table, benchmark)
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {d for d, _ in docs} - {d for d, _ in expected}


def test_finds_every_passage_that_scores_enough(spark):
    """Copies with an edit every few words, made up for the test; the untouched copies make all pairs of their items frequent."""
    rng = random.Random(7)
    words = [f"word{i}" for i in range(400)]
    items = [(i, rng.choices(words, k=rng.randint(15, 40))) for i in range(8)]
    texts = [[*rng.choices(words, k=9), *item] for _, item in items[:4] for _ in range(3)]
    for _, item in items:
        for step in (2, 3, 4, 5, 6):
            replaced = [f"new{k}" if k % step == step - 1 else word for k, word in enumerate(item)]
            added = [w for k, word in enumerate(item) for w in ([word, f"new{k}"] if k % step == step - 1 else [word])]
            dropped = [word for k, word in enumerate(item) if k % step != step - 1]
            texts += [[*rng.choices(words, k=rng.randint(0, 60)), *copy, *rng.choices(words, k=20)] for copy in (replaced, added, dropped)]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_passages(docs, benchmark).collect()}
    scores = {(k, i): best_score(text, item) / len(item) for k, text in enumerate(texts) for i, item in items}
    assert found == {pair: score for pair, score in scores.items() if score >= 0.5}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(docs, none).count() == 0
    assert without_benchmark_passages(docs, none).count() == 1
    assert benchmark_passages(docs.limit(0), spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")).count() == 0
