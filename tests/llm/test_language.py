import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import language


def test_forward_backward_matches_all_labellings():
    rng = np.random.default_rng(2)
    lengths = np.array([4, 3, 1])
    scores, moves = rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3))
    chance, expected = language.forward_backward(scores, moves, lengths)
    pairs = np.zeros((3, 3))
    for s, n in enumerate(lengths):
        single, total, own = np.zeros((n, 3)), 0.0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[s, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
            total += weight
            for t, k in enumerate(path):
                single[t, k] += weight
            for a, b in itertools.pairwise(path):
                own[a, b] += weight
        assert np.allclose(chance[s, :n], single / total)
        pairs += own / total
    assert np.allclose(expected, pairs)


@pytest.fixture(scope="module")
def model_and_held(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    return language.train(docs.where(~held)), docs.where(held)


def test_held_out_documents(model_and_held):
    model, held = model_and_held
    rows = language.detect_language(held, model).join(held.select("doc_id", "lang"), "doc_id").select("language", "lang").collect()
    assert sum(r.language == r.lang for r in rows) / len(rows) > 0.97


def test_switched_and_odd_texts(spark, model_and_held):
    model, held = model_and_held
    pieces = {r.lang: r.text for r in held.where("length(text) > 900").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    mixed = " ".join([*pieces["en"].replace(".", "").split()[:30], *pieces["de"].replace(".", "").split()[:20]]).replace("\n", " ")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 3"), (4, mixed), (5, "日")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.detect_language(docs, model).collect()}
    assert [(found[k].language, found[k].score, found[k].parts) for k in (1, 2, 3)] == [("und", 0, [])] * 3
    assert found[4].language == "en" and max(p.n_words for p in found[4].parts if p.language == "de") > 14
    assert found[5].language in model.languages
    assert language.detect_language(docs.limit(0), model).count() == 0


def test_tables_without_rows_or_languages(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.detect_language(none, language.train(none)).count() == 0
    plain = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert tuple(language.detect_language(plain, language.train(plain)).first()) == (1, "und", 0.0, [])
