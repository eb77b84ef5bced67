"""All stages on small tables with odd columns and rows, and on empty ones."""

import random

import pytest

import corpus_pipeline

KIND = "doc_id long, text string, lang string, `a.b` string, n_chars long"


@pytest.mark.parametrize("size", [0, 60])
def test_stages_keep_rows_and_columns(spark, scratch, size):
    rng = random.Random(size)
    words = "the river town market opened early and people from every village came to trade bread cloth tools with news of rain".split()
    texts = [" ".join(rng.choices(words, k=80)).capitalize() + "." for _ in range(size)]
    rows = [(k, text, "en", "x", len(text)) for k, text in enumerate(texts)]
    rows += [(size + 1, None, None, None, None), (size + 2, "", "en", "y", 0), (size + 3, texts[3], None, "z", 1)] if size else []
    docs = spark.createDataFrame(rows, KIND)
    docs.write.parquet(f"{scratch}/documents.parquet")
    item = " ".join(rng.choices(words, k=30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*docs.columns, "piece_ids", "n_tokens", "round_trip"]
    kept = {r.doc_id: r for r in found.collect()}
    assert all(r.round_trip and r["a.b"] in ("x", "y", "z", None) for r in kept.values())
    assert size + 3 not in kept and (3 in kept) == bool(size)
