import pytest
from pyspark.sql import functions as F

from touchline.llm import toxicity


@pytest.fixture(scope="module")
def scored(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = toxicity.train(docs, labels.where(~held).select("doc_id", F.col("toxic").alias("label")))
    return model, toxicity.score_toxicity(docs, model).join(labels.where(held), "doc_id").select("doc_id", "score", "toxic", "sentences").collect()


def test_held_out_documents(scored):
    rows = scored[1]
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in rows]
    caught = [r.score >= 0.5 for r in rows if r.toxic == 1]
    assert sum(right) / len(right) > 0.97 and sum(caught) / len(caught) > 0.85


def test_finds_the_sentence_and_handles_odd_texts(spark, scored):
    # Sentences made up for this test.
    texts = [(1, "The cat sat there. You pathetic idiot, worthless scum! It was on the mat."), (2, None), (3, ""), (4, ".!?\n"), (5, "the of and")]
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), scored[0]).collect()}
    assert found[1].score > 0.5 and found[1].sentences == ["You pathetic idiot, worthless scum"]
    assert [found[k].score for k in (2, 3, 4)] == [0, 0, 0] and found[5].score < 0.5
    assert len(found) == 5
