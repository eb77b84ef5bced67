import numpy as np

from touchline.llm.quality_classifier import estimate, score_quality, train


def test_estimates_find_the_reliable_voters():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.8
    # Each heuristic knows some of the bad documents and wrongly rejects a few good ones.
    rejects = rng.random((20_000, 5)) < np.where(good[:, None], 0.005, [0.8, 0.7, 0.6, 0.5, 0.1])
    votes = np.where(rng.random((20_000, 5)) < 0.2, 0, 1 + rejects)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = estimate(patterns, counts)[which.ravel()] >= 0.5
    assert (found == good).mean() > 0.93


def test_agrees_with_labels_it_never_saw(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    scored = score_quality(docs, train(docs)).join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    rows = scored.select("quality_score", "quality", "doc_id").collect()
    kept = [r.quality_score >= 0.5 for r in rows if r.quality == 1]
    gone = [r.quality_score < 0.5 for r in rows if r.quality == 0]
    assert sum(kept) / len(kept) > 0.98 and sum(gone) / len(gone) > 0.9


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "a few words")], "doc_id long, text string")
    found = {r.doc_id: r.quality_score for r in score_quality(docs, train(docs)).collect()}
    assert [found[k] for k in (1, 2, 3)] == [0, 0, 0] and 0 < found[4] < 1
    assert score_quality(docs.limit(0), train(docs.limit(0))).count() == 0


def test_plain_text_in_scripts_without_spaces_and_short_texts(spark, data_dir):
    texts = [
        "昨日、市の図書館で新しい展示が始まりました。地元の学生が集めた古い写真が並び、多くの人が足を止めていました。展示は来月の終わりまで続きます。",
        "今天早上，城里的图书馆开放了新的阅览室。许多家庭带着孩子来看书，工作人员介绍了借书的办法。",
        "เมื่อวานนี้ห้องสมุดของเมืองเปิดห้องอ่านหนังสือใหม่ มีครอบครัวจำนวนมากมาเยี่ยมชม",
        "The library opens today.",
    ]
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    plain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.quality_score >= 0.5 for r in score_quality(plain, train(docs)).collect())
