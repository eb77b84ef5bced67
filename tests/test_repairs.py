"""Cases in which a result once differed from what the operators promise."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from touchline.functions.arithmetic import ratio
from touchline.functions.documents import array_length, parse_document, with_document
from touchline.operators import catalogue, outcome
from touchline.operators.staging import stage_fixtures
from touchline.plans import io_jobs


@pytest.mark.parametrize(
    "text,good",
    [
        ('{"response":[]}', True),
        (' \n{"a":[1,{"b":"]}"}]}\t', True),
        ('{"a":1}]}', False),
        ('{"a":1}] junk {}', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1},"end of text",{}', False),
        ('{"a":1}{"b":2}', False),
        ("[1]", False),
        ('{"a":', False),
        ("", False),
    ],
)
def test_only_one_whole_object_is_a_document(spark, text, good):
    rows = spark.createDataFrame([("f.json", datetime(2025, 1, 1), text)], "source_file string, snapshot_at timestamp, raw_data string")
    assert rows.select(parse_document(F.col("raw_data")).isNotNull()).first()[0] is good
    if not good:
        assert stage_fixtures(rows).count() == 0


def test_ratio_is_rounded_once(spark):
    row = spark.range(1).select(ratio(F.lit(30053), F.lit(10001), 2), ratio(F.lit(2**62), F.lit(3), 2)).first()
    assert [str(v) for v in row] == ["3.00", "1537228672809129301.33"]


def test_missing_array_has_no_elements_in_either_mode(spark):
    rows = with_document(spark.createDataFrame([('{"a":[1,2]}',), ('{"b":1}',)], "raw_data string"))
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert [r[0] for r in rows.select(array_length(F.col("doc"), "$.a")).collect()] == [2, 0]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_collisions_without_a_country_are_listed(spark):
    # Catalogue rows made up for this test.
    at = datetime(2025, 1, 1)
    rows = [(None, "2025", "a.json", at, 0, "Premier", 1), (None, "2025", "a.json", at, 1, "PREMIER", 2), ("X", "2025", "a.json", at, 2, "Cup", 3)]
    names = "country_param string, season_param string, source_file string, snapshot_at timestamp, item_pos int, league_name string, league_id long"
    found = catalogue.name_collisions(spark.createDataFrame(rows, names)).collect()
    assert [(r.country_param, r.name_lower, r.snapshots, r.ids, r.first_id) for r in found] == [(None, "premier", 1, 2, 1)]


def test_probabilities_without_one_result_in_training(spark):
    features = [F.rand(k).alias(name) for k, name in enumerate(outcome.FEATURES)]
    rows = spark.range(40).select("id", (F.col("id") % 2).cast("double").alias("label"), *features)
    found = outcome.probabilities(outcome.train(rows), rows).collect()
    assert all(r.p_away == 0 and abs(r.p_home + r.p_draw - 1) < 1e-9 for r in found)


def test_scoring_uses_the_saved_model(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    monkeypatch.setattr(io_jobs, "TRAIN_BEFORE", datetime(2025, 6, 1, tzinfo=timezone.utc))
    io_jobs.outcome_model_training(spark, root)
    monkeypatch.setattr(outcome, "train", None)
    assert io_jobs.outcome_probabilities(spark, root).count() > 0


def test_scoring_reads_each_document_once(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    monkeypatch.setattr(io_jobs, "TRAIN_BEFORE", datetime(2025, 6, 1, tzinfo=timezone.utc))
    scored = io_jobs.outcome_probabilities(spark, root)
    assert scored.count() > 0
    assert "parse_json" not in scored._jdf.queryExecution().optimizedPlan().toString()
