"""Physical plans: no Python evaluation, no cartesian products, map-side limited top-1."""

from __future__ import annotations

import pytest

from tests.helpers import fixture_item, fixtures_doc, raw_table, standings_doc, team_row
from touchline.operators import marts, staging
from touchline.operators.selection import ranked
from touchline.plans import jobs
from touchline.sources.raw import RAW_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["stage_standings", "stage_fixtures", "error_gate", "team_performance", "match_prediction",
     "fixture_latest_state", "latest_per_team", "standings_history", "competition_dimension", "ingest_coverage"],
)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_staging_is_narrow(spark, data_dir):
    plan = _plan(jobs.stage_standings(spark, f"{data_dir}/sf0.001"))
    assert "Exchange" not in plan


def test_top_one_is_limited_before_the_shuffle(spark, data_dir):
    df = jobs.fixture_latest_state(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_each_document_is_read_once_for_a_prediction(spark):
    """Counted over the whole job, by the rows that pass; a path with two texts is read again."""
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    def table(rows):
        return raw_table(spark, rows).mapInArrow(counted, RAW_SCHEMA)

    date = "2024-03-01T15:00:00+00:00"
    matches = [("f/a.json", "2024-02-01T06:00:00", fixtures_doc(7, 2024, [fixture_item(5, date, "NS", (1, "A"), (2, "B"))]))]
    rows = [(f"s/{k}.json", "2024-02-01T06:00:00", standings_doc(7, 2024, "L", [[team_row(1, "A", k)]])) for k in range(9)]
    for more, expected in ([], 10), ([(*rows[0][:2], standings_doc(7, 2024, "L", [[team_row(1, "A", 30)]]))], 21):
        reads.value = 0
        mart = marts.match_prediction(staging.stage_fixtures(table(matches)), ranked(staging.stage_standings, table(rows + more)))
        assert mart.first()["home_points"] == (30 if more else 8)
        assert reads.value == expected
