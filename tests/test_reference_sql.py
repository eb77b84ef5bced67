"""Every job with reference SQL returns exactly what the SQL returns (as multisets)."""

from __future__ import annotations

import pytest

from tests import compare
from touchline.plans import duckdb_sql, jobs

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, compare.duckdb_connection(root)


@pytest.mark.parametrize("name", sorted(duckdb_sql.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables, name):
    root, con = tables
    problems = compare.diff(getattr(jobs, name)(spark, root), con, duckdb_sql.REFERENCE_SQL[name])
    assert problems == "", problems
