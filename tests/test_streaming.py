"""Streaming jobs: restarts, replays and late files converge to the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import fixture_item, fixtures_doc, raw_table, standings_doc, team_row
from touchline.operators import staging
from touchline.operators import fixtures as fx
from touchline.operators import standings as st
from touchline.operators.selection import ranked
from touchline.streaming import  upserts
from touchline.streaming import staging as streaming_staging


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _standings_files(spark):
    first = raw_table(spark, [
        ("s/20240101T060000Z_a.json", "2024-01-01T06:00:00",
         standings_doc(7, 2024, "L", [[team_row(1, "A", 3, update="2024-01-01T00:00:00+00:00"),
                                       team_row(2, "B", 1, update="2024-01-01T00:00:00+00:00")]])),
        ("s/20240101T060000Z_a.json", "2024-01-01T06:00:00",
         standings_doc(7, 2024, "L", [[team_row(1, "A", 3, update="2024-01-01T00:00:00+00:00"),
                                       team_row(2, "B", 1, update="2024-01-01T00:00:00+00:00")]])),
        ("s/20240102T060000Z_bad.json", "2024-01-02T06:00:00", '{"get": "standings", "resp'),
    ])
    newer = raw_table(spark, [
        ("s/20240201T060000Z_a.json", "2024-02-01T06:00:00",
         standings_doc(7, 2024, "L", [[team_row(1, "A", 9, update="2024-02-01T00:00:00+00:00")]])),
        ("s/20240202T060000Z_err.json", "2024-02-02T06:00:00",
         standings_doc(7, 2024, "L", [], errors={"requests": "limit reached"})),
    ])
    return first, newer


def test_streaming_staging_equals_batch_staging(spark, scratch):
    first, newer = _standings_files(spark)
    landing = f"{scratch}/landing"
    _land(first, landing)
    streaming_staging.stream_staged(spark, landing, f"{scratch}/staged", f"{scratch}/ckpt", "standings")
    _land(newer, landing)
    streaming_staging.stream_staged(spark, landing, f"{scratch}/staged", f"{scratch}/ckpt", "standings")
    expected = staging.stage_standings(first.unionByName(newer)).select(*staging.STANDINGS_COLUMNS)
    assert _rows(streaming_staging.read_staged(spark, f"{scratch}/staged")) == _rows(expected)


def test_upsert_ignores_late_older_files(spark, scratch):
    first, newer = _standings_files(spark)
    landing = f"{scratch}/landing"
    _land(newer, landing)
    upserts.stream_upsert(spark, landing, f"{scratch}/state", f"{scratch}/ckpt", "team")
    _land(first, landing)
    upserts.stream_upsert(spark, landing, f"{scratch}/state", f"{scratch}/ckpt", "team", max_files_per_trigger=1)
    expected = st.latest_per_team(ranked(staging.stage_standings, first.unionByName(newer)))
    cols = ["team_id", "points", "updated_at", "source_file"]
    assert _rows(upserts.current(spark, f"{scratch}/state", "team"), cols) == _rows(expected, cols)


def test_fixture_upsert_never_turns_ft_back(spark, scratch):
    ns = fixtures_doc(7, 2024, [fixture_item(5, "2024-03-01T15:00:00+00:00", "NS", (1, "A"), (2, "B"))])
    ft = fixtures_doc(7, 2024, [fixture_item(5, "2024-03-01T15:00:00+00:00", "FT", (1, "A"), (2, "B"), (2, 1))])
    landing = f"{scratch}/landing"
    _land(raw_table(spark, [("f/20240302T060000Z_c.json", "2024-03-02T06:00:00", ft)]), landing)
    upserts.stream_upsert(spark, landing, f"{scratch}/state", f"{scratch}/ckpt", "fixture")
    _land(raw_table(spark, [("f/20240228T060000Z_c.json", "2024-02-28T06:00:00", ns)]), landing)
    upserts.stream_upsert(spark, landing, f"{scratch}/state", f"{scratch}/ckpt", "fixture")
    rows = upserts.current(spark, f"{scratch}/state", "fixture").collect()
    assert [(r["fixture_id"], r["status_short"], r["home_goals"]) for r in rows] == [(5, "FT", 2)]
    raw = raw_table(spark, [("f/20240302T060000Z_c.json", "2024-03-02T06:00:00", ft),
                            ("f/20240228T060000Z_c.json", "2024-02-28T06:00:00", ns)])
    batch = fx.latest_state(ranked(staging.stage_fixtures, raw)).collect()
    assert [(r["fixture_id"], r["status_short"]) for r in batch] == [(5, "FT")]


def test_upsert_orders_texts_of_one_path_across_batches_and_replays(spark, scratch):
    # Made-up snapshots: two fetches in the same second, which differ only in the team's form.
    def doc(form):
        return standings_doc(7, 2024, "L", [[team_row(1, "A", 3, form=form)]])

    parts = [raw_table(spark, [("s/20240101T060000Z_a.json", "2024-01-01T06:00:00", doc(form))]) for form in ("LLL", "WWW", "DDD")]
    upserts._create(spark, scratch, "team")
    assert upserts.current(spark, scratch, "team").count() == 0
    write = upserts._write_batch(spark, scratch, "team")
    for batch_id, part in [(0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2])]:
        write(part, batch_id)
    assert [r["form"] for r in upserts.current(spark, scratch, "team").collect()] == ["WWW"]
    expected = st.latest_per_team(ranked(staging.stage_standings, parts[0].unionByName(parts[1]).unionByName(parts[2])))
    assert expected.first()["form"] == "WWW"


def _many_files(spark, folder):
    # Invented snapshots of about 10 KB each, in 24 files.
    text = '{"response": ["%s"]}' % ("x" * 10_000)
    rows = [(f"s/20240101T0600{k:02}Z_a.json", "2024-01-01T06:00:00", text) for k in range(24)]
    raw_table(spark, rows).repartition(24, "source_file").write.option("maxRecordsPerFile", 1).parquet(folder)


def _stored_files(df):
    return df.select(F.input_file_name()).distinct().count()
