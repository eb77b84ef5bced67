"""Builders of small raw tables from invented feed documents."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.raw import RAW_SCHEMA


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def raw_table(spark: SparkSession, rows: list[tuple[str, str, object]]) -> DataFrame:
    """Rows of (source_file, snapshot_at ISO text, document dict or raw text)."""
    data = [(path, at(ts), doc if isinstance(doc, str) else json.dumps(doc, indent=2, ensure_ascii=False))
            for path, ts, doc in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def team_row(team_id, name, points, played=10, wins=3, draws=1, losses=6, gd=0, update="2024-05-01T06:00:00+00:00",
             rank=1, form="WDL", home=(2, 0, 3), away=(1, 1, 3)):
    return {
        "rank": rank, "team": {"id": team_id, "name": name}, "points": points, "goalsDiff": gd, "form": form,
        "all": {"played": played, "win": wins, "draw": draws, "lose": losses, "goals": {"for": 10, "against": 10 - gd}},
        "home": {"win": home[0], "draw": home[1], "lose": home[2]},
        "away": {"win": away[0], "draw": away[1], "lose": away[2]},
        "update": update,
    }


def standings_doc(league, season, name, groups, country="Testland", errors=None):
    return {
        "get": "standings", "parameters": {"league": str(league), "season": str(season)},
        "errors": [] if errors is None else errors, "results": 1,
        "response": [{"league": {"id": league, "name": name, "country": country, "season": season,
                                 "standings": groups}}],
    }


def fixture_item(fixture_id, date, status, home, away, goals=(None, None), league="Test League"):
    return {
        "fixture": {"id": fixture_id, "date": date, "status": {"short": status}},
        "league": {"name": league},
        "teams": {"home": {"id": home[0], "name": home[1]}, "away": {"id": away[0], "name": away[1]}},
        "goals": {"home": goals[0], "away": goals[1]},
        "score": {"fulltime": {"home": goals[0], "away": goals[1]}},
    }


def fixtures_doc(league, season, items):
    return {"get": "fixtures", "parameters": {"league": str(league), "season": str(season)}, "errors": [],
            "response": items}
