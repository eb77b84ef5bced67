"""The prediction score: documented vectors and properties over many edges."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.operators import marts

# (edge, home, draw, away, pick) worked out from the formulas by hand.
VECTORS = [
    ("0", 35, 30, 35, "HOME"),
    ("-0.5", 35, 30, 35, "HOME"),
    ("-1", 34, 30, 36, "AWAY"),
    ("5", 39, 29, 32, "HOME"),
    ("-5", 32, 29, 39, "AWAY"),
    ("31.65", 65, 21, 15, "HOME"),
    ("31.7", 65, 20, 15, "HOME"),
    ("40", 70, 20, 15, "HOME"),
    ("-80", 15, 20, 65, "AWAY"),
]


def _score(spark, edges):
    df = spark.createDataFrame([(Decimal(e),) for e in edges], "edge decimal(20,6)")
    draw = marts.draw_index(F.col("edge"))
    home = marts.home_win_index(F.col("edge"), draw)
    away = marts.away_win_index(home, draw)
    return df.select("edge", home.alias("h"), draw.alias("d"), away.alias("a"),
                     marts.suggested_pick(home, draw, away).alias("p")).collect()


def test_vectors(spark):
    got = [(r["h"], r["d"], r["a"], r["p"]) for r in _score(spark, [v[0] for v in VECTORS])]
    assert got == [v[1:] for v in VECTORS]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.decimals(min_value=-200, max_value=200, places=6, allow_nan=False), min_size=1, max_size=50))
def test_ranges_and_no_draw_pick(spark, edges):
    for r in _score(spark, [str(e) for e in edges]):
        assert 20 <= r["d"] <= 30 and 15 <= r["h"] <= 70 and 15 <= r["a"] <= 65
        assert 100 <= r["h"] + r["d"] + r["a"] <= 105
        assert r["p"] != "DRAW"


@pytest.mark.parametrize("points, played, expected", [(23, 40, "0.58"), (0, 0, None), (7, None, None), (10, 3, "3.33")])
def test_points_per_game(spark, points, played, expected):
    df = spark.createDataFrame([(points, played)], "p bigint, g bigint")
    got = df.select(marts.points_per_game(F.col("p"), F.col("g")).alias("x")).first()["x"]
    assert got == (None if expected is None else Decimal(expected))
