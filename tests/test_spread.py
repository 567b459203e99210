"""Paths of an epidemic, against a version that compares all places with each other."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from casegrid.operators import spread
from test_epidemics import MONDAY, SCHEMA


def distance(a, b):
    (la, lo), (lb, lp) = ([math.radians(v) for v in p[2:4]] for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def table(spark, first):
    rows = [(*place, MONDAY + dt.timedelta(days=d), 0 if d is None else 5, 0, 0, 2021, 3) for place, d in first.items() if d is not None]
    rows += [(*place, MONDAY, 0, 0, 0, 2021, 3) for place in first]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("few", [1, 32])
def test_paths(spark, monkeypatch, few):
    monkeypatch.setattr(spread, "FEW", few)
    rng = random.Random(5)
    first = {(f"P{i % 7}", str(i), round(rng.uniform(-80, 80), 2), round(rng.uniform(-180, 180), 2)): rng.randrange(1, 25) for i in range(150)}
    # A dense town, places on both sides of the 180th meridian, equally near ones, and ones at the same coordinates.
    first |= {("Town", str(i), 10 + i / 10000, 20.0): 3 + i % 5 for i in range(50)}
    first |= {("E", "", -17.0, 179.9): 2, ("W", "", -17.0, -179.9): 3, ("M", "", 85.0, 0.0): 9, ("L", "b", 85.0, 1.0): 4, ("L", "a", 85.0, -1.0): 4, ("L", "c", 85.0, 1.0): 4}
    first |= {("None", "", 1.0, 1.0): None, ("Lost", "", None, 1.0): 1}
    got = {tuple(r)[:4]: r for r in spread.spread_paths(table(spark, first)).collect()}
    placed = {p: d for p, d in first.items() if d is not None and p[2] is not None}
    assert set(got) == set(placed)
    up = {}
    for p, d in placed.items():
        earlier = [q for q in placed if placed[q] < d]
        up[p] = min(earlier, key=lambda q: (round(distance(p, q), 6), placed[q], q), default=None)
        r = got[p]
        assert (r.origem_pais, r.origem_estado, r.origem_latitude, r.origem_longitude) == (up[p] or (None,) * 4)
        assert r.distancia_km == (up[p] and pytest.approx(distance(p, up[p]), abs=1e-6))
    assert up["W", "", -17.0, -179.9] == ("E", "", -17.0, 179.9) and up["M", "", 85.0, 0.0][1] == "a"
    reached = dict.fromkeys(placed, 0)
    for p in placed:
        steps, q = 0, up[p]
        while q:
            steps, reached[q], q = steps + 1, reached[q] + 1, up[q]
        assert got[p].geracao == steps
    assert {p: r.alcancados for p, r in got.items()} == reached


def test_without_places(spark):
    assert spread.spread_paths(spark.createDataFrame([], SCHEMA)).count() == 0
