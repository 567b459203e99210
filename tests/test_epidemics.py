"""Reproduction numbers, waves and outbreak clusters on small tables worked out by hand, and against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from casegrid.operators import epidemics

SCHEMA = (
    "pais string, estado string, latitude double, longitude double, data timestamp, quantidade_confirmados long,"
    " quantidade_mortes long, quantidade_recuperados long, ano int, mes int"
)
MONDAY = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def trusted(spark, series):
    """Running totals from daily new cases; a day that is None is missing."""
    rows = []
    for (pais, estado, lat, lon), new in series.items():
        total = 1000
        for i, n in enumerate(new):
            if n is not None:
                total += n
                day = MONDAY + dt.timedelta(days=i)
                rows.append((pais, estado, lat, lon, day, total, 0, None, day.year, day.month))
    return spark.createDataFrame(rows, SCHEMA)


def test_reproduction_number(spark):
    table = trusted(spark, {("A", None, 1.0, 1.0): [10] * 60, ("B", "x", 1.0, 1.0): [5, 8, None, 4, -30, 7, 9, 3, 0, 6], ("C", "", 1.0, 1.0): [0] * 9})
    rows = {(r.pais, (r.data.replace(tzinfo=dt.timezone.utc) - MONDAY).days): r for r in epidemics.effective_reproduction_number(table).collect()}
    assert len(rows) == 60 + 10 + 9
    assert rows["A", 59].novos_7_dias == 70 and rows["A", 59].r_efetivo == pytest.approx(1)
    assert rows["A", 5].novos_7_dias is None and rows["C", 8].novos_7_dias == 0 and rows["C", 8].r_efetivo is None
    # The first day has no increment, a missing day and a correction count as 0.
    cases = [0, 8, 0, 4, 0, 7, 9, 3, 0, 6]
    weights = [s ** ((4.7 / 2.9) ** 2 - 1) * math.exp(-s * 4.7 / 2.9**2) for s in range(1, 21)]
    expected = [sum(w / sum(weights) * cases[t - s] for s, w in enumerate(weights, 1) if t >= s) for t in range(10)]
    for t in range(6, 10):
        assert rows["B", t].r_efetivo == pytest.approx(sum(cases[t - 6 : t + 1]) / sum(expected[t - 6 : t + 1]))


def plain_waves(v):
    def peak(i):
        back = next((x for x in reversed(v[:i]) if x >= v[i] or 2 * x <= v[i]), 0)
        ahead = next((x for x in v[i + 1 :] if x > v[i] or 2 * x <= v[i]), 0)
        return v[i] > 0 and 2 * back <= v[i] and 2 * ahead <= v[i]

    peaks = [i for i in range(len(v)) if peak(i)]
    starts = [0, *(min(range(a + 1, b), key=lambda i: (v[i], i)) for a, b in zip(peaks, peaks[1:]))]
    ends = [*(s - 1 for s in starts[1:]), len(v) - 1]
    return [(n, a, p, b, v[p], sum(v[a : b + 1])) for n, (a, p, b) in enumerate(zip(starts, peaks, ends), 1)]


def test_waves(spark):
    rng = random.Random(1)
    weekly = {"equal peaks": [2, 9, 3, 9, 1, 1, 4], "two": [8, 2, 2, 8], "flat": [5, 5, 5], "none": [0, 0], "dips": [3, -4, 6]}
    weekly |= {f"r{i}": [rng.randint(-2, 12) for _ in range(rng.randint(1, 30))] for i in range(40)}
    # A day without change leads in, since the first day of a location has no increment.
    table = trusted(spark, {(name, "", 1.0, 1.0): [d for v in values for d in (0, v, None, 0, 0, 0, 0)] for name, values in weekly.items()})
    found = {name: [] for name in weekly}
    week = lambda t: (t.replace(tzinfo=dt.timezone.utc) - MONDAY).days // 7
    for r in epidemics.epidemic_waves(table).orderBy("pais", "onda").collect():
        found[r.pais].append((r.onda, week(r.inicio), week(r.pico), week(r.fim), r.casos_pico, r.casos))
    assert found == {name: plain_waves(v) for name, v in weekly.items()}
    assert found["two"] == [(1, 0, 0, 0, 8, 8), (2, 1, 3, 3, 8, 12)] and found["none"] == []


def distance(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("block", [2000, 3])
def test_clusters(spark, monkeypatch, block):
    monkeypatch.setattr(epidemics, "BLOCK", block)
    rng = random.Random(2)
    places = {"fiji west": (-17.0, 179.5), "fiji east": (-17.0, -179.5), "pole": (89.5, 0.0), "pole behind": (89.5, 180.0), "alone": (0.0, 0.0)}
    places |= {f"town{i}": (48 + rng.random(), 2 + rng.random()) for i in range(60)}
    places |= {f"r{i}": (rng.uniform(-60, 70), rng.uniform(-180, 180)) for i in range(150)}
    places |= {f"e{i}": (rng.uniform(40, 55), rng.uniform(-5, 20)) for i in range(50)}
    rising, falling = [1] * 7 + [2] * 7 + [50] * 3, [2] * 7 + [1] * 7 + [50] * 3
    series = {(name[0], name, *at): rising for name, at in places.items()}
    series |= {("f", "falling", 48.0, 2.0): falling, ("n", "nowhere", None, 2.0): rising}
    found = {r.estado: r for r in epidemics.outbreak_clusters(trusted(spark, series)).collect()}
    assert set(found) == set(places)
    root = {n: n for n in places}
    linked = [(a, b) for a in places for b in places if a < b and distance(places[a], places[b]) <= 300]
    while any(root[a] != root[b] for a, b in linked):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    groups = {n: frozenset(m for m in places if root[m] == root[n]) for n in places}
    assert {n: frozenset(m for m in places if found[m].foco == found[n].foco) for n in places} == groups
    assert all(r.casos == 14 and r.locais == len(groups[n]) and r.casos_foco == 14 * r.locais for n, r in found.items())
    assert found["fiji west"].foco == found["fiji east"].foco and found["pole"].foco == found["pole behind"].foco


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    for job in (epidemics.effective_reproduction_number, epidemics.epidemic_waves, epidemics.outbreak_clusters):
        assert job(table).count() == 0


def plain_delay(cases, deaths):
    def ranks(v):
        return [(sum(x < y for x in v) + sum(x <= y for x in v) + 1) / 2 for y in v]

    def correlation(a, b):
        mean = (len(a) + 1) / 2
        over = sum((x - mean) * (y - mean) for x, y in zip(a, b))
        under = math.sqrt(sum((x - mean) ** 2 for x in a) * sum((y - mean) ** 2 for y in b))
        return round(over / under, 9) if under else None

    weekly = lambda v, t: sum(v[t - 6 : t + 1])
    found = {}
    for d in range(43):
        days = [t for t in range(6 + d, len(cases))]
        if len(days) >= 28:
            c = correlation(ranks([weekly(cases, t - d) for t in days]), ranks([weekly(deaths, t) for t in days]))
            if c is not None:
                found[d] = c
    return min(found, key=lambda d: (-found[d], d), default=None)


def test_deaths_after_cases(spark):
    rng = random.Random(3)
    cases = [rng.randrange(100, 1000) for _ in range(80)]
    series = {
        "late": (cases, [0] * 9 + [c // 50 for c in cases[:-9]]),
        "random": (cases, [rng.randrange(-2, 5) for _ in cases]),
        "short": (cases[:33], cases[:33]),
        "without": (cases, [0] * 80),
    }
    rows = []
    for pais, (new, dead) in series.items():
        for i in range(len(new)):
            day = MONDAY + dt.timedelta(days=i)
            rows.append((pais, None, 1.0, 1.0, day, sum(new[: i + 1]), sum(dead[: i + 1]), None, day.year, day.month))
    got = {(r.pais, r.mes): r for r in epidemics.deaths_after_cases(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["late", 3].atraso_dias == 9
    for pais, (new, dead) in series.items():
        # A location's first day has no increment.
        new, dead = [0, *new[1:]], [0, *dead[1:]]
        delay = plain_delay(new, dead)
        for month in {m for p, m in got if p == pais}:
            days = [i for i in range(len(new)) if (MONDAY + dt.timedelta(days=i)).month == month]
            late, deaths = None if delay is None else sum(new[i - delay] for i in days if i >= delay), sum(dead[i] for i in days)
            assert tuple(got[pais, month])[3:6] == (delay, deaths, late)
            assert got[pais, month].letalidade == (deaths / late if late else None)
    assert got["short", 3].atraso_dias is None and got["without", 4].letalidade is None


def test_clusters_need_no_series_from_long_ago(spark, monkeypatch):
    first = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("A", "p", 1.0, 1.0, first + dt.timedelta(n), n * n) for n in range(90) if n != 70]
    table = spark.createDataFrame(rows, "pais string, estado string, latitude double, longitude double, data timestamp, quantidade_confirmados bigint")
    table = table.selectExpr("*", "0L as quantidade_mortes", "0L as quantidade_recuperados")
    seen, plain = [], epidemics.location_new_cases
    whole = epidemics.rising_locations(table).collect()
    monkeypatch.setattr(epidemics, "location_new_cases", lambda rows: seen.append(rows) or plain(rows))
    assert epidemics.rising_locations(table).collect() == whole and len(whole) == 1
    assert seen[0].count() < 30
