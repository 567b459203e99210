"""Curve fits: brute-force, exact-recovery and held-out checks on rows built here."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from casegrid.operators import fits

UTC = dt.timezone.utc
SCHEMA = (
    "pais string, estado string, latitude double, longitude double, data timestamp, "
    "quantidade_confirmados bigint, quantidade_mortes bigint, quantidade_recuperados bigint, ano int, mes int"
)


def brute_isotonic(y: list[float]) -> list[float]:
    """Least-squares non-decreasing fit by the max-min formula over all windows."""
    n = len(y)
    return [
        max(min(sum(y[j : k + 1]) / (k - j + 1) for k in range(i, n)) for j in range(i + 1))
        for i in range(n)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=12))
def test_isotonic_fit_matches_brute_force(values):
    got = fits.isotonic_fit(np.array(values))
    want = brute_isotonic([float(v) for v in values])
    assert np.allclose(got, want)
    assert all(a <= b + 1e-9 for a, b in itertools.pairwise(got))


def _rows(series, pais="Testland", estado=None, start=dt.datetime(2021, 1, 4, tzinfo=UTC)):
    out = []
    for i, v in enumerate(series):
        if v is ...:
            continue
        day = start + dt.timedelta(days=i)
        out.append((pais, estado, 1.0, 2.0, day, v, 0, None, day.year, day.month))
    return out


def test_monotone_repair_per_location_keeps_null_days(spark):
    # Made-up running totals with a dip, a NULL day and a missing day.
    rows = _rows([1, 5, 3, None, ..., 4, 9]) + _rows([2, 2, 1], estado="North")
    df = spark.createDataFrame(rows + rows[:1], SCHEMA)  # the first row twice: counted once
    out = {(r["estado"], r["data"].day): r["reparado"] for r in fits.monotone_cumulative_repair(df).collect()}
    assert out[("", 4)] == 1.0
    assert math.isclose(out[("", 5)], 4.0) and math.isclose(out[("", 6)], 4.0) and math.isclose(out[("", 9)], 4.0)
    assert out[("", 7)] is None
    assert out[("", 10)] == 9.0
    assert np.allclose([out[("North", d)] for d in (4, 5, 6)], [5 / 3] * 3)


def test_loglinear_fit_recovers_exact_growth(spark):
    rate = 0.05
    series = [int(round(1000 * math.exp(rate * i))) for i in range(40)]
    df = spark.createDataFrame(_rows(series), SCHEMA)
    r = fits.loglinear_growth_fit(df, window=28).collect()[0]
    assert r["days_used"] == 28
    assert abs(r["growth_rate"] - rate) < 1e-3
    assert abs(r["doubling_days"] - math.log(2) / rate) < 0.5


def test_logistic_fit_recovers_parameters():
    t = np.arange(0, 120, dtype=float) + 18_000
    k, r, t0 = 50_000.0, 0.12, 18_060.0
    y = np.round(k / (1 + np.exp(-r * (t - t0))))
    y = y[y > 0]
    got_k, got_r, got_t0, rmse = fits.logistic_parameters(t[-len(y):], y)
    assert abs(got_k - k) / k < 0.02
    assert abs(got_r - r) / r < 0.05
    assert abs(got_t0 - t0) < 1.0
    assert rmse < 0.01 * k


def test_logistic_curve_fit_job_runs_per_country(spark):
    t = np.arange(100)
    series = [int(v) for v in np.round(8000 / (1 + np.exp(-0.1 * (t - 50))))]
    df = spark.createDataFrame(_rows(series) + _rows(series, pais="Otherland"), SCHEMA)
    out = fits.logistic_curve_fit(df).collect()
    assert {r["pais"] for r in out} == {"Testland", "Otherland"}
    for r in out:
        assert abs(r["capacity"] - 8000) / 8000 < 0.05
        assert r["midpoint"].date() == (dt.date(2021, 1, 4) + dt.timedelta(days=50))


def test_forecast_is_exact_on_a_linear_weekly_trend_and_backtest_error_is_zero(spark):
    # Cumulative totals whose weekly increments grow by 70 a week: 7 * (10 + 10 * w) per week.
    totals, running = [], 0
    for week in range(10):
        for _ in range(7):
            running += 10 + 10 * week
            totals.append(running)
    df = spark.createDataFrame(_rows(totals), SCHEMA)
    f = fits.weekly_forecast(df).collect()[0]
    assert f["weeks_used"] == 9  # the first day has no earlier total, so its week is incomplete
    assert math.isclose(f["previsao_novos"], 7 * (10 + 10 * 10), rel_tol=1e-9)
    assert f["semana"].date() == dt.date(2021, 1, 4) + dt.timedelta(weeks=10)
    b = fits.forecast_backtest(df).collect()[0]
    assert math.isclose(b["previsao"], b["real"], rel_tol=1e-9)
    assert b["erro_abs"] < 1e-6 < b["erro_abs_ingenua"]


def test_forecast_covers_a_whole_week_and_ignores_missed_reports(spark):
    # Made-up totals growing by 100 a day in two places, up to a Friday; one misses nine days.
    steady = [100 * i for i in range(40)]
    gappy = [... if 15 <= i < 24 else v for i, v in enumerate(steady)]
    df = spark.createDataFrame(_rows(steady) + _rows(gappy, estado="North"), SCHEMA)
    f = fits.weekly_forecast(df).collect()[0]
    assert f["previsao_novos"] == f["ultima_semana_novos"] == 1400
    assert f["semana"].date() == dt.date(2021, 2, 8)
    assert fits.forecast_backtest(df).collect()[0]["erro_abs"] == 0


def test_logistic_fit_returns_flat_countries_beside_others(spark):
    t = np.arange(100)
    curve = [int(v) for v in np.round(8000 / (1 + np.exp(-0.1 * (t - 50))))]
    rows = _rows(curve) + _rows([70] * 30, pais="Flat") + _rows([10**6] * 29 + [10**6 + 1], pais="Nearly") + _rows([5], pais="Once")
    out = {r["pais"]: r for r in fits.logistic_curve_fit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {"Testland", "Flat", "Nearly", "Once"}
    assert out["Testland"]["midpoint"] is not None
    assert out["Flat"]["midpoint"] is None and out["Once"]["midpoint"] is None


def test_logistic_fit_finds_a_capacity_far_above_the_data():
    t = np.arange(60, dtype=float)
    y = 1e6 / (1 + np.exp(-0.1 * (t - 110)))
    assert y.max() < 1e6 / 100
    k, r, t0, _ = fits.logistic_parameters(t, y)
    assert abs(k - 1e6) < 1e4 and abs(r - 0.1) < 1e-3 and abs(t0 - 110) < 0.5
