"""Curve fits per series: least-squares monotone repair, log-linear growth, logistic
curves and a short-term forecast.

Log-linear growth (ordinary least squares) and the forecast are grouped
aggregates. The
monotone repair and the logistic fit are iterative per series; they run as
grouped pandas functions, one call per location or country, after Spark has
reduced each series to at most one row per day.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.calendar import epoch_day, utc_midnight
from casegrid.operators.series import (
    COUNTS,
    LOCATION,
    LOCATION_KEY,
    by_day,
    country_daily,
    location_daily,
)

CONFIRMED = COUNTS[0]


def isotonic_fit(values: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in squared error (pool adjacent violators)."""
    means: list[float] = []
    weights: list[int] = []
    for v in values.astype(float):
        means.append(v)
        weights.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            w = weights[-2] + weights[-1]
            m = (means[-2] * weights[-2] + means[-1] * weights[-1]) / w
            means[-2:] = [m]
            weights[-2:] = [w]
    return np.repeat(np.array(means), weights)


REPAIR_SCHEMA = (
    "pais string, estado string, latitude double, longitude double, data timestamp, "
    "quantidade_confirmados bigint, reparado double"
)


def _repair_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("data")
    present = pdf[CONFIRMED].notna().to_numpy()
    repaired = np.full(len(pdf), np.nan)
    if present.any():
        repaired[present] = isotonic_fit(pdf.loc[present, CONFIRMED].to_numpy())
    out = pdf[[*LOCATION, "data", CONFIRMED]].copy()
    out["reparado"] = repaired
    return out


def monotone_cumulative_repair(trusted: DataFrame) -> DataFrame:
    """Per location, the least-squares non-decreasing fit of its confirmed running total.

    Days with a NULL count keep NULL. Each pandas call sees one location's
    series, at most one row per day.
    """
    daily = location_daily(trusted, [CONFIRMED])
    return daily.groupBy(*LOCATION_KEY).applyInPandas(_repair_group, REPAIR_SCHEMA)


def loglinear_growth_fit(trusted: DataFrame, window: int = 28) -> DataFrame:
    """Per country, the OLS slope of ln(total) on the day over its last ``window`` positive days,
    and the implied doubling time."""
    daily = country_daily(trusted, [CONFIRMED]).filter(F.col(CONFIRMED) > 0)
    recent = daily.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("pais").orderBy(F.desc("data")))
    ).filter(F.col("_rn") <= window)
    x = epoch_day("data").cast("double")
    y = F.log(F.col(CONFIRMED).cast("double"))
    fit = recent.groupBy("pais").agg(
        F.count(F.lit(1)).cast("int").alias("days_used"), F.regr_slope(y, x).alias("growth_rate")
    )
    rate = F.col("growth_rate")
    return fit.withColumn("doubling_days", F.when(rate > 0, F.lit(math.log(2)) / rate))


#: A country's last weekly change is carried on only if doing so has left less than this share of the
#: error of repeating the week before, over all its weeks.
TREND_MARGIN = 0.9


def _week(day: Column) -> Column:
    """Number of the Monday-start week that holds an epoch day."""
    return F.floor((day + 3) / 7)


def weekly_new_cases(trusted: DataFrame) -> DataFrame:
    """Per country and complete Monday-start week (UTC), the new confirmed cases of its locations.

    Each location's increase since its previous report is spread evenly over the days between the
    two, so a missed report neither lowers the country's total nor lets it rebound. Weeks that the
    country's reports do not span from Monday to Sunday are left out.
    """
    reports = location_daily(trusted, [CONFIRMED]).filter(F.col(CONFIRMED).isNotNull())
    reports = reports.withColumn("day", epoch_day("data"))
    earlier = by_day(LOCATION_KEY)
    steps = reports.select(
        "pais",
        "day",
        (F.lag("day").over(earlier) + 1).alias("since"),
        (F.col(CONFIRMED) - F.lag(CONFIRMED).over(earlier)).alias("new_cases"),
    ).filter(F.col("since").isNotNull())
    weeks = steps.withColumn("week", F.explode(F.sequence(_week(F.col("since")), _week(F.col("day")))))
    monday = F.col("week") * 7 - 3
    days = F.least(F.col("day"), monday + 6) - F.greatest(F.col("since"), monday) + 1
    weekly = weeks.groupBy("pais", "week").agg(
        F.sum(F.col("new_cases") * days / (F.col("day") - F.col("since") + 1)).alias("new_cases"),
        F.min("since").alias("first"),
        F.max("day").alias("last"),
    )
    country = Window.partitionBy("pais")
    spanned = weekly.withColumns({"first": F.min("first").over(country), "last": F.max("last").over(country)})
    return spanned.filter((monday >= F.col("first")) & (monday + 6 <= F.col("last"))).select(
        "pais", "week", F.round("new_cases").cast("bigint").alias("novos_semana")
    )


def trend_fit(weekly: DataFrame) -> DataFrame:
    """Per country, its last week, the cases then and the change to expect each week after it.

    Every past week is forecast twice: by the week before, and by carrying on the change up to
    then. ``change`` is the last change where the second way has clearly been better, else 0.
    """
    order = Window.partitionBy("pais").orderBy("week")
    cases = F.col("novos_semana")
    past = weekly.withColumns({"one": F.lag("novos_semana").over(order), "two": F.lag("novos_semana", 2).over(order)})
    carried = F.greatest(2 * F.col("one") - F.col("two"), F.lit(0))
    fit = past.groupBy("pais").agg(
        F.count(F.lit(1)).cast("int").alias("weeks_used"),
        F.max("week").alias("last_week"),
        F.max_by("novos_semana", "week").alias("last_cases"),
        F.max_by(cases - F.col("one"), "week").alias("last_change"),
        F.sum(F.when(F.col("two").isNotNull(), F.abs(cases - F.col("one")))).alias("repeated_error"),
        F.sum(F.when(F.col("two").isNotNull(), F.abs(cases - carried))).alias("carried_error"),
    )
    trusted_trend = F.col("carried_error") < TREND_MARGIN * F.col("repeated_error")
    change = F.when(trusted_trend, F.col("last_change")).otherwise(0)
    return fit.select("pais", "weeks_used", "last_week", "last_cases", change.alias("change"))


def _trend_at(week: Column) -> Column:
    """The expected cases of a week, floored at zero."""
    return F.greatest(F.col("last_cases") + F.col("change") * (week - F.col("last_week")), F.lit(0)).cast("double")


def _monday(week: Column) -> Column:
    return utc_midnight((week * 7 - 3).cast("int"))


def weekly_forecast(trusted: DataFrame) -> DataFrame:
    """Per country, the new confirmed cases of the week after its last complete one.

    The forecast repeats that week, or carries on its change where the country's whole history
    favours this; it is floored at zero. Returns the forecast week, the forecast, the weeks used and the last complete week's cases.
    """
    following = F.col("last_week") + 1
    return trend_fit(weekly_new_cases(trusted)).select(
        "pais",
        _monday(following).alias("semana"),
        _trend_at(following).alias("previsao_novos"),
        "weeks_used",
        F.col("last_cases").alias("ultima_semana_novos"),
    )


def forecast_backtest(trusted: DataFrame) -> DataFrame:
    """Hold out each country's last complete week, forecast it from the weeks before, and
    report the error next to that of repeating the previous week.

    Countries with a single complete week have nothing to train on and give no row.
    """
    weekly = weekly_new_cases(trusted).withColumn("last", F.max("week").over(Window.partitionBy("pais")))
    held = weekly.filter("week = last").select("pais", "week", F.col("novos_semana").alias("real"))
    fit = trend_fit(weekly.filter("week < last"))
    forecast, repeated = _trend_at(F.col("week")), F.col("last_cases").cast("double")
    return held.join(fit, "pais").select(
        "pais",
        _monday(F.col("week")).alias("semana"),
        "real",
        forecast.alias("previsao"),
        repeated.alias("previsao_ingenua"),
        F.abs(forecast - F.col("real")).alias("erro_abs"),
        F.abs(repeated - F.col("real")).alias("erro_abs_ingenua"),
        "weeks_used",
    )


LOGISTIC_SCHEMA = (
    "pais string, days_used int, capacity double, growth_rate double, midpoint_day double, rmse double"
)


#: A midpoint farther from the data than this many times their span is not reported.
FARTHEST_MIDPOINT = 10


def logistic_parameters(t: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float]:
    """Fit y = K / (1 + exp(-r (t - t0))) to positive values; returns (K, r, t0, rmse).

    For a fixed capacity K the curve is linear in t after the logit
    transform ln(K / y - 1) = -r t + r t0, so K is searched on a geometric
    grid above max(y), refined by golden-section search, and r, t0 come from
    least squares; the capacity with the smallest squared error in y wins. The
    grid grows for as long as its largest capacity still fits clearly better.
    Without growth to fit (a flat or single-day series) r is 0 and t0 is NaN.
    """
    t = t.astype(float)
    y = y.astype(float)
    top = float(y.max())
    if np.ptp(t) == 0 or np.ptp(y) == 0:
        return top, 0.0, math.nan, float(np.std(y))

    def at(k: float) -> tuple[float, float, float, float]:
        z = np.log(k / y - 1.0)
        slope, intercept = np.polyfit(t, z, 1)
        r = -slope
        t0 = intercept / r if r != 0 else math.nan
        fitted = k / (1.0 + np.exp(np.clip(slope * t + intercept, -700, 700)))
        return k, r, t0, float(np.sqrt(np.mean((y - fitted) ** 2)))

    grid = top * np.geomspace(1.0005, 50.0, 48)
    scores = [at(k) for k in grid]
    i = int(np.argmin([s[3] for s in scores]))
    while i == len(grid) - 1 and scores[i][3] < 0.999 * scores[i - 1][3]:
        wider = grid[-1] * np.geomspace(1.0, 50.0, 25)[1:]
        grid = np.concatenate([grid, wider])
        scores += [at(k) for k in wider]
        i = int(np.argmin([s[3] for s in scores]))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    for _ in range(30):
        c, d = b - g * (b - a), a + g * (b - a)
        if at(c)[3] <= at(d)[3]:
            b = d
        else:
            a = c
    best = min([scores[i], at((a + b) / 2)], key=lambda s: s[3])
    return best


def _logistic_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf[pdf[CONFIRMED] > 0]
    if pdf.empty:
        return pd.DataFrame(columns=["pais", "days_used", "capacity", "growth_rate", "midpoint_day", "rmse"])
    days = pdf["_day"].to_numpy()
    k, r, t0, rmse = logistic_parameters(days, pdf[CONFIRMED].to_numpy())
    # Nearly flat series put the midpoint centuries away, where it says nothing.
    reach = FARTHEST_MIDPOINT * max(np.ptp(days), 1)
    mid = float(t0) if days.min() - reach <= t0 <= days.max() + reach else None
    return pd.DataFrame(
        {
            "pais": [pdf["pais"].iloc[0]],
            "days_used": [len(pdf)],
            "capacity": [k],
            "growth_rate": [r],
            "midpoint_day": [mid],
            "rmse": [rmse],
        }
    )


def logistic_curve_fit(trusted: DataFrame) -> DataFrame:
    """Per country, a logistic curve fitted to its summed confirmed running total.

    ``capacity`` is the final size K, ``growth_rate`` r per day, ``midpoint``
    the inflection day t0 (NULL for a series too flat to have one near its
    days), ``rmse`` the fit error in cases. Each pandas call
    sees one country's series, at most one row per day.
    """
    daily = country_daily(trusted, [CONFIRMED]).filter(F.col(CONFIRMED) > 0)
    series = daily.select("pais", epoch_day("data").alias("_day"), CONFIRMED)
    fitted = series.groupBy("pais").applyInPandas(_logistic_group, LOGISTIC_SCHEMA)
    midpoint = F.timestamp_seconds(F.round(F.col("midpoint_day") * 86_400).cast("bigint"))
    return fitted.select(
        "pais", "days_used", "capacity", "growth_rate", midpoint.alias("midpoint"), "rmse"
    )
