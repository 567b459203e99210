"""Per-country reports built on the daily country sums.

Each report first sums rows per (pais, data) with a grouped aggregate, which
combines partial sums on the map side, and only then windows or re-groups
the per-country series, whose size is bounded by the number of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.calendar import days_between, epoch_day, utc_month, utc_year
from casegrid.functions.scalar import guarded_ratio
from casegrid.operators.relational import nearly_unique_sums
from casegrid.operators.series import (
    COUNTS,
    SMOOTHED,
    calendar_moving_average,
    country_daily,
    country_new_cases,
    with_calendar_parts,
)

CONFIRMED, DEATHS, RECOVERED = COUNTS


def country_daily_totals(trusted: DataFrame) -> DataFrame:
    """The three running totals summed per country and day, with ``ano`` and ``mes``."""
    daily = with_calendar_parts(country_daily(trusted))
    return daily.select("pais", "data", "ano", "mes", *COUNTS)


def country_monthly_totals(trusted: DataFrame) -> DataFrame:
    """Each count summed per (pais, ano, mes) over all rows: sums of running totals, not increases."""
    return trusted.groupBy("pais", "ano", "mes").agg(*[F.sum(m).alias(m) for m in COUNTS])


def case_fatality_ratio(trusted: DataFrame) -> DataFrame:
    """Per country, deaths over confirmed on its latest day present."""
    daily = country_daily(trusted, [CONFIRMED, DEATHS])
    latest = daily.groupBy("pais").agg(
        F.max(F.struct("data", F.col(CONFIRMED).alias("c"), F.col(DEATHS).alias("m"))).alias("_l")
    )
    return latest.select(
        "pais",
        F.col("_l.data").alias("data"),
        F.col("_l.c").alias("confirmados"),
        F.col("_l.m").alias("mortes"),
        guarded_ratio(F.col("_l.m"), F.col("_l.c")).alias("ratio"),
    )


def country_latest_snapshot(trusted: DataFrame) -> DataFrame:
    """Per country, the summed counts and the number of rows on its latest day present."""
    daily = trusted.groupBy("pais", "data").agg(
        *[F.sum(m).alias(m) for m in COUNTS], F.count(F.lit(1)).alias("rows")
    )
    latest = daily.groupBy("pais").agg(F.max(F.struct("data", *COUNTS, "rows")).alias("_l"))
    return latest.select("pais", *[F.col(f"_l.{c}").alias(c) for c in ("data", *COUNTS, "rows")])


def country_peak_day(refined: DataFrame) -> DataFrame:
    """Per country, the day with the highest confirmed moving average (earliest on ties)."""
    m = SMOOTHED[CONFIRMED]
    best = F.max(F.struct(F.col(m).alias("v"), (-epoch_day("data")).alias("neg"), F.col("data").alias("d")))
    peak = refined.groupBy("pais").agg(best.alias("_p"))
    value = F.col("_p.v")
    return peak.select(
        "pais", F.when(value.isNotNull(), F.col("_p.d")).alias("data"), value.alias(m)
    )


def top_countries_per_month(trusted: DataFrame, k: int = 10) -> DataFrame:
    """Per (ano, mes), the ``k`` countries with the most new confirmed cases, ties by pais."""
    new = country_new_cases(trusted, [CONFIRMED])
    monthly = new.groupBy("pais", utc_year("data").alias("ano"), utc_month("data").alias("mes")).agg(
        F.sum("novos_confirmados").alias("novos_confirmados")
    )
    w = Window.partitionBy("ano", "mes").orderBy(F.desc("novos_confirmados"), "pais")
    ranked = monthly.filter(F.col("novos_confirmados").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("ano", "mes", "rank", "pais", "novos_confirmados")


def province_share(trusted: DataFrame) -> DataFrame:
    """Each distinct row's share of its country's confirmed total on the same day.

    Copies are merged within each batch and dropped after a shuffle, the
    country-day totals come from a second grouped aggregate, and the rows are
    joined back to their total. A country-day with very many rows is then a
    skewed join partition, which adaptive execution splits, rather than one
    window partition held by a single task.
    """
    distinct = nearly_unique_sums(trusted)
    totals = distinct.groupBy(F.col("pais").alias("_pais"), F.col("data").alias("_data")).agg(F.sum(CONFIRMED).alias("total_pais"))
    joined = distinct.join(totals, F.col("pais").eqNullSafe(F.col("_pais")) & F.col("data").eqNullSafe(F.col("_data")))
    return joined.select(
        "pais", "estado", "latitude", "longitude", "data", CONFIRMED, "total_pais"
    ).withColumn("share", guarded_ratio(CONFIRMED, "total_pais"))


def doubling_time(trusted: DataFrame) -> DataFrame:
    """Per country, the days its confirmed total took to double up to the latest value.

    ``data_metade`` is the latest earlier day whose total is at most half the
    latest total C (compared as 2 * total <= C, exactly), NULL when C <= 0.
    """
    daily = country_daily(trusted, [CONFIRMED]).filter(F.col(CONFIRMED).isNotNull())
    latest = F.max(F.struct("data", CONFIRMED)).over(Window.partitionBy("pais"))
    marked = daily.withColumn("_l", latest)
    c = F.col("_l").getField(CONFIRMED)
    half = (F.col("data") < F.col("_l.data")) & (F.col(CONFIRMED) * 2 <= c) & (c > 0)
    agg = marked.groupBy("pais").agg(
        F.first("_l").alias("_l"), F.max(F.when(half, F.col("data"))).alias("data_metade")
    )
    return agg.select(
        "pais",
        F.col("_l.data").alias("data"),
        F.col("_l").getField(CONFIRMED).alias("confirmados"),
        "data_metade",
        days_between(F.col("_l.data"), F.col("data_metade")).cast("int").alias("doubling_days"),
    )


def country_month_end_totals(trusted: DataFrame) -> DataFrame:
    """Per country and month, the summed running totals on the month's last day present,
    and the confirmed increase over the previous month present."""
    daily = with_calendar_parts(country_daily(trusted))
    month_end = daily.groupBy("pais", "ano", "mes").agg(F.max(F.struct("data", *COUNTS)).alias("_e"))
    names = {"data": "last_day", CONFIRMED: "total_confirmados", DEATHS: "total_mortes", RECOVERED: "total_recuperados"}
    flat = month_end.select("pais", "ano", "mes", *[F.col(f"_e.{s}").alias(d) for s, d in names.items()])
    prev = F.lag("total_confirmados").over(Window.partitionBy("pais").orderBy("ano", "mes"))
    return flat.withColumn("aumento_confirmados", F.col("total_confirmados") - prev)


def moving_average_7_days(trusted: DataFrame, days: int = 7) -> DataFrame:
    """Per-country moving averages over the calendar days ``data - 6`` to ``data``."""
    smoothed = calendar_moving_average(country_daily(trusted), ["pais"], days=days)
    return smoothed.select("pais", "data", *SMOOTHED.values(), utc_year("data").alias("ano"))


def outlier_days(trusted: DataFrame, window: int = 28, minimum: int = 7, factor: float = 5) -> DataFrame:
    """Country-days whose new confirmed cases exceed ``factor`` times the median of the
    previous ``window`` present days (rows), given at least ``minimum`` such values."""
    new = country_new_cases(trusted, [CONFIRMED])
    frame = Window.partitionBy("pais").orderBy("data").rowsBetween(-window, -1)
    x = F.col("novos_confirmados")
    scored = new.withColumns(
        {"baseline": F.percentile(x, F.lit(0.5)).over(frame), "_n": F.count(x).over(frame)}
    )
    hit = x.isNotNull() & (F.col("_n") >= minimum) & (F.col("baseline") > 0) & (x > F.col("baseline") * factor)
    return scored.filter(hit).select("pais", "data", "novos_confirmados", "baseline")


def day_column_name(day: dt.date) -> str:
    return f"d_{day.year:04d}_{day.month:02d}_{day.day:02d}"


def pivot_country_series(trusted: DataFrame) -> DataFrame:
    """Each country's daily confirmed totals as one wide row, one ``d_yyyy_mm_dd`` column per day.

    The column list is the set of days present, read first with one small
    distinct query (bounded by the calendar, not by the data); the pivot then
    runs as a grouped aggregate with partial sums per (pais, day). Rows without
    a day have no column.
    """
    day = epoch_day("data").alias("_day")
    present = sorted(r["_day"] for r in trusted.select(day).distinct().collect() if r["_day"] is not None)
    epoch = dt.date(1970, 1, 1)
    names = {d: day_column_name(epoch + dt.timedelta(days=d)) for d in present}
    if not present:
        return trusted.select("pais").distinct()
    wide = trusted.withColumn("_day", epoch_day("data")).groupBy("pais").pivot("_day", present)
    return wide.agg(F.sum(CONFIRMED)).withColumnsRenamed({str(d): n for d, n in names.items()})
