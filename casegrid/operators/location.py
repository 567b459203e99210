"""Per-location series: increments, smoothing, gaps, gap filling, first cases, decreases.

A location is (pais, estado, latitude, longitude) with a NULL estado read as
'' and NULL coordinates equal to each other. Everything starts from
:func:`casegrid.operators.series.location_daily`, which shuffles once on the
location; every window below is partitioned by that same key, so Spark adds
no further exchange, and each window partition holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.calendar import epoch_day, utc_midnight
from casegrid.functions.scalar import blank_to_empty
from casegrid.operators.series import (
    COUNTS,
    INCREMENTS,
    LOCATION,
    LOCATION_KEY,
    SMOOTHED,
    by_day,
    daily_increments,
    location_daily,
    moving_average,
    with_calendar_parts,
)


def location_new_cases(trusted: DataFrame) -> DataFrame:
    """Daily increments of each location's running totals (previous present day; gaps skipped)."""
    inc = daily_increments(location_daily(trusted), LOCATION_KEY)
    return inc.select(*LOCATION, "data", *INCREMENTS.values())


def location_moving_average(trusted: DataFrame, rows: int = 7) -> DataFrame:
    """Rounded 7-row moving averages of the three counts per location."""
    smoothed = moving_average(location_daily(trusted), LOCATION_KEY, rows=rows)
    return smoothed.select(*LOCATION, "data", *SMOOTHED.values())


def cumulative_decreases(trusted: DataFrame) -> DataFrame:
    """Days where a running total falls below the previous present day's value of the location."""
    w = by_day(LOCATION_KEY)
    daily = location_daily(trusted).withColumns({f"_prev_{m}": F.lag(m).over(w) for m in COUNTS})
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"_prev_{m}").alias("previous_value"),
                F.col(m).alias("value"),
            )
            for m in COUNTS
        ]
    )
    stacked = daily.select(*LOCATION, "data", F.inline(cells))
    return stacked.filter(F.col("value") < F.col("previous_value")).withColumn(
        "decrease", F.col("previous_value") - F.col("value")
    )


def date_gaps(trusted: DataFrame) -> DataFrame:
    """Runs of missing days between consecutive present days of each location."""
    days = location_daily(trusted, [])
    nxt = F.lead(epoch_day("data")).over(by_day(LOCATION_KEY))
    spans = days.select(*LOCATION, epoch_day("data").alias("_d"), nxt.alias("_next"))
    gaps = spans.filter(F.col("_next") - F.col("_d") > 1)
    return gaps.select(
        *LOCATION,
        utc_midnight(F.col("_d") + 1).alias("gap_start"),
        utc_midnight(F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("_d") - 1).cast("int").alias("missing_days"),
    )


def fill_missing_days(trusted: DataFrame) -> DataFrame:
    """One row per location and calendar day from its first to its last present day.

    A missing day repeats the three counts of the latest earlier present day
    (NULLs included) and is flagged ``preenchido``. The generated rows per
    location are bounded by its calendar span.
    """
    daily = location_daily(trusted)
    nxt = F.lead(epoch_day("data")).over(by_day(LOCATION_KEY))
    spans = daily.select(*LOCATION, *COUNTS, epoch_day("data").alias("_d"), nxt.alias("_next"))
    last = F.coalesce(F.col("_next") - 1, F.col("_d"))
    filled = spans.select(*LOCATION, *COUNTS, "_d", F.explode(F.sequence(F.col("_d"), last)).alias("_day"))
    out = filled.select(
        *LOCATION,
        utc_midnight(F.col("_day")).alias("data"),
        *COUNTS,
        (F.col("_day") != F.col("_d")).alias("preenchido"),
    )
    return with_calendar_parts(out).select(*LOCATION, "data", *COUNTS, "ano", "mes", "preenchido")


def first_case_day(trusted: DataFrame) -> DataFrame:
    """Per location, the first day with a positive confirmed count, that day's largest count,
    and the number of distinct days reported.

    A single grouped aggregate: the earliest positive (day, -count) pair wins,
    so ties on the day pick the largest count; partial aggregation keeps a
    heavily repeated location cheap.
    """
    keyed = trusted.withColumn("estado", blank_to_empty("estado"))
    c = F.col("quantidade_confirmados")
    first = F.min(F.when(c > 0, F.struct(F.col("data").alias("d"), (-c).alias("neg"))))
    agg = keyed.groupBy(*LOCATION).agg(
        first.alias("_first"), F.count_distinct("data").alias("days_reported")
    )
    return agg.select(
        *LOCATION,
        F.col("_first.d").alias("first_day"),
        (-F.col("_first.neg")).alias("first_value"),
        "days_reported",
    )


def location_completeness(trusted: DataFrame) -> DataFrame:
    """Per location, its first and last day, the days present, the calendar span and the
    share of the span that was reported.

    The per-day rows and the per-location aggregate share the location shuffle.
    """
    days = location_daily(trusted, [])
    agg = days.groupBy(*LOCATION_KEY).agg(
        F.any_value("latitude").alias("latitude"),
        F.any_value("longitude").alias("longitude"),
        F.min("data").alias("first_day"),
        F.max("data").alias("last_day"),
        F.count(F.lit(1)).alias("days_present"),
    )
    span = (epoch_day("last_day") - epoch_day("first_day") + 1).cast("int")
    return agg.select(
        *LOCATION,
        "first_day",
        "last_day",
        "days_present",
        span.alias("span_days"),
        (F.col("days_present") / span).alias("completeness"),
    )
