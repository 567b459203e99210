"""Daily series per country and per location, and the windows over them.

Country series are summed first (a grouped aggregate with partial sums on the
map side, so a country that holds a large share of all rows never lands in one
task) and windowed afterwards: a country's window partition then holds one row
per day, bounded by the calendar rather than by the data volume.

Location series first merge exact repeated rows within each batch (so that a
row repeated a huge number of times shrinks before the shuffle), then shuffle
and sort once on the location key; dropping the remaining copies, the per-day sum
and every window partitioned by location reuse both, and a location holds at most
one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.calendar import epoch_day, utc_month, utc_year
from casegrid.functions.scalar import blank_to_empty, round_to_long
from casegrid.operators.relational import combine_copies, spread_by

COUNTS = ("quantidade_confirmados", "quantidade_mortes", "quantidade_recuperados")
LOCATION = ("pais", "estado", "latitude", "longitude")
# Moving-average column of each count.
SMOOTHED = {
    "quantidade_confirmados": "media_movel_confirmados",
    "quantidade_mortes": "media_movel_mortes",
    "quantidade_recuperados": "media_movel_recuperados",
}
# Daily-increment column of each count.
INCREMENTS = {
    "quantidade_confirmados": "novos_confirmados",
    "quantidade_mortes": "novos_mortes",
    "quantidade_recuperados": "novos_recuperados",
}


def country_daily(trusted: DataFrame, measures: Sequence[str] = COUNTS) -> DataFrame:
    """Per (pais, data): each count summed over all rows, repeated rows included; NULL if all NULL."""
    return trusted.groupBy("pais", "data").agg(*[F.sum(m).alias(m) for m in measures])


def coordinate_key(c: str) -> Column:
    """An exact, non-floating key for a coordinate: its shortest decimal text, -0.0 read as 0.0.

    Spark normalises floating grouping and window keys (-0.0 and NaN) but not
    the keys of an explicit repartition, so a window on raw doubles would not
    reuse the location shuffle; a text key shuffles and windows alike.
    """
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).cast("string")


# Columns a location is shuffled, grouped and windowed on (see location_daily).
LOCATION_KEY = ("pais", "estado", "_lat_k", "_lon_k")


def location_daily(trusted: DataFrame, measures: Sequence[str] = COUNTS) -> DataFrame:
    """Per location (pais, estado with NULL as '', latitude, longitude) and day.

    Exact repeated rows count once; distinct rows of one location and day are
    summed per count, NULL if all are NULL. The result carries the location
    key columns ``_lat_k``/``_lon_k`` and stays hash-partitioned on
    :data:`LOCATION_KEY`, so windows by location add no shuffle. Copies are
    merged batch by batch before that shuffle; the rest of them meet after it.

    One sort brings a location's days, the rows of a day and their copies
    together. Everything here and every window by location in day order reads
    the rows in that order, so a task holds its rows once. The rows are counted first, since
    the number of tasks follows from it: a larger table gets more of them, not larger ones.
    """
    # Without counts to add up, only the days present matter.
    rows = trusted if measures else trusted.select(*LOCATION, "data")
    keyed = combine_copies(rows).withColumns(
        {
            "_unnamed": F.col("estado").isNull(),
            "estado": blank_to_empty("estado"),
            "_lat_k": coordinate_key("latitude"),
            "_lon_k": coordinate_key("longitude"),
        }
    )
    located = spread_by(keyed, *LOCATION_KEY, rows=trusted.count())
    day = Window.partitionBy(*LOCATION_KEY, "data")
    others = [c for c in located.columns if c not in (*LOCATION, *LOCATION_KEY, "data")]
    in_order = day.orderBy(*others)
    numbered = located.withColumn("_n", F.row_number().over(in_order))
    if measures:
        # Copies share a rank, which is the number of the first of them.
        single = numbered.withColumn("_single", F.col("_n") == F.rank().over(in_order))
        numbered = single.withColumns({m: F.sum(F.when(F.col("_single"), F.col(m))).over(day) for m in measures})
    return numbered.where("_n = 1").select(*LOCATION_KEY, "data", "latitude", "longitude", *measures)


def by_day(keys: Sequence[str]) -> Window:
    """Window over a series in day order."""
    return Window.partitionBy(*keys).orderBy("data")


def moving_average(
    daily: DataFrame, keys: Sequence[str], measures: Sequence[str] = COUNTS, rows: int = 7
) -> DataFrame:
    """Add rounded moving averages over the current row and the ``rows - 1`` rows before it.

    Rows, not calendar days: a gap stretches the frame. The mean skips NULLs,
    is NULL when all are NULL, and is rounded half away from zero.
    """
    frame = by_day(keys).rowsBetween(1 - rows, 0)
    return daily.withColumns({SMOOTHED[m]: round_to_long(F.avg(m).over(frame)) for m in measures})


def calendar_moving_average(
    daily: DataFrame, keys: Sequence[str], measures: Sequence[str] = COUNTS, days: int = 7
) -> DataFrame:
    """Add rounded moving averages over the calendar days ``data - (days - 1)`` to ``data``."""
    frame = Window.partitionBy(*keys).orderBy(epoch_day("data")).rangeBetween(1 - days, 0)
    return daily.withColumns({SMOOTHED[m]: round_to_long(F.avg(m).over(frame)) for m in measures})


def daily_increments(daily: DataFrame, keys: Sequence[str], measures: Sequence[str] = COUNTS) -> DataFrame:
    """Add ``novos_*``: each count minus that of the previous present day of the series.

    NULL on the first day or when either value is NULL; corrections stay negative.
    """
    w = by_day(keys)
    return daily.withColumns({INCREMENTS[m]: F.col(m) - F.lag(m).over(w) for m in measures})


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add ``ano`` and ``mes``, the UTC year and month of ``data``."""
    return df.withColumns({"ano": utc_year("data"), "mes": utc_month("data")})


def refined_rows(trusted: DataFrame) -> DataFrame:
    """The refined table: per country and day, 7-row moving averages of the summed counts."""
    smoothed = moving_average(country_daily(trusted), ["pais"])
    return smoothed.select("pais", "data", *SMOOTHED.values(), utc_year("data").alias("ano"))


def country_new_cases(trusted: DataFrame, measures: Sequence[str] = COUNTS) -> DataFrame:
    """Per (pais, data): increments of the country's summed running totals."""
    inc = daily_increments(country_daily(trusted, measures), ["pais"], measures)
    return inc.select("pais", "data", *[INCREMENTS[m] for m in measures])
