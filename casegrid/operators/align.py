"""Aligning the three measure tables on location and day.

Both alignments first collapse each wide table to one packed row per location
(largest non-null cell per day), then join the *packed* rows on (country,
province) and only afterwards generate one row per day. Because every row of
a wide table carries a cell for every day column, a (country, province) listed
under k coordinate pairs contributes k cells to every day, so joining once per
location gives exactly the rows a per-day join would, while shuffling each
location once instead of once per day. When the tables do not share the same
day columns that shortcut no longer holds, and the join runs on the long form
with the day in the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.calendar import utc_month, utc_year
from casegrid.operators.relational import filter_nonblank
from casegrid.operators.reshape import (
    LOCATION,
    DayColumn,
    collapse_locations,
    day_columns,
    day_literals,
    melt_packed,
    packed_wide,
    with_calendar,
)

# Long column of each wide measure table.
MEASURE_COLUMNS = {
    "confirmed": "quantidade_confirmados",
    "deaths": "quantidade_mortes",
    "recovered": "quantidade_recuperados",
}
COUNTS = tuple(MEASURE_COLUMNS.values())
TRUSTED_COLUMNS = (*LOCATION, "data", *COUNTS, "ano", "mes")
OUTER_COLUMNS = ("pais", "estado", "data", "ano", "mes", *COUNTS)
ARRAYS = ("c_vals", "d_vals", "r_vals")


def _same_days(*day_sets: Sequence[DayColumn]) -> bool:
    first = {d.day for d in day_sets[0]}
    return all({d.day for d in s} == first for s in day_sets[1:])


def _in_order_of(days: Sequence[DayColumn], target: Sequence[DayColumn]) -> list[DayColumn]:
    """A table's day columns reordered to follow ``target`` (same set of days)."""
    by_day = {d.day: d for d in days}
    return [by_day[t.day] for t in target]


def _explode_days(joined: DataFrame, keep: Sequence[str], days: Sequence[DayColumn]) -> DataFrame:
    """One row per joined row and day.

    The day numbers and the three value arrays are zipped into one array of
    small structs per joined row; a table without a match contributes an
    array of NULLs.
    """
    blank = F.array_repeat(F.lit(None).cast("bigint"), len(days))
    arrays = [F.coalesce(F.col(a), blank).alias(name) for a, name in zip(ARRAYS, COUNTS)]
    zipped = F.arrays_zip(day_literals(days).alias("_day"), *arrays)
    return with_calendar(joined.select(*keep, F.inline(zipped)))


def _collapsed(df: DataFrame, days: Sequence[DayColumn], anchor: bool = False) -> DataFrame:
    packed = packed_wide(df, days, fill_country=not anchor)
    if anchor:
        packed = filter_nonblank(packed, ["pais"])
    return collapse_locations(packed)


def align_anchored(
    confirmed: DataFrame, deaths: DataFrame, recovered: DataFrame, drop_invalid: bool = False
) -> DataFrame:
    """The trusted rows: confirmed cells with a country, each paired with the matching
    deaths and recovered cells of equal (country, province, day).

    A measure without a match is NULL; several matches multiply rows.
    ``pais``, ``estado`` and the coordinates come from confirmed.
    """
    dc = day_columns(confirmed, drop_invalid=drop_invalid)
    dd = day_columns(deaths, drop_invalid=drop_invalid)
    dr = day_columns(recovered, drop_invalid=drop_invalid)
    if _same_days(dc, dd, dr):
        c = _collapsed(confirmed, dc, anchor=True).withColumnRenamed("vals", "c_vals")
        d = _collapsed(deaths, _in_order_of(dd, dc)).select("pais", "estado", F.col("vals").alias("d_vals"))
        r = _collapsed(recovered, _in_order_of(dr, dc)).select("pais", "estado", F.col("vals").alias("r_vals"))
        # Spark takes a packed series for a single number, so by itself it would broadcast whole tables.
        joined = c.join(d.hint("merge"), ["pais", "estado"], "left").join(r.hint("merge"), ["pais", "estado"], "left")
        return _explode_days(joined, LOCATION, dc).select(*TRUSTED_COLUMNS)
    keys = ["pais", "estado", "data"]
    cl = melt_packed(_collapsed(confirmed, dc, anchor=True), dc, LOCATION, COUNTS[0])
    dl = melt_packed(_collapsed(deaths, dd), dd, ["pais", "estado"], COUNTS[1]).drop("ano", "mes")
    rl = melt_packed(_collapsed(recovered, dr), dr, ["pais", "estado"], COUNTS[2]).drop("ano", "mes")
    return cl.join(dl, keys, "left").join(rl, keys, "left").select(*TRUSTED_COLUMNS)


def align_outer(
    confirmed: DataFrame, deaths: DataFrame, recovered: DataFrame, drop_invalid: bool = False
) -> DataFrame:
    """Full outer alignment on (pais, estado, data): every key of any table is kept.

    NULL country and province read as ''; coordinates are not carried; a
    table lacking the key gives NULL; a location listed under several
    coordinate pairs multiplies rows.
    """
    tables = (confirmed, deaths, recovered)
    day_sets = [day_columns(t, drop_invalid=drop_invalid) for t in tables]
    if _same_days(*day_sets):
        days = day_sets[0]
        c, d, r = (
            _collapsed(t, _in_order_of(ds, days)).select("pais", "estado", F.col("vals").alias(arr))
            for t, ds, arr in zip(tables, day_sets, ARRAYS)
        )
        joined = c.join(d, ["pais", "estado"], "full").join(r, ["pais", "estado"], "full")
        return _explode_days(joined, ["pais", "estado"], days).select(*OUTER_COLUMNS)
    keys = ["pais", "estado", "data"]
    longs = [
        melt_packed(_collapsed(t, ds), ds, ["pais", "estado"], name).drop("ano", "mes")
        for t, ds, name in zip(tables, day_sets, COUNTS)
    ]
    joined = longs[0].join(longs[1], keys, "full").join(longs[2], keys, "full")
    calendar = {"ano": utc_year("data"), "mes": utc_month("data")}
    return joined.withColumns(calendar).select(*OUTER_COLUMNS)
