"""Unpivoting wide day-column tables into long location-day rows.

Day headers are metadata: they are parsed once on the driver (there is one
per day, not one per row) and each becomes a literal epoch-day number in the
generated rows, so no string is parsed per cell. The cells themselves are
produced by a single ``inline`` generator over an array of structs, which is
what Spark's ``unpivot``/``stack`` compile to as well.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrid.functions.calendar import utc_midnight
from casegrid.functions.scalar import blank_to_empty
from casegrid.functions.sqltext import bigint_array, int_array
from casegrid.sources.tables import WIDE_ID_COLUMNS

DAY_HEADER = re.compile(r"d_(\d{4})_(\d{2})_(\d{2})", re.ASCII)
EPOCH = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class DayColumn:
    """One day column of a wide table: its header and its UTC epoch-day number."""

    name: str
    day: dt.date

    @property
    def number(self) -> int:
        return (self.day - EPOCH).days


def parse_day_header(name: str) -> dt.date | None:
    """Read ``d_yyyy_mm_dd`` as a calendar day; None if it is not one."""
    m = DAY_HEADER.fullmatch(name)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


class DayHeaderError(ValueError):
    """A non-identifier column of a wide table does not name a day."""


def day_columns(
    df: DataFrame, id_cols: Sequence[str] = WIDE_ID_COLUMNS, drop_invalid: bool = False
) -> list[DayColumn]:
    """The day columns of a wide table, in header order.

    Every column other than ``id_cols`` must be a ``d_yyyy_mm_dd`` day; any
    other header raises :class:`DayHeaderError`, or is skipped with
    ``drop_invalid=True``.
    """
    days, bad = [], []
    for name in df.columns:
        if name in id_cols:
            continue
        day = parse_day_header(name)
        if day is None:
            bad.append(name)
        else:
            days.append(DayColumn(name, day))
    if bad and not drop_invalid:
        raise DayHeaderError(f"columns that are not d_yyyy_mm_dd days: {bad[:10]}")
    return days


def day_literals(days: Sequence[DayColumn]) -> Column:
    """A literal array of the epoch-day numbers, in the order of ``days``."""
    return int_array(d.number for d in days)


def with_calendar(df: DataFrame, day_number: str = "_day") -> DataFrame:
    """Replace an epoch-day number column by ``data`` (UTC midnight), ``ano`` and ``mes``."""
    day = F.date_from_unix_date(F.col(day_number))
    return df.withColumns(
        {"data": utc_midnight(F.col(day_number)), "ano": F.year(day), "mes": F.month(day)}
    ).drop(day_number)


def melt_packed(packed: DataFrame, days: Sequence[DayColumn], keep: Sequence[Column | str], value: str = "value") -> DataFrame:
    """One row per element of the ``vals`` array: the ``keep`` columns, ``data``, ``ano``, ``mes`` and ``value``."""
    zipped = F.arrays_zip(day_literals(days).alias("_day"), F.col("vals").alias(value))
    return with_calendar(packed.select(*keep, F.inline(zipped)))


def melt_cells(df: DataFrame, days: Sequence[DayColumn], keep: Sequence[str], value: str = "value") -> DataFrame:
    """One row per cell of a wide table: the ``keep`` columns, ``data``, ``ano``, ``mes`` and the cell.

    Repeated rows and NULL cells are kept, so the output has
    ``rows * len(days)`` rows.
    """
    packed = df.select(*keep, pack_days(days).alias("vals"))
    return melt_packed(packed, days, keep, value)


def pack_days(days: Sequence[DayColumn]) -> Column:
    """The day cells of a row as one bigint array, in the order of ``days``."""
    return bigint_array(d.name for d in days)


LOCATION = ("pais", "estado", "latitude", "longitude")


def packed_wide(df: DataFrame, days: Sequence[DayColumn], fill_country: bool = True) -> DataFrame:
    """A wide table as location keys plus one array ``vals`` of its day cells in ``days`` order.

    ``estado`` reads a NULL province as ''; ``pais`` does the same for the
    country when ``fill_country`` is set. Packing the cells makes every later
    step (dedupe, join, unpivot) handle one column instead of one per day.
    """
    country = blank_to_empty("country_region") if fill_country else F.col("country_region")
    return df.select(
        country.alias("pais"),
        blank_to_empty("province_state").alias("estado"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("lon").cast("double").alias("longitude"),
        pack_days(days).alias("vals"),
    )


def collapse_locations(packed: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """One packed row per location: each day holds the largest non-null cell of its rows.

    ``collect_set`` drops exact copies already on the map side, so a location
    listed many times ships and holds only its distinct versions; these are
    then merged element-wise with ``greatest``, which skips NULLs. Done
    before unpivoting, the shuffle moves each source row once instead of once
    per day.
    """
    merge = F.aggregate(
        F.slice("versions", 2, F.size("versions")),
        F.col("versions")[0],
        lambda acc, row: F.zip_with(acc, row, lambda a, b: F.greatest(a, b)),
    )
    return (
        packed.groupBy(*keys)
        .agg(F.collect_set("vals").alias("versions"))
        .select(*keys, merge.alias("vals"))
    )


def unpivot_measure(wide: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """One deduplicated value per location and day of a wide measure table.

    NULL country and province read as '', NULL coordinates stay NULL; the value
    is the largest non-null cell among rows sharing location and day.
    """
    days = day_columns(wide, drop_invalid=drop_invalid)
    collapsed = collapse_locations(packed_wide(wide, days))
    return melt_packed(collapsed, days, LOCATION).select(*LOCATION, "data", "ano", "mes", "value")


def melt_measure_raw(wide: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """One row per cell of a wide table, repeated rows and NULL cells included."""
    days = day_columns(wide, drop_invalid=drop_invalid)
    packed = wide.select(
        F.col("country_region").alias("pais"),
        F.col("province_state").alias("estado"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("lon").cast("double").alias("longitude"),
        pack_days(days).alias("vals"),
    )
    return melt_packed(packed, days, LOCATION).select(*LOCATION, "data", "ano", "mes", "value")
