"""Calendar arithmetic on timestamps that hold UTC midnights.

Every day in the data is stored as a UTC instant. Spark's own ``year``,
``month`` and ``date_trunc`` read an instant in the session time zone, so a
session running in, say, America/Sao_Paulo would move each day to the previous
evening. These helpers work on the epoch-day number instead, which makes them
independent of ``spark.sql.session.timeZone`` while staying plain JVM
expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 of a timestamp, counted in UTC."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_midnight(day_number: Column) -> Column:
    """Timestamp of UTC midnight for an epoch-day number."""
    return F.timestamp_seconds(day_number.cast("long") * F.lit(SECONDS_PER_DAY))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, as an int."""
    return F.year(utc_day(ts))


def utc_month(ts: Column | str) -> Column:
    """Calendar month (1-12) of a timestamp in UTC, as an int."""
    return F.month(utc_day(ts))


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the ISO week that contains the timestamp."""
    day = epoch_day(ts)
    # 1970-01-01 was a Thursday, so (day + 3) mod 7 counts days since Monday.
    return utc_midnight(day - F.pmod(day + F.lit(3), F.lit(7)))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole UTC days from ``earlier`` to ``later``."""
    return epoch_day(later) - epoch_day(earlier)
