"""Column-level helpers: calendar parts in UTC, rounding, guarded ratios, keys and labels."""

from casegrid.functions.calendar import (
    days_between,
    utc_day,
    utc_midnight,
    utc_month,
    utc_year,
    week_start,
)
from casegrid.functions.scalar import (
    blank_to_empty,
    cast_count,
    composite_key,
    growth_regime,
    guarded_ratio,
    round_to_long,
)

__all__ = [
    "blank_to_empty",
    "cast_count",
    "composite_key",
    "days_between",
    "growth_regime",
    "guarded_ratio",
    "round_to_long",
    "utc_day",
    "utc_midnight",
    "utc_month",
    "utc_year",
    "week_start",
]
