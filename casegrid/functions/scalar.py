"""Scalar column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_empty(c: Column | str) -> Column:
    """Read a NULL string as '' so that it can take part in an equality key."""
    return F.coalesce(_col(c), F.lit(""))


def composite_key(*cols: Column | str, sep: str = "_") -> Column:
    """Join key parts with ``sep`` after reading NULL parts as ''.

    ``concat_ws`` alone would skip NULL parts and shift the separators, so
    every part is filled first and the key always carries ``len(cols) - 1``
    separators.
    """
    return F.concat_ws(sep, *[blank_to_empty(c) for c in cols])


def cast_count(c: Column | str, from_text: bool = False) -> Column:
    """Cast a raw count to bigint, truncating any fraction; unparsable text is NULL.

    Text goes through a decimal first (``from_text=True``), since a direct
    string-to-long cast rejects values such as '2.7'.
    """
    if from_text:
        return _col(c).try_cast("decimal(38,6)").try_cast("bigint")
    return _col(c).try_cast("bigint")


def round_to_long(c: Column | str) -> Column:
    """Round half away from zero (2.5 -> 3, -2.5 -> -3) and return a bigint."""
    return F.round(_col(c)).cast("bigint")


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double when ``den`` is positive and ``num`` is present, else NULL."""
    n, d = _col(num), _col(den)
    return F.when((d > 0) & n.isNotNull(), n.cast("double") / d.cast("double"))


# Labels of a growth ratio: above 1, exactly 1 and below 1.
REGIME_EXPONENTIAL = "exponential"
REGIME_LINEAR = "linear"
REGIME_DECLINING = "declining"


def growth_regime(ratio: Column | str) -> Column:
    """Label a growth ratio exponential (> 1), linear (= 1) or declining (< 1); NULL stays NULL."""
    r = _col(ratio)
    return (
        F.when(r > 1, F.lit(REGIME_EXPONENTIAL))
        .when(r == 1, F.lit(REGIME_LINEAR))
        .when(r < 1, F.lit(REGIME_DECLINING))
    )
