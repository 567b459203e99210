"""SQL text for expressions over many columns.

A wide table has one column per day. Building an expression over all of them
with one ``Column`` object per day costs one round trip to the JVM per
column; writing the same expression as SQL text and parsing it once with
``F.expr`` yields the identical Catalyst expression in a single call.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """A column name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def int_array(values: Iterable[int]) -> Column:
    """A literal ``array<int>``."""
    return F.expr("array(" + ", ".join(str(int(v)) for v in values) + ")")


def bigint_array(names: Iterable[str]) -> Column:
    """An array of the named columns, each cast to bigint."""
    return F.expr("array(" + ", ".join(f"CAST({quote(n)} AS BIGINT)" for n in names) + ")")


def select_names(names: Iterable[str]) -> list[str]:
    """Quoted names for ``DataFrame.selectExpr``."""
    return [quote(n) for n in names]
