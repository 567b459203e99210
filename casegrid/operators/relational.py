"""Small relational helpers the jobs share: blank filters, previews, top-k and grouping by nearly unique keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.functions.calendar import utc_month, utc_year

#: Rows that a task should hold at once; tables with more of them get more tasks.
ROWS_PER_TASK = 1_000_000


def filter_nonblank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are neither NULL nor '' (no trimming)."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & (F.col(c) != "")
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.filter(cond)


def preview(df: DataFrame, order_by: Sequence[str] = (), n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given order (a bounded top-k, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


def top_k(df: DataFrame, measure: str, k: int = 20, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the highest non-null ``measure``, ties broken by ``tie_break``."""
    return df.filter(F.col(measure).isNotNull()).orderBy(F.desc(measure), *tie_break).limit(k)


def parts_for(spark: SparkSession, rows: int) -> int:
    """As many partitions as the session asks for, or more if ``rows`` would be too many for a task."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def spread_by(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Shuffle on ``keys`` into as many partitions as the session asks for, or more if ``rows`` need them.

    Compressed series look small to adaptive execution, which would merge many of them into one task.
    """
    return df.repartition(parts_for(df.sparkSession, rows), *keys)


def spread_by_month(df: DataFrame, *place: str | Column, rows: int = 0) -> DataFrame:
    """Shuffle on the month of ``data`` and a share of the places, added as ``_month`` and ``_share``.

    Groups and windows whose keys include both columns need no further shuffle. A place's days travel
    together, so they compress well, and each task holds few months, which suits a table stored by month.
    Pass the number of ``rows`` if they may be too many for the session's partitions.
    """
    parts = parts_for(df.sparkSession, rows)
    share = F.pmod(F.hash(*place), F.lit(max(1, parts // 8)))
    month = utc_year("data") * 100 + utc_month("data")
    return df.withColumns({"_month": month, "_share": share}).repartition(parts, "_month", "_share")


def deal_months(df: DataFrame, months: int, largest: int, *place: str) -> DataFrame:
    """Give each task one month (``ano``, ``mes``), or a share of its places if the month is too large for one task.

    ``months`` is their number and ``largest`` the number of rows of the largest one.
    """
    shares = max(1, math.ceil(largest / ROWS_PER_TASK))
    month = F.col("ano") * 12 + F.col("mes")
    return df.repartitionById(months * shares, month * shares + F.pmod(F.hash(*place), F.lit(shares)))


def combine_copies(df: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Merge equal rows that stand near each other, adding up their bigint columns ``sums``.

    Copies may remain, so a grouping has to follow. Where nearly every row is different, this replaces
    the aggregation before a shuffle: that one would hold all rows of a task, while this holds one batch.
    """
    keys = [c for c in df.columns if c not in sums]

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False).aggregate([(c, "sum") for c in sums])
            names = [f"{c}_sum" if c in sums else c for c in batch.schema.names]
            yield from groups.select(names).rename_columns(batch.schema.names).to_batches()

    return df.mapInArrow(combined, df.schema)


def nearly_unique_sums(df: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """One row for each distinct combination of the other columns, with the totals of the bigint columns ``sums``."""
    keys = [c for c in df.columns if c not in sums]
    # A grouping does not recognise a shuffle on floating keys as its own and would add another.
    exact = [c for c, kind in df.dtypes if c in keys and kind not in ("float", "double")]
    spread = spread_by(combine_copies(df, sums), *exact)
    return spread.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]) if sums else spread.dropDuplicates()
