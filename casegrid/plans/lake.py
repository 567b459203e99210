"""The layered lake: raw wide tables -> trusted -> refined and research_r0.

``gated_daily_run`` is the daily entry point: it checks that the confirmed
source is big enough, then rebuilds and audits each layer in order. Each
write replaces its whole table, so a rerun after a failure leaves exactly the
tables of one clean run.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.functions.sqltext import select_names
from casegrid.operators.align import TRUSTED_COLUMNS, align_anchored
from casegrid.operators.growth import weekly_growth
from casegrid.operators.quality import monthly_audit, refined_top_rows
from casegrid.operators.relational import deal_months, preview
from casegrid.operators.reshape import LOCATION, day_columns
from casegrid.operators.series import refined_rows
from casegrid.sources.sinks import finish_replacement, overwrite_table, replace_partitions, stage_rows, table_exists
from casegrid.sources.tables import (
    MEASURE_TABLES,
    WIDE_ID_COLUMNS,
    read_trusted,
    read_wide_csv,
    require_readable,
)
from casegrid.sources.workspace import new_run_dir

log = logging.getLogger(__name__)

# Minimum number of confirmed rows (exclusive) for the daily load to run.
DEFAULT_GATE_THRESHOLD = 250
# Country and measure pairs the daily run audits in the trusted table.
DEFAULT_AUDIT_PAIRS = (
    ("Australia", "quantidade_confirmados"),
    ("Brazil", "quantidade_mortes"),
    ("Egypt", "quantidade_recuperados"),
)

TRUSTED_PARTITIONS = ("ano", "mes")
REFINED_PARTITIONS = ("ano",)


def read_sources(
    spark: SparkSession, data_dir: str, fmt: str = "parquet"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The confirmed, deaths and recovered wide tables; a clear error if one cannot be read.

    ``fmt="csv"`` reads ``<table>.csv`` files in the public layout instead of
    ``<table>.parquet``.
    """
    if fmt == "csv":
        return tuple(_readable_csv(spark, data_dir, t) for t in MEASURE_TABLES)
    return tuple(require_readable(spark, data_dir, t) for t in MEASURE_TABLES)


def _readable_csv(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    try:
        df = read_wide_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv")
        df.schema
        return df
    except Exception as exc:
        raise RuntimeError(f"source table '{name}' cannot be read from {data_dir}") from exc


def source_row_counts(sources: Sequence[DataFrame], threshold: int = DEFAULT_GATE_THRESHOLD) -> DataFrame:
    """One row: the row count of each source and whether confirmed passes the gate.

    The three counts come from one job over the three scans, none of which
    reads a column.
    """
    names = [f"{t}_rows" for t in MEASURE_TABLES]
    flagged = [
        src.select(*[F.lit(1 if i == j else 0).alias(n) for j, n in enumerate(names)])
        for i, src in enumerate(sources)
    ]
    counts = reduce(DataFrame.unionByName, flagged).agg(
        *[F.sum(n).cast("bigint").alias(n) for n in names]
    )
    counts = counts.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    return counts.withColumn("passed", F.col("confirmed_rows") > F.lit(threshold))


def ingestion_gate(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_GATE_THRESHOLD) -> DataFrame:
    """Count the rows of the three raw sources and decide whether the daily load may run."""
    return source_row_counts(read_sources(spark, data_dir), threshold)


#: Types of the stored tables' columns; all others are counts.
COLUMN_TYPES = {
    "pais": "string",
    "estado": "string",
    "latitude": "double",
    "longitude": "double",
    "data": "timestamp",
    "semana": "timestamp",
    "R0_semanal": "double",
    "ano": "int",
    "mes": "int",
}


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written table in ``columns`` order; a table without rows has no file to take types from."""
    schema = ", ".join(f"{c} {COLUMN_TYPES.get(c, 'bigint')}" for c in columns)
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_trusted(rows: DataFrame, lake_dir: str, months: tuple[int, int] | None = None) -> str:
    """Replace a lake's trusted table by ``rows`` and return its path.

    ``months`` tells how many there are and how many rows the largest has; without it they are counted. The
    write sorts what a task holds, and series compress so well that their size does not show how much that is.
    """
    path = f"{lake_dir}/trusted"
    if months is None:
        counts = rows.groupBy(*TRUSTED_PARTITIONS).count()
        months = counts.agg(F.count("*"), F.coalesce(F.max("count"), F.lit(0))).first()
    number, largest = months
    overwrite_table(deal_months(rows, max(1, number), largest, *LOCATION), path, TRUSTED_PARTITIONS, arranged=True)
    return path


def store_aligned(sources: Sequence[DataFrame], lake_dir: str) -> str:
    """Write the trusted table of the three wide tables.

    Each confirmed row has a cell for every day, which tells the size of a month before the tables are joined.
    """
    aligned = align_anchored(*sources)
    days = Counter((d.day.year, d.day.month) for d in day_columns(sources[0]))
    return write_trusted(aligned, lake_dir, (len(days), max(days.values(), default=0) * sources[0].count()))


def build_trusted(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Turn the three wide tables into the trusted table, write it and return it.

    Fails on any non-identifier column that is not a ``d_yyyy_mm_dd`` day.
    The write replaces the whole previous table.
    """
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    path = store_aligned(read_sources(spark, data_dir), lake_dir)
    return read_back(spark, path, TRUSTED_COLUMNS)


REFINED_COLUMNS = (
    "pais",
    "data",
    "media_movel_confirmados",
    "media_movel_mortes",
    "media_movel_recuperados",
    "ano",
)
WEEKLY_COLUMNS = ("pais", "semana", "casos_semana", "casos_semana_anterior", "R0_semanal", "ano")


def write_refined(trusted: DataFrame, lake_dir: str) -> str:
    path = f"{lake_dir}/refined"
    overwrite_table(refined_rows(trusted), path, REFINED_PARTITIONS)
    return path


def write_weekly_growth(trusted: DataFrame, lake_dir: str) -> str:
    path = f"{lake_dir}/research_r0"
    overwrite_table(weekly_growth(trusted), path, REFINED_PARTITIONS)
    return path


def build_refined(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Per country and day, the 7-row moving averages of the summed counts; written partitioned by ano."""
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    path = write_refined(read_trusted(spark, data_dir), lake_dir)
    return read_back(spark, path, REFINED_COLUMNS)


def build_weekly_growth(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Per country and split-year week, summed confirmed and the ratio to the previous week."""
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    path = write_weekly_growth(read_trusted(spark, data_dir), lake_dir)
    return read_back(spark, path, WEEKLY_COLUMNS)


def log_frame(title: str, df: DataFrame, n: int = 20) -> None:
    """Log up to ``n`` rows of ``df`` (a bounded fetch) under ``title``; nothing is read if logging is off."""
    if not log.isEnabledFor(logging.INFO):
        return
    rows = df.take(n)
    log.info("%s\n%s", title, "\n".join(str(r) for r in rows))


def report_trusted(trusted: DataFrame) -> None:
    """Log the trusted schema and its first 20 rows by data, then pais."""
    log.info("trusted schema: %s", trusted.schema.simpleString())
    log_frame("trusted preview", preview(trusted, ["data", "pais"]))


def run_daily(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str,
    threshold: int = DEFAULT_GATE_THRESHOLD,
    audit_pairs: Sequence[tuple[str, str]] = DEFAULT_AUDIT_PAIRS,
    fmt: str = "parquet",
) -> DataFrame:
    """Gate, then build and audit trusted, refined and research_r0 under ``lake_dir``.

    Returns one row per written table with its row count, or no rows when
    the gate fails (then nothing is written). ``fmt="csv"`` reads the wide
    sources as CSV files in the public layout.
    """
    sources = read_sources(spark, data_dir, fmt)
    gate = source_row_counts(sources, threshold).first()
    log.info("ingestion gate: %s", gate.asDict())
    if not gate["passed"]:
        return spark.createDataFrame([], "table_name string, row_count bigint")

    trusted_path = store_aligned(sources, lake_dir)
    trusted = read_back(spark, trusted_path, TRUSTED_COLUMNS)
    report_trusted(trusted)
    audit = monthly_audit(trusted, audit_pairs)
    overwrite_table(audit, f"{lake_dir}/audit/trusted_monthly")

    refined_path = write_refined(trusted, lake_dir)
    refined = read_back(spark, refined_path, REFINED_COLUMNS)
    log.info("refined schema: %s", refined.schema.simpleString())
    overwrite_table(refined_top_rows(refined), f"{lake_dir}/audit/refined_top")

    weekly_path = write_weekly_growth(trusted, lake_dir)
    written = {"trusted": trusted_path, "refined": refined_path, "research_r0": weekly_path}
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, p in written.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def gated_daily_run(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_GATE_THRESHOLD
) -> DataFrame:
    """The daily run into a new lake folder under the workspace."""
    return run_daily(spark, data_dir, new_run_dir(spark, "lake"), threshold)


def _month_key(year_month: tuple[int, int]) -> int:
    return year_month[0] * 100 + year_month[1]


def months_between(first: tuple[int, int], last: tuple[int, int]) -> F.Column:
    """Whether a row's (ano, mes) lies in [first, last]; prunes partitions."""
    return (F.col("ano") * 100 + F.col("mes")).between(_month_key(first), _month_key(last))


def restrict_days(wide: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Keep the identifier columns and the day columns whose month lies in [first, last].

    Month selection on a wide table is column pruning: the Parquet scan
    then reads only those days.
    """
    lo, hi = _month_key(first), _month_key(last)
    days = [d.name for d in day_columns(wide) if lo <= d.day.year * 100 + d.day.month <= hi]
    ids = [c for c in wide.columns if c in WIDE_ID_COLUMNS]
    return wide.selectExpr(*select_names([*ids, *days]))


def backfill_months(
    sources: Sequence[DataFrame], trusted_path: str, first: tuple[int, int], last: tuple[int, int]
) -> None:
    """Rebuild the trusted partitions of the months ``first``..``last`` (inclusive) from the
    wide sources; every other partition stays as it is. A chosen month that the sources no longer
    hold ends up empty. Rerunning gives the same table, also after a stop."""
    spark = sources[0].sparkSession
    finish_replacement(spark, trusted_path)
    restricted = [restrict_days(w, first, last) for w in sources]
    months = stage_rows(align_anchored(*restricted), trusted_path, TRUSTED_PARTITIONS).select(*TRUSTED_PARTITIONS)
    if table_exists(spark, trusted_path):
        stored = read_back(spark, trusted_path, TRUSTED_COLUMNS).select(*TRUSTED_PARTITIONS)
        months = months.union(stored.filter(months_between(first, last)))
    replace_partitions(months.distinct(), trusted_path)


def backfill_trusted_months(
    spark: SparkSession,
    data_dir: str,
    first: tuple[int, int] = (2021, 1),
    last: tuple[int, int] = (2021, 3),
    lake_dir: str | None = None,
) -> DataFrame:
    """Rebuild chosen months of a stored trusted table and return the rebuilt rows.

    Without ``lake_dir`` a trusted table is first built into a new lake
    folder, so the backfill has a stored table to update.
    """
    if lake_dir is None:
        lake_dir = new_run_dir(spark, "lake")
        store_aligned(read_sources(spark, data_dir), lake_dir)
    path = f"{lake_dir}/trusted"
    backfill_months(read_sources(spark, data_dir), path, first, last)
    return read_back(spark, path, TRUSTED_COLUMNS).filter(months_between(first, last))


# Reference SQL (DuckDB dialect, over views named after the tables) stating what
# the lake jobs return; the tests compare the Spark jobs with it.


def cells_sql(table: str, fill_country: bool) -> str:
    """SQL of one table's cells, deduplicated to the largest value per location and day."""
    country = "coalesce(country_region, '')" if fill_country else "country_region"
    return f"""
    SELECT {country} AS pais, coalesce(province_state, '') AS estado, lat AS latitude, lon AS longitude,
           timezone('UTC', strptime(day, 'd_%Y_%m_%d')) AS data, max(v) AS v
    FROM (SELECT * FROM {table} UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_'))))
    GROUP BY ALL"""


TRUSTED_ROWS_CTE = f"""
confirmed_cells AS ({cells_sql("confirmed", False)}),
deaths_cells AS ({cells_sql("deaths", True)}),
recovered_cells AS ({cells_sql("recovered", True)}),
trusted_rows AS (
    SELECT c.pais, c.estado, c.latitude, c.longitude, c.data,
           c.v AS quantidade_confirmados, d.v AS quantidade_mortes, r.v AS quantidade_recuperados,
           CAST(year(c.data) AS INTEGER) AS ano, CAST(month(c.data) AS INTEGER) AS mes
    FROM confirmed_cells c
    LEFT JOIN deaths_cells d ON c.pais = d.pais AND c.estado = d.estado AND c.data = d.data
    LEFT JOIN recovered_cells r ON c.pais = r.pais AND c.estado = r.estado AND c.data = r.data
    WHERE c.pais IS NOT NULL AND c.pais <> ''
)"""

BUILD_TRUSTED_SQL = "WITH" + TRUSTED_ROWS_CTE + "\nSELECT * FROM trusted_rows"

BACKFILL_TRUSTED_MONTHS_SQL = (
    "WITH" + TRUSTED_ROWS_CTE + "\nSELECT * FROM trusted_rows WHERE ano * 100 + mes BETWEEN 202101 AND 202103"
)

INGESTION_GATE_SQL = """
SELECT (SELECT count(*) FROM confirmed) AS confirmed_rows,
       (SELECT count(*) FROM deaths) AS deaths_rows,
       (SELECT count(*) FROM recovered) AS recovered_rows,
       (SELECT count(*) FROM confirmed) > 250 AS passed"""
