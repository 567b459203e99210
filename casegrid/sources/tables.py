"""Readers for the measure tables, the trusted table and the revision feed.

Wide measure tables have four identifier columns (``province_state``,
``country_region``, ``lat``, ``lon``) and one bigint column per day named
``d_yyyy_mm_dd``. :func:`read_wide_csv` also accepts the layout of the public
CSV files (``Province/State``, ``Country/Region``, ``Lat``, ``Long`` and one
``M/d/yy`` column per day) and renames it into that canonical form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from casegrid.functions.sqltext import quote

# The three wide measure tables of one load, in the order the jobs use them.
MEASURE_TABLES = ("confirmed", "deaths", "recovered")

# Identifier columns of a wide table, canonical names.
WIDE_ID_COLUMNS = ("province_state", "country_region", "lat", "lon")

# Headers of the public CSV layout and their canonical names.
CSV_ID_RENAMES = {
    "Province/State": "province_state",
    "Country/Region": "country_region",
    "Lat": "lat",
    "Long": "lon",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_readable(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, turning any failure into one clear error that names it."""
    try:
        df = read_table(spark, data_dir, name)
        df.schema  # resolves the relation: a missing or corrupt file fails here
        return df
    except Exception as exc:
        raise RuntimeError(f"source table '{name}' cannot be read from {data_dir}") from exc


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV file with a header; empty fields become NULL.

    With a ``schema`` the file is read in one pass; without one, types are
    inferred, which costs an extra pass over the data.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_wide(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one wide measure table."""
    return read_table(spark, data_dir, name)


def read_trusted(spark: SparkSession, data_dir: str, name: str = "trusted_daily") -> DataFrame:
    """Read the long trusted table (one row per location and day).

    A folder without ``<name>.parquet`` is read as a lake, whose daily run stores the table in ``trusted``.
    """
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        missing = error
    try:
        return spark.read.parquet(f"{data_dir.rstrip('/')}/trusted")
    except AnalysisException:
        raise missing from None


def read_revisions(spark: SparkSession, data_dir: str, name: str = "count_revisions") -> DataFrame:
    """Read the feed of late and revised daily figures."""
    return read_table(spark, data_dir, name)


def _csv_day_name(header: str) -> str | None:
    """'1/22/20' -> 'd_2020_01_22'; None when the header is not M/d/yy."""
    try:
        day = dt.datetime.strptime(header, "%m/%d/%y").date()
    except ValueError:
        return None
    if day.year < 2000:  # two-digit years read as 2000-2099, as Spark does
        day = day.replace(year=day.year + 100)
    return f"d_{day.year:04d}_{day.month:02d}_{day.day:02d}"


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide CSV in the public layout and return the canonical wide table.

    All columns are read as text (no schema-inference pass over the data),
    then coordinates become doubles and day cells bigints, a fractional cell
    truncating toward zero (as :func:`casegrid.functions.cast_count` does). An empty
    field is NULL, also between quotes; other text is kept as it is, and a quote
    within quotes is written twice. A header that is neither an identifier nor an
    ``M/d/yy`` day keeps its name, so the day-header check can reject it.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
    raw = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    exprs = []
    for name in raw.columns:
        src = quote(name)
        target = CSV_ID_RENAMES.get(name)
        if target in ("lat", "lon"):
            exprs.append(f"try_cast({src} AS DOUBLE) AS {target}")
        elif target:
            exprs.append(f"nullif({src}, '') AS {target}")
        else:
            out = quote(_csv_day_name(name) or name)
            exprs.append(f"try_cast(try_cast({src} AS DECIMAL(38, 6)) AS BIGINT) AS {out}")
    return raw.selectExpr(*exprs)
