"""The daily load from the published CSV files, and reports on the tables it stores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.functions.calendar import epoch_day, utc_year, week_start
from casegrid.operators import quality
from casegrid.operators.align import TRUSTED_COLUMNS, align_anchored
from casegrid.operators.reshape import day_columns, pack_days
from casegrid.operators.series import COUNTS, country_daily
from casegrid.plans.lake import REFINED_COLUMNS, WEEKLY_COLUMNS, read_back, read_sources, run_daily, source_row_counts
from casegrid.sources.sinks import overwrite_table
from casegrid.sources.tables import read_wide_csv
from casegrid.sources.workspace import new_run_dir

#: Names under which the three files are published.
PUBLISHED_FILES = {
    "confirmed": "time_series_covid19_confirmed_global.csv",
    "deaths": "time_series_covid19_deaths_global.csv",
    "recovered": "time_series_covid19_recovered_global.csv",
}


def wide_summary(wide: DataFrame, source: str) -> DataFrame:
    """One row on a wide table: its rows, locations and days, its empty cells and the sum of the others."""
    days = day_columns(wide)
    dates = sorted(d.day for d in days)
    packed = wide.select("country_region", "province_state", pack_days(days).alias("vals"))
    counted = packed.select(
        F.struct("country_region", "province_state").alias("place"),
        F.size(F.filter("vals", F.isnull)).alias("empty"),
        F.aggregate("vals", F.lit(0).cast("bigint"), lambda total, v: total + F.coalesce(v, F.lit(0))).alias("total"),
    )
    zero = F.lit(0).cast("bigint")
    return counted.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("place").alias("locations"),
        F.coalesce(F.sum("empty"), zero).alias("empty_cells"), F.coalesce(F.sum("total"), zero).alias("total"),
    ).select(
        F.lit(source).alias("source"), "rows", "locations", F.lit(len(days)).alias("days"),
        F.lit(dates[0] if dates else None).cast("date").alias("first_day"), F.lit(dates[-1] if dates else None).cast("date").alias("last_day"),
        "empty_cells", "total",
    )


def load_published_csv(spark: SparkSession, folder: str, files: Mapping[str, str] = PUBLISHED_FILES, raw_dir: str | None = None) -> DataFrame:
    """Land the published CSV files as raw tables, check them, and return one row per source.

    ``files`` names the file of each measure in ``folder``. Text is kept as published; an empty field
    becomes NULL. All headers are checked before anything is written: a column that names neither
    a place nor a day stops the load, and so does a file that cannot be read. The raw tables are
    written to ``raw_dir`` as ``confirmed.parquet`` and so on, where every other job can read them,
    and beside them ``checks/gate``, ``checks/monthly_totals`` and ``checks/checksum``.
    """
    raw_dir = raw_dir or new_run_dir(spark, "raw")
    published = {}
    for name, file in files.items():
        try:
            published[name] = read_wide_csv(spark, f"{folder.rstrip('/')}/{file}")
        except Exception as exc:
            raise RuntimeError(f"source file '{file}' of '{name}' cannot be read from {folder}") from exc
        day_columns(published[name])
    for name, table in published.items():
        overwrite_table(table, f"{raw_dir}/{name}.parquet")
    sources = dict(zip(published, read_sources(spark, raw_dir)))
    trusted = align_anchored(*sources.values())
    checks = {
        "gate": source_row_counts(list(sources.values())),
        "monthly_totals": quality.reconcile_monthly_totals(sources, trusted),
        "checksum": quality.unpivot_checksum(sources, trusted),
    }
    for name, result in checks.items():
        overwrite_table(result, f"{raw_dir}/checks/{name}")
    return reduce(DataFrame.unionByName, [wide_summary(table, name) for name, table in sources.items()])


def situation_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per country on its latest day, from the trusted, refined and research_r0 tables of a lake.

    Increases cover exactly seven calendar days and are NULL if that earlier day is absent.
    """
    trusted, refined, weekly = (
        read_back(spark, f"{lake_dir}/{name}", columns)
        for name, columns in (("trusted", TRUSTED_COLUMNS), ("refined", REFINED_COLUMNS), ("research_r0", WEEKLY_COLUMNS))
    )
    daily = country_daily(trusted)
    latest = daily.groupBy("pais").agg(F.max(F.struct("data", *COUNTS)).alias("l")).select("pais", "l.*")
    earlier = daily.select("pais", (epoch_day("data") + 7).alias("day"), F.col(COUNTS[0]).alias("earlier"))
    joined = (
        latest.withColumns({"day": epoch_day("data"), "semana": week_start("data"), "ano": utc_year("data")})
        .join(earlier, ["pais", "day"], "left")
        .join(refined.drop("ano"), ["pais", "data"], "left")
        .join(weekly.select("pais", "semana", "ano", "R0_semanal"), ["pais", "semana", "ano"], "left")
    )
    names = dict(zip(COUNTS, ("confirmados", "mortes", "recuperados")))
    return joined.select(
        "pais", "data", *[F.col(c).alias(n) for c, n in names.items()],
        (F.col(COUNTS[0]) - F.col("earlier")).alias("novos_7_dias"), "media_movel_confirmados", "R0_semanal",
    )


def country_situation_report(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the daily load for any number of rows, then report from the tables that it stored."""
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    # A gate of less than no rows lets an empty delivery through, so the report has tables to read.
    run_daily(spark, data_dir, lake_dir, threshold=-1)
    return situation_report(spark, lake_dir)
