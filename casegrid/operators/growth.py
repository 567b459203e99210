"""Weekly and daily growth ratios of summed running totals, and their labels.

All windows here run over per-country aggregates (one row per country and
week, or per country and day), so their partitions are bounded by the
calendar whatever the volume of the underlying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.calendar import utc_year, week_start
from casegrid.functions.scalar import growth_regime, guarded_ratio
from casegrid.operators.series import SMOOTHED, country_daily, country_new_cases, refined_rows

CONFIRMED = "quantidade_confirmados"


def weekly_growth(trusted: DataFrame, split_years: bool = True) -> DataFrame:
    """Per country and week, summed confirmed counts and the ratio to the previous week.

    ``semana`` is Monday 00:00 UTC of the ISO week. With ``split_years`` the
    year of each day (``ano``) is part of the key, so the week spanning New
    Year gives two rows and the lag restarts each year; without it the lag
    runs across years. Missing weeks are skipped by the lag.
    """
    rows = trusted.select("pais", CONFIRMED, week_start("data").alias("semana"), utc_year("data").alias("ano"))
    keys = ["pais", "ano"] if split_years else ["pais"]
    weekly = rows.groupBy(*keys, "semana").agg(F.sum(CONFIRMED).alias("casos_semana"))
    prev = F.lag("casos_semana").over(Window.partitionBy(*keys).orderBy("semana"))
    out = weekly.withColumn("casos_semana_anterior", prev).withColumn(
        "R0_semanal", guarded_ratio("casos_semana", "casos_semana_anterior")
    )
    cols = ["pais", "semana", "casos_semana", "casos_semana_anterior", "R0_semanal"]
    return out.select(*cols, "ano") if split_years else out.select(*cols)


def with_regime(weekly: DataFrame) -> DataFrame:
    """Add ``regime``: exponential, linear or declining by ``R0_semanal``."""
    return weekly.withColumn("regime", growth_regime("R0_semanal"))


def regime_changes(weekly: DataFrame) -> DataFrame:
    """Weeks whose regime differs from the previous labelled week of the same country and year."""
    labelled = with_regime(weekly).filter(F.col("regime").isNotNull())
    prev = F.lag("regime").over(Window.partitionBy("pais", "ano").orderBy("semana"))
    return (
        labelled.withColumn("regime_anterior", prev)
        .filter(F.col("regime_anterior").isNotNull() & (F.col("regime") != F.col("regime_anterior")))
        .select("pais", "ano", "semana", "regime", "regime_anterior")
    )


def weekly_growth_rank(weekly: DataFrame) -> DataFrame:
    """Per (ano, semana), countries ranked by ``R0_semanal`` descending; ties share a rank."""
    w = Window.partitionBy("ano", "semana").orderBy(F.desc("R0_semanal"))
    return (
        weekly.filter(F.col("R0_semanal").isNotNull())
        .withColumn("rank", F.rank().over(w))
        .select("ano", "semana", "pais", "R0_semanal", "rank")
    )


def daily_growth_ratio(trusted: DataFrame) -> DataFrame:
    """Per country and day, the summed confirmed count over the previous present day's."""
    daily = country_daily(trusted, [CONFIRMED]).withColumnRenamed(CONFIRMED, "casos_dia")
    prev = F.lag("casos_dia").over(Window.partitionBy("pais").orderBy("data"))
    return (
        daily.withColumn("casos_dia_anterior", prev)
        .withColumn("razao", guarded_ratio("casos_dia", "casos_dia_anterior"))
        .select("pais", "data", "casos_dia", "casos_dia_anterior", "razao")
    )


def weekly_new_case_growth(trusted: DataFrame) -> DataFrame:
    """Week-over-week ratio of new confirmed cases per country (weeks not split at New Year)."""
    new = country_new_cases(trusted, [CONFIRMED]).withColumn("semana", week_start("data"))
    weekly = new.groupBy("pais", "semana").agg(F.sum("novos_confirmados").alias("novos_semana"))
    prev = F.lag("novos_semana").over(Window.partitionBy("pais").orderBy("semana"))
    return (
        weekly.withColumn("novos_semana_anterior", prev)
        .withColumn("razao", guarded_ratio("novos_semana", "novos_semana_anterior"))
        .select("pais", "semana", "novos_semana", "novos_semana_anterior", "razao")
    )


def weekly_mean_moving_average(refined: DataFrame) -> DataFrame:
    """Per country and Monday-start week (no New Year split), the mean of the rounded moving averages."""
    names = {
        "media_movel_confirmados": "media_confirmados",
        "media_movel_mortes": "media_mortes",
        "media_movel_recuperados": "media_recuperados",
    }
    return refined.groupBy("pais", week_start("data").alias("semana")).agg(
        *[F.avg(src).alias(dst) for src, dst in names.items()]
    )


def compare_countries_weekly(trusted: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """Two stacked weekly series for the chosen countries (all when None).

    'R0_semanal': the split-year weekly growth ratio, with its ``ano``.
    'media_movel_confirmados': the weekly mean of the confirmed moving average,
    weeks not split, ``ano`` NULL. The series are stacked, not joined on the
    week, because the split week would fan a join out.
    """
    source = trusted if countries is None else trusted.filter(F.col("pais").isin(countries))
    ratio = weekly_growth(source).select(
        F.lit("R0_semanal").alias("series"), "pais", "ano", "semana", F.col("R0_semanal").alias("value")
    )
    mean = (
        refined_rows(source)
        .groupBy("pais", week_start("data").alias("semana"))
        .agg(F.avg(SMOOTHED[CONFIRMED]).alias("value"))
        .select(
            F.lit("media_movel_confirmados").alias("series"),
            "pais",
            F.lit(None).cast("int").alias("ano"),
            "semana",
            "value",
        )
    )
    return ratio.unionByName(mean)
