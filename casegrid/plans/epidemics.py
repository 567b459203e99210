"""Reports on how the epidemic moves, from the stored daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casegrid.operators import epidemics, spread
from casegrid.sources.tables import read_trusted


def effective_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people one case infects, per country and day."""
    return epidemics.effective_reproduction_number(read_trusted(spark, data_dir))


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, peak, end and size of each country's waves."""
    return epidemics.epidemic_waves(read_trusted(spark, data_dir))


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring locations whose cases rise, grouped across borders."""
    return epidemics.outbreak_clusters(read_trusted(spark, data_dir))


def deaths_after_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days deaths follow cases in each country, and each month's deaths over those cases."""
    return epidemics.deaths_after_cases(read_trusted(spark, data_dir))


def spread_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """From where the epidemic probably reached each location, and how many it reached from there."""
    return spread.spread_paths(read_trusted(spark, data_dir))
