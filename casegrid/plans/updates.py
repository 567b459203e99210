"""Updates that change several stored tables of a lake as one step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.operators.align import TRUSTED_COLUMNS, align_anchored
from casegrid.operators.growth import weekly_growth
from casegrid.operators.revisions import overwritten_figures
from casegrid.operators.series import refined_rows
from casegrid.plans.lake import (
    REFINED_COLUMNS,
    REFINED_PARTITIONS,
    TRUSTED_PARTITIONS,
    WEEKLY_COLUMNS,
    read_back,
    read_sources,
)
from casegrid.plans.revisions import stage_merge, store_trusted_copy
from casegrid.sources.sinks import (
    finish_replacement,
    finish_together,
    overwrite_table,
    replace_together,
    stage_rows,
    table_exists,
)
from casegrid.sources.tables import read_revisions
from casegrid.sources.workspace import new_run_dir, stored

#: The tables that follow from trusted: their columns and how they are derived.
DERIVED = {"refined": (REFINED_COLUMNS, refined_rows), "research_r0": (WEEKLY_COLUMNS, weekly_growth)}
HISTORY_COLUMNS = (
    "pais", "estado", "data", "mudanca", "confirmados_antes", "confirmados_depois",
    "mortes_antes", "mortes_depois", "recuperados_antes", "recuperados_depois",
)


def differing_rows(before: DataFrame, after: DataFrame, partition: tuple[str, ...]) -> DataFrame:
    """Per partition with any, the rows of ``after`` without an equal one in ``before``, and the reverse.

    Equal rows are paired one to one, NULL equal to NULL.
    """
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    unpaired = signed.groupBy(*before.columns).agg(F.sum("_n").alias("n")).where("n != 0")
    return unpaired.groupBy(*partition).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("changed_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed_rows")
    )


def apply_revisions(spark: SparkSession, lake_dir: str, rev: DataFrame) -> DataFrame:
    """Merge revised figures into a lake's trusted table and bring refined and research_r0 in line with it.

    All new rows are staged before the first table changes, so a run after a stop either starts anew or
    finishes all three tables. Only partitions with a difference are replaced, and the derived tables are
    computed for the changed countries alone. Returns per table and year its rows, the new or updated ones
    and those they replace; a second run with the same figures changes nothing.
    """
    finish_together(spark, lake_dir)
    for table in ("trusted", *DERIVED):
        finish_replacement(spark, f"{lake_dir}/{table}")
    staged, others = stage_merge(spark, f"{lake_dir}/trusted", rev)
    changed = staged.where("_changed")
    # Merging the same figures again changes nothing, so no changed row equals one that another replaced: all are unpaired.
    unpaired = changed.groupBy(*TRUSTED_PARTITIONS).agg(F.count("*").alias("changed_rows"), F.count_if("_stored").alias("removed_rows"))
    differences = {"trusted": stored(unpaired, "changes")}

    countries = stored(changed.select("pais").distinct(), "changed-countries")
    merged = others.unionByName(staged.select(*TRUSTED_COLUMNS)).join(countries, "pais", "left_semi")
    for table, (columns, derive) in DERIVED.items():
        path = f"{lake_dir}/{table}"
        old = read_back(spark, path, columns)
        kept = old.join(countries, "pais", "left_anti")
        new = stage_rows(kept.unionByName(derive(merged).select(*columns)), path, REFINED_PARTITIONS)
        differences[table] = stored(differing_rows(old, new, REFINED_PARTITIONS), "changes")
    replace_together({t: d.drop("changed_rows", "removed_rows") for t, d in differences.items()}, lake_dir)

    none = F.lit(0).cast("bigint")
    parts = []
    for table, difference in differences.items():
        rows = spark.read.schema("ano int").parquet(f"{lake_dir}/{table}").groupBy("ano").agg(F.count("*").alias("row_count"))
        parts.append(rows.select(F.lit(table).alias("table_name"), "ano", "row_count", none.alias("changed_rows"), none.alias("removed_rows")))
        parts.append(difference.select(F.lit(table).alias("table_name"), "ano", none.alias("row_count"), "changed_rows", "removed_rows"))
    counts = ("row_count", "changed_rows", "removed_rows")
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "ano").agg(*(F.sum(c).alias(c) for c in counts))


def apply_revisions_to_lake(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Bring the stored trusted, refined and weekly growth tables up to date with the revision feed.

    Tables that the lake lacks are first made from trusted_daily, without the revisions.
    """
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    if not table_exists(spark, f"{lake_dir}/trusted"):
        store_trusted_copy(spark, data_dir, lake_dir)
    trusted = read_back(spark, f"{lake_dir}/trusted", TRUSTED_COLUMNS)
    for table, (columns, derive) in DERIVED.items():
        if not table_exists(spark, f"{lake_dir}/{table}"):
            overwrite_table(derive(trusted).select(*columns), f"{lake_dir}/{table}", REFINED_PARTITIONS)
    return apply_revisions(spark, lake_dir, read_revisions(spark, data_dir))


def load_with_history(spark: SparkSession, lake_dir: str, loaded: DataFrame) -> DataFrame:
    """Replace a lake's trusted table by ``loaded`` and record every figure that this changes.

    The changes join those of earlier loads in ``<lake_dir>/trusted_history``, numbered by ``carga``, before
    the trusted table is touched. A run after a stop finishes both and then finds nothing left to record.
    Returns the changes of this load.
    """
    finish_together(spark, lake_dir)
    path, history = f"{lake_dir}/trusted", f"{lake_dir}/trusted_history"
    for table in (path, history):
        finish_replacement(spark, table)
    old = read_back(spark, path, TRUSTED_COLUMNS)
    new = stage_rows(loaded.select(*TRUSTED_COLUMNS), path, TRUSTED_PARTITIONS)
    earlier = spark.read.parquet(history).agg(F.max("carga")).first()[0] if table_exists(spark, history) else None
    load = (earlier or 0) + 1
    changes = stage_rows(overwritten_figures(old, new).withColumn("carga", F.lit(load)), history, ("carga",), arranged=True)
    months = old.select(*TRUSTED_PARTITIONS).union(new.select(*TRUSTED_PARTITIONS)).distinct()
    replace_together({"trusted_history": changes.select("carga").distinct(), "trusted": months}, lake_dir)
    recorded = spark.read.schema(changes.schema).parquet(history)
    return recorded.where(F.col("carga") == load).select(*HISTORY_COLUMNS)


def log_overwritten_figures(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Load the three wide tables into the lake and return the stored figures that they overwrite.

    A lake without a trusted table first gets a copy of trusted_daily.
    """
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    if not table_exists(spark, f"{lake_dir}/trusted"):
        store_trusted_copy(spark, data_dir, lake_dir)
    return load_with_history(spark, lake_dir, align_anchored(*read_sources(spark, data_dir)))
