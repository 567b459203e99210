"""Batch jobs over the revision feed, and merging it into the trusted and refined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.functions.calendar import utc_month, utc_year
from casegrid.operators import revisions as rv
from casegrid.operators.align import TRUSTED_COLUMNS
from casegrid.operators.series import SMOOTHED, refined_rows
from casegrid.plans.lake import REFINED_COLUMNS, REFINED_PARTITIONS, TRUSTED_PARTITIONS, read_back, write_trusted
from casegrid.sources.sinks import (
    finish_replacement,
    materialize,
    overwrite_table,
    replace_partitions,
    stage_rows,
    table_exists,
)
from casegrid.sources.tables import read_revisions, read_trusted
from casegrid.sources.workspace import new_run_dir


def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest revision of each location and day."""
    return rv.latest_revisions(read_revisions(spark, data_dir))


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the feed delivered more than once."""
    return rv.resend_report(read_revisions(spark, data_dir))


def revision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose newest revisions share a timestamp but differ in counts."""
    return rv.revision_conflicts(read_revisions(spark, data_dir))


def revision_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of each key in order, with the change in confirmed count."""
    return rv.revision_change_log(read_revisions(spark, data_dir))


def revision_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, distinct messages per lateness bucket."""
    return rv.revision_lateness_profile(read_revisions(spark, data_dir))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, approximate lateness percentiles in hours."""
    return rv.lateness_quantiles(read_revisions(spark, data_dir))


def stage_merge(spark: SparkSession, trusted_path: str, rev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage the merged rows of all partitions that hold or will get revised days.

    Returns them, and the stored rows of all other partitions.
    """
    days = rv.keyed_revisions(rev).select(rv.month_key(utc_year("data"), utc_month("data")).alias("m"))
    months = [r["m"] for r in days.distinct().collect()]  # bounded by the calendar
    table = read_back(spark, trusted_path, TRUSTED_COLUMNS)
    partition = F.coalesce(rv.month_key("ano", "mes"), F.lit(-1))
    holding = table.filter(rv.month_key(utc_year("data"), utc_month("data")).isin(months)).select(partition.alias("m")).distinct()
    touched = partition.isin([*months, *(r["m"] for r in holding.collect())])
    held = table.filter(touched)
    merged = rv.upsert_revisions(held, rev, rows=held.count() + rev.count())
    staged = stage_rows(merged, trusted_path, TRUSTED_PARTITIONS, arranged=True)
    return staged, table.filter(~touched)


def merge_into_trusted(spark: SparkSession, trusted_path: str, rev: DataFrame) -> DataFrame:
    """Merge the newest revisions into the stored trusted table at ``trusted_path``.

    Only the (ano, mes) partitions that hold or will get revised days are
    read, and only those with changed or inserted rows are rewritten; all
    others stay as they are. A row's day decides, also where its stored ano or
    mes says otherwise. The merged rows are staged before they replace anything, so a rerun
    after a stop loses none. Rerunning with the same feed gives the same
    table. Returns the whole merged table.
    """
    finish_replacement(spark, trusted_path)
    merged, _ = stage_merge(spark, trusted_path, rev)
    replace_partitions(merged.filter("_changed").select(*TRUSTED_PARTITIONS).distinct(), trusted_path)
    return read_back(spark, trusted_path, TRUSTED_COLUMNS)


def month_end_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end totals as known at the time, next to the same figures after all later revisions."""
    return rv.month_end_totals_as_known(read_revisions(spark, data_dir))


def store_trusted_copy(spark: SparkSession, data_dir: str, lake_dir: str) -> str:
    """Write the given trusted table into ``lake_dir`` as the stored, partitioned trusted table."""
    return write_trusted(read_trusted(spark, data_dir).select(*TRUSTED_COLUMNS), lake_dir)


def upsert_revisions_into_trusted(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Merge the newest revisions into the lake's trusted table and return it.

    A lake without a trusted table first gets a copy of trusted_daily.
    """
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    path = f"{lake_dir}/trusted"
    if not table_exists(spark, path):
        store_trusted_copy(spark, data_dir, lake_dir)
    return merge_into_trusted(spark, path, read_revisions(spark, data_dir))


def revision_impact_on_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days whose confirmed moving average changes once revisions are merged."""
    trusted = read_trusted(spark, data_dir)
    merged = rv.upsert_revisions(trusted, read_revisions(spark, data_dir)).drop("_changed", "_stored")
    m = SMOOTHED["quantidade_confirmados"]
    before = refined_rows(trusted).select(F.col("pais").alias("_pais"), F.col("data").alias("_data"), F.col(m).alias("before_confirmados"), F.lit(True).alias("_b"))
    after = refined_rows(merged).select("pais", "data", F.col(m).alias("after_confirmados"), F.lit(True).alias("_a"))
    same_day = F.col("_pais").eqNullSafe(F.col("pais")) & F.col("_data").eqNullSafe(F.col("data"))
    j = before.join(after, same_day, "full")
    differs = ~F.col("before_confirmados").eqNullSafe(F.col("after_confirmados")) | F.col("_a").isNull() | F.col("_b").isNull()
    return j.filter(differs).select(
        F.coalesce("pais", "_pais").alias("pais"),
        F.coalesce("data", "_data").alias("data"),
        "before_confirmados",
        "after_confirmados",
        (F.col("after_confirmados") - F.col("before_confirmados")).alias("change"),
    )


def refresh_refined(spark: SparkSession, refined_path: str, merged: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace the refined rows of the countries in ``changed`` and keep all others.

    ``merged`` holds the merged trusted rows of the changed countries. Rows of
    other countries are carried over as they are stored, and years without a
    changed country keep their files.
    """
    finish_replacement(spark, refined_path)
    kept = read_back(spark, refined_path, REFINED_COLUMNS).join(changed, "pais", "left_anti")
    fresh = refined_rows(merged).select(*REFINED_COLUMNS, F.lit(True).alias("_fresh"))
    rows = stage_rows(kept.withColumn("_fresh", F.lit(False)).unionByName(fresh), refined_path, REFINED_PARTITIONS)
    replace_partitions(rows.filter("_fresh").select(*REFINED_PARTITIONS).distinct(), refined_path)
    return read_back(spark, refined_path, REFINED_COLUMNS)


def incremental_refined_refresh(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Refresh the lake's refined table for the countries whose trusted rows the revisions change.

    A lake without a refined table first gets that of the unrevised rows.
    """
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    trusted, rev = read_trusted(spark, data_dir), read_revisions(spark, data_dir)
    refined_path = f"{lake_dir}/refined"
    if not table_exists(spark, refined_path):
        overwrite_table(refined_rows(trusted), refined_path, REFINED_PARTITIONS)
    changed = materialize(rv.upsert_revisions(trusted, rev).filter("_changed").select("pais").distinct())
    merged = rv.upsert_revisions(*(t.join(changed, "pais", "left_semi") for t in (trusted, rev)))
    return refresh_refined(spark, refined_path, merged.drop("_changed", "_stored"), changed)


# Reference SQL (DuckDB dialect, over views named after the tables) stating what
# the revision jobs return; the tests compare the Spark jobs with it.

KEYED_REVISIONS_CTE = """
keyed AS (
    SELECT DISTINCT * REPLACE (coalesce(estado, '') AS estado) FROM count_revisions WHERE pais IS NOT NULL
),
latest AS (
    SELECT pais, estado, data, report_id, reported_at, latitude, longitude,
           quantidade_confirmados, quantidade_mortes, quantidade_recuperados
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY pais, estado, data ORDER BY reported_at DESC, report_id DESC) = 1
)"""

LATEST_REVISIONS_SQL = "WITH" + KEYED_REVISIONS_CTE + "\nSELECT * FROM latest"

RESEND_REPORT_SQL = """
SELECT report_id, count(*) AS copies, any_value(pais) AS pais, any_value(estado) AS estado,
       any_value(data) AS data, any_value(reported_at) AS reported_at
FROM count_revisions GROUP BY report_id HAVING count(*) > 1"""

REVISION_CHANGE_LOG_SQL = (
    "WITH"
    + KEYED_REVISIONS_CTE
    + """
SELECT pais, estado, data,
       CAST(row_number() OVER w AS INTEGER) AS version, report_id, reported_at, quantidade_confirmados,
       quantidade_confirmados - lag(quantidade_confirmados) OVER w AS delta_confirmados
FROM keyed WINDOW w AS (PARTITION BY pais, estado, data ORDER BY reported_at, report_id)"""
)

REVISION_CONFLICTS_SQL = (
    "WITH"
    + KEYED_REVISIONS_CTE
    + """,
tied AS (SELECT * FROM keyed QUALIFY reported_at = max(reported_at) OVER (PARTITION BY pais, estado, data))
SELECT pais, estado, data, max(reported_at) AS reported_at, count(*) AS messages,
       list(report_id ORDER BY report_id) AS report_ids
FROM tied GROUP BY pais, estado, data
HAVING count(DISTINCT {'c': quantidade_confirmados, 'm': quantidade_mortes, 'r': quantidade_recuperados}) > 1"""
)

REVISION_LATENESS_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT * FROM count_revisions),
b AS (
    SELECT pais, floor((epoch_us(reported_at) - epoch_us(data)) / 86400000000) AS days FROM m
), k AS (
    SELECT pais, CASE WHEN days < 0 THEN '<0' WHEN days <= 1 THEN '0-1' WHEN days <= 7 THEN '2-7'
                      WHEN days <= 30 THEN '8-30' ELSE '31+' END AS bucket
    FROM b
), c AS (SELECT pais, bucket, count(*) AS messages FROM k GROUP BY ALL)
SELECT pais, bucket, messages, messages / sum(messages) OVER (PARTITION BY pais) AS share FROM c"""

MERGED_TRUSTED_CTE = (
    KEYED_REVISIONS_CTE
    + """,
stored AS (SELECT *, coalesce(estado, '') AS k_estado FROM trusted_daily),
merged AS (
    SELECT CASE WHEN t.pais IS NOT NULL THEN t.pais ELSE l.pais END AS pais,
           CASE WHEN t.pais IS NOT NULL THEN t.estado ELSE l.estado END AS estado,
           CASE WHEN t.pais IS NOT NULL THEN t.latitude ELSE l.latitude END AS latitude,
           CASE WHEN t.pais IS NOT NULL THEN t.longitude ELSE l.longitude END AS longitude,
           coalesce(t.data, l.data) AS data,
           CASE WHEN t.pais IS NOT NULL THEN coalesce(l.quantidade_confirmados, t.quantidade_confirmados) ELSE l.quantidade_confirmados END AS quantidade_confirmados,
           CASE WHEN t.pais IS NOT NULL THEN coalesce(l.quantidade_mortes, t.quantidade_mortes) ELSE l.quantidade_mortes END AS quantidade_mortes,
           CASE WHEN t.pais IS NOT NULL THEN coalesce(l.quantidade_recuperados, t.quantidade_recuperados) ELSE l.quantidade_recuperados END AS quantidade_recuperados,
           CASE WHEN t.pais IS NOT NULL THEN t.ano ELSE CAST(year(l.data) AS INTEGER) END AS ano,
           CASE WHEN t.pais IS NOT NULL THEN t.mes ELSE CAST(month(l.data) AS INTEGER) END AS mes
    FROM stored t FULL JOIN latest l ON t.pais = l.pais AND t.k_estado = l.estado AND t.data = l.data
)"""
)

UPSERT_REVISIONS_INTO_TRUSTED_SQL = "WITH" + MERGED_TRUSTED_CTE + "\nSELECT * FROM merged"


def _refined_of(table: str, name: str) -> str:
    return f"""
{name}_day AS (
    SELECT pais, data,
           CAST(sum(quantidade_confirmados) AS BIGINT) AS c, CAST(sum(quantidade_mortes) AS BIGINT) AS m,
           CAST(sum(quantidade_recuperados) AS BIGINT) AS r
    FROM {table} GROUP BY pais, data
),
{name} AS (
    SELECT pais, data,
           CAST(round(avg(c) OVER w) AS BIGINT) AS media_movel_confirmados,
           CAST(round(avg(m) OVER w) AS BIGINT) AS media_movel_mortes,
           CAST(round(avg(r) OVER w) AS BIGINT) AS media_movel_recuperados,
           CAST(year(data) AS INTEGER) AS ano
    FROM {name}_day WINDOW w AS (PARTITION BY pais ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""


INCREMENTAL_REFINED_REFRESH_SQL = (
    "WITH" + MERGED_TRUSTED_CTE + "," + _refined_of("merged", "after_refined") + "\nSELECT * FROM after_refined"
)

REVISION_IMPACT_ON_REFINED_SQL = (
    "WITH"
    + MERGED_TRUSTED_CTE
    + ","
    + _refined_of("trusted_daily", "before_refined")
    + ","
    + _refined_of("merged", "after_refined")
    + """
SELECT pais, data, b.media_movel_confirmados AS before_confirmados, a.media_movel_confirmados AS after_confirmados,
       a.media_movel_confirmados - b.media_movel_confirmados AS change
FROM before_refined b FULL JOIN after_refined a USING (pais, data)
WHERE b.media_movel_confirmados IS DISTINCT FROM a.media_movel_confirmados OR a.pais IS NULL OR b.pais IS NULL"""
)

MONTH_END_TOTALS_AS_KNOWN_SQL = """
WITH m AS (
    SELECT DISTINCT pais, coalesce(estado, '') AS estado, data, report_id, reported_at, quantidade_confirmados AS c
    FROM count_revisions WHERE pais IS NOT NULL AND quantidade_confirmados IS NOT NULL
), cuts AS (
    SELECT unnest(generate_series(date_trunc('month', min(data)) + INTERVAL 1 MONTH,
                                  date_trunc('month', max(data)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS corte FROM m
), known AS (
    SELECT corte, m.* FROM cuts JOIN m ON data < corte AND reported_at < corte
    QUALIFY row_number() OVER (PARTITION BY corte, pais, estado ORDER BY data DESC, reported_at DESC, report_id DESC) = 1
), newest AS (
    SELECT pais, estado, data, c AS final FROM m
    QUALIFY row_number() OVER (PARTITION BY pais, estado, data ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT pais, corte, count(*) AS locations, CAST(sum(c) AS BIGINT) AS total_conhecido, CAST(sum(final) AS BIGINT) AS total_final,
       CASE WHEN sum(c) > 0 THEN (sum(final) - sum(c)) / sum(c) END AS revisao
FROM known JOIN newest USING (pais, estado, data) GROUP BY pais, corte"""

STREAM_COUNTRY_DAILY_TOTALS_SQL = (
    "WITH"
    + KEYED_REVISIONS_CTE
    + """
SELECT pais, data, CAST(sum(quantidade_confirmados) AS BIGINT) AS quantidade_confirmados, count(*) AS locations
FROM latest GROUP BY pais, data"""
)

LATE_REVISION_SPLIT_SQL = """
WITH m AS (SELECT DISTINCT * FROM count_revisions)
SELECT report_id, pais, estado, data, reported_at,
       (epoch_us(reported_at) - epoch_us(data)) / 86400000000 AS lateness_days,
       (epoch_us(reported_at) - epoch_us(data)) / 86400000000 > 7 AS late
FROM m"""
