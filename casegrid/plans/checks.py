"""Checks of the wide sources and of what the trusted build keeps from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.operators import quality, unmatched
from casegrid.operators.align import TRUSTED_COLUMNS, align_anchored, align_outer
from casegrid.operators.reshape import melt_measure_raw as melt_raw
from casegrid.operators.reshape import parse_day_header
from casegrid.operators.reshape import unpivot_measure as unpivot
from casegrid.plans.lake import TRUSTED_ROWS_CTE, cells_sql, read_back, read_sources
from casegrid.sources.sinks import overwrite_table
from casegrid.sources.tables import MEASURE_TABLES, WIDE_ID_COLUMNS, read_trusted, read_wide
from casegrid.sources.workspace import new_run_dir


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(MEASURE_TABLES, read_sources(spark, data_dir)))


def unpivot_measure(spark: SparkSession, data_dir: str, table: str = "confirmed") -> DataFrame:
    """One deduplicated value per location and day of one wide table."""
    return unpivot(read_wide(spark, data_dir, table))


def melt_measure_raw(spark: SparkSession, data_dir: str, table: str = "confirmed") -> DataFrame:
    """One row per cell of one wide table, repeated rows and NULL cells kept."""
    return melt_raw(read_wide(spark, data_dir, table))


def align_measures_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three measures aligned on (pais, estado, data), keeping keys from every table."""
    return align_outer(*read_sources(spark, data_dir))


def reconcile_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per country and measure: raw wide cells against the trusted rows."""
    sources = _sources(spark, data_dir)
    return quality.reconcile_monthly_totals(sources, align_anchored(*sources.values()))


def unpivot_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals per measure of the wide cells, their long form and the trusted column."""
    sources = _sources(spark, data_dir)
    return quality.unpivot_checksum(sources, align_anchored(*sources.values()))


def verify_stored_trusted(spark: SparkSession, data_dir: str, trusted_path: str | None = None) -> DataFrame:
    """Per month, whether the stored trusted table holds exactly the rows that its sources give.

    The table is read as stored: at ``trusted_path``, or ``trusted_daily`` beside the sources.
    """
    stored = read_back(spark, trusted_path, TRUSTED_COLUMNS) if trusted_path else read_trusted(spark, data_dir)
    return unmatched.compare_by_month(align_anchored(*read_sources(spark, data_dir)), stored)


def country_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cases per country and day, with the deaths and recoveries of provinces that confirmed lacks."""
    return unmatched.country_active_cases(*read_sources(spark, data_dir))


def match_unlinked_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why deaths and recovered places miss the trusted table, and which confirmed place each probably is."""
    return unmatched.match_unlinked_locations(*read_sources(spark, data_dir))


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country/province pairs whose underscore-joined keys collide."""
    return quality.composite_key_collisions(_sources(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations listed more than once in a wide table."""
    return quality.conflicting_duplicates(_sources(spark, data_dir))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables report each location and whether it reaches trusted."""
    return quality.location_coverage(_sources(spark, data_dir))


def day_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every non-identifier column of the wide tables names a valid day.

    The headers are the tables' schemas, read without scanning any data.
    """
    rows: list[tuple[str, str, dt.date | None, bool]] = []
    for name, df in _sources(spark, data_dir).items():
        for column in df.columns:
            if column in WIDE_ID_COLUMNS:
                continue
            day = parse_day_header(column)
            rows.append((name, column, day, day is not None))
    schema = "source string, column_name string, parsed date, valid boolean"
    return spark.createDataFrame(rows, schema)


def quarantine_dropped_cells(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write every raw cell the trusted build drops, with its reason, beside trusted; return it."""
    lake_dir = lake_dir or new_run_dir(spark, "lake")
    path = f"{lake_dir}/quarantine/dropped_cells"
    cells = quality.dropped_cells(_sources(spark, data_dir))
    overwrite_table(cells, path, ("source",))
    # Clean sources leave no file to take a schema from.
    return spark.read.schema(cells.schema).parquet(path).select(*quality.DROPPED_COLUMNS)


def source_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three wide tables (every row, repeated rows included)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("source"), "rows")
        for n, df in _sources(spark, data_dir).items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# Reference SQL (DuckDB dialect, over views named after the tables) stating what
# the checks return; the tests compare the Spark jobs with it.

UNPIVOT_MEASURE_SQL = f"""
WITH c AS ({cells_sql("confirmed", True)})
SELECT pais, estado, latitude, longitude, data, CAST(year(data) AS INTEGER) AS ano,
       CAST(month(data) AS INTEGER) AS mes, v AS value
FROM c"""

MELT_MEASURE_RAW_SQL = """
SELECT country_region AS pais, province_state AS estado, lat AS latitude, lon AS longitude,
       timezone('UTC', strptime(day, 'd_%Y_%m_%d')) AS data,
       CAST(year(strptime(day, 'd_%Y_%m_%d')) AS INTEGER) AS ano,
       CAST(month(strptime(day, 'd_%Y_%m_%d')) AS INTEGER) AS mes, v AS value
FROM (SELECT * FROM confirmed UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_'))))"""

ALIGN_MEASURES_OUTER_SQL = f"""
WITH c AS ({cells_sql("confirmed", True)}),
d AS ({cells_sql("deaths", True)}),
r AS ({cells_sql("recovered", True)})
SELECT pais, estado, data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
       c.v AS quantidade_confirmados, d.v AS quantidade_mortes, r.v AS quantidade_recuperados
FROM (SELECT pais, estado, data, v FROM c) c
FULL JOIN (SELECT pais, estado, data, v FROM d) d USING (pais, estado, data)
FULL JOIN (SELECT pais, estado, data, v FROM r) r USING (pais, estado, data)"""


def _raw_monthly(table: str) -> str:
    return f"""
    SELECT '{table}' AS measure, country_region AS pais,
           CAST(year(strptime(day, 'd_%Y_%m_%d')) AS INTEGER) AS ano,
           CAST(month(strptime(day, 'd_%Y_%m_%d')) AS INTEGER) AS mes,
           CAST(sum(v) AS BIGINT) AS source_total
    FROM (SELECT * FROM {table} UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_'))))
    GROUP BY ALL"""


RECONCILE_MONTHLY_TOTALS_SQL = (
    "WITH"
    + TRUSTED_ROWS_CTE
    + f""",
s AS ({_raw_monthly("confirmed")} UNION ALL {_raw_monthly("deaths")} UNION ALL {_raw_monthly("recovered")}),
t AS (
    SELECT 'confirmed' AS measure, pais, ano, mes, CAST(sum(quantidade_confirmados) AS BIGINT) AS trusted_total FROM trusted_rows GROUP BY ALL
    UNION ALL SELECT 'deaths', pais, ano, mes, CAST(sum(quantidade_mortes) AS BIGINT) FROM trusted_rows GROUP BY ALL
    UNION ALL SELECT 'recovered', pais, ano, mes, CAST(sum(quantidade_recuperados) AS BIGINT) FROM trusted_rows GROUP BY ALL
)
SELECT coalesce(s.measure, t.measure) AS measure,
       CASE WHEN s.measure IS NOT NULL THEN s.pais ELSE t.pais END AS pais,
       coalesce(s.ano, t.ano) AS ano, coalesce(s.mes, t.mes) AS mes, s.source_total, t.trusted_total,
       s.measure IS NOT NULL AND t.measure IS NOT NULL AND s.source_total IS NOT DISTINCT FROM t.trusted_total AS matches
FROM s FULL JOIN t ON s.measure = t.measure AND s.pais IS NOT DISTINCT FROM t.pais AND s.ano = t.ano AND s.mes = t.mes"""
)


def _raw_checksum(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS measure, count(*) AS cells, CAST(coalesce(sum(coalesce(v, 0)), 0) AS BIGINT) AS raw_sum,
           CAST(coalesce(sum(coalesce(v, 0)), 0) AS BIGINT) AS melted_sum,
           (SELECT CAST(coalesce(sum(coalesce({column}, 0)), 0) AS BIGINT) FROM trusted_rows) AS trusted_sum,
           true AS melt_matches
    FROM (SELECT * FROM {table} UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_'))))"""


UNPIVOT_CHECKSUM_SQL = (
    "WITH"
    + TRUSTED_ROWS_CTE
    + "\n"
    + " UNION ALL ".join(
        _raw_checksum(t, c)
        for t, c in (
            ("confirmed", "quantidade_confirmados"),
            ("deaths", "quantidade_mortes"),
            ("recovered", "quantidade_recuperados"),
        )
    )
)

_PAIRS = """
pairs AS (
    SELECT DISTINCT coalesce(country_region, '') AS pais, coalesce(province_state, '') AS estado, 'confirmed' AS src FROM confirmed
    UNION ALL SELECT DISTINCT coalesce(country_region, ''), coalesce(province_state, ''), 'deaths' FROM deaths
    UNION ALL SELECT DISTINCT coalesce(country_region, ''), coalesce(province_state, ''), 'recovered' FROM recovered
)"""

COMPOSITE_KEY_COLLISIONS_SQL = (
    "WITH"
    + _PAIRS
    + """,
k AS (SELECT DISTINCT pais, estado, pais || '_' || estado AS composite_key FROM pairs)
SELECT composite_key, pais, estado FROM k
QUALIFY count(*) OVER (PARTITION BY composite_key) > 1"""
)

LOCATION_COVERAGE_SQL = (
    "WITH"
    + _PAIRS
    + """
SELECT pais, estado, bool_or(src = 'confirmed') AS in_confirmed, bool_or(src = 'deaths') AS in_deaths,
       bool_or(src = 'recovered') AS in_recovered, bool_or(src = 'confirmed') AND pais <> '' AS reaches_trusted
FROM pairs GROUP BY pais, estado"""
)


def _dups(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, country_region AS pais, province_state AS estado, count(*) AS rows,
           count(DISTINCT {{'lat': lat, 'lon': lon}}) AS coordinate_pairs, count(DISTINCT t) = 1 AS identical
    FROM {table} t GROUP BY country_region, province_state HAVING count(*) > 1"""


CONFLICTING_DUPLICATES_SQL = " UNION ALL ".join(_dups(t) for t in ("confirmed", "deaths", "recovered"))

DAY_HEADER_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{t}' AS source, column_name, CAST(try_strptime(column_name, 'd_%Y_%m_%d') AS DATE) AS parsed,
           try_strptime(column_name, 'd_%Y_%m_%d') IS NOT NULL AS valid
    FROM (DESCRIBE {t})
    WHERE column_name NOT IN ('province_state', 'country_region', 'lat', 'lon')"""
    for t in ("confirmed", "deaths", "recovered")
)


def _raw_cells(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, country_region AS pais, coalesce(province_state, '') AS estado, lat AS latitude,
           lon AS longitude, timezone('UTC', strptime(day, 'd_%Y_%m_%d')) AS data, v AS value
    FROM (SELECT * FROM {table} UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_'))))"""


QUARANTINE_DROPPED_CELLS_SQL = f"""
WITH cells AS ({_raw_cells("confirmed")} UNION ALL {_raw_cells("deaths")} UNION ALL {_raw_cells("recovered")}),
no_country AS (SELECT * FROM cells WHERE source = 'confirmed' AND (pais IS NULL OR pais = '')),
rest AS (SELECT * FROM cells WHERE NOT (source = 'confirmed' AND (pais IS NULL OR pais = ''))),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, pais, estado, latitude, longitude, data
                                 ORDER BY value DESC NULLS LAST) AS rn
    FROM rest
),
kept AS (SELECT * FROM ranked WHERE rn = 1),
anchor AS (SELECT DISTINCT pais, estado, data FROM kept WHERE source = 'confirmed')
SELECT source, 'no_country' AS reason, pais, estado, latitude, longitude, data, value FROM no_country
UNION ALL
SELECT source, 'duplicate', pais, estado, latitude, longitude, data, value FROM ranked WHERE rn > 1
UNION ALL
SELECT k.source, 'unmatched', k.pais, k.estado, k.latitude, k.longitude, k.data, k.value FROM kept k
WHERE k.source <> 'confirmed'
  AND NOT EXISTS (SELECT 1 FROM anchor a WHERE a.pais = k.pais AND a.estado = k.estado AND a.data = k.data)"""
