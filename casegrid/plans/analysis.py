"""Reports over the trusted table: each job reads ``trusted_daily`` from a folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.functions.scalar import blank_to_empty
from casegrid.operators import country, fits, growth, location
from casegrid.operators.quality import monthly_audit, refined_top_rows, trusted_rule_checks
from casegrid.operators.series import country_new_cases, refined_rows
from casegrid.plans.lake import report_trusted
from casegrid.sources.sinks import overwrite_table
from casegrid.sources.tables import read_trusted
from casegrid.sources.workspace import new_run_dir, stored

log = logging.getLogger(__name__)


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three running totals summed per country and day."""
    return country.country_daily_totals(read_trusted(spark, data_dir))


def country_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each count summed per country, year and month."""
    return country.country_monthly_totals(read_trusted(spark, data_dir))


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increments of each location's running totals."""
    return location.location_new_cases(read_trusted(spark, data_dir))


def country_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increments of each country's summed running totals."""
    return country_new_cases(read_trusted(spark, data_dir))


def weekly_new_case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week ratio of new confirmed cases per country."""
    return growth.weekly_new_case_growth(read_trusted(spark, data_dir))


def weekly_growth_unsplit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly growth ratio per country with the New Year week kept whole."""
    return growth.weekly_growth(read_trusted(spark, data_dir), split_years=False)


def daily_growth_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, each day's summed confirmed over the previous present day's."""
    return growth.daily_growth_ratio(read_trusted(spark, data_dir))


def growth_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly growth ratio labelled exponential, linear or declining."""
    weekly = growth.with_regime(growth.weekly_growth(read_trusted(spark, data_dir)))
    return weekly.select("pais", "ano", "semana", "R0_semanal", "regime")


def regime_change_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a country's growth regime changes."""
    return growth.regime_changes(growth.weekly_growth(read_trusted(spark, data_dir)))


def weekly_growth_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by weekly growth ratio within each week."""
    return growth.weekly_growth_rank(growth.weekly_growth(read_trusted(spark, data_dir)))


def weekly_mean_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly means of the rounded daily moving averages per country."""
    return growth.weekly_mean_moving_average(refined_rows(read_trusted(spark, data_dir)))


def compare_countries_weekly(
    spark: SparkSession, data_dir: str, countries: Sequence[str] | None = None
) -> DataFrame:
    """Weekly growth ratio and weekly mean confirmed moving average, stacked, for chosen countries."""
    chosen = list(countries) if countries is not None else None
    return growth.compare_countries_weekly(read_trusted(spark, data_dir), chosen)


def case_fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, deaths over confirmed on its latest day."""
    return country.case_fatality_ratio(read_trusted(spark, data_dir))


def country_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the day its confirmed moving average peaked."""
    return country.country_peak_day(refined_rows(read_trusted(spark, data_dir)))


def top_countries_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten countries with the most new confirmed cases."""
    return country.top_countries_per_month(read_trusted(spark, data_dir))


def province_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's share of its country's confirmed total that day."""
    return country.province_share(read_trusted(spark, data_dir))


def country_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the summed counts on its latest day."""
    return country.country_latest_snapshot(read_trusted(spark, data_dir))


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, days taken for the confirmed total to double up to its latest value."""
    return country.doubling_time(read_trusted(spark, data_dir))


def pivot_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's daily confirmed totals as one wide row."""
    return country.pivot_country_series(read_trusted(spark, data_dir))


def first_case_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, the first day with a positive confirmed count."""
    return location.first_case_day(read_trusted(spark, data_dir))


def country_month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month, running totals at month end and the monthly increase."""
    return country.country_month_end_totals(read_trusted(spark, data_dir))


def location_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving averages per location."""
    return location.location_moving_average(read_trusted(spark, data_dir))


def cumulative_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a location's running total falls."""
    return location.cumulative_decreases(read_trusted(spark, data_dir))


def moving_average_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country moving averages over seven calendar days."""
    return country.moving_average_7_days(read_trusted(spark, data_dir))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each location's span, gaps carrying the last known counts."""
    return location.fill_missing_days(read_trusted(spark, data_dir))


def location_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, how much of its reporting span has reports."""
    return location.location_completeness(read_trusted(spark, data_dir))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days inside each location's series."""
    return location.date_gaps(read_trusted(spark, data_dir))


def outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-days whose new cases far exceed the recent median."""
    return country.outlier_days(read_trusted(spark, data_dir))


def monotone_cumulative_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's confirmed running total repaired to the closest non-decreasing series."""
    return fits.monotone_cumulative_repair(read_trusted(spark, data_dir))


def loglinear_growth_fit(spark: SparkSession, data_dir: str, window: int = 28) -> DataFrame:
    """Per country, the fitted exponential growth rate and doubling time of recent totals."""
    return fits.loglinear_growth_fit(read_trusted(spark, data_dir), window)


def logistic_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, a logistic curve fitted to the confirmed running total."""
    return fits.logistic_curve_fit(read_trusted(spark, data_dir))


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, next week's new confirmed cases from the recent weekly trend."""
    return fits.weekly_forecast(read_trusted(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the weekly forecast on each country's last week."""
    return fits.forecast_backtest(read_trusted(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct locations per country (HyperLogLog++)."""
    t = read_trusted(spark, data_dir)
    loc = F.struct(blank_to_empty("estado"), "latitude", "longitude")
    return t.groupBy("pais").agg(F.approx_count_distinct(loc, rsd).alias("approx_locations"))


def approx_new_case_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per country, approximate median and 90th percentile of locations' daily new cases."""
    inc = location.location_new_cases(read_trusted(spark, data_dir)).filter(
        F.col("novos_confirmados").isNotNull()
    )
    q = F.percentile_approx("novos_confirmados", [0.5, 0.9], accuracy)
    agg = inc.groupBy("pais").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("pais", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def trusted_audit(
    spark: SparkSession, data_dir: str, pairs: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Monthly totals of (country, measure) pairs in the trusted table; all pairs when None.

    Also logs the table's schema and a 20-row preview by data, then pais.
    """
    trusted = read_trusted(spark, data_dir)
    report_trusted(trusted)
    return monthly_audit(trusted, pairs)


def refined_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest refined rows for each moving average; logs the refined schema."""
    refined = stored(refined_rows(read_trusted(spark, data_dir)), "refined")  # read once for each measure
    log.info("refined schema: %s", refined.schema.simpleString())
    return refined_top_rows(refined)


def trusted_rule_violations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine trusted rows that break basic rules; write violations and clean rows.

    Returns the violations read back from the quarantine table.
    """
    out_dir = out_dir or new_run_dir(spark, "trusted-rules")
    violations, clean = trusted_rule_checks(read_trusted(spark, data_dir))
    overwrite_table(violations, f"{out_dir}/quarantine")
    overwrite_table(clean, f"{out_dir}/trusted_clean", ("ano", "mes"))
    return spark.read.parquet(f"{out_dir}/quarantine").select(*violations.columns)


# Reference SQL (DuckDB dialect, over views named after the tables) stating what
# each report returns; the tests compare the Spark jobs with it.

_COUNTRY_DAY = """
country_day AS (
    SELECT pais, data,
           CAST(sum(quantidade_confirmados) AS BIGINT) AS quantidade_confirmados,
           CAST(sum(quantidade_mortes) AS BIGINT) AS quantidade_mortes,
           CAST(sum(quantidade_recuperados) AS BIGINT) AS quantidade_recuperados
    FROM trusted_daily GROUP BY pais, data
)"""

_LOCATION_DAY = """
distinct_rows AS (SELECT DISTINCT * FROM trusted_daily),
location_day AS (
    SELECT pais, coalesce(estado, '') AS estado, latitude, longitude, data,
           CAST(sum(quantidade_confirmados) AS BIGINT) AS quantidade_confirmados,
           CAST(sum(quantidade_mortes) AS BIGINT) AS quantidade_mortes,
           CAST(sum(quantidade_recuperados) AS BIGINT) AS quantidade_recuperados
    FROM distinct_rows GROUP BY pais, coalesce(estado, ''), latitude, longitude, data
)"""

_REFINED = (
    "WITH"
    + _COUNTRY_DAY
    + """,
refined AS (
    SELECT pais, data,
           CAST(round(avg(quantidade_confirmados) OVER w) AS BIGINT) AS media_movel_confirmados,
           CAST(round(avg(quantidade_mortes) OVER w) AS BIGINT) AS media_movel_mortes,
           CAST(round(avg(quantidade_recuperados) OVER w) AS BIGINT) AS media_movel_recuperados,
           CAST(year(data) AS INTEGER) AS ano
    FROM country_day
    WINDOW w AS (PARTITION BY pais ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""
)

_WEEKLY = """
weekly AS (
    SELECT pais, CAST(year(data) AS INTEGER) AS ano, date_trunc('week', data) AS semana,
           CAST(sum(quantidade_confirmados) AS BIGINT) AS casos_semana
    FROM trusted_daily GROUP BY ALL
),
growth AS (
    SELECT pais, semana, casos_semana,
           lag(casos_semana) OVER (PARTITION BY pais, ano ORDER BY semana) AS casos_semana_anterior,
           ano
    FROM weekly
),
ratio AS (
    SELECT pais, semana, casos_semana, casos_semana_anterior,
           CASE WHEN casos_semana_anterior > 0 AND casos_semana IS NOT NULL
                THEN casos_semana / casos_semana_anterior END AS "R0_semanal",
           ano
    FROM growth
)"""

_COUNTRY_NEW = (
    _COUNTRY_DAY
    + """,
country_new AS (
    SELECT pais, data,
           quantidade_confirmados - lag(quantidade_confirmados) OVER w AS novos_confirmados,
           quantidade_mortes - lag(quantidade_mortes) OVER w AS novos_mortes,
           quantidade_recuperados - lag(quantidade_recuperados) OVER w AS novos_recuperados
    FROM country_day WINDOW w AS (PARTITION BY pais ORDER BY data)
)"""
)

COUNTRY_DAILY_TOTALS_SQL = (
    "WITH" + _COUNTRY_DAY + """
SELECT pais, data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
       quantidade_confirmados, quantidade_mortes, quantidade_recuperados
FROM country_day"""
)

COUNTRY_MONTHLY_TOTALS_SQL = """
SELECT pais, ano, mes,
       CAST(sum(quantidade_confirmados) AS BIGINT) AS quantidade_confirmados,
       CAST(sum(quantidade_mortes) AS BIGINT) AS quantidade_mortes,
       CAST(sum(quantidade_recuperados) AS BIGINT) AS quantidade_recuperados
FROM trusted_daily GROUP BY pais, ano, mes"""

REFINED_SQL = _REFINED + "\nSELECT * FROM refined"

WEEKLY_GROWTH_SQL = "WITH" + _WEEKLY + "\nSELECT * FROM ratio"

WEEKLY_GROWTH_UNSPLIT_SQL = """
WITH weekly AS (
    SELECT pais, date_trunc('week', data) AS semana,
           CAST(sum(quantidade_confirmados) AS BIGINT) AS casos_semana
    FROM trusted_daily GROUP BY ALL
), g AS (
    SELECT *, lag(casos_semana) OVER (PARTITION BY pais ORDER BY semana) AS casos_semana_anterior
    FROM weekly
)
SELECT pais, semana, casos_semana, casos_semana_anterior,
       CASE WHEN casos_semana_anterior > 0 AND casos_semana IS NOT NULL
            THEN casos_semana / casos_semana_anterior END AS "R0_semanal"
FROM g"""

GROWTH_REGIME_SQL = (
    "WITH"
    + _WEEKLY
    + """
SELECT pais, ano, semana, "R0_semanal",
       CASE WHEN "R0_semanal" > 1 THEN 'exponential' WHEN "R0_semanal" = 1 THEN 'linear'
            WHEN "R0_semanal" < 1 THEN 'declining' END AS regime
FROM ratio"""
)

REGIME_CHANGE_WEEKS_SQL = (
    "WITH"
    + _WEEKLY
    + """,
labelled AS (
    SELECT pais, ano, semana,
           CASE WHEN "R0_semanal" > 1 THEN 'exponential' WHEN "R0_semanal" = 1 THEN 'linear'
                WHEN "R0_semanal" < 1 THEN 'declining' END AS regime
    FROM ratio
), prev AS (
    SELECT *, lag(regime) OVER (PARTITION BY pais, ano ORDER BY semana) AS regime_anterior
    FROM labelled WHERE regime IS NOT NULL
)
SELECT pais, ano, semana, regime, regime_anterior FROM prev
WHERE regime_anterior IS NOT NULL AND regime <> regime_anterior"""
)

WEEKLY_GROWTH_RANK_SQL = (
    "WITH"
    + _WEEKLY
    + """
SELECT ano, semana, pais, "R0_semanal",
       CAST(rank() OVER (PARTITION BY ano, semana ORDER BY "R0_semanal" DESC) AS INTEGER) AS rank
FROM ratio WHERE "R0_semanal" IS NOT NULL"""
)

DAILY_GROWTH_RATIO_SQL = (
    "WITH"
    + _COUNTRY_DAY
    + """,
g AS (
    SELECT pais, data, quantidade_confirmados AS casos_dia,
           lag(quantidade_confirmados) OVER (PARTITION BY pais ORDER BY data) AS casos_dia_anterior
    FROM country_day
)
SELECT pais, data, casos_dia, casos_dia_anterior,
       CASE WHEN casos_dia_anterior > 0 AND casos_dia IS NOT NULL
            THEN casos_dia / casos_dia_anterior END AS razao
FROM g"""
)

COUNTRY_DAILY_NEW_CASES_SQL = "WITH" + _COUNTRY_NEW + "\nSELECT * FROM country_new"

DAILY_NEW_CASES_SQL = (
    "WITH"
    + _LOCATION_DAY
    + """
SELECT pais, estado, latitude, longitude, data,
       quantidade_confirmados - lag(quantidade_confirmados) OVER w AS novos_confirmados,
       quantidade_mortes - lag(quantidade_mortes) OVER w AS novos_mortes,
       quantidade_recuperados - lag(quantidade_recuperados) OVER w AS novos_recuperados
FROM location_day
WINDOW w AS (PARTITION BY pais, estado, latitude, longitude ORDER BY data)"""
)

WEEKLY_NEW_CASE_GROWTH_SQL = (
    "WITH"
    + _COUNTRY_NEW
    + """,
wk AS (
    SELECT pais, date_trunc('week', data) AS semana, CAST(sum(novos_confirmados) AS BIGINT) AS novos_semana
    FROM country_new GROUP BY ALL
), g AS (
    SELECT *, lag(novos_semana) OVER (PARTITION BY pais ORDER BY semana) AS novos_semana_anterior FROM wk
)
SELECT pais, semana, novos_semana, novos_semana_anterior,
       CASE WHEN novos_semana_anterior > 0 AND novos_semana IS NOT NULL
            THEN novos_semana / novos_semana_anterior END AS razao
FROM g"""
)

CASE_FATALITY_RATIO_SQL = (
    "WITH"
    + _COUNTRY_DAY
    + """
SELECT pais, data, quantidade_confirmados AS confirmados, quantidade_mortes AS mortes,
       CASE WHEN quantidade_confirmados > 0 AND quantidade_mortes IS NOT NULL
            THEN quantidade_mortes / quantidade_confirmados END AS ratio
FROM country_day
QUALIFY row_number() OVER (PARTITION BY pais ORDER BY data DESC) = 1"""
)

COUNTRY_PEAK_DAY_SQL = (
    _REFINED
    + """
SELECT pais,
       CASE WHEN media_movel_confirmados IS NOT NULL THEN data END AS data,
       media_movel_confirmados
FROM refined
QUALIFY row_number() OVER (PARTITION BY pais ORDER BY media_movel_confirmados DESC NULLS LAST, data) = 1"""
)

TOP_COUNTRIES_PER_MONTH_SQL = (
    "WITH"
    + _COUNTRY_NEW
    + """,
monthly AS (
    SELECT pais, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
           CAST(sum(novos_confirmados) AS BIGINT) AS novos_confirmados
    FROM country_new GROUP BY ALL
), ranked AS (
    SELECT ano, mes,
           CAST(row_number() OVER (PARTITION BY ano, mes ORDER BY novos_confirmados DESC, pais) AS INTEGER) AS rank,
           pais, novos_confirmados
    FROM monthly WHERE novos_confirmados IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10"""
)

PROVINCE_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM trusted_daily),
t AS (
    SELECT pais, estado, latitude, longitude, data, quantidade_confirmados,
           CAST(sum(quantidade_confirmados) OVER (PARTITION BY pais, data) AS BIGINT) AS total_pais
    FROM d
)
SELECT *, CASE WHEN total_pais > 0 AND quantidade_confirmados IS NOT NULL
               THEN quantidade_confirmados / total_pais END AS share
FROM t"""

COUNTRY_LATEST_SNAPSHOT_SQL = """
WITH d AS (
    SELECT pais, data,
           CAST(sum(quantidade_confirmados) AS BIGINT) AS quantidade_confirmados,
           CAST(sum(quantidade_mortes) AS BIGINT) AS quantidade_mortes,
           CAST(sum(quantidade_recuperados) AS BIGINT) AS quantidade_recuperados,
           count(*) AS rows
    FROM trusted_daily GROUP BY pais, data
)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY pais ORDER BY data DESC) = 1"""

DOUBLING_TIME_SQL = (
    "WITH"
    + _COUNTRY_DAY
    + """,
nn AS (SELECT pais, data, quantidade_confirmados AS c FROM country_day WHERE quantidade_confirmados IS NOT NULL),
latest AS (SELECT * FROM nn QUALIFY row_number() OVER (PARTITION BY pais ORDER BY data DESC) = 1),
half AS (
    SELECT l.pais, max(n.data) AS data_metade
    FROM latest l JOIN nn n ON n.pais = l.pais AND n.data < l.data AND 2 * n.c <= l.c AND l.c > 0
    GROUP BY l.pais
)
SELECT l.pais, l.data, l.c AS confirmados, h.data_metade,
       CAST(date_diff('day', h.data_metade, l.data) AS INTEGER) AS doubling_days
FROM latest l LEFT JOIN half h USING (pais)"""
)

FIRST_CASE_DAY_SQL = """
WITH k AS (SELECT pais, coalesce(estado, '') AS estado, latitude, longitude, data, quantidade_confirmados FROM trusted_daily),
f AS (
    SELECT pais, estado, latitude, longitude, min(data) AS first_day
    FROM k WHERE quantidade_confirmados > 0 GROUP BY ALL
),
v AS (
    SELECT k.pais, k.estado, k.latitude, k.longitude, max(k.quantidade_confirmados) AS first_value
    FROM k JOIN f ON k.pais = f.pais AND k.estado = f.estado
         AND k.latitude IS NOT DISTINCT FROM f.latitude AND k.longitude IS NOT DISTINCT FROM f.longitude
         AND k.data = f.first_day AND k.quantidade_confirmados > 0
    GROUP BY ALL
),
n AS (SELECT pais, estado, latitude, longitude, count(DISTINCT data) AS days_reported FROM k GROUP BY ALL)
SELECT n.pais, n.estado, n.latitude, n.longitude, f.first_day, v.first_value, n.days_reported
FROM n
LEFT JOIN f ON n.pais = f.pais AND n.estado = f.estado
     AND n.latitude IS NOT DISTINCT FROM f.latitude AND n.longitude IS NOT DISTINCT FROM f.longitude
LEFT JOIN v ON n.pais = v.pais AND n.estado = v.estado
     AND n.latitude IS NOT DISTINCT FROM v.latitude AND n.longitude IS NOT DISTINCT FROM v.longitude"""

COUNTRY_MONTH_END_TOTALS_SQL = (
    "WITH"
    + _COUNTRY_DAY
    + """,
m AS (
    SELECT pais, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes, data AS last_day,
           quantidade_confirmados AS total_confirmados, quantidade_mortes AS total_mortes,
           quantidade_recuperados AS total_recuperados
    FROM country_day
    QUALIFY row_number() OVER (PARTITION BY pais, year(data), month(data) ORDER BY data DESC) = 1
)
SELECT *, total_confirmados - lag(total_confirmados) OVER (PARTITION BY pais ORDER BY ano, mes) AS aumento_confirmados
FROM m"""
)

LOCATION_MOVING_AVERAGE_SQL = (
    "WITH"
    + _LOCATION_DAY
    + """
SELECT pais, estado, latitude, longitude, data,
       CAST(round(avg(quantidade_confirmados) OVER w) AS BIGINT) AS media_movel_confirmados,
       CAST(round(avg(quantidade_mortes) OVER w) AS BIGINT) AS media_movel_mortes,
       CAST(round(avg(quantidade_recuperados) OVER w) AS BIGINT) AS media_movel_recuperados
FROM location_day
WINDOW w AS (PARTITION BY pais, estado, latitude, longitude ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""
)

MOVING_AVERAGE_7_DAYS_SQL = (
    "WITH"
    + _COUNTRY_DAY
    + """
SELECT pais, data,
       CAST(round(avg(quantidade_confirmados) OVER w) AS BIGINT) AS media_movel_confirmados,
       CAST(round(avg(quantidade_mortes) OVER w) AS BIGINT) AS media_movel_mortes,
       CAST(round(avg(quantidade_recuperados) OVER w) AS BIGINT) AS media_movel_recuperados,
       CAST(year(data) AS INTEGER) AS ano
FROM country_day
WINDOW w AS (PARTITION BY pais ORDER BY data RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
)

DATE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT pais, coalesce(estado, '') AS estado, latitude, longitude, data FROM trusted_daily),
n AS (
    SELECT *, lead(data) OVER (PARTITION BY pais, estado, latitude, longitude ORDER BY data) AS nxt FROM d
)
SELECT pais, estado, latitude, longitude, data + INTERVAL 1 DAY AS gap_start, nxt - INTERVAL 1 DAY AS gap_end,
       CAST(date_diff('day', data, nxt) - 1 AS INTEGER) AS missing_days
FROM n WHERE date_diff('day', data, nxt) > 1"""

CUMULATIVE_DECREASES_SQL = (
    "WITH"
    + _LOCATION_DAY
    + """,
p AS (
    SELECT *, lag(quantidade_confirmados) OVER w AS pc, lag(quantidade_mortes) OVER w AS pm,
           lag(quantidade_recuperados) OVER w AS pr
    FROM location_day WINDOW w AS (PARTITION BY pais, estado, latitude, longitude ORDER BY data)
), s AS (
    SELECT pais, estado, latitude, longitude, data, 'quantidade_confirmados' AS measure, pc AS previous_value, quantidade_confirmados AS value FROM p
    UNION ALL
    SELECT pais, estado, latitude, longitude, data, 'quantidade_mortes', pm, quantidade_mortes FROM p
    UNION ALL
    SELECT pais, estado, latitude, longitude, data, 'quantidade_recuperados', pr, quantidade_recuperados FROM p
)
SELECT *, previous_value - value AS decrease FROM s WHERE value < previous_value"""
)

FILL_MISSING_DAYS_SQL = (
    "WITH"
    + _LOCATION_DAY
    + """,
n AS (
    SELECT *, lead(data) OVER (PARTITION BY pais, estado, latitude, longitude ORDER BY data) AS nxt FROM location_day
), g AS (
    SELECT n.*, unnest(generate_series(data, coalesce(nxt - INTERVAL 1 DAY, data), INTERVAL 1 DAY)) AS day
    FROM n
)
SELECT pais, estado, latitude, longitude, day AS data, quantidade_confirmados, quantidade_mortes,
       quantidade_recuperados, CAST(year(day) AS INTEGER) AS ano, CAST(month(day) AS INTEGER) AS mes,
       day <> data AS preenchido
FROM g"""
)

WEEKLY_MEAN_MOVING_AVERAGE_SQL = (
    _REFINED
    + """
SELECT pais, date_trunc('week', data) AS semana,
       avg(media_movel_confirmados) AS media_confirmados, avg(media_movel_mortes) AS media_mortes,
       avg(media_movel_recuperados) AS media_recuperados
FROM refined GROUP BY ALL"""
)

REFINED_AUDIT_SQL = (
    _REFINED
    + """,
s AS (
    SELECT 'media_movel_confirmados' AS measure, pais, data, media_movel_confirmados AS value FROM refined
    UNION ALL SELECT 'media_movel_mortes', pais, data, media_movel_mortes FROM refined
    UNION ALL SELECT 'media_movel_recuperados', pais, data, media_movel_recuperados FROM refined
), r AS (
    SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, pais, data) AS INTEGER) AS rank,
           pais, data, value
    FROM s WHERE value IS NOT NULL
)
SELECT * FROM r WHERE rank <= 20"""
)

TRUSTED_AUDIT_SQL = """
WITH s AS (
    SELECT pais, 'quantidade_confirmados' AS measure, ano, mes, quantidade_confirmados AS v FROM trusted_daily
    UNION ALL SELECT pais, 'quantidade_mortes', ano, mes, quantidade_mortes FROM trusted_daily
    UNION ALL SELECT pais, 'quantidade_recuperados', ano, mes, quantidade_recuperados FROM trusted_daily
)
SELECT pais, measure, ano, mes, CAST(sum(v) AS BIGINT) AS total FROM s GROUP BY ALL"""

COMPARE_COUNTRIES_WEEKLY_SQL = (
    _REFINED
    + ","
    + _WEEKLY
    + """
SELECT 'R0_semanal' AS series, pais, ano, semana, "R0_semanal" AS value FROM ratio
UNION ALL
SELECT 'media_movel_confirmados', pais, CAST(NULL AS INTEGER), date_trunc('week', data), avg(media_movel_confirmados)
FROM refined GROUP BY pais, date_trunc('week', data)"""
)

LOGLINEAR_GROWTH_FIT_SQL = (
    "WITH"
    + _COUNTRY_DAY
    + """,
r AS (
    SELECT pais, data, quantidade_confirmados AS c FROM country_day WHERE quantidade_confirmados > 0
    QUALIFY row_number() OVER (PARTITION BY pais ORDER BY data DESC) <= 28
), f AS (
    SELECT pais, CAST(count(*) AS INTEGER) AS days_used,
           regr_slope(ln(c), CAST(date_diff('day', TIMESTAMPTZ '1970-01-01 00:00:00+00', data) AS DOUBLE)) AS growth_rate
    FROM r GROUP BY pais
)
SELECT *, CASE WHEN growth_rate > 0 THEN ln(2) / growth_rate END AS doubling_days FROM f"""
)

OUTLIER_DAYS_SQL = (
    "WITH"
    + _COUNTRY_NEW
    + """,
b AS (
    SELECT pais, data, novos_confirmados,
           median(novos_confirmados) OVER w AS baseline, count(novos_confirmados) OVER w AS n
    FROM country_new WINDOW w AS (PARTITION BY pais ORDER BY data ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT pais, data, novos_confirmados, CAST(baseline AS DOUBLE) AS baseline FROM b
WHERE novos_confirmados IS NOT NULL AND n >= 7 AND baseline > 0 AND novos_confirmados > 5 * baseline"""
)

LOCATION_COMPLETENESS_SQL = """
WITH d AS (SELECT DISTINCT pais, coalesce(estado, '') AS estado, latitude, longitude, data FROM trusted_daily)
SELECT pais, estado, latitude, longitude, min(data) AS first_day, max(data) AS last_day, count(*) AS days_present,
       CAST(date_diff('day', min(data), max(data)) + 1 AS INTEGER) AS span_days,
       count(*) / (date_diff('day', min(data), max(data)) + 1) AS completeness
FROM d GROUP BY pais, estado, latitude, longitude"""

TRUSTED_RULE_VIOLATIONS_SQL = """
WITH c AS (SELECT pais, estado, latitude, longitude, data, quantidade_confirmados, quantidade_mortes,
                  quantidade_recuperados, ano, mes, count(*) AS n FROM trusted_daily GROUP BY ALL),
rules AS (
    SELECT 'empty_country' AS rule, * FROM c WHERE pais IS NULL OR pais = ''
    UNION ALL SELECT 'null_day', * FROM c WHERE data IS NULL
    UNION ALL SELECT 'calendar_mismatch', * FROM c
        WHERE ano IS NULL OR mes IS NULL OR coalesce(ano <> year(data) OR mes <> month(data), false)
    UNION ALL SELECT 'negative_count', * FROM c
        WHERE coalesce(quantidade_confirmados < 0, false) OR coalesce(quantidade_mortes < 0, false)
           OR coalesce(quantidade_recuperados < 0, false)
    UNION ALL SELECT 'repeated_row', * REPLACE (n - 1 AS n) FROM c WHERE n > 1
)
SELECT rule, pais, estado, latitude, longitude, data, quantidade_confirmados, quantidade_mortes,
       quantidade_recuperados, ano, mes
FROM rules, range(n) AS copies(i)"""
