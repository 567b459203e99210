"""Approximate aggregates within their stated error, plan shape, and time-zone independence."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from casegrid.operators import relational
from casegrid.operators.align import align_anchored
from casegrid.operators.quality import trusted_rule_checks
from casegrid.operators.relational import nearly_unique_sums
from casegrid.operators.series import location_daily
from casegrid.operators.unmatched import compare_by_month, country_active_cases
from casegrid.plans import analysis as A
from casegrid.plans import revisions as R
from casegrid.plans.epidemics import effective_reproduction_number, epidemic_waves
from casegrid.plans.lake import build_trusted, read_sources, restrict_days
from casegrid.plans.published import country_situation_report
from casegrid.sources.tables import read_revisions, read_trusted
from casegrid.operators.revisions import overwritten_figures, upsert_revisions
from casegrid.sources import sinks
from casegrid.streaming.revisions import upsert_latest_batch
from conftest import data_dirs, duck, rows_of_spark


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("path", data_dirs(), ids=lambda p: p.rstrip("/").split("/")[-1])
def test_approx_distinct_locations_within_five_percent(spark, path):
    exact = dict(
        duck(path)
        .sql(
            "SELECT pais, count(DISTINCT (coalesce(estado, ''), latitude, longitude)) FROM trusted_daily GROUP BY pais"
        )
        .fetchall()
    )
    got = {r["pais"]: r["approx_locations"] for r in A.approx_distinct_locations(spark, path).collect()}
    assert set(got) == set(exact)
    for pais, n in exact.items():
        assert abs(got[pais] - n) <= 0.05 * n


def _within_rank(values: list, value, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target) <= 0.01 * n for p in positions)


@pytest.mark.parametrize("path", data_dirs(), ids=lambda p: p.rstrip("/").split("/")[-1])
def test_new_case_quantiles_within_rank_error(spark, path):
    con = duck(path)
    exact = con.sql(
        """
        WITH d AS (SELECT DISTINCT * FROM trusted_daily),
        l AS (SELECT pais, coalesce(estado, '') e, latitude, longitude, data, sum(quantidade_confirmados) c
              FROM d GROUP BY ALL),
        n AS (SELECT pais, c - lag(c) OVER (PARTITION BY pais, e, latitude, longitude ORDER BY data) AS x FROM l)
        SELECT pais, list(x ORDER BY x) FROM n WHERE x IS NOT NULL GROUP BY pais
        """
    ).fetchall()
    got = {r["pais"]: r for r in A.approx_new_case_quantiles(spark, path).collect()}
    assert set(got) == {p for p, _ in exact}
    for pais, values in exact:
        r = got[pais]
        assert r["n"] == len(values)
        assert _within_rank(values, r["p50"], 0.5) and _within_rank(values, r["p90"], 0.9)


@pytest.mark.parametrize("path", data_dirs(), ids=lambda p: p.rstrip("/").split("/")[-1])
def test_lateness_quantiles_within_rank_error(spark, path):
    exact = duck(path).sql(
        """
        WITH m AS (SELECT DISTINCT * FROM count_revisions)
        SELECT pais, list((epoch_us(reported_at) - epoch_us(data)) / 3600000000 ORDER BY 1) AS h
        FROM m GROUP BY pais
        """
    ).fetchall()
    got = {r["pais"]: r for r in R.approx_lateness_quantiles(spark, path).collect()}
    for pais, values in exact:
        values = sorted(values)
        r = got[pais]
        assert r["messages"] == len(values)
        for col, q in (("p50_hours", 0.5), ("p90_hours", 0.9), ("p99_hours", 0.99)):
            assert any(math.isclose(r[col], v, abs_tol=1e-6) for v in values)
            near = [i + 1 for i, v in enumerate(values) if math.isclose(v, r[col], abs_tol=1e-6)]
            assert any(abs(p - math.ceil(q * len(values))) <= 0.01 * len(values) + 1e-9 for p in near)


def test_country_filter_reaches_the_parquet_scan(spark):
    path = data_dirs()[0]
    one = _plan(A.trusted_audit(spark, path, [("Hecesuene", "quantidade_mortes")]))
    assert "EqualTo(pais,Hecesuene)]" in one
    two = _plan(A.trusted_audit(spark, path, [("Hecesuene", "quantidade_mortes"), ("Docekiland", "quantidade_confirmados")]))
    assert "In(pais, [Docekiland,Hecesuene])]" in two


def test_location_jobs_shuffle_for_the_dedupe_and_once_on_the_location(spark):
    path = data_dirs()[0]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (A.daily_new_cases(spark, path), A.location_moving_average(spark, path), A.cumulative_decreases(spark, path)):
            plan = _plan(df)
            assert plan.count("Exchange hashpartitioning") == 1
            assert len(re.findall(r"Exchange hashpartitioning\(pais#\d+, estado#\d+, _lat_k#\d+, _lon_k#\d+,", plan)) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_reads_only_needed_columns(spark):
    path = data_dirs()[0]
    plan = _plan(A.daily_growth_ratio(spark, path))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "quantidade_mortes" not in schema and "latitude" not in schema


@pytest.mark.parametrize(
    "job",
    [A.country_daily_totals, A.weekly_growth_unsplit, A.daily_new_cases, A.top_countries_per_month, A.case_fatality_ratio],
)
def test_core_reports_run_without_python(spark, job):
    plan = _plan(job(spark, data_dirs()[0]))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize(
    "job",
    [A.country_daily_totals, A.weekly_growth_unsplit, A.top_countries_per_month, A.date_gaps, A.doubling_time],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, job):
    path = data_dirs()[0]
    utc = rows_of_spark(job(spark, path))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = job(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(other) == sum(utc.values())
    assert rows_of_spark(job(spark, path)) == utc


def test_chosen_pairs_and_countries_are_slices_of_the_full_reports(spark):
    path = data_dirs()[0]
    pairs = [("Hecesuene", "quantidade_mortes"), ("Docekiland", "quantidade_confirmados")]
    full = A.trusted_audit(spark, path)
    wanted = full.filter(
        "(pais = 'Hecesuene' AND measure = 'quantidade_mortes') OR (pais = 'Docekiland' AND measure = 'quantidade_confirmados')"
    )
    assert rows_of_spark(A.trusted_audit(spark, path, pairs)) == rows_of_spark(wanted)
    chosen = A.compare_countries_weekly(spark, path, ["Hecesuene"])
    assert rows_of_spark(chosen) == rows_of_spark(A.compare_countries_weekly(spark, path).filter("pais = 'Hecesuene'"))


def test_packed_series_are_never_broadcast(spark):
    path = data_dirs()[0]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(align_anchored(*read_sources(spark, path)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def _unaggregated_before_shuffles(spark, build) -> bool:
    """Whether rows reach their shuffle without an aggregation that would hold all of a task's rows."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    rows = plan.find("MapInArrow")
    return rows > 0 and "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning", 0, rows) : rows]


def test_stored_rows_are_compared_without_aggregating_before_the_shuffle(spark):
    stored = read_trusted(spark, data_dirs()[0])
    assert _unaggregated_before_shuffles(spark, lambda: compare_by_month(stored, stored))


def test_sums_of_nearly_unique_rows_pair_null_nan_and_zeros(spark):
    rows = [("a", None, 1), ("a", None, 2), (None, float("nan"), 3), (None, float("nan"), 4), ("b", 0.0, 5), ("b", -0.0, 6), ("b", 1.0, 7)]
    df = spark.createDataFrame(rows, "k string, x double, n bigint").repartition(3)
    sums = sorted(r["n"] for r in nearly_unique_sums(df, ["n"]).collect())
    assert sums == [3, 7, 7, 11]
    assert nearly_unique_sums(df.drop("n")).count() == 4


def test_gaps_are_found_without_aggregating_before_the_shuffle(spark):
    assert _unaggregated_before_shuffles(spark, lambda: A.date_gaps(spark, data_dirs()[0]))


def test_rules_are_checked_without_aggregating_before_the_shuffle(spark):
    assert _unaggregated_before_shuffles(spark, lambda: trusted_rule_checks(read_trusted(spark, data_dirs()[0]))[1])


def test_shares_are_computed_without_aggregating_before_the_shuffle(spark):
    assert _unaggregated_before_shuffles(spark, lambda: A.province_share(spark, data_dirs()[0]))


def test_reproduction_numbers_start_without_aggregating_before_the_shuffle(spark):
    assert _unaggregated_before_shuffles(spark, lambda: effective_reproduction_number(spark, data_dirs()[0]))


def test_increment_quantiles_start_without_aggregating_before_the_shuffle(spark):
    assert _unaggregated_before_shuffles(spark, lambda: A.approx_new_case_quantiles(spark, data_dirs()[0]))


def test_series_of_chosen_months_are_never_broadcast(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(align_anchored(*(restrict_days(w, (2021, 1), (2021, 3)) for w in read_sources(spark, data_dirs()[0]))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def _static_plan(spark, build) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_overwritten_figures_shuffle_once_by_month(spark):
    stored = read_trusted(spark, data_dirs()[0])
    plan = _static_plan(spark, lambda: overwritten_figures(stored, stored))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange hashpartitioning(_month") :]


def _shuffled_for_the_write(monkeypatch) -> list:
    """Collects the tables that are shuffled once more to be written."""
    seen = []
    plain = sinks.compact_partition_files
    monkeypatch.setattr(sinks, "compact_partition_files", lambda df, by=(): seen.append(df) or plain(df, by))
    return seen


def test_a_batch_is_merged_without_a_shuffle_for_the_write(spark, tmp_path, monkeypatch):
    seen = _shuffled_for_the_write(monkeypatch)
    upsert_latest_batch(read_revisions(spark, data_dirs()[0]).limit(20), str(tmp_path / "latest"))
    assert not seen and spark.read.parquet(str(tmp_path / "latest")).count() > 0


def test_revisions_are_merged_in_one_shuffle(spark):
    path = data_dirs()[0]
    plan = _static_plan(spark, lambda: upsert_revisions(read_trusted(spark, path), read_revisions(spark, path)))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_merged_revisions_never_match_a_missing_day(spark):
    trusted = spark.createDataFrame(
        [("A", None, 1.0, 1.0, None, 5, 5, 5, None, None)],
        "pais string, estado string, latitude double, longitude double, data timestamp, quantidade_confirmados bigint, "
        "quantidade_mortes bigint, quantidade_recuperados bigint, ano int, mes int",
    )
    rev = trusted.select("*", F.lit(1).cast("bigint").alias("report_id"), F.current_timestamp().alias("reported_at")).withColumn("quantidade_mortes", F.lit(7).cast("bigint"))
    merged = upsert_revisions(trusted, rev.union(rev)).select("estado", "quantidade_mortes", "_changed").collect()
    assert sorted(map(tuple, merged), key=str) == [("", 7, True), (None, 5, False)]


def test_active_cases_evaluate_a_series_once_per_place(spark):
    plan = _static_plan(spark, lambda: country_active_cases(*read_sources(spark, data_dirs()[0])))
    assert "array_position" in plan and not re.search(r"lambdafunction[^\n]*lambda v[^\n]*array_position", plan)


def test_a_lake_update_stages_merged_rows_without_a_shuffle_for_the_write(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "trusted")
    read_trusted(spark, data_dirs()[0]).limit(50).write.partitionBy("ano", "mes").parquet(path)
    seen = _shuffled_for_the_write(monkeypatch)
    staged, _ = R.stage_merge(spark, path, read_revisions(spark, data_dirs()[0]).limit(20))
    assert not seen and staged.count() > 0


def _sorts_each_location_once(spark, build) -> bool:
    """Whether a location's rows are held by one sort only, with no grouping beside it."""
    steps = [line for line in _static_plan(spark, build).splitlines() if "_lat_k#" in line]
    return sum(" Sort [" in f" {s}" for s in steps) == 1 and not any("Aggregate(keys=[pais" in s and "_lat_k" in s.split("functions=")[0] for s in steps)


def test_increment_quantiles_hold_locations_once(spark):
    assert _sorts_each_location_once(spark, lambda: A.approx_new_case_quantiles(spark, data_dirs()[0]))


def test_reproduction_numbers_hold_locations_once(spark):
    assert _sorts_each_location_once(spark, lambda: effective_reproduction_number(spark, data_dirs()[0]))


def test_waves_hold_locations_once(spark):
    assert _sorts_each_location_once(spark, lambda: epidemic_waves(spark, data_dirs()[0]))


def test_the_backtest_holds_locations_once(spark):
    assert _sorts_each_location_once(spark, lambda: A.forecast_backtest(spark, data_dirs()[0]))


def test_forecasts_hold_locations_once(spark):
    assert _sorts_each_location_once(spark, lambda: A.forecast_weekly_cases(spark, data_dirs()[0]))


def test_location_series_drop_copies_and_add_up_different_rows(spark):
    day = dt.datetime(2021, 1, 1)
    rows = [("a", None, 0.0, None, day, 1, None), ("a", None, -0.0, None, day, 1, None), ("a", "", 0.0, None, day, 1, None), ("a", "", 0.0, None, day, 2, None), ("a", "p", None, float("nan"), day, None, 5)]
    schema = "pais string, estado string, latitude double, longitude double, data timestamp, quantidade_confirmados bigint, quantidade_mortes bigint"
    table = spark.createDataFrame(rows, schema).repartition(3)
    found = location_daily(table, ["quantidade_confirmados", "quantidade_mortes"]).select("estado", "quantidade_confirmados", "quantidade_mortes")
    assert sorted(map(tuple, found.collect())) == [("", 4, None), ("p", None, 5)]
    assert location_daily(table, []).count() == 2


@pytest.mark.parametrize("job", [effective_reproduction_number, epidemic_waves, A.forecast_backtest, A.forecast_weekly_cases])
def test_location_jobs_get_more_tasks_for_more_rows(spark, monkeypatch, job):
    rows = read_trusted(spark, data_dirs()[0]).count()
    monkeypatch.setattr(relational, "ROWS_PER_TASK", rows // 20)
    plan = _static_plan(spark, lambda: job(spark, data_dirs()[0]))
    assert int(re.search(r"Exchange hashpartitioning\(pais#\d+, estado#\d+, _lat_k#\d+, _lon_k#\d+, (\d+)\)", plan)[1]) >= 20


def test_a_stored_month_is_shared_by_more_tasks_if_it_has_more_rows(spark, tmp_path, monkeypatch):
    path = data_dirs()[0]
    files = lambda lake: len(list((tmp_path / lake / "trusted").glob("ano=2021/mes=1/*.parquet")))
    build_trusted(spark, path, str(tmp_path / "a"))
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 31 * read_sources(spark, path)[0].count() // 4)
    assert build_trusted(spark, path, str(tmp_path / "b")).count() == spark.read.parquet(str(tmp_path / "a/trusted")).count()
    assert files("a") == 1 and files("b") > 2


def test_the_daily_report_shares_a_large_month_among_tasks(spark, tmp_path, monkeypatch):
    path = data_dirs()[0]
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 31 * read_sources(spark, path)[0].count() // 4)
    country_situation_report(spark, path, str(tmp_path))
    assert len(list((tmp_path / "trusted").glob("ano=2021/mes=1/*.parquet"))) > 2
