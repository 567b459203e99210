"""Trusted-table reports against their reference SQL, at the smallest scale and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casegrid.operators import quality
from casegrid.operators.align import align_anchored
from casegrid.plans import analysis as A
from casegrid.plans.lake import read_sources
from conftest import assert_same, data_dirs, duck

CASES = {
    "country_daily_totals": (A.country_daily_totals, A.COUNTRY_DAILY_TOTALS_SQL),
    "country_monthly_totals": (A.country_monthly_totals, A.COUNTRY_MONTHLY_TOTALS_SQL),
    "weekly_growth_unsplit": (A.weekly_growth_unsplit, A.WEEKLY_GROWTH_UNSPLIT_SQL),
    "growth_regime": (A.growth_regime, A.GROWTH_REGIME_SQL),
    "regime_change_weeks": (A.regime_change_weeks, A.REGIME_CHANGE_WEEKS_SQL),
    "weekly_growth_rank": (A.weekly_growth_rank, A.WEEKLY_GROWTH_RANK_SQL),
    "daily_growth_ratio": (A.daily_growth_ratio, A.DAILY_GROWTH_RATIO_SQL),
    "country_daily_new_cases": (A.country_daily_new_cases, A.COUNTRY_DAILY_NEW_CASES_SQL),
    "daily_new_cases": (A.daily_new_cases, A.DAILY_NEW_CASES_SQL),
    "weekly_new_case_growth": (A.weekly_new_case_growth, A.WEEKLY_NEW_CASE_GROWTH_SQL),
    "case_fatality_ratio": (A.case_fatality_ratio, A.CASE_FATALITY_RATIO_SQL),
    "country_peak_day": (A.country_peak_day, A.COUNTRY_PEAK_DAY_SQL),
    "top_countries_per_month": (A.top_countries_per_month, A.TOP_COUNTRIES_PER_MONTH_SQL),
    "province_share": (A.province_share, A.PROVINCE_SHARE_SQL),
    "country_latest_snapshot": (A.country_latest_snapshot, A.COUNTRY_LATEST_SNAPSHOT_SQL),
    "doubling_time": (A.doubling_time, A.DOUBLING_TIME_SQL),
    "first_case_day": (A.first_case_day, A.FIRST_CASE_DAY_SQL),
    "country_month_end_totals": (A.country_month_end_totals, A.COUNTRY_MONTH_END_TOTALS_SQL),
    "location_moving_average": (A.location_moving_average, A.LOCATION_MOVING_AVERAGE_SQL),
    "moving_average_7_days": (A.moving_average_7_days, A.MOVING_AVERAGE_7_DAYS_SQL),
    "date_gaps": (A.date_gaps, A.DATE_GAPS_SQL),
    "location_completeness": (A.location_completeness, A.LOCATION_COMPLETENESS_SQL),
    "cumulative_decreases": (A.cumulative_decreases, A.CUMULATIVE_DECREASES_SQL),
    "fill_missing_days": (A.fill_missing_days, A.FILL_MISSING_DAYS_SQL),
    "weekly_mean_moving_average": (A.weekly_mean_moving_average, A.WEEKLY_MEAN_MOVING_AVERAGE_SQL),
    "refined_audit": (A.refined_audit, A.REFINED_AUDIT_SQL),
    "trusted_audit": (A.trusted_audit, A.TRUSTED_AUDIT_SQL),
    "compare_countries_weekly": (A.compare_countries_weekly, A.COMPARE_COUNTRIES_WEEKLY_SQL),
    "loglinear_growth_fit": (A.loglinear_growth_fit, A.LOGLINEAR_GROWTH_FIT_SQL),
    "outlier_days": (A.outlier_days, A.OUTLIER_DAYS_SQL),
    "trusted_rule_violations": (A.trusted_rule_violations, A.TRUSTED_RULE_VIOLATIONS_SQL),
}


@pytest.mark.parametrize("path", data_dirs(), ids=lambda p: p.rstrip("/").split("/")[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, path):
    job, sql = CASES[name]
    assert_same(job(spark, path), duck(path), sql)


def test_checksum_notices_a_damaged_unpivot(spark, monkeypatch):
    sources = dict(zip(("confirmed", "deaths", "recovered"), read_sources(spark, data_dirs()[0])))
    trusted = align_anchored(*sources.values())
    assert {r.melt_matches for r in quality.unpivot_checksum(sources, trusted).collect()} == {True}
    melt = quality.melt_packed
    # Made up for the test: an unpivot that loses the last day.
    monkeypatch.setattr(quality, "melt_packed", lambda packed, days, keep: melt(packed.withColumn("vals", F.expr("slice(vals, 1, size(vals) - 1)")), days[:-1], keep))
    assert {r.melt_matches for r in quality.unpivot_checksum(sources, trusted).collect()} == {False}


def test_refined_is_built_once_for_its_audit(spark):
    files = A.refined_audit(spark, data_dirs()[0]).inputFiles()
    assert files and not any("trusted_daily" in f for f in files)
