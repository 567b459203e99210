"""Wide-table builds and checks, and revision jobs, against their reference SQL."""

from __future__ import annotations

import pytest

from casegrid.plans import analysis as A
from casegrid.plans import checks as C
from casegrid.plans import lake as L
from casegrid.plans import revisions as R
from casegrid.streaming import revisions as S
from conftest import assert_same, data_dirs, duck

CASES = {
    "build_trusted": (L.build_trusted, L.BUILD_TRUSTED_SQL),
    "backfill_trusted_months": (L.backfill_trusted_months, L.BACKFILL_TRUSTED_MONTHS_SQL),
    "ingestion_gate": (L.ingestion_gate, L.INGESTION_GATE_SQL),
    "build_refined": (L.build_refined, A.REFINED_SQL),
    "build_weekly_growth": (L.build_weekly_growth, A.WEEKLY_GROWTH_SQL),
    "unpivot_measure": (C.unpivot_measure, C.UNPIVOT_MEASURE_SQL),
    "melt_measure_raw": (C.melt_measure_raw, C.MELT_MEASURE_RAW_SQL),
    "align_measures_outer": (C.align_measures_outer, C.ALIGN_MEASURES_OUTER_SQL),
    "reconcile_monthly_totals": (C.reconcile_monthly_totals, C.RECONCILE_MONTHLY_TOTALS_SQL),
    "unpivot_checksum": (C.unpivot_checksum, C.UNPIVOT_CHECKSUM_SQL),
    "composite_key_collisions": (C.composite_key_collisions, C.COMPOSITE_KEY_COLLISIONS_SQL),
    "location_coverage": (C.location_coverage, C.LOCATION_COVERAGE_SQL),
    "conflicting_duplicates": (C.conflicting_duplicates, C.CONFLICTING_DUPLICATES_SQL),
    "day_header_check": (C.day_header_check, C.DAY_HEADER_CHECK_SQL),
    "quarantine_dropped_cells": (C.quarantine_dropped_cells, C.QUARANTINE_DROPPED_CELLS_SQL),
    "latest_revisions": (R.latest_revisions, R.LATEST_REVISIONS_SQL),
    "resend_report": (R.resend_report, R.RESEND_REPORT_SQL),
    "revision_change_log": (R.revision_change_log, R.REVISION_CHANGE_LOG_SQL),
    "revision_conflicts": (R.revision_conflicts, R.REVISION_CONFLICTS_SQL),
    "revision_lateness_profile": (R.revision_lateness_profile, R.REVISION_LATENESS_PROFILE_SQL),
    "upsert_revisions_into_trusted": (R.upsert_revisions_into_trusted, R.UPSERT_REVISIONS_INTO_TRUSTED_SQL),
    "revision_impact_on_refined": (R.revision_impact_on_refined, R.REVISION_IMPACT_ON_REFINED_SQL),
    "incremental_refined_refresh": (R.incremental_refined_refresh, R.INCREMENTAL_REFINED_REFRESH_SQL),
    "stream_revisions_upsert": (S.stream_revisions_upsert, R.LATEST_REVISIONS_SQL),
    "stream_country_daily_totals": (S.stream_country_daily_totals, R.STREAM_COUNTRY_DAILY_TOTALS_SQL),
    "late_revision_split": (S.late_revision_split, R.LATE_REVISION_SPLIT_SQL),
}


@pytest.mark.parametrize("path", data_dirs(), ids=lambda p: p.rstrip("/").split("/")[-1])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, path):
    job, sql = CASES[name]
    assert_same(job(spark, path), duck(path), sql)
