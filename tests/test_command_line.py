"""The command line runs the daily load and single jobs with the current session."""

from __future__ import annotations

import os
import tempfile

import pytest

from casegrid.__main__ import _jobs, main
from conftest import data_dir


def test_job_listing_holds_jobs_only():
    jobs = _jobs()
    assert {"build_trusted", "daily_new_cases", "latest_revisions", "quarantine_dropped_cells"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)
    assert "read_back" not in jobs and "restrict_days" not in jobs


def test_daily_and_single_job(spark):
    lake_dir = tempfile.mkdtemp()
    country = spark.read.parquet(f"{data_dir('sf0.001')}/confirmed.parquet").where("country_region != ''").first()["country_region"]
    main(["daily", "--source", data_dir("sf0.001"), "--lake", lake_dir, "--threshold", "1", "--audit", f"{country}:quantidade_mortes"])
    assert {"trusted", "refined", "research_r0", "audit"} <= set(os.listdir(lake_dir))
    audited = spark.read.parquet(f"{lake_dir}/audit/trusted_monthly").select("pais", "measure").distinct().collect()
    assert [tuple(r) for r in audited] == [(country, "quantidade_mortes")]
    # Reports read the lake that the daily run has written.
    report = os.path.join(tempfile.mkdtemp(), "report")
    main(["job", "country_daily_totals", "--source", lake_dir, "--out", report])
    stored = spark.read.parquet(f"{lake_dir}/trusted")
    assert spark.read.parquet(report).count() == stored.select("pais", "data").distinct().count() > 0
    with pytest.raises(SystemExit):
        main(["daily", "--source", lake_dir, "--lake", lake_dir, "--audit", "Brazil"])
    out = os.path.join(tempfile.mkdtemp(), "daily")
    main(["job", "country_daily_totals", "--source", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--source", data_dir("sf0.001"), "--out", out])
