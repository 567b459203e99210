"""Jobs that write a table return it with its columns when there is nothing to write."""

from __future__ import annotations

from casegrid.operators import quality
from casegrid.operators.reshape import DAY_HEADER
from casegrid.plans import checks, lake

PLACE = "province_state string, country_region string, lat double, lon double, d_2021_01_01 bigint, d_2021_01_02 bigint"


def test_clean_sources_give_an_empty_quarantine(spark, tmp_path):
    for name in ("confirmed", "deaths", "recovered"):
        spark.createDataFrame([("P", "C", 1.0, 2.0, 3, 4)], PLACE).write.parquet(f"{tmp_path}/{name}.parquet")
    dropped = checks.quarantine_dropped_cells(spark, str(tmp_path), f"{tmp_path}/lake")
    assert dropped.columns == list(quality.DROPPED_COLUMNS) and dropped.count() == 0


def test_empty_trusted_gives_empty_reports(spark, tmp_path):
    columns = ", ".join(f"{c} {lake.COLUMN_TYPES.get(c, 'bigint')}" for c in lake.TRUSTED_COLUMNS)
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/trusted_daily.parquet")
    refined = lake.build_refined(spark, str(tmp_path), f"{tmp_path}/lake")
    growth = lake.build_weekly_growth(spark, str(tmp_path), f"{tmp_path}/lake")
    assert (refined.columns, refined.count()) == (list(lake.REFINED_COLUMNS), 0)
    assert (growth.columns, growth.count()) == (list(lake.WEEKLY_COLUMNS), 0)


def test_day_headers_hold_ascii_digits_only():
    assert DAY_HEADER.fullmatch("d_2021_01_02") and not DAY_HEADER.fullmatch("d_٢٠٢١_01_02")
