"""Day headers, unpivoting, the CSV layout and the two alignment paths."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from casegrid.operators import align, reshape
from casegrid.sources.tables import read_wide_csv
from conftest import data_dir, rows_of_spark


@pytest.mark.parametrize(
    "name, day",
    [
        ("d_2020_01_22", dt.date(2020, 1, 22)),
        ("d_2095_01_02", dt.date(2095, 1, 2)),
        ("d_2021_02_29", None),
        ("D_2020_01_22", None),
        ("d_2020_1_22", None),
        ("population", None),
    ],
)
def test_parse_day_header(name, day):
    assert reshape.parse_day_header(name) == day


def test_unknown_column_is_rejected_or_dropped(spark):
    df = spark.createDataFrame(
        [("P", "C", 1.0, 2.0, 5, 7)], "province_state string, country_region string, lat double, lon double, d_2020_01_22 bigint, population int"
    )
    with pytest.raises(reshape.DayHeaderError):
        reshape.day_columns(df)
    assert [d.name for d in reshape.day_columns(df, drop_invalid=True)] == ["d_2020_01_22"]


def test_melt_keeps_every_cell_and_its_sum(spark):
    wide = spark.read.parquet(os.path.join(data_dir("sf0.001"), "confirmed.parquet"))
    days = reshape.day_columns(wide)
    melted = reshape.melt_measure_raw(wide)
    assert melted.count() == wide.count() * len(days)
    total = sum(v or 0 for r in wide.collect() for v in list(r)[4:])
    assert melted.agg({"value": "sum"}).collect()[0][0] == total


def test_csv_layout_is_read_into_canonical_columns(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "confirmed.csv")
    # Made-up rows in the public CSV layout: a quoted comma, a NULL province, a fraction and a blank cell.
    with open(path, "w") as f:
        f.write('Province/State,Country/Region,Lat,Long,12/31/20,1/1/21\n')
        f.write('North,Alpha,1.0,2.0,1,2.7\n')
        f.write(',"Gamma, South",,,10,\n')
    df = read_wide_csv(spark, path)
    assert df.columns == ["province_state", "country_region", "lat", "lon", "d_2020_12_31", "d_2021_01_01"]
    rows = {r["country_region"]: r for r in df.collect()}
    assert rows["Alpha"]["d_2021_01_01"] == 2
    assert rows["Gamma, South"]["province_state"] is None and rows["Gamma, South"]["d_2021_01_01"] is None


def test_long_alignment_path_matches_the_wide_path(spark):
    path = data_dir("sf0.001")
    tables = [spark.read.parquet(os.path.join(path, f"{t}.parquet")) for t in ("confirmed", "deaths", "recovered")]
    wide_path = align.align_anchored(*tables)
    # Dropping one deaths day forces the per-day join; that day then has no deaths cells.
    last = tables[1].columns[-1]
    day = reshape.parse_day_header(last)
    long_path = align.align_anchored(tables[0], tables[1].drop(last), tables[2])
    on_day = F.to_date("data") == F.lit(day)
    assert rows_of_spark(long_path.filter(~on_day)) == rows_of_spark(wide_path.filter(~on_day))
    assert long_path.filter(on_day & F.col("quantidade_mortes").isNotNull()).count() == 0
    assert long_path.filter(on_day).count() > 0


def test_relational_helpers(spark):
    from casegrid.operators import relational as rel

    df = spark.createDataFrame([("A", None, 1, None), ("C", "", 1, None), ("B", "x", 2, 3)], "k string, p string, a bigint, b bigint")
    assert [r["k"] for r in rel.filter_nonblank(df, ["p"]).collect()] == ["B"]
    assert [r["k"] for r in rel.top_k(df, "b", 5).collect()] == ["B"]
    assert [r["k"] for r in rel.preview(df, ["p"], n=1).collect()] == ["A"]
