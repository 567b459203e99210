"""A small hand-made fixture in the public CSV layout, with results worked out by hand.

The rows are made up for the test: eleven days across a New Year, two provinces of one
country, an exact duplicate, a NULL cell, a quoted comma, NULL coordinates, a row without a
country, coordinates that differ between files and keys missing on either side.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from casegrid.operators.align import align_outer
from casegrid.plans import lake

HEADER = "Province/State,Country/Region,Lat,Long," + ",".join(
    f"{d.month}/{d.day}/{d.year % 100}" for d in (dt.date(2020, 12, 26) + dt.timedelta(days=i) for i in range(11))
)
FILES = {
    "confirmed": [
        "North,Alpha,1.0,2.0,1,2,3,4,5,6,7,8,9,10,11",
        "South,Alpha,3.0,4.0,1,1,2,2,3,3,4,4,5,5,6",
        ",Beta,5.0,6.0,0,0,1,1,2,,4,4,6,8,10",
        ",Beta,5.0,6.0,0,0,1,1,2,,4,4,6,8,10",
        ',"Gamma, South",,,10,10,10,10,10,10,10,10,10,10,10',
        "Nowhere,,0.0,0.0,7,7,7,7,7,7,7,7,7,7,7",
    ],
    "deaths": [
        "North,Alpha,1.0,2.0,0,0,0,1,1,1,1,2,2,2,3",
        "South,Alpha,3.5,4.5,0,1,1,1,1,1,1,1,1,2,2",
        ",Beta,5.0,6.0,0,0,0,0,0,0,1,1,1,1,2",
    ],
    "recovered": [
        ",Alpha,2.0,3.0,0,0,1,1,2,2,3,3,4,4,5",
        ",Beta,5.0,6.0,0,0,0,0,1,1,2,2,3,3,4",
        ",Delta,9.0,9.0,1,1,1,1,1,1,1,1,1,1,1",
    ],
}


@pytest.fixture(scope="module")
def csv_dir():
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, rows in FILES.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write("\n".join([HEADER, *rows]) + "\n")
    return folder


def test_trusted_rows_and_totals(spark, csv_dir):
    sources = lake.read_sources(spark, csv_dir, "csv")
    assert [s.count() for s in sources] == [6, 3, 3]
    assert align_outer(*sources).count() == 77
    out = lake.run_daily(spark, csv_dir, tempfile.mkdtemp(), threshold=5, fmt="csv")
    counts = {r["table_name"]: r["row_count"] for r in out.collect()}
    assert counts == {"trusted": 44, "refined": 33, "research_r0": 12}


def test_refined_and_weekly_values(spark, csv_dir):
    lake_dir = tempfile.mkdtemp()
    lake.run_daily(spark, csv_dir, lake_dir, threshold=5, fmt="csv").collect()
    trusted = spark.read.parquet(f"{lake_dir}/trusted")
    sums = trusted.agg(*[F.sum(c) for c in ("quantidade_confirmados", "quantidade_mortes", "quantidade_recuperados")]).first()
    assert tuple(sums) == (248, 31, 16)
    refined = spark.read.parquet(f"{lake_dir}/refined")

    def series(pais, col):
        return [r[col] for r in refined.filter(F.col("pais") == pais).orderBy("data").collect()]

    assert series("Alpha", "media_movel_confirmados") == [2, 3, 3, 4, 5, 6, 6, 8, 9, 11, 12]
    assert series("Alpha", "media_movel_mortes") == [0, 1, 1, 1, 1, 1, 1, 2, 2, 3, 3]
    assert series("Alpha", "media_movel_recuperados") == [None] * 11
    assert series("Beta", "media_movel_confirmados") == [0, 0, 0, 1, 1, 1, 1, 2, 3, 4, 6]
    assert series("Beta", "media_movel_recuperados") == [0, 0, 0, 0, 0, 0, 1, 1, 1, 2, 2]
    assert series("Gamma, South", "media_movel_confirmados") == [10] * 11
    weekly = {
        (r["pais"], r["ano"], r["semana"].date()): (r["casos_semana"], r["casos_semana_anterior"], r["R0_semanal"])
        for r in spark.read.parquet(f"{lake_dir}/research_r0").collect()
    }
    assert weekly[("Alpha", 2020, dt.date(2020, 12, 28))] == (28, 5, 5.6)
    assert weekly[("Alpha", 2021, dt.date(2020, 12, 28))] == (37, None, None)
    assert weekly[("Beta", 2020, dt.date(2020, 12, 28))] == (4, 0, None)
    assert weekly[("Gamma, South", 2021, dt.date(2021, 1, 4))][2] == pytest.approx(20 / 30)
