"""Published files, the stored lake and the places that get lost, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from casegrid.operators import country
from casegrid.operators.reshape import DayHeaderError
from casegrid.operators.unmatched import country_active_cases
from casegrid.plans import checks, lake, published, revisions
from casegrid.sources.sinks import overwrite_table
from casegrid.streaming import revisions as streaming
from conftest import data_dir, rows_of_spark

PLACES = "province_state string, country_region string, lat double, lon double"


def wide(spark, rows, days):
    return spark.createDataFrame(rows, ", ".join([PLACES, *(f"d_{d:%Y_%m_%d} long" for d in days)]))


def day(text):
    return dt.datetime.fromisoformat(text)


def write_sources(folder, confirmed, deaths, recovered):
    for name, table in (("confirmed", confirmed), ("deaths", deaths), ("recovered", recovered)):
        table.write.parquet(f"{folder}/{name}.parquet")


HEADER = "Province/State,Country/Region,Lat,Long,12/31/20,1/1/21\n"
FILE = HEADER + '"a ""b"", c\\", Korea ,1.25,2,3,\n,"São ""X""",,,,5\n"",Brazil,1,1,7,8\n"",Brazil,1,1,7,8\n'


def test_published_files_arrive_unchanged(spark, tmp_path):
    for name in published.PUBLISHED_FILES.values():
        (tmp_path / name).write_text(FILE, encoding="utf-8")
    rows = published.load_published_csv(spark, str(tmp_path), raw_dir=str(tmp_path / "raw")).collect()
    assert [tuple(r) for r in rows] == [(s, 4, 3, 2, dt.date(2020, 12, 31), dt.date(2021, 1, 1), 2, 38) for s in ("confirmed", "deaths", "recovered")]
    landed = spark.read.parquet(str(tmp_path / "raw" / "deaths.parquet")).collect()
    assert {(r.province_state, r.country_region, r.lat) for r in landed} == {('a "b", c\\', " Korea ", 1.25), (None, 'São "X"', None), (None, "Brazil", 1.0)}
    assert all(r.passed is False for r in spark.read.parquet(str(tmp_path / "raw/checks/gate")).collect())
    assert {r.sums_match if "sums_match" in r else True for r in spark.read.parquet(str(tmp_path / "raw/checks/checksum")).collect()} == {True}
    # Every other job reads what was landed.
    assert lake.ingestion_gate(spark, str(tmp_path / "raw")).first().confirmed_rows == 4


def test_bad_published_files_are_rejected(spark, tmp_path):
    files = {"confirmed": "c.csv", "deaths": "d.csv", "recovered": "r.csv"}
    for name in ("c.csv", "d.csv"):
        (tmp_path / name).write_text(FILE, encoding="utf-8")
    with pytest.raises(RuntimeError, match="r.csv"):
        published.load_published_csv(spark, str(tmp_path), files, str(tmp_path / "raw"))
    (tmp_path / "r.csv").write_text(FILE.replace("1/1/21", "Total"), encoding="utf-8")
    with pytest.raises(DayHeaderError, match="Total"):
        published.load_published_csv(spark, str(tmp_path), files, str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def test_damaged_partitions_are_named(spark, tmp_path):
    source, path = data_dir("sf0.001"), str(tmp_path / "trusted")
    rows = lake.build_trusted(spark, source, str(tmp_path)).persist()
    months = checks.verify_stored_trusted(spark, source, path).collect()
    assert len(months) == 24 and all(r.intact and r.expected_rows == r.stored_rows > 0 for r in months)
    march, may = rows.where("ano = 2020 and mes = 3"), rows.where("ano = 2020 and mes = 5")
    one = may.where("quantidade_confirmados is not null").limit(1)
    damaged = rows.where("not (ano = 2020 and mes = 3)").union(march.limit(march.count() - 2)).union(one)
    overwrite_table(damaged, str(tmp_path / "damaged"), ("ano", "mes"))
    found = {(r.ano, r.mes): (r.missing_rows, r.surplus_rows) for r in checks.verify_stored_trusted(spark, source, str(tmp_path / "damaged")).where("not intact").collect()}
    assert found == {(2020, 3): (2, 0), (2020, 5): (0, 1)}


def test_situation_report(spark, tmp_path):
    days = [dt.date(2020, 12, 24) + dt.timedelta(days=i) for i in range(9)]  # to 1 January, a Friday
    counts = [100, 110, 120, 130, 140, 150, 160, 170, 180]
    rows = [(None, "A", 1.0, 1.0, *counts), ("x", "A", 1.0, 1.0, *[None] * 9), (None, "a ", 2.0, 2.0, *[None] * 8, 5)]
    table = wide(spark, rows, days)
    write_sources(str(tmp_path), table, table.where("country_region = 'A'"), table.limit(0))
    found = {r.pais: tuple(r)[1:] for r in published.country_situation_report(spark, str(tmp_path), str(tmp_path / "lake")).collect()}
    # The week of New Year is split, so 1 January has no week before it.
    assert found == {"A": (day("2021-01-01"), 180, 180, None, 70, 150, None), "a ": (day("2021-01-01"), 5, None, None, None, 5, None)}
    # With the last day gone, New Year's Eve is the latest; the day seven days before it is there.
    trusted = lake.read_back(spark, str(tmp_path / "lake/trusted"), lake.TRUSTED_COLUMNS).where("ano = 2020 and data != timestamp'2020-12-24'")
    lake.write_refined(trusted, str(tmp_path / "b")), lake.write_weekly_growth(trusted, str(tmp_path / "b")), lake.write_trusted(trusted, str(tmp_path / "b"))
    report = {r.pais: r for r in published.situation_report(spark, str(tmp_path / "b")).collect()}
    assert report["A"].novos_7_dias is None and report["A"].R0_semanal == pytest.approx((140 + 150 + 160 + 170) / (110 + 120 + 130))


def test_active_cases(spark):
    days = [dt.date(2021, 1, d) for d in (1, 2, 3)]
    confirmed = wide(spark, [("x", "A", 1.0, 1.0, 10, 20, 30), ("x", "A", 1.0, 1.0, 12, None, 30), (None, None, 1.0, 1.0, 9, 9, 9)], days)
    deaths = wide(spark, [("X", "A", 1.0, 1.0, 1, 2, 3), (None, "B", 1.0, 1.0, 4, 5, 6)], days)
    recovered = wide(spark, [(None, "A", 1.0, 1.0, 3, 0, 0), ("y", "A", 1.0, 1.0, None, 2, 5), ("z", "C", 1.0, 1.0, 4, 0, 0)], days[::-1])
    got = {(r.pais, r.data.day): tuple(r)[2:] for r in country_active_cases(confirmed, deaths, recovered).collect()}
    # Columns of recovered run backwards: its places of A report 0, 0, 3 and 5, 2, NULL.
    assert got == {
        ("A", 1): (12, 1, 5, 6), ("A", 2): (20, 2, 2, 16), ("A", 3): (30, 3, 3, 24),
        ("B", 1): (None, 4, None, None), ("B", 2): (None, 5, None, None), ("B", 3): (None, 6, None, None),
        ("C", 1): (None, None, 0, None), ("C", 2): (None, None, 0, None), ("C", 3): (None, None, 4, None),
    }
    stopped = country_active_cases(confirmed, deaths, wide(spark, [(None, "A", 1.0, 1.0, 3, 0, 0), ("y", "A", 1.0, 1.0, 0, 2, 5)], days))
    assert {r.data.day: r.recuperados for r in stopped.where("pais = 'A'").collect()} == {1: 3, 2: None, 3: None}


def test_unlinked_locations(spark, tmp_path):
    places = lambda *pairs: wide(spark, [(e, p, None, None, 1) for p, e in pairs], [dt.date(2021, 1, 1)])
    confirmed = places(("A", "x"), ("A", "Y"), ("A", "y "), ("B", None), ("É", "é"))
    deaths = places(("A", "x"), ("A", "X\t"), ("a", "y"), ("A", None), ("B", "p"), ("A", "q"), ("E", "é"), (None, "x"), ("", "x"), ("A", "q"))
    write_sources(str(tmp_path), confirmed, deaths, places(("b ", "")))
    found = {tuple(r) for r in checks.match_unlinked_locations(spark, str(tmp_path)).collect()}
    assert found == {
        ("deaths", "A", "X\t", "spelling", 1, "A", "x"), ("deaths", "a", "y", "spelling", 2, None, None), ("deaths", "A", "", "level", 0, None, None),
        ("deaths", "B", "p", "level", 0, None, None), ("deaths", "A", "q", "province", 0, None, None), ("deaths", "E", "é", "country", 0, None, None),
        ("recovered", "b ", "", "spelling", 1, "B", ""),
    }


TRUSTED = (
    "pais string, estado string, latitude double, longitude double, data timestamp, quantidade_confirmados long,"
    " quantidade_mortes long, quantidade_recuperados long, ano int, mes int"
)
FEED = (
    "report_id long, pais string, estado string, latitude double, longitude double, data timestamp, quantidade_confirmados long,"
    " quantidade_mortes long, quantidade_recuperados long, reported_at timestamp"
)


def test_revisions_find_rows_in_wrong_partitions(spark, tmp_path):
    rows = [("A", "", 1.0, 1.0, day(f"2021-03-0{d}"), d, 0, 0, ano, mes) for d, ano, mes in ((1, 2021, 3), (2, 2021, 5), (3, None, None))]
    rows += [("A", "", 1.0, 1.0, day("2021-05-09"), 9, 0, 0, 2021, 5), ("B", "", 1.0, 1.0, day("2021-06-09"), 9, 0, 0, 2021, 6)]
    overwrite_table(spark.createDataFrame(rows, TRUSTED), str(tmp_path), ("ano", "mes"))
    feed = [(d, "A", None, 1.0, 1.0, day(f"2021-03-0{d}"), 100 + d, None, None, day("2021-04-01")) for d in (1, 2, 3, 4)]
    merged = revisions.merge_into_trusted(spark, str(tmp_path), spark.createDataFrame(feed, FEED))
    assert sorted((r.data.month, r.data.day, r.quantidade_confirmados) for r in merged.collect()) == [(3, 1, 101), (3, 2, 102), (3, 3, 103), (3, 4, 104), (5, 9, 9), (6, 9, 9)]


def test_reports_keep_rows_without_country_or_day(spark, tmp_path):
    rows = [(None, "", 1.0, 1.0, day("2021-03-01"), 5, 0, 0, 2021, 3), (None, "x", 1.0, 1.0, day("2021-03-01"), 15, 0, 0, 2021, 3), ("A", "", 1.0, 1.0, None, 7, 0, 0, None, None)]
    table = spark.createDataFrame(rows, TRUSTED)
    assert sorted(r.share for r in country.province_share(table).collect()) == [0.25, 0.75, 1.0]
    assert {r.pais: r.d_2021_03_01 for r in country.pivot_country_series(table).collect()} == {None: 20, "A": None}
    table.write.parquet(str(tmp_path / "trusted_daily.parquet"))
    spark.createDataFrame([], FEED).write.parquet(str(tmp_path / "count_revisions.parquet"))
    assert rows_of_spark(revisions.revision_impact_on_refined(spark, str(tmp_path))) == {}


def test_stream_takes_revisions_without_a_day(spark, tmp_path):
    feed, sink = str(tmp_path / "feed"), str(tmp_path / "sink")
    for batch, reported in enumerate(("2021-04-01", "2021-04-02", "2021-04-03")):
        rows = [(batch, "A", "", 1.0, 1.0, None if batch else day("2021-03-01"), batch, None, None, day(reported))]
        spark.createDataFrame(rows, FEED).write.mode("append").parquet(feed)
        streaming.stream_latest_revisions(spark, feed, sink)
    stored = spark.read.parquet(f"{sink}/latest")
    assert {(r.data, r.quantidade_confirmados) for r in stored.collect()} == {(day("2021-03-01"), 0), (None, 2)}
