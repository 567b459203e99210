"""Updates of several stored tables as one step, and figures as they were known at a month's end."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casegrid.operators.revisions import month_end_totals_as_known, overwritten_figures, upsert_revisions
from casegrid.plans import lake, revisions, updates
from casegrid.sources import sinks
from conftest import assert_same, data_dirs, duck, rows_of_spark

TRUSTED = (
    "pais string, estado string, latitude double, longitude double, data timestamp, quantidade_confirmados long,"
    " quantidade_mortes long, quantidade_recuperados long, ano int, mes int"
)
FEED = (
    "report_id long, pais string, estado string, latitude double, longitude double, data timestamp, reported_at timestamp,"
    " quantidade_confirmados long, quantidade_mortes long, quantidade_recuperados long"
)


def at(month, day, year=2021):
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def message(n, place, day, sent, confirmed):
    return (n, *place, 1.0, 1.0, day, sent, confirmed, None, None)


def test_a_late_revision_changes_only_the_final_figure(spark):
    a, b = ("A", None), ("A", "x")
    feed = [
        message(1, a, at(1, 30), at(1, 31), 10),
        message(1, a, at(1, 30), at(1, 31), 10),
        message(2, a, at(1, 30), at(3, 5), 14),
        message(3, b, at(1, 31), at(2, 1), 5),
        message(4, a, at(3, 1), at(3, 2), 20),
        message(5, (None, "x"), at(5, 1), at(5, 2), 9),
        message(6, b, at(6, 1), at(6, 2), None),
    ]
    got = {(r.pais, r.corte.month): tuple(r)[2:] for r in month_end_totals_as_known(spark.createDataFrame(feed, FEED)).collect()}
    # The message sent on the first instant of February is not known then.
    assert got == {("A", 2): (1, 10, 14, 0.4), ("A", 3): (2, 15, 19, 4 / 15), ("A", 4): (2, 25, 25, 0.0)}
    assert month_end_totals_as_known(spark.createDataFrame([], FEED)).count() == 0


@pytest.mark.parametrize("path", data_dirs())
def test_month_end_totals(spark, path):
    assert_same(revisions.month_end_totals_as_known(spark, path), duck(path), revisions.MONTH_END_TOTALS_AS_KNOWN_SQL)


def tables(spark, folder):
    columns = {"trusted": lake.TRUSTED_COLUMNS, **{t: c for t, (c, _) in updates.DERIVED.items()}}
    return {t: rows_of_spark(lake.read_back(spark, f"{folder}/{t}", c)) for t, c in columns.items()}


def expected_report(before, after):
    report = Counter()
    for table in after:
        year = -2 if table == "trusted" else -1
        for kind, rows in (("rows", after[table]), ("changed", after[table] - before[table]), ("removed", before[table] - after[table])):
            for row, n in rows.items():
                report[table, row[year], kind] += n
    return report


@pytest.mark.parametrize("path", data_dirs())
def test_three_tables_follow_the_revisions(spark, path, monkeypatch):
    plain = spark.read.parquet(f"{path}/trusted_daily.parquet").select(*lake.TRUSTED_COLUMNS)
    merged = upsert_revisions(plain, spark.read.parquet(f"{path}/count_revisions.parquet")).select(*lake.TRUSTED_COLUMNS)
    before, after = (
        {"trusted": rows_of_spark(t), **{n: rows_of_spark(derive(t).select(*c)) for n, (c, derive) in updates.DERIVED.items()}}
        for t in (plain, merged)
    )
    folder = tempfile.mkdtemp()
    report = updates.apply_revisions_to_lake(spark, path, folder).collect()
    assert tables(spark, folder) == after
    want = expected_report(before, after)
    assert {(r[0], r[1]): tuple(r)[2:] for r in report} == {
        (t, y): tuple(want[t, y, k] for k in ("rows", "changed", "removed")) for t, y, _ in want
    }
    again = updates.apply_revisions_to_lake(spark, path, folder)
    assert again.where("changed_rows > 0 or removed_rows > 0").count() == 0 and tables(spark, folder) == after

    stopped, replace = tempfile.mkdtemp(), sinks.replace_partitions

    def stop_after_trusted(due, table):
        if table.endswith("/refined"):
            raise InterruptedError
        replace(due, table)

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "replace_partitions", stop_after_trusted)
        with pytest.raises(InterruptedError):
            updates.apply_revisions_to_lake(spark, path, stopped)
    assert tables(spark, stopped)["refined"] == before["refined"]
    updates.apply_revisions_to_lake(spark, path, stopped)
    assert tables(spark, stopped) == after


def day_row(pais, estado, day, *counts, lat=1.0):
    return (pais, estado, lat, 1.0, day, *counts, day.year, day.month)


def test_history_keeps_overwritten_figures(spark, monkeypatch):
    frame = lambda rows: spark.createDataFrame(rows, TRUSTED)
    first = [day_row("A", None, at(1, 1), 1, None, 3), day_row("A", "", at(1, 1), 1, None, 3, lat=2.0), day_row("B", "x", at(1, 1), 5, 0, 0), day_row("C", "", at(2, 1), 7, 0, 0)]
    second = [day_row("A", "", at(1, 1), 2, 0, 6), day_row("B", "x", at(1, 1), 5, 0, 0), day_row("D", "", at(3, 1), 8, 0, None)]
    want = {
        ("A", "", "revised", 2, 2, None, 0, 6, 6),
        ("C", "", "removed", 7, None, 0, None, 0, None),
        ("D", "", "new", None, 8, None, 0, None, None),
    }
    plain = lambda rows: {(r.pais, r.estado, *tuple(r)[3:]) for r in rows.collect()}
    assert plain(overwritten_figures(frame(first), frame(second))) == want

    folder = tempfile.mkdtemp()
    sinks.overwrite_table(frame(first), f"{folder}/trusted", ("ano", "mes"))
    replace = sinks.replace_partitions

    def stop_after_history(due, table):
        if table.endswith("/trusted"):
            raise InterruptedError
        replace(due, table)

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "replace_partitions", stop_after_history)
        with pytest.raises(InterruptedError):
            updates.load_with_history(spark, folder, frame(second))
    assert updates.load_with_history(spark, folder, frame(second)).count() == 0
    assert rows_of_spark(lake.read_back(spark, f"{folder}/trusted", lake.TRUSTED_COLUMNS)) == rows_of_spark(frame(second))
    assert updates.load_with_history(spark, folder, frame(first)).count() == 3
    history = spark.read.parquet(f"{folder}/trusted_history")
    assert plain(history.where(F.col("carga") == 1).select(*updates.HISTORY_COLUMNS)) == want and history.count() == 6


def test_changed_trusted_rows_are_counted_without_comparing_them(spark, monkeypatch):
    first = [day_row("A", None, at(1, 1), 5, 1, 1), day_row("A", None, at(1, 1), 5, 1, 1), day_row("A", "", at(1, 1), 7, 1, 1), day_row("B", "", at(2, 1), 2, 0, 0)]
    folder = tempfile.mkdtemp()
    trusted = spark.createDataFrame(first, TRUSTED)
    lake.write_trusted(trusted, folder)
    lake.write_refined(trusted, folder)
    lake.write_weekly_growth(trusted, folder)
    compared, plain = [], updates.differing_rows
    monkeypatch.setattr(updates, "differing_rows", lambda old, new, by: compared.append(old.columns) or plain(old, new, by))
    feed = [message(1, ("A", None), at(1, 1), at(1, 2), 7), message(2, ("C", "x"), at(1, 3), at(1, 4), 1)]
    report = updates.apply_revisions(spark, folder, spark.createDataFrame(feed, FEED)).where("table_name = 'trusted'").collect()
    # Two rows rise to the figure that a third one has already; one place is new.
    assert [tuple(r)[1:] for r in report] == [(2021, 5, 3, 2)]
    assert len(compared) == 2 and not any("estado" in columns for columns in compared)
