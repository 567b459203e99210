"""Table writes, the ingestion gate, the daily run and month backfills."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from casegrid.plans import lake, revisions
from casegrid.sources.sinks import finish_replacement, overwrite_table, replace_partitions, stage_rows
from conftest import data_dir, rows_of_spark


def _months(path: str) -> set[str]:
    return {
        f"{y}/{m}"
        for y in os.listdir(path)
        if y.startswith("ano=")
        for m in os.listdir(os.path.join(path, y))
        if m.startswith("mes=")
    }


def test_overwrite_table_drops_months_missing_from_new_data(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    rows = spark.createDataFrame([(1, 2020, 1), (2, 2020, 2)], "v int, ano int, mes int")
    overwrite_table(rows, path, ("ano", "mes"))
    overwrite_table(rows.filter("mes = 2"), path, ("ano", "mes"))
    assert _months(path) == {"ano=2020/mes=2"}


def test_replaced_partitions_leave_other_months(spark):
    path = os.path.join(tempfile.mkdtemp(), "t")
    rows = spark.createDataFrame([(1, 2020, 1), (2, 2020, 2), (3, 2020, 3)], "v int, ano int, mes int")
    overwrite_table(rows, path, ("ano", "mes"))
    stage_rows(spark.createDataFrame([(8, 2020, 1), (9, 2020, 2)], "v int, ano int, mes int"), path, ("ano", "mes"))
    replace_partitions(spark.createDataFrame([(2020, 2), (2020, 3)], "ano int, mes int"), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(1, 2020, 1), (9, 2020, 2)]


def test_a_stop_between_removing_and_writing_a_partition_loses_no_rows(spark, monkeypatch):
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "count_revisions.parquet"))
    clean = revisions.store_trusted_copy(spark, data_dir("sf0.001"), tempfile.mkdtemp())
    want = rows_of_spark(revisions.merge_into_trusted(spark, clean, feed))

    path = revisions.store_trusted_copy(spark, data_dir("sf0.001"), tempfile.mkdtemp())

    def stop(partitions, table):
        partitions.coalesce(1).write.mode("overwrite").parquet(f"{table}/_staged/partitions")
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(revisions, "replace_partitions", stop)
        with pytest.raises(InterruptedError):
            revisions.merge_into_trusted(spark, path, feed)
    shutil.rmtree(f"{path}/ano=2020/mes=5")
    assert rows_of_spark(revisions.merge_into_trusted(spark, path, feed)) == want
    finish_replacement(spark, path)  # nothing is left to do
    assert rows_of_spark(lake.read_back(spark, path, lake.TRUSTED_COLUMNS)) == want


def test_refresh_keeps_stored_rows_of_unchanged_countries(spark):
    source, lake_dir, feed_dir = data_dir("sf0.001"), tempfile.mkdtemp(), tempfile.mkdtemp()
    feed = spark.read.parquet(f"{source}/count_revisions.parquet")
    country = feed.where("pais is not null and quantidade_confirmados is not null").agg(F.min("pais")).first()[0]
    feed.where(F.col("pais") == country).write.parquet(f"{feed_dir}/count_revisions.parquet")
    shutil.copy(f"{source}/trusted_daily.parquet", feed_dir)
    plain = spark.read.parquet(f"{source}/trusted_daily.parquet")
    # Marked averages, made up for the test, show which stored rows were left alone.
    marked = lake.refined_rows(plain).withColumn("media_movel_mortes", F.lit(-7).cast("bigint"))
    overwrite_table(marked, f"{lake_dir}/refined", ("ano",))
    got = revisions.incremental_refined_refresh(spark, feed_dir, lake_dir)
    assert got.where(F.col("pais") != country).where("media_movel_mortes != -7").count() == 0
    assert got.where(F.col("pais") == country).where("media_movel_mortes = -7").count() == 0
    assert got.count() >= marked.count()


def test_backfill_empties_a_chosen_month_the_sources_lack(spark):
    path = f"{tempfile.mkdtemp()}/trusted"
    trusted = lake.align_anchored(*lake.read_sources(spark, data_dir("sf0.001")))
    overwrite_table(trusted, path, ("ano", "mes"))
    before = lake.read_back(spark, path, lake.TRUSTED_COLUMNS).where("ano = 2020").count()
    shorter = [lake.restrict_days(t, (2021, 1), (2021, 2)) for t in lake.read_sources(spark, data_dir("sf0.001"))]
    lake.backfill_months(shorter, path, (2021, 2), (2021, 3))
    stored = lake.read_back(spark, path, lake.TRUSTED_COLUMNS)
    assert stored.where("ano = 2021 and mes = 3").count() == 0
    assert stored.where("ano = 2021 and mes = 2").count() > 0
    assert stored.where("ano = 2021 and mes = 4").count() > 0
    assert stored.where("ano = 2020").count() == before


def test_one_file_per_small_partition(spark):
    lake_dir = tempfile.mkdtemp()
    lake.build_refined(spark, data_dir("sf0.001"), lake_dir)
    for year in os.listdir(f"{lake_dir}/refined"):
        if year.startswith("ano="):
            files = [f for f in os.listdir(f"{lake_dir}/refined/{year}") if f.endswith(".parquet")]
            assert len(files) == 1


@pytest.mark.parametrize("threshold, passes", [(24, True), (25, False)])
def test_gate_decides_on_confirmed_rows_only(spark, threshold, passes):
    gate = lake.ingestion_gate(spark, data_dir("sf0.001"), threshold).collect()[0]
    assert gate["confirmed_rows"] == 25
    assert gate["passed"] is passes


def test_unreadable_source_is_a_clear_error(spark):
    with pytest.raises(RuntimeError, match="confirmed"):
        lake.ingestion_gate(spark, tempfile.mkdtemp())


def test_daily_run_writes_nothing_when_the_gate_fails(spark):
    lake_dir = tempfile.mkdtemp()
    out = lake.run_daily(spark, data_dir("sf0.001"), lake_dir, threshold=25)
    assert out.count() == 0
    assert os.listdir(lake_dir) == []


def test_daily_run_writes_three_tables_and_a_rerun_gives_the_same(spark):
    lake_dir = tempfile.mkdtemp()
    first = {r["table_name"]: r["row_count"] for r in lake.run_daily(spark, data_dir("sf0.001"), lake_dir, threshold=1).collect()}
    snapshot = rows_of_spark(spark.read.parquet(f"{lake_dir}/refined"))
    second = {r["table_name"]: r["row_count"] for r in lake.run_daily(spark, data_dir("sf0.001"), lake_dir, threshold=1).collect()}
    assert first == second
    assert set(first) == {"trusted", "refined", "research_r0"}
    assert first["trusted"] == lake.build_trusted(spark, data_dir("sf0.001"), tempfile.mkdtemp()).count()
    assert rows_of_spark(spark.read.parquet(f"{lake_dir}/refined")) == snapshot


def test_backfill_replaces_only_the_chosen_months(spark):
    lake_dir = tempfile.mkdtemp()
    trusted = f"{lake_dir}/trusted"
    # A stored table holding one made-up row in a month the sources do not cover.
    stale = spark.createDataFrame(
        [("Oldland", "", 0.0, 0.0, None, 1, 1, 1, 2019, 12), ("Oldland", "", 0.0, 0.0, None, 1, 1, 1, 2021, 2)],
        "pais string, estado string, latitude double, longitude double, data timestamp, "
        "quantidade_confirmados bigint, quantidade_mortes bigint, quantidade_recuperados bigint, ano int, mes int",
    )
    overwrite_table(stale, trusted, ("ano", "mes"))
    rebuilt = lake.backfill_trusted_months(spark, data_dir("sf0.001"), (2021, 1), (2021, 3), lake_dir)
    stored = spark.read.parquet(trusted)
    assert stored.filter("ano = 2019").count() == 1
    assert stored.filter("pais = 'Oldland' AND ano = 2021").count() == 0
    assert rebuilt.count() == stored.filter("ano = 2021 AND mes BETWEEN 1 AND 3").count() > 0
    snapshot = rows_of_spark(spark.read.parquet(trusted))
    lake.backfill_trusted_months(spark, data_dir("sf0.001"), (2021, 1), (2021, 3), lake_dir)
    assert rows_of_spark(spark.read.parquet(trusted)) == snapshot


def test_revision_merge_rewrites_only_touched_months_and_is_repeatable(spark):
    lake_dir = tempfile.mkdtemp()
    path = revisions.store_trusted_copy(spark, data_dir("sf0.001"), lake_dir)
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "count_revisions.parquet"))
    one_month = feed.filter((F.year("data") == 2020) & (F.month("data") == 5))
    before = {m: os.listdir(os.path.join(path, m)) for m in _months(path)}
    first = rows_of_spark(revisions.merge_into_trusted(spark, path, one_month))
    after = {m: os.listdir(os.path.join(path, m)) for m in _months(path)}
    changed = {m for m in before if before[m] != after.get(m)}
    assert changed <= {"ano=2020/mes=5"}
    assert rows_of_spark(revisions.merge_into_trusted(spark, path, one_month)) == first


def test_daily_run_writes_its_audits(spark):
    lake_dir = tempfile.mkdtemp()
    lake.run_daily(spark, data_dir("sf0.001"), lake_dir, threshold=1, audit_pairs=[("Hecesuene", "quantidade_mortes")]).collect()
    audit = spark.read.parquet(f"{lake_dir}/audit/trusted_monthly")
    assert audit.count() > 0 and {r["pais"] for r in audit.collect()} == {"Hecesuene"}
    top = spark.read.parquet(f"{lake_dir}/audit/refined_top")
    assert top.groupBy("measure").count().agg(F.max("count")).first()[0] <= 20
