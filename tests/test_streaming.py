"""Streaming sinks: independent of batch boundaries and order, and safe across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from casegrid.operators.revisions import latest_revisions
from casegrid.streaming import revisions as S
from conftest import data_dirs, rows_of_spark


def _feed_files(path: str, parts: int, reverse: bool) -> list[str]:
    """Cut the revision feed into ``parts`` files of consecutive rows under a new folder."""
    table = pq.read_table(os.path.join(path, "count_revisions.parquet"))
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks.reverse()
    folder = tempfile.mkdtemp(prefix="feed-src-")
    files = []
    for i, chunk in enumerate(chunks):
        f = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, f)
        files.append(f)
    return files


@pytest.mark.parametrize("reverse", [False, True])
def test_latest_sink_survives_restart_and_ignores_order(spark, reverse):
    path = data_dirs()[-1]
    files = _feed_files(path, 4, reverse)
    feed = tempfile.mkdtemp(prefix="feed-")
    sink = tempfile.mkdtemp(prefix="sink-")
    for f in files[:2]:
        shutil.copy(f, feed)
    S.stream_latest_revisions(spark, feed, sink, with_totals=True, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(f, feed)
    S.stream_latest_revisions(spark, feed, sink, with_totals=True, files_per_batch=1)
    # A third run finds nothing new and changes nothing.
    S.stream_latest_revisions(spark, feed, sink, with_totals=True, files_per_batch=1)
    got = spark.read.parquet(f"{sink}/latest").select(*S.LATEST_COLUMNS)
    want = latest_revisions(spark.read.parquet(os.path.join(path, "count_revisions.parquet")))
    assert rows_of_spark(got) == rows_of_spark(want)
    totals = spark.read.parquet(f"{sink}/country_daily").select(*S.TOTAL_COLUMNS)
    want_totals = want.groupBy("pais", "data").agg(
        F.sum("quantidade_confirmados").alias("quantidade_confirmados"), F.count(F.lit(1)).alias("locations")
    )
    assert rows_of_spark(totals) == rows_of_spark(want_totals)


def test_a_stopped_run_goes_on_where_it_stopped(spark, monkeypatch):
    path = data_dirs()[-1]
    files = _feed_files(path, 4, reverse=False)
    feed, sink = os.path.dirname(files[0]), tempfile.mkdtemp(prefix="sink-")
    S.stream_latest_revisions(spark, feed, sink, files_per_batch=1, batches=1)
    assert rows_of_spark(S.read_latest(spark, sink)) == rows_of_spark(latest_revisions(spark.read.parquet(files[0])))

    def stop(partitions, table):
        partitions.coalesce(1).write.mode("overwrite").parquet(f"{table}/_staged/partitions")
        raise InterruptedError

    # The second run stops halfway through its first batch: rows are staged, some old ones already gone.
    with monkeypatch.context() as patched:
        patched.setattr(S, "replace_partitions", stop)
        with pytest.raises(StreamingQueryException):
            S.stream_latest_revisions(spark, feed, sink, files_per_batch=1)
    year = sorted(f for f in os.listdir(f"{sink}/latest") if f.startswith("ano="))[-1]
    shutil.rmtree(f"{sink}/latest/{year}")
    taken = []
    merge = S.upsert_latest_batch
    monkeypatch.setattr(S, "upsert_latest_batch", lambda rows, *paths: (taken.append(rows.count()), merge(rows, *paths)))
    S.stream_latest_revisions(spark, feed, sink, files_per_batch=1)
    assert len(taken) == 3
    want = latest_revisions(spark.read.parquet(os.path.join(path, "count_revisions.parquet")))
    assert rows_of_spark(S.read_latest(spark, sink)) == rows_of_spark(want)


def test_on_time_messages_reach_the_revision_sink(spark):
    path, sink = data_dirs()[-1], tempfile.mkdtemp(prefix="split-")
    S.late_revision_split(spark, path, 7.0, sink)
    feed = spark.read.parquet(os.path.join(path, "count_revisions.parquet"))
    on_time = feed.filter("unix_micros(reported_at) - unix_micros(data) <= 7 * 86400000000")
    got = spark.read.parquet(f"{sink}/latest").select(*S.LATEST_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(latest_revisions(on_time))


def test_late_split_keeps_each_message_once_across_restarts(spark):
    path = data_dirs()[-1]
    files = _feed_files(path, 3, reverse=False)
    feed = tempfile.mkdtemp(prefix="feed-")
    sink = tempfile.mkdtemp(prefix="split-")
    on_time, late = f"{sink}/on_time", f"{sink}/late_quarantine"
    for f in files[:2]:
        shutil.copy(f, feed)
    handler_run = S.feed_stream(spark, feed, files_per_batch=1)
    S.run_until_caught_up(handler_run, lambda b, i: S.split_late_batch(b, on_time, late, 7.0), f"{sink}/_checkpoint")
    shutil.copy(files[2], feed)
    # The same feed file again under another name: every message in it is a resend.
    shutil.copy(files[0], os.path.join(feed, "resent.parquet"))
    S.run_until_caught_up(S.feed_stream(spark, feed, files_per_batch=1), lambda b, i: S.split_late_batch(b, on_time, late, 7.0), f"{sink}/_checkpoint")
    got = spark.read.parquet(on_time).unionByName(spark.read.parquet(late))
    ids = [r["report_id"] for r in got.select("report_id").collect()]
    source = spark.read.parquet(os.path.join(path, "count_revisions.parquet"))
    assert len(ids) == len(set(ids)) == source.select("report_id").distinct().count()
    assert got.filter("late != (lateness_days > 7)").count() == 0
