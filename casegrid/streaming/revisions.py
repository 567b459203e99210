"""Streaming jobs over the revision feed.

Each job reads the feed with ``readStream`` and handles every micro-batch in
``foreachBatch``. The sinks are Parquet tables partitioned by the year and
month of the revised day. A batch rewrites only the partitions it touches:
it reads those partitions (partition pruning), merges the batch in, stages
the result beside the table and replaces just those partitions from there.

Restarts are safe because progress is checkpointed by Spark and every merge
is idempotent: the newest revision of a key is a maximum, and replaying a
batch (after a failure between the write and the offset commit) merges the
same rows again to the same result. A stop halfway through a replacement is
made good from the staged rows first. The order and grouping of batches do
not matter for the same reason.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.functions.calendar import MICROS_PER_DAY, utc_month, utc_year
from casegrid.operators.revisions import (
    LATEST_COLUMNS,
    distinct_messages,
    keyed_revisions,
    latest_revisions,
    lateness_micros,
)
from casegrid.sources.sinks import finish_replacement, replace_partitions, stage_rows, table_exists
from casegrid.sources.workspace import new_run_dir

MONTH = ("ano", "mes")
TOTAL_COLUMNS = ("pais", "data", "quantidade_confirmados", "locations")
SPLIT_COLUMNS = ("report_id", "pais", "estado", "data", "reported_at", "lateness_days", "late")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"ano": utc_year("data"), "mes": utc_month("data")})


def _touched_months(batch: DataFrame) -> list[tuple[int, int]]:
    """The (ano, mes) partitions a batch touches: at most one per calendar month."""
    return [(r["ano"], r["mes"]) for r in batch.select(*MONTH).distinct().collect()]


def _months_filter(months: list[tuple[int, int]]) -> F.Column:
    """Rows of the given months; those without a day are a month of their own."""
    keys = [-1 if y is None else y * 100 + m for y, m in months]
    return F.coalesce(F.col("ano") * 100 + F.col("mes"), F.lit(-1)).isin(keys)


def _read_months(spark: SparkSession, path: str, months: list[tuple[int, int]]) -> DataFrame | None:
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).filter(_months_filter(months))


def watch_path(path: str) -> str:
    """A path the file stream source can watch.

    The source watches a folder or a glob; a single ``.parquet`` file is
    watched through a glob that matches only that file name.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def feed_stream(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The revision feed at ``feed_path`` (a folder of Parquet files, or one file) as a stream."""
    feed_path = watch_path(feed_path)
    schema = spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_path)


@contextmanager
def _persisted(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch cached while the handler reads it more than once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def run_until_caught_up(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, batches: int | None = None
) -> None:
    """Run ``handler`` on each micro-batch of ``stream`` until all available input is processed.

    With ``batches``, the run stops when that many are done and more is waiting; the next run goes on there.
    Spark logs such a stop as a failed batch.
    """
    done = 0

    def counted(batch: DataFrame, batch_id: int) -> None:
        nonlocal done
        if done == batches:
            done += 1
            raise InterruptedError(f"stopped before batch {batch_id}, as asked")
        handler(batch, batch_id)
        done += 1

    query = (
        stream.writeStream.foreachBatch(counted)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if batches is None or done <= batches:
            raise


def upsert_latest_batch(batch: DataFrame, latest_path: str, totals_path: str | None = None) -> None:
    """Merge one batch into the newest-revision sink (and the country totals, if asked)."""
    spark = batch.sparkSession
    rows = keyed_revisions(batch).select(*LATEST_COLUMNS)
    months = _touched_months(_with_month(rows))
    if not months:
        return
    finish_replacement(spark, latest_path)
    current = _read_months(spark, latest_path, months)
    if current is not None:
        rows = rows.unionByName(current.select(*LATEST_COLUMNS))
    merged = stage_rows(_with_month(latest_revisions(rows, by_month=True)), latest_path, MONTH, arranged=True)
    replace_partitions(merged.select(*MONTH).distinct(), latest_path)
    if totals_path:
        finish_replacement(spark, totals_path)
        totals = merged.groupBy("pais", "data", *MONTH).agg(
            F.sum("quantidade_confirmados").alias("quantidade_confirmados"),
            F.count(F.lit(1)).alias("locations"),
        )
        replace_partitions(stage_rows(totals, totals_path, MONTH).select(*MONTH).distinct(), totals_path)


def stream_latest_revisions(
    spark: SparkSession,
    feed_path: str,
    sink_dir: str,
    with_totals: bool = False,
    files_per_batch: int | None = None,
    batches: int | None = None,
) -> None:
    """Run the feed into ``<sink_dir>/latest`` (and ``<sink_dir>/country_daily``) until caught up.

    ``batches`` ends the run earlier; the next one goes on from there.
    """
    latest_path = f"{sink_dir}/latest"
    totals_path = f"{sink_dir}/country_daily" if with_totals else None

    def handler(batch: DataFrame, batch_id: int) -> None:
        with _persisted(batch) as rows:
            upsert_latest_batch(rows, latest_path, totals_path)

    run_until_caught_up(feed_stream(spark, feed_path, files_per_batch), handler, f"{sink_dir}/_checkpoint", batches)


def read_latest(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest revision of each key that the stream has stored so far."""
    return _read_sink(spark, f"{sink_dir}/latest", LATEST_COLUMNS)


def stream_revisions_upsert(spark: SparkSession, data_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Stream the revision feed into a table of the newest revision per key and return it."""
    sink_dir = sink_dir or new_run_dir(spark, "revision-stream")
    stream_latest_revisions(spark, f"{data_dir.rstrip('/')}/count_revisions.parquet", sink_dir)
    return read_latest(spark, sink_dir)


def stream_country_daily_totals(spark: SparkSession, data_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Stream the feed and maintain per-country daily confirmed totals of the newest revisions."""
    sink_dir = sink_dir or new_run_dir(spark, "revision-stream")
    stream_latest_revisions(spark, f"{data_dir.rstrip('/')}/count_revisions.parquet", sink_dir, with_totals=True)
    return _read_sink(spark, f"{sink_dir}/country_daily", TOTAL_COLUMNS)


def _read_sink(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    if not table_exists(spark, path):
        return _empty(spark, columns)
    return spark.read.parquet(path).select(*columns)


def _empty(spark: SparkSession, columns: tuple[str, ...]) -> DataFrame:
    types = {
        "pais": "string", "estado": "string", "data": "timestamp", "report_id": "bigint",
        "reported_at": "timestamp", "latitude": "double", "longitude": "double",
        "quantidade_confirmados": "bigint", "quantidade_mortes": "bigint",
        "quantidade_recuperados": "bigint", "locations": "bigint", "lateness_days": "double",
        "late": "boolean",
    }
    return spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in columns))


def split_late_batch(
    batch: DataFrame, on_time_path: str, late_path: str, limit_days: float, latest_path: str | None = None
) -> None:
    """Route one batch's new messages to the on-time log or the late quarantine.

    On-time messages also go on to the newest-revision sink at ``latest_path``, if given.
    """
    spark = batch.sparkSession
    days = lateness_micros() / F.lit(float(MICROS_PER_DAY))
    msgs = _with_month(
        distinct_messages(batch).withColumns({"lateness_days": days, "late": days > F.lit(float(limit_days))})
    )
    months = _touched_months(msgs)
    if not months:
        return
    for path, late in ((on_time_path, False), (late_path, True)):
        part = msgs.filter(F.col("late") == F.lit(late))
        seen = _read_months(spark, path, months)
        if seen is not None:
            part = part.join(seen.select("report_id"), "report_id", "left_anti")
        # Appending never rewrites the files the anti-join read, so no checkpoint is needed.
        part.write.mode("append").partitionBy(*MONTH).parquet(path)
    if latest_path:
        upsert_latest_batch(batch.filter(days <= F.lit(float(limit_days))), latest_path)


def late_revision_split(
    spark: SparkSession,
    data_dir: str,
    limit_days: float = 7.0,
    sink_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the feed, send on-time messages to the revision sink and late ones to quarantine.

    The revision sink, ``<sink_dir>/latest``, keeps the newest on-time revision
    per key. Returns every distinct message with its lateness and ``late``
    flag, read back from the log of on-time messages and the quarantine.
    """
    sink_dir = sink_dir or new_run_dir(spark, "revision-split")
    on_time, late = f"{sink_dir}/on_time", f"{sink_dir}/late_quarantine"

    def handler(batch: DataFrame, batch_id: int) -> None:
        with _persisted(batch) as rows:
            split_late_batch(rows, on_time, late, limit_days, f"{sink_dir}/latest")

    feed = f"{data_dir.rstrip('/')}/count_revisions.parquet"
    run_until_caught_up(feed_stream(spark, feed, files_per_batch), handler, f"{sink_dir}/_checkpoint")
    parts = [_read_sink(spark, p, SPLIT_COLUMNS) for p in (on_time, late)]
    return parts[0].unionByName(parts[1])
