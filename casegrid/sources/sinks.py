"""Writing partitioned Parquet tables.

The writers ask Spark to *rebalance* rows on the partition columns before the
write instead of collapsing the output into one task. With adaptive execution
on, small partitions are coalesced into one file per directory and a large
partition (say, a month that holds a third of all rows) is split into several
files of the advisory size, so the write keeps its parallelism at any scale.

Rows that replace partitions of a stored table are staged beside it first:
Spark removes an old partition before it moves the new one in, so a stop
between the two would lose rows that only the table held. The staged copy is
complete by then, and :func:`finish_replacement` carries on from it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Folder value of a partition column that is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compact_partition_files(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Cluster rows by the partition columns so each partition directory gets few files.

    Adaptive execution coalesces small partitions into one file and splits a
    large one into files of the advisory size, instead of funnelling the
    whole table through one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), arranged: bool = False) -> None:
    """Replace the whole table at ``path``; partitions absent from ``df`` disappear.

    Rows that are ``arranged``, each task holding few partitions, are written without a further shuffle.
    """
    writer = (df if arranged else compact_partition_files(df, partition_by)).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with at least one file lies at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def stage_rows(df: DataFrame, path: str, partition_by: Sequence[str], arranged: bool = False) -> DataFrame:
    """Write rows meant for the table at ``path`` beside its partitions and read them back.

    ``df`` may read from the table. Readers of the table do not see staged
    rows. Columns that start with an underscore help to choose partitions and
    never reach the table. A replacement left over from a stopped run must be
    finished first, since this overwrites its rows. Rows that are ``arranged``, each task holding few
    partitions, are written without a shuffle.
    """
    staged = f"{path}/_staged/rows"
    (df if arranged else compact_partition_files(df, partition_by)).write.mode("overwrite").parquet(staged)
    return df.sparkSession.read.schema(df.schema).parquet(staged)


def replace_partitions(partitions: DataFrame, path: str) -> None:
    """Replace the listed partitions of the table at ``path`` with their staged rows.

    ``partitions`` has one row per partition and the partition columns only.
    A listed partition without staged rows becomes empty; all others stay.
    """
    partitions.coalesce(1).write.mode("overwrite").parquet(f"{path}/_staged/partitions")
    finish_replacement(partitions.sparkSession, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Carry out the replacement that is due at ``path``, if any.

    Jobs that update a stored table call this before they read it. Repeating
    a replacement that was stopped at any point gives the same table.
    """
    due_path = f"{path}/_staged/partitions"
    if not table_exists(spark, due_path):
        return
    due = spark.read.parquet(due_path)
    keys = due.columns
    chosen = due.collect()  # one row per partition
    if not chosen:
        return
    staged = spark.read.parquet(f"{path}/_staged/rows")
    rows = staged.select(*[c for c in staged.columns if not c.startswith("_")])
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(due[k]) for k in keys])
    filled = rows.join(due, same, "left_semi")
    filled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    held = set(rows.select(*keys).distinct().collect())
    for gone in set(chosen) - held:
        folder = "/".join(f"{k}={NULL_PARTITION if gone[k] is None else gone[k]}" for k in keys)
        rows.drop(*keys).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
    spark.createDataFrame([], due.schema).coalesce(1).write.mode("overwrite").parquet(due_path)


def replace_together(partitions: Mapping[str, DataFrame], folder: str) -> None:
    """Replace partitions of several tables in ``folder`` as one step, table by table in the given order.

    ``partitions`` lists for each table the partitions to replace, by integer columns; their rows must be
    staged. Nothing is replaced before the whole list is stored. From then on, :func:`finish_together`
    carries out what a stop left undone.
    """
    listed = [
        due.select(
            F.lit(step).alias("step"), F.lit(table).alias("table"),
            F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("int").alias("value")) for c in due.columns)).alias("keys"),
        )
        for step, (table, due) in enumerate(partitions.items())
    ]
    every = reduce(DataFrame.unionByName, listed)
    every.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_due")
    finish_together(every.sparkSession, folder)


def finish_together(spark: SparkSession, folder: str) -> None:
    """Carry out the replacements that are due for the tables in ``folder``, if any; repeating them changes nothing."""
    path = f"{folder}/_due"
    if not table_exists(spark, path):
        return
    listed = spark.read.parquet(path)
    due: dict[tuple[int, str], list] = {}
    for row in listed.collect():  # one row per partition
        due.setdefault((row["step"], row["table"]), []).append(row["keys"])
    for (_, table), keys in sorted(due.items()):
        schema = ", ".join(f"{k['name']} int" for k in keys[0])
        replace_partitions(spark.createDataFrame([tuple(k["value"] for k in one) for one in keys], schema), f"{folder}/{table}")
    if due:
        spark.createDataFrame([], listed.schema).coalesce(1).write.mode("overwrite").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used before overwriting a table that ``df`` was computed from, and to make
    a multi-step job restart from the checkpoint rather than from the sources
    when executors are lost.
    """
    from casegrid.sources.workspace import workspace_root

    workspace_root(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)
