"""Where jobs put the tables they write when the caller gives no folder.

On a cluster every executor must see the same folder, so the jobs use the
shared folder named by ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casegrid-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the workspace for one run of one job."""
    return f"{workspace_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table, computed once, written to the shared workspace and read back.

    Later steps then start from files that survive the loss of executors, and Spark knows their size.
    """
    path = new_run_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
