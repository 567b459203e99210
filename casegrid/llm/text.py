"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: the space and the ASCII controls from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def words(text: str | Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), SPACE), "")


def broadcast_if_small(table: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """Mark a stored table of narrow rows for a broadcast join if its count proves it small; else Spark plans the join."""
    return F.broadcast(table) if table.count() <= most_rows else table
