"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.sources.workspace import stored


def _settled(edges: DataFrame) -> bool:
    """Whether distinct edges towards smaller ids are stars: each id has one edge, or is a root."""
    ends = F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("out")), F.struct(F.col("b").alias("id"), F.lit(0).alias("out")))
    uses = edges.select(F.inline(ends)).groupBy("id").agg(F.sum("out").alias("out"), F.count("*").alias("n"))
    return uses.where("out > 0 and n > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of ``a, b`` can reach: ``id, root``.

    Edges are turned towards smaller ids until every id points at its root, in turn from the side of
    larger and of smaller neighbours. Each step is stored, so a lost executor costs that step only.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        edges = stored(small.select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a != b").distinct(), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
