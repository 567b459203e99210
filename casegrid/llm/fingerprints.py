"""Near-duplicate documents by SimHash: fingerprints that differ in two bits or fewer, joined into families.

Links are found by multi-index hashing. A fingerprint is cut into two halves, and a table lists the
fingerprints by the value of each half. Of two fingerprints within two bits of each other, either the
low halves are equal or the high halves differ in one bit at most, so looking up the low half itself
and a ball of radius one around the high half meets every link; complete distances are then verified.

A value that very many fingerprints share is not looked up pair by pair. The fingerprints around it are
gathered at their neighbours instead: two of them within two bits have a neighbour in common, and all
that meet at one neighbour are within two bits of each other, so one link each joins them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.text import broadcast_if_small, read_documents
from casegrid.operators.graph import components
from casegrid.sources.workspace import stored

#: Bits in which two linked fingerprints may differ. The tables and balls below are made for it.
MOST_BITS = 2
#: Fingerprints that share the value of a half, from which they are gathered at neighbours.
CROWDED = 16
_AT_ONCE = 50_000


def simhash(text: str | None, width: int = 3) -> int:
    """Majority of the hashes of all runs of ``width`` words, bit by bit, with A-Z lower-cased.

    A shorter text is one run; a text without words has the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(len(words) - width + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _AT_ONCE):
        part = words[start : min(start + _AT_ONCE, n) + width - 1]
        runs = map(b" ".join, zip(*(part[at:] for at in range(width)))) if len(words) >= width else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _with_one_bit_set(value: str, bits: int) -> str:
    """SQL for the values that set one more bit of a value."""
    return f"transform(filter(sequence(0, {bits - 1}), i -> shiftright({value}, i) & 1 = 0), i -> {value} | shiftleft(1L, i))"


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that join the ids of distinct fingerprints as all pairs within two bits would.

    ``prints`` is a stored table of ``fingerprint, id``.
    """
    halves = prints.select("fingerprint", "id", F.expr("shiftrightunsigned(fingerprint, 32)").alias("high"), F.expr("fingerprint & 4294967295").alias("low"))
    entry = "inline(array(struct(0 as half, high as value), struct(1 as half, low as value)))"
    table = halves.select("fingerprint", "id", F.expr(entry))
    # Of two high halves one bit apart, the one without that bit looks up the other.
    ball = f"concat(array(struct(1 as half, low as value), struct(0 as half, high as value)), transform({_with_one_bit_set('high', 32)}, v -> struct(0 as half, v as value)))"
    probes = halves.select(F.col("fingerprint").alias("probe"), F.col("id").alias("probe_id"), F.inline(F.expr(ball)))

    many = stored(table.groupBy("half", "value").agg(F.count("*").alias("n")).where(F.col("n") >= crowded).select("half", "value"), "crowded-halves")
    many = broadcast_if_small(many)
    keys = ["half", "value"]
    matches = probes.join(many, keys, "left_anti").join(table, keys).where("probe != fingerprint")
    sparse = matches.where(_distance("probe", "fingerprint") <= MOST_BITS).select(F.col("probe_id").alias("a"), F.col("id").alias("b"))

    near = probes.join(many, keys, "left_semi").select(F.col("probe").alias("fingerprint"), F.col("probe_id").alias("id")).distinct()
    flips = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    met = near.select("id", F.explode(flips).alias("neighbour"))
    least = met.groupBy("neighbour").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    dense = met.join(least.select("neighbour", "b"), "neighbour").where("id != b").select(F.col("id").alias("a"), "b")
    return sparse.union(dense)


def fingerprint_families(docs: DataFrame, width: int = 3, crowded: int = CROWDED) -> DataFrame:
    """One row per row of ``doc_id, text``: ``doc_id``, ``fingerprint`` as a long and ``component_id``.

    Two documents are linked if their fingerprints differ in two bits or fewer; ``component_id`` is
    the smallest id reachable over links. Texts without words share the fingerprint zero and are
    linked like any other. Equal ids are one node. Rows without an id have a fingerprint, but link
    nothing and get no component.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, width) for text in texts], dtype="int64")

    signed = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    known = signed.where("doc_id is not null")
    prints = stored(known.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    named = signed.join(broadcast_if_small(prints), "fingerprint", "left")

    repeated = known.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    same = named.where("doc_id != id").join(repeated, "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    roots = components(fingerprint_links(prints, crowded).union(same))
    joined = named.join(broadcast_if_small(stored(roots, "fingerprint-roots")), "id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "id"))
    return joined.select("doc_id", "fingerprint", component.alias("component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and family of every document."""
    found = fingerprint_families(read_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
