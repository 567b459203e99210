"""Shards of near-equal size that keep equal texts together.

Groups of equal texts lie in the order of a hash; each shard is a contiguous stretch of them. The
smallest capacity with which the shards suffice is found by binary search, filling shards greedily
to check a capacity. Only sums over ranges of the hash reach the driver: ranges in which a cut may
fall are split further until the cuts are exact.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casegrid.llm.text import read_documents
from casegrid.sources.workspace import stored

#: Hash bits by which a range is split at once; the driver holds 2**STEP_BITS sums for each split range.
STEP_BITS = 10
KEY_BITS = 60


@dataclass(frozen=True, order=True)
class Range:
    """Groups whose keys begin with the bits ``prefix``: total size and number."""

    first: int
    bits: int
    size: int
    groups: int


def cuts_for(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """Greedy filling: the index after each shard's last item, or none if the shards don't suffice."""
    ends, before = list(accumulate(sizes)), 0
    cuts = []
    for _ in range(shards):
        cut = bisect_right(ends, before + capacity)
        cuts.append(cut)
        if cut == len(ends):
            return cuts + [cut] * (shards - len(cuts))
        before = ends[cut - 1] if cut else 0
    return None


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which contiguous shards hold all items."""
    low, high = max(max(sizes, default=0), -(-sum(sizes) // shards)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if cuts_for(sizes, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def _sums(groups: DataFrame, within: list[Range]) -> list[Range]:
    """Sums over the parts of some ranges (all of one width), or of the whole key space."""
    bits = (within[0].bits if within else 0) + STEP_BITS
    chosen = groups
    if within:
        chosen = groups.where(F.shiftright("key", KEY_BITS - within[0].bits).isin([r.first >> (KEY_BITS - r.bits) for r in within]))
    part = F.shiftright("key", KEY_BITS - bits).alias("part")
    rows = chosen.groupBy(part).agg(F.sum("size").alias("size"), F.count("*").alias("groups")).collect()
    return [Range(r["part"] << (KEY_BITS - bits), bits, r["size"], r["groups"]) for r in rows]


def _cut_keys(groups: DataFrame, shards: int) -> list[int]:
    """First key of every shard but the first."""
    ranges = sorted(_sums(groups, []))
    while True:
        sizes = [r.size for r in ranges]
        high = smallest_capacity(sizes, shards)
        low = -(-sum(sizes) // shards)
        # With split ranges the capacity can only fall; a cut then lies between these bounds.
        ends, first, last = list(accumulate(sizes)), 0, 0
        open_ranges = set()
        for _ in range(shards - 1):
            a = bisect_right(ends, first + low)
            b = min(bisect_right(ends, last + high), len(ends) - 1)
            open_ranges.update(r for r in ranges[a : b + 1] if r.groups > 1 and r.bits < KEY_BITS)
            first, last = (ends[a - 1] if a else 0), ends[b] if b >= 0 else 0
        if not open_ranges:
            cuts = cuts_for(sizes, high, shards) or []
            return [ranges[c].first if c < len(ranges) else 1 << KEY_BITS for c in cuts[:-1]]
        widest = min(r.bits for r in open_ranges)
        split = [r for r in open_ranges if r.bits == widest]
        ranges = sorted([r for r in ranges if r not in set(split)] + _sums(groups, split))


def assign_shards(docs: DataFrame, shards: int = 8, text: str = "text") -> DataFrame:
    """Add ``size`` (bytes of the text plus 1), ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Equal texts share a shard; null counts as an empty text. A group larger than an even share gets
    a shard of its own, and the others are divided evenly. Repeated rows get slots of their own.
    Empty input gives an empty result. Other columns stay, but for earlier ones of these names.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(content).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    sized = docs.withColumn("size", (F.octet_length(content) + 1).cast("long"))
    groups = stored(sized.select(key.alias("key"), "size").groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0

    alone: list[int] = []
    for row in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if row["size"] * (shards - len(alone)) <= total:
            break
        alone.append(row["key"])
        total -= row["size"]
    cuts = _cut_keys(groups.where(~F.col("key").isin(alone)) if alone else groups, shards - len(alone))
    shard: Column = F.lit(len(alone))
    for cut in cuts:
        shard = shard + F.when(F.col("__key") >= cut, 1).otherwise(0)
    for number, own in enumerate(alone):
        shard = F.when(F.col("__key") == own, number).otherwise(shard)
    placed = sized.withColumn("__key", key).withColumn("shard", shard.cast("int")).drop("__key")
    return numbered(placed, "shard")


def numbered(rows: DataFrame, group: str, rows_a_block: int = 50_000) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each group, counted in blocks so that no task gets a whole group."""
    columns = [c for c in rows.columns if c != "slot"]
    blocks = max(1, rows.count() // rows_a_block)
    # A row belongs to a block by its content; equal rows are interchangeable.
    placed = rows.select(*columns).withColumn("__hash", F.xxhash64(*columns)).withColumn("__block", F.pmod("__hash", F.lit(blocks)))
    counts = placed.groupBy(group, "__block").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(group).orderBy("__block")) - F.col("__n")
    offsets = counts.select(group, "__block", before.alias("__before"))
    within = F.row_number().over(Window.partitionBy(group, "__block").orderBy("__hash")) - 1
    return placed.withColumn("__at", within).join(offsets, [group, "__block"]).select(*columns, (F.col("__before") + F.col("__at")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for eight shards of near-equal bytes."""
    content = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, folder).select("doc_id", "text", F.crc32(content).alias("text_crc32"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )
