"""Near-duplicate documents: equal or similar sets of word shingles, joined into families.

Signatures come from circulant MinHash: one permutation scatters the shingles, a second one, shifted
by one place for each coordinate, gives all coordinates. Documents that agree in a band of
coordinates are candidates, and every link is confirmed on the full sets.

A large group is never expanded into all its pairs. Equal sets count once. Each bucket checks its
members against one hub of its own, which joins nearly everything that belongs together; what a
bucket still holds apart is then compared in blocks, around the largest family met.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.text import read_documents
from casegrid.operators.graph import components
from casegrid.sources.workspace import stored

#: A pair that is exactly 80 % alike shares none of 30 bands of 4 coordinates with a chance of 1 in 7 million.
BANDS, ROWS = 30, 4
#: Places over which the first permutation scatters shingles.
_PLACES = 1 << 20
#: Members of a family, or documents held against it, in one comparison.
BLOCK = 512


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, with A-Z lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(max(len(words) - width + 1, 1), np.uint64)
    for at in range(min(width, len(words))):
        runs = (runs ^ hashes[at : at + runs.size]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


@cache
def _second_permutation() -> np.ndarray:
    """Windows of the second permutation: row ``i`` holds its values at ``i`` under every shift."""
    values = np.random.default_rng(1).permutation(_PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[: BANDS * ROWS]]), BANDS * ROWS)


def band_hashes(own: np.ndarray) -> np.ndarray:
    """Hash of each band of the MinHash signature."""
    shifted = _second_permutation()
    places = ((own * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)
    signature = shifted[places[:2000]].min(axis=0)
    for start in range(2000, places.size, 2000):
        np.minimum(signature, shifted[places[start : start + 2000]].min(axis=0), out=signature)
    bands = signature.reshape(BANDS, ROWS)
    return np.array([xxhash.xxh3_64_intdigest(band.tobytes(), seed) for seed, band in enumerate(bands)], np.uint64).astype(np.int64)


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(a.size, b.size) < percent * max(a.size, b.size):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (both.size - shared)


def families(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``doc_id, text``: ``doc_id, n_shingles, component_id``.

    Two documents are linked if their sets of distinct ``width``-word shingles share ``percent`` of
    their union; ``component_id`` is the smallest id reachable over links. Documents without words
    are linked with nothing. Equal ids are one node; rows without an id are left out.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                own = shingles(text, width)
                rows.append((doc, own.size, xxhash.xxh3_128_digest(own.tobytes()), band_hashes(own)) if own.size else (doc, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "bands"])

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "own": [shingles(text, width).tobytes() for text in batch["text"]]})

    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = stored(docs.mapInPandas(sign, "doc_id long, n_shingles long, content binary, bands array<long>"), "signatures")
    contents = stored(signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("id")), "contents")

    # Copies are left out from here on: one document stands for each set.
    chosen = signed.select("content", F.col("doc_id").alias("id"), "bands").join(contents, ["content", "id"])
    banded = stored(chosen.select("id", F.explode("bands").alias("band")).distinct(), "bands")
    # Each band takes its own hub, so one unlike document cannot stand at the centre of all buckets.
    hubs = banded.groupBy("band").agg(F.min_by("id", F.xxhash64("id", "band")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(banded.join(hubs.select("band", "hub"), "band"), "buckets")
    members = stored(docs.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInPandas(sets, "id long, own binary"), "member-sets")

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(a, b)], dtype=bool)

    pairs = buckets.where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = stored(_confirmed(pairs, members, alike), "links")
    roots = components(links)

    # Families found so far are stars already, so only the late links leave steps to take. An id that
    # stands for several sets joins them.
    repeated = signed.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    same = signed.join(repeated, "doc_id", "left_semi").join(contents, "content").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    roots = components(roots.toDF("a", "b").union(_late_links(buckets, members, roots, percent)).union(same))
    named = signed.select("doc_id", "n_shingles", "content").join(contents, "content", "left")
    joined = named.select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id")).join(roots, "id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("root", "id").alias("component_id"))


def _late_links(buckets: DataFrame, members: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links between families that share a bucket but were not joined through its hub.

    Every document of such a bucket has a home, the largest family it meets in any, and is compared
    with all documents of that home. Buckets in which documents of several homes meet are compared
    as well, once for all that hold the same documents. No comparison makes rows of pairs: each
    takes blocks of documents, and gives one link for each family that a document belongs to.
    """
    named = members.select("id").distinct().join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    named = stored(named.join(named.groupBy("root").agg(F.count("*").alias("n")), "root"), "families")
    placed = buckets.select("band", "id").join(named, "id")
    largest = placed.groupBy("band").agg(F.max(F.struct("n", "root")).alias("top"), F.min("root").alias("a"), F.max("root").alias("b"))
    met = placed.join(largest.where("a != b").select("band", "top"), "band")
    homes = stored(met.groupBy("id", "root").agg(F.max("top").getField("root").alias("home")), "homes")

    mixed = stored(met.select("band", "id").join(homes, "id"), "mixed-buckets")
    shares = mixed.groupBy("band", "home").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38)")).alias("ids"))
    shares = shares.groupBy("band").agg(F.max(F.struct("n", "home")).getField("home").alias("main"), F.count("*").alias("homes"), F.sum("ids").alias("ids"))
    distinct = shares.where("homes > 1").groupBy("ids", "main").agg(F.min("band").alias("band"))
    across = mixed.join(distinct.select("band", "main"), "band").select(F.lit(1).alias("kind"), F.col("band").alias("place"), "id", "root", (F.col("home") != F.col("main")).alias("guest"))
    within = homes.select(F.lit(0).alias("kind"), F.col("home").alias("place"), "id", "root", (F.col("root") != F.col("home")).alias("guest"))
    return stored(_compared(within.union(across), members, percent), "late-links")


def _compared(placed: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the guests of each place and its other documents, of other families."""
    place = ["kind", "place"]
    blocks = placed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("hosts"), F.ceil(F.count_if("guest") / BLOCK).cast("int").alias("guests"))
    dealt = placed.join(blocks.where("guests > 0"), place).join(members, "id").withColumn("block", F.xxhash64("id"))
    guests = dealt.where("guest").select(*place, F.pmod("block", "guests").cast("int").alias("g"), F.explode(F.sequence(F.lit(0), F.col("hosts") - 1)).alias("h"), "id", "root", "own")
    hosts = dealt.select(*place, F.explode(F.sequence(F.lit(0), F.col("guests") - 1)).alias("g"), F.pmod("block", "hosts").cast("int").alias("h"), "id", "root", "own")
    hosts = hosts.toDF(*hosts.columns)  # Both sides come from one table, so Spark needs new columns to tell them apart.

    def compare(key: tuple, guest: pd.DataFrame, host: pd.DataFrame) -> pd.DataFrame:
        if guest.empty or host.empty:
            return pd.DataFrame({"a": [], "b": []})
        own = [np.frombuffer(x, np.uint64) for x in host["own"]]
        sizes = np.array([x.size for x in own])
        every, owner = np.concatenate(own), np.repeat(np.arange(len(own)), sizes)
        order = np.argsort(every, kind="stable")
        every, owner = every[order], owner[order]
        ids, families = host["id"].to_numpy(), host["root"].to_numpy()
        found = []
        for doc, root, x in zip(guest["id"], guest["root"], guest["own"]):
            x = np.frombuffer(x, np.uint64)
            first, last = np.searchsorted(every, x, "left"), np.searchsorted(every, x, "right")
            n = last - first
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(own))
            linked = np.flatnonzero((100 * shared >= percent * (sizes + x.size - shared)) & (families != root))
            # One link joins the document to the whole of a family.
            found += [(doc, ids[linked[i]]) for i in np.unique(families[linked], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"])

    keys = [*place, "g", "h"]
    return guests.groupBy(*keys).cogroup(hosts.groupBy(*keys)).applyInPandas(compare, "a long, b long")


def _confirmed(pairs: DataFrame, members: DataFrame, alike: Callable[..., Column]) -> DataFrame:
    """The pairs ``a, b`` whose full sets are alike."""
    for side in "ab":
        pairs = pairs.join(members.select(F.col("id").alias(side), F.col("own").alias(f"own_{side}")), side)
    return pairs.where(alike("own_a", "own_b")).select("a", "b")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each family: the one with the smallest id.

    Documents without words and rows without an id all stay.
    """
    found = families(docs, width, percent)
    gone = found.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Family of every document, for two-word shingles."""
    found = families(read_documents(spark, folder), width=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
