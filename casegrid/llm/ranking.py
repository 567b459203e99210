"""Ranked lexical search: the best documents for each of many stated texts.

A document is a vector of impacts, one for each term, and its score for an item is the inner product
with the item's term counts. Vectors are ordered by length and dealt into buckets. A bucket whose
longest vector cannot reach an item's worst hit so far (Cauchy-Schwarz) is skipped; inside, the
largest impact of each term in the bucket tells which terms a new hit must hold, and only documents
that may still reach the worst hit are scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casegrid.llm.text import read_documents
from casegrid.sources.workspace import stored

#: Vectors in a bucket, and distinct terms of the items that are searched for in one pass.
BUCKET, MOST_TERMS = 4096, 500_000
_TERM_BYTES = bytes(c for c in range(256) if c >= 0x80 or chr(c).isalnum())
_FOLDED = bytes(c if c in _TERM_BYTES else 0x20 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode().translate(_FOLDED).split()


@dataclass
class Items:
    """Some searched texts: their ids, and the terms of each with their counts."""

    ids: list[int]
    places: dict[bytes, int]
    counts: list[tuple[np.ndarray, np.ndarray]]


def item_blocks(items: DataFrame, most_terms: int = MOST_TERMS) -> Iterator[Items]:
    """The items in blocks of a bounded number of distinct terms; the driver holds one block at a time."""
    block = Items([], {}, [])
    for item, text in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        counts = Counter(terms(text))
        if not counts:
            continue
        if block.ids and len(block.places) + len(counts) > most_terms:
            yield block
            block = Items([], {}, [])
        at = [block.places.setdefault(term, len(block.places)) for term in counts]
        block.ids.append(item)
        block.counts.append((np.array(at, np.int64), np.array(list(counts.values()), np.int64)))
    if block.ids:
        yield block


class Hits:
    """The ``k`` best documents of one item: highest scores first, then smallest ids."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def worst(self) -> int:
        """The score that a document needs to be among the hits."""
        return int(self.scores[-1]) if self.scores.size == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[order], docs[order]


def search_bucket(docs: np.ndarray, lengths: np.ndarray, at: np.ndarray, impacts: np.ndarray, items: Items, hits: list[Hits]) -> None:
    """Add a bucket's documents to the hits of all items.

    ``lengths`` counts the terms of each document; ``at`` and ``impacts`` hold them in document order.
    """
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(docs.size), lengths)
    longest = math.sqrt(np.add.reduceat(impacts.astype(float) ** 2, ends - lengths).max())
    order = np.argsort(at, kind="stable")
    by_term, holders, held = at[order], owner[order], impacts[order]
    present, first = np.unique(by_term, return_index=True)
    last = np.append(first[1:], by_term.size)
    largest = np.maximum.reduceat(held, first)
    wanted = np.zeros(len(items.places), np.int64)
    for (own, counts), found in zip(items.counts, hits):
        # Rounding up keeps the bound safe in floating point.
        if longest * math.sqrt(float(counts @ counts)) * 1.000001 < found.worst:
            continue
        row = np.minimum(np.searchsorted(present, own), present.size - 1)
        here = present[row] == own
        row, n = row[here], counts[here]
        most = largest[row] * n
        rising = np.argsort(most)
        reach = np.cumsum(most[rising])
        # Terms that together stay below the worst hit cannot bring in a document by themselves.
        needed = rising[reach >= found.worst]
        if not needed.size:
            continue
        beyond = int(reach[-1] - most[needed].sum())
        bound = np.zeros(docs.size, np.int64)
        for i in needed:
            part = slice(first[row[i]], last[row[i]])
            bound[holders[part]] += held[part] * n[i]
        left = np.flatnonzero((bound > 0) & (bound + beyond >= found.worst))
        if not left.size:
            continue
        wanted[own] = counts
        place = np.repeat(ends[left] - np.cumsum(lengths[left]), lengths[left]) + np.arange(lengths[left].sum())
        scores = np.add.reduceat(wanted[at[place]] * impacts[place], np.cumsum(lengths[left]) - lengths[left])
        wanted[own] = 0
        good = scores >= found.worst
        found.add(scores[good], docs[left[good]])


def _ranked_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast(items)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = shared.value.places
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                own = terms(text)
                at, n = np.unique(np.array([places[t] for t in own if t in places], np.int32), return_counts=True)
                rows.append((doc, len(own), at.tobytes(), n.astype(np.int32).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    counted = stored(docs.mapInPandas(count, "doc_id long, n long, terms binary, counts binary"), "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(shared.value.places), np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=held.size)
        yield pd.DataFrame({"term": np.flatnonzero(held), "n": held[held > 0]})

    frequency = np.zeros(len(items.places), np.int64)
    for term, n in counted.select("terms").mapInPandas(holders, "term long, n long").groupBy("term").agg(F.sum("n")).toLocalIterator():
        frequency[term] = n
    weights = sc.broadcast(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, n, at, counts in batch.itertuples(index=False):
                times = np.frombuffer(counts, np.int32).astype(np.int64)
                size = 75 + 25 * n * n_docs // n_terms
                impacts = weights.value[np.frombuffer(at, np.int32)] * (1_000_000_000 * times // (1000 * times + 12 * size))
                rows.append((doc, float(np.linalg.norm(impacts.astype(float))), at, impacts.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "impacts"])

    vectors = counted.where("length(terms) > 0").mapInPandas(weigh, "doc_id long, length double, terms binary, impacts binary")
    vectors = stored(vectors.where("length > 0"), "impact-vectors")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = [Hits(k) for _ in shared.value.ids]
        for batch in batches:
            for start in range(0, len(batch), BUCKET):
                part = batch.iloc[start : start + BUCKET]
                at, impacts = np.frombuffer(b"".join(part["terms"]), np.int32), np.frombuffer(b"".join(part["impacts"]), np.int64)
                search_bucket(part["doc_id"].to_numpy(), part["terms"].str.len().to_numpy() // 4, at, impacts, shared.value, hits)
        for item, found in zip(shared.value.ids, hits):
            yield pd.DataFrame({"item_id": item, "doc_id": found.docs, "score": found.scores})

    # Neighbouring lengths share a task, longest first, so the worst hits rise early.
    by_length = vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    found = by_length.select("doc_id", "terms", "impacts").mapInPandas(search, "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return stored(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "ranked").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``. A term counts more the fewer
    documents hold it, and repeats in a document count less and less, the longer it is. Equal scores
    rank by ``doc_id``; documents that share no term with an item are never hits. Null and empty
    texts have no terms. Rows without an id are left out; equal item rows count once.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(items.where("item_id is not null")):
        found = found.union(_ranked_block(docs, block, k))
    return found


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return rank_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
