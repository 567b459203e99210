"""Removal of passages that repeat across documents, found with FM-indexes.

A window of words is judged by its anchor, the run of words in it with the smallest hash; equal
windows have equal anchors. Windows whose anchor a pair of Bloom filters suspects in two documents
are sent, as stretches of text, to the shard of the anchor. Each shard indexes its stretches and
computes matching statistics by backward search: how many words of a window are found elsewhere,
and if all are, the first document that holds them. A shard that a frequent passage has filled is cut
into pieces with an index each; only the first holders of their windows are compared across pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.filters import repeated_filter, suspected_hashes
from casegrid.llm.text import read_documents
from casegrid.sources.workspace import stored

#: Words in a window, and in an anchor.
WINDOW, ANCHOR = 13, 6
#: Documents for which there is one shard, and shards that one task handles in turn.
DOCS_A_SHARD, SHARDS_A_TASK = 250, 8
#: Words in one index; a shard with more is cut into pieces.
WORDS_AN_INDEX = 500_000
#: Columns of packed numbers: ids of documents, where stretches start in them, their lengths, hashes of their words.
PACKED = ("docs", "first", "lengths", "words")


class BitRanks:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((bits.size // 64 + 1) * 64, bool)
        padded[: bits.size] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.zeros = bits.size - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Index of a sequence of small numbers for patterns of at most 15 of them.

    It keeps the transformed sequence as a wavelet tree, and for each suffix the ``owner`` of its place.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray) -> None:
        # Doubling the compared length four times sorts suffixes by their first 16 symbols.
        rank = symbols.astype(np.int64)
        for length in (1, 2, 4, 8):
            following = np.zeros_like(rank)
            following[:-length] = rank[length:] + 1
            _, rank = np.unique(rank * (rank.size + 2) + following, return_inverse=True)
        suffixes = np.argsort(rank, kind="stable")
        self.owners = owners[suffixes]
        transformed = symbols[suffixes - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for shift in range(int(symbols.max()).bit_length() - 1, -1, -1):
            bits = (transformed >> shift & 1).astype(bool)
            self.levels.append((shift, BitRanks(bits)))
            transformed = np.concatenate([transformed[~bits], transformed[bits]])
        # What turns a place below the last level into the start of an interval: the symbol's own first places.
        every = np.arange(self.starts.size - 1)
        self.offsets = self.starts[:-1] - self._descend(every, np.zeros_like(every))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where places of the transformed sequence lie below the last wavelet level, on each symbol's path."""
        for shift, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, bits.zeros + ones, at - ones)
        return at

    def matching_statistics(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many last symbols of each row of ``patterns`` occur twice or more, and the interval of suffixes that begin with them.

        Backward search adds a symbol at a time; rows that only one place continues drop out.
        """
        low, high = self.starts[patterns[:, -1]], self.starts[patterns[:, -1] + 1]
        lengths = (high - low > 1).astype(np.int64)
        going = np.flatnonzero(lengths)
        for symbol in patterns.T[-2::-1]:
            symbol = symbol[going]
            below, above = (self.offsets[symbol] + self._descend(symbol, at[going]) for at in (low, high))
            repeated = above - below > 1
            going = going[repeated]
            low[going], high[going] = below[repeated], above[repeated]
            lengths[going] += 1
        return lengths, low, high


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The smallest hash of a run of ``ANCHOR`` words in each window."""
    if words.size < WINDOW:
        return np.zeros(0, np.uint64)
    runs = np.zeros(words.size - ANCHOR + 1, np.uint64)
    for at in range(ANCHOR):
        runs = (runs ^ words[at : at + runs.size]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    least = runs
    for step in (1, 2, 4):  # eight runs in a window
        least = np.minimum(least[:-step], least[step:])
    return least


def _window_digests(words: np.ndarray, factor: int) -> np.ndarray:
    """A 64-bit digest of every ``WINDOW`` numbers in a row."""
    mixed = np.zeros(words.size - WINDOW + 1, np.uint64)
    for at in range(WINDOW):
        mixed = (mixed ^ words[at : at + mixed.size].astype(np.uint64)) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _first_holders(docs: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of some stretches, in order: where it starts in ``words``, and the smallest id of a document that holds it."""
    ends = np.cumsum(lengths + 1)
    _, dense = np.unique(words, return_inverse=True)
    symbols = np.zeros(int(ends[-1]), np.int64)
    inside = np.ones(symbols.size, bool)
    inside[ends - 1] = False
    symbols[inside] = dense + 1
    n_windows = lengths - WINDOW + 1
    stretch = np.repeat(np.arange(lengths.size), n_windows)
    starts = (ends - lengths - 1 - np.cumsum(n_windows) + n_windows)[stretch] + np.arange(stretch.size)
    ids, owner = np.unique(docs, return_inverse=True)
    index = FMIndex(symbols, np.repeat(owner.astype(np.int32), lengths + 1))
    windows = np.lib.stride_tricks.sliding_window_view(symbols, WINDOW)
    # Copies of a window are looked up once.
    _, sample, which = np.unique(_window_digests(symbols, 0x9E3779B97F4A7C15)[starts], return_index=True, return_inverse=True)
    # What stands in one place only is held by the document it was taken from.
    holders = owner[stretch[sample]]
    for part in range(0, sample.size, 100_000):
        matched, low, high = index.matching_statistics(windows[starts[sample[part : part + 100_000]]])
        # Intervals of different windows do not overlap; in order, each minimum is one slice.
        repeated = np.flatnonzero(matched == WINDOW)
        repeated = repeated[np.argsort(low[repeated])]
        if repeated.size:
            bounds = np.stack([low[repeated], high[repeated]], axis=1).ravel()
            holders[part + repeated] = np.minimum.reduceat(np.append(index.owners, ids.size), bounds)[::2]
    return starts - stretch, ids[holders[which]]


def _by_document(owner: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Places packed into one row for each document."""
    order = np.argsort(owner, kind="stable")
    owner, place = owner[order], place[order].astype(np.int32)
    cuts = np.flatnonzero(np.diff(owner)) + 1
    parts = np.split(place, cuts) if owner.size else []
    return pd.DataFrame({"doc_id": owner[np.append(0, cuts)] if parts else [], "places": [part.tobytes() for part in parts]})


def _judged_windows(docs: bytes, first: bytes, lengths: bytes, words: bytes, whole: bool) -> Iterator[pd.DataFrame]:
    """Places of windows that an earlier document of this index holds too, by document.

    Unless the index has the ``whole`` shard, the windows of first holders follow with their digests.
    """
    doc, start, n_words = np.frombuffer(docs, np.int64), np.frombuffer(first, np.int32), np.frombuffer(lengths, np.int32).astype(np.int64)
    word = np.frombuffer(words, np.uint32)
    at, holders = _first_holders(doc, n_words, word)
    n = n_words - WINDOW + 1
    place = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
    owner = np.repeat(doc, n)
    later = holders < owner
    yield _by_document(owner[later], place[later]).assign(place=None, a=None, b=None)
    if not whole:
        at, owner, place = at[~later], owner[~later], place[~later]
        digests = (_window_digests(word, factor)[at].astype(np.int64) for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
        yield pd.DataFrame(dict(zip(("doc_id", "place", "a", "b"), (owner, place, *digests)))).assign(places=None)


def dedupe_passages(docs: DataFrame, words_an_index: int = WORDS_AN_INDEX) -> DataFrame:
    """Drop every word of a 13-word window that also stands in a document with a smaller ``doc_id``.

    ``text`` becomes the remaining words joined by spaces; ``n_words`` and ``n_removed`` are added.
    Windows are judged on the texts as given. A null text has no words and becomes an empty text.
    Rows without a ``doc_id`` neither cause nor suffer removals; rows that share one are taken for
    copies of one document. Other columns stay. ``words_an_index`` bounds the memory of a task, not the result.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null")
    shards = max(8, known.count() // DOCS_A_SHARD)
    suspected = docs.sparkSession.sparkContext.broadcast(repeated_filter(known, lambda text: np.unique(window_anchors(word_hashes(text)))))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[list[np.ndarray]] = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                anchors = window_anchors(words)
                if not anchors.size:
                    continue
                first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                lengths = np.diff(np.append(first, anchors.size)) + WINDOW - 1
                chosen = suspected_hashes(suspected.value, anchors[first])
                first, lengths = first[chosen], lengths[chosen]
                at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                rows.append([(anchors[first] >> np.uint64(20)) % np.uint64(shards), np.full(first.size, doc, np.int64), first, lengths, words[at]])
            if not rows:
                continue
            shard, doc, first, lengths, words = (np.concatenate(column) for column in zip(*rows))
            order = np.argsort(shard, kind="stable")
            starts = np.cumsum(lengths) - lengths
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if part.size:
                    own = lengths[part]
                    at = np.repeat(starts[part] - np.cumsum(own) + own, own) + np.arange(own.sum())
                    packed = (doc[part], first[part].astype(np.int32), own.astype(np.int32), words[at].astype(np.uint32))
                    yield pd.DataFrame([(int(shard[part[0]]), at.size, *(column.tobytes() for column in packed))], columns=["shard", "n", *PACKED])

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"shard": [], "piece": [], "pieces": []}), *batches])
        for (_, _, pieces), own in rows.groupby(["shard", "piece", "pieces"]):
            yield from _judged_windows(*(b"".join(own[column]) for column in PACKED), whole=pieces == 1)

    packed = ", ".join(f"{column} binary" for column in PACKED)
    sent = stored(known.mapInPandas(stretches, f"shard int, n long, {packed}"), "suspected-stretches")
    crowded = sent.groupBy("shard").agg(F.ceil(F.sum("n") / words_an_index).cast("int").alias("pieces")).where("pieces > 1")
    dealt = sent.join(stored(crowded, "crowded-shards"), "shard", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    dealt = dealt.withColumn("piece", F.expr("cast(pmod(xxhash64(docs, first), pieces) as int)")).drop("n")
    judged = dealt.repartition(-(-shards // SHARDS_A_TASK), "shard", "piece").mapInPandas(repeats, "doc_id long, places binary, place int, a long, b long")
    judged = stored(judged, "repeated-passages")
    # The first holder within a piece may still come after that of another piece.
    holders = judged.where("places is null").select("doc_id", "place", "a", "b")
    first = holders.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = holders.join(first, ["a", "b"]).where("doc_id > first").select("doc_id", "place")
    across = later.mapInPandas(lambda batches: (_by_document(b["doc_id"].to_numpy(), b["place"].to_numpy()) for b in batches), "doc_id long, places binary")
    found = judged.where("places is not null").select("doc_id", "places").union(across)
    gathered = found.groupBy("doc_id").agg(F.collect_list("places").alias("__places"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def remove(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, parts in zip(texts, places):
            words = (text or "").encode().split()
            kept = words
            if parts is not None and len(words) >= WINDOW:
                marks = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(np.frombuffer(b"".join(parts), np.int32))
                starts = starts[starts + WINDOW <= len(words)]
                marks[starts] += 1
                marks[starts + WINDOW] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    joined = docs.join(gathered, "doc_id", "left").withColumn("__kept", remove("text", "__places"))
    return joined.select(
        *(F.col("__kept.text").alias("text") if c == "text" else c for c in docs.columns if c not in ("n_words", "n_removed")),
        "__kept.n_words",
        "__kept.n_removed",
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the remaining ones for every document."""
    kept = dedupe_passages(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
