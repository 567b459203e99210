"""Two Bloom filters over a corpus: hashes seen once, and hashes seen again in another document."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Bits of each filter (16 MB), and the parts in which they are merged.
FILTER_BITS = 1 << 27
PARTS = 256
Hashes = Callable[[str | None], np.ndarray]


def filter_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two places in a filter for each 64-bit hash, as columns."""
    mask = np.uint64(bits - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) & mask])


def _fill(batches: Iterator[pd.DataFrame], hashes_of: Hashes, bits: int) -> Iterator[pd.DataFrame]:
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for batch in batches:
        hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(hashes_of, batch["text"])]), return_counts=True)
        if not hashes.size:
            continue
        places = filter_places(hashes, bits)
        again = (counts > 1) | _test(once, places)
        for table, chosen in ((twice, places[:, again]), (once, places)):
            np.bitwise_or.at(table, (chosen >> np.uint64(3)).ravel().astype(np.int64), (1 << (chosen & np.uint64(7)).ravel()).astype(np.uint8))
    size = bits // 8 // PARTS
    parts = [(p, once[p * size : (p + 1) * size], twice[p * size : (p + 1) * size]) for p in range(PARTS)]
    yield pd.DataFrame([(p, zlib.compress(a, 1), zlib.compress(b, 1)) for p, a, b in parts if a.any()], columns=["part", "once", "twice"])


def _test(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether both places of each hash are set."""
    found = (table[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8)) & 1
    return found.all(axis=0)


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A hash held by two tasks has its places set in both, so it is in the intersection of their filters."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, *filters in batch.itertuples(index=False):
            once, twice = (np.frombuffer(zlib.decompress(f), np.uint8) for f in filters)
            before = merged.get(part)
            merged[part] = (before[0] | once, before[1] | twice | (before[0] & once)) if before else (once, twice)
    yield pd.DataFrame([(part, zlib.compress(twice, 1)) for part, (_, twice) in merged.items()], columns=["part", "twice"])


def repeated_filter(docs: DataFrame, hashes_of: Hashes, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of hashes seen in two documents or more; its size is fixed, so it may go through the driver.

    ``hashes_of`` gives the distinct 64-bit hashes of one text.
    """
    filled = docs.select("text").mapInPandas(lambda batches: _fill(batches, hashes_of, bits), "part int, once binary, twice binary")
    merged = filled.repartition("part").mapInPandas(_merge, "part int, twice binary")
    table = np.zeros((PARTS, bits // 8 // PARTS), np.uint8)
    for part, twice in merged.toLocalIterator():
        table[part] = np.frombuffer(zlib.decompress(twice), np.uint8)
    return table.ravel()


def suspected_hashes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may have been seen in two documents; those that were are always among them."""
    return _test(table, filter_places(hashes, 8 * table.size))
