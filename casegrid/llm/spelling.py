"""Spelling variants: words one edit apart, each led back to the frequent word it probably stands for.

Letters are reduced to eight symbols. Every word looks up the complete one-edit neighbourhood of its
reduced form in the reduced vocabulary, and what it meets is verified on the original strings. A small
alphabet keeps neighbourhoods small: about four rows a letter instead of sixty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.sources.workspace import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: How many times as frequent a near word must be to count as the usual form.
MORE_FREQUENT = 10
#: Letters whose neighbourhoods are made at once.
_LETTERS = 100_000
_SYMBOLS = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def reduced_words(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words in a row, the place of each within its word, and the index of its word."""
    symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(_SYMBOLS)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    return symbols, np.arange(symbols.size) - np.repeat(np.cumsum(lengths) - lengths, lengths), owner


def neighbourhood_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every reduced word; then word indexes and hashes of what is one edit from it.

    An edit has two ends, and one is enough to find it: letters are deleted, not inserted, and
    replaced by higher symbols only.
    """
    symbols, place, owner = reduced_words(words)
    powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(int(place.max(initial=0)), _BASE, np.uint64))])[place]
    values = (symbols + np.uint64(1)) * powers
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    first = place == 0
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], symbols.size)
    whole = before[ends] - before[starts]

    # The letters behind a deleted one move up by a place. Deleting another letter of a run changes nothing.
    chosen = np.flatnonzero(first | (symbols != np.roll(symbols, 1)))
    shorter = before[chosen] - before[starts][owner[chosen]] + (before[ends][owner[chosen]] - before[chosen + 1]) * _INVERSE

    higher = (np.uint64(_SYMBOLS - 1) - symbols).astype(np.int64)
    step = np.arange(higher.sum()) - np.repeat(np.cumsum(higher) - higher, higher) + 1
    replaced = whole[np.repeat(owner, higher)] + step.astype(np.uint64) * np.repeat(powers, higher)
    return whole, np.concatenate([np.arange(len(words)), owner[chosen], np.repeat(owner, higher)]), np.concatenate([whole, shorter, replaced])


def _portions(words: list[str]) -> Iterator[list[str]]:
    """The words in portions of bounded length, but for single longer words."""
    portion = np.cumsum([len(word) for word in words]) // _LETTERS
    for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(portion)) + 1):
        if part.size:
            yield [words[i] for i in part]


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, n``: every run of at least ``least_length`` Latin letters in the whole texts, with A-Z lower-cased."""
    run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                if text:
                    counts.update(run.findall(text.encode().lower().decode()))
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of a stored table ``word, n`` that are one edit apart, both ways round."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words in _portions(batch["word"].tolist()):
                yield pd.DataFrame({"word": words, "reduced": neighbourhood_hashes(words)[0].astype(np.int64)})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, done = batch["id"].to_numpy(), 0
            for words in _portions(batch["word"].tolist()):
                _, owner, hashes = neighbourhood_hashes(words)
                yield pd.DataFrame({"id": ids[done + owner], "reduced": hashes.astype(np.int64)})
                done += len(words)

    # Look-ups carry a number for their word, since a very long one has very many.
    named = vocabulary.select("word", F.xxhash64("word").alias("id"))
    looked_up = named.mapInPandas(look_up, "id long, reduced long")
    table = vocabulary.select("word").mapInPandas(reduce, "word string, reduced long")
    met = looked_up.join(table.withColumnRenamed("word", "other"), "reduced").where(F.col("id") != F.xxhash64("other"))
    pairs = met.join(named, "id").where(F.levenshtein("word", "other", 1) == 1)
    pairs = pairs.select(F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(vocabulary.select(F.col("word").alias(side), F.col("n").alias(f"n_{side}")), side)
    ways = F.array(*(F.struct(*(F.col(c).alias(name) for c, name in zip(way, ("word", "n", "near", "near_n")))) for way in (("a", "n_a", "b", "n_b"), ("b", "n_b", "a", "n_a"))))
    return pairs.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word on the way from form to form.

    Counts grow tenfold at each step, so ways are short; each turn doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "spelling-roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """One row per word of the whole texts: ``word, form, root, n, n_near, form_n``.

    Words are runs of at least ``least_length`` Latin letters that occur ``least_count`` times or
    more. ``n_near`` counts the words one inserted, deleted or replaced letter away. ``form`` is the
    most frequent of them (the smallest of equals) if it is ``more_frequent`` times as frequent as
    the word, and ``root`` what following forms leads to, or the word itself. Null and empty texts
    have no words; no other column of ``docs`` is read.
    """
    vocabulary = stored(word_counts(docs, least_length).where(F.col("n") >= least_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= more_frequent * F.col("n")
    near = stored(best.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null"))
    joined = vocabulary.join(near, "word", "left").join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")

