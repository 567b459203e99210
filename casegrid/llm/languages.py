"""Language identification by character language models.

One interpolated Kneser-Ney model of four characters is trained per language. A text is given to
the language whose model needs the fewest bits a character; texts that fit no model as well as its
own training texts are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.text import read_documents
from casegrid.sources.workspace import stored

ORDER = 4
DISCOUNT = 0.75
#: Bits of a character in a sequence.
BITS = 6
_CODE = np.uint64(BITS)
_LAST = np.uint64((1 << BITS) - 1)
_SPACE = 1
_PLACE_BITS = 20


@cache
def _symbols() -> np.ndarray:
    """The number that stands for each code point: 0 marks the start of a text, 1 is all that is no letter.

    The letters a to z have numbers of their own; all others share the remaining 36. So there are at
    most 16.8 million sequences, however long the corpus and however many characters a script has.
    """
    codes = np.arange(0x110000)
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    numbers = np.where((codes >= 97) & (codes <= 122), codes - 95, 28 + (codes ^ codes >> 8) % 36)
    return np.where(codes == 0, 0, np.where(letters, numbers, _SPACE)).astype(np.uint8)


def character_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every sequence of four characters as one number, and the index of its text.

    Letters are lower-cased, runs of other characters become one space, and each text starts after
    three markers. The last character of a sequence lies in the lowest bits.
    """
    joined = "".join("\0\0\0" + (text or "").lower().replace("\0", " ") for text in texts)
    symbols = _symbols()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    # A character stays if it is a letter, a marker or the first after one.
    kept = symbols != _SPACE
    kept[1:] |= symbols[:-1] != _SPACE
    owner = np.cumsum(symbols == 0, dtype=np.int32)[kept] // 3 - 1
    folded = symbols[kept].astype(np.uint64)
    grams = folded.copy()
    for back in range(1, ORDER):
        grams[back:] |= folded[:-back] << np.uint64(BITS * back)
    real = folded != 0
    return grams[real], owner[real]


class _Counts:
    """Sorted arrays of sequences with their counts, and of their contexts with totals and distinct continuations."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = keys, counts.astype(np.float64)
        self.contexts, place = np.unique(keys >> _CODE, return_inverse=True)
        self.totals, self.kinds = np.bincount(place, self.counts), np.bincount(place).astype(np.float64)

    def probability(self, grams: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Discounted share of each sequence within its context, with the rest given to the lower order."""
        at = np.minimum(np.searchsorted(self.keys, grams), self.keys.size - 1)
        count = np.where(self.keys[at] == grams, self.counts[at], 0)
        context = grams >> _CODE
        at = np.minimum(np.searchsorted(self.contexts, context), self.contexts.size - 1)
        seen = self.contexts[at] == context
        total = np.where(seen, self.totals[at], 1)
        return np.where(seen, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * self.kinds[at] * lower) / total, lower)


class CharacterModel:
    """Kneser-Ney model of one language, from counts of four-character sequences."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(grams)
        self.orders = [_Counts(grams[order], counts[order])]
        for length in range(ORDER - 1, 0, -1):
            # A shorter sequence counts by the number of distinct characters before it.
            keys, kinds = np.unique(self.orders[0].keys & np.uint64((1 << BITS * length) - 1), return_counts=True)
            self.orders.insert(0, _Counts(keys, kinds))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last character of each sequence after the three before it."""
        share = np.full(grams.size, 1.0 / int(_LAST))
        for length, counts in enumerate(self.orders, 1):
            share = counts.probability(grams & np.uint64((1 << BITS * length) - 1), share)
        return -np.log2(share)


class LanguageModels:
    """The models of all languages, with the bits of every sequence seen in training in one sorted table."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages = sorted(counts)
        if not counts:
            return
        self.models = [CharacterModel(*counts[lang]) for lang in self.languages]
        self.known = np.unique(np.concatenate([counts[lang][0] for lang in self.languages]))
        self.table = np.stack([m.bits(self.known) for m in self.models], axis=1).astype(np.float32)
        # One place for most sequences; the sorted table has those that share a place.
        self.places = np.zeros(1 << _PLACE_BITS, np.int32)
        self.places[self._place(self.known)] = np.arange(self.known.size)
        self.limits = np.full(len(self.languages), np.inf)

    @staticmethod
    def _place(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _PLACE_BITS)

    def _find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each sequence in the table, and the indexes of those that are not in it."""
        at = self.places[self._place(grams)]
        other = np.flatnonzero(self.known[at] != grams)
        at[other] = np.minimum(np.searchsorted(self.known, grams[other]), self.known.size - 1)
        return at, other[self.known[at[other]] != grams[other]]

    def cross_entropy(self, texts: list[str | None]) -> np.ndarray:
        """Bits a character of each text under each language's model; NaN for texts without letters."""
        grams, owner = character_grams(texts)
        at, new = self._find(grams)
        bits = self.table[at]
        for column, model in enumerate(self.models):
            bits[new, column] = model.bits(grams[new])
        n = np.bincount(owner, minlength=len(texts)).astype(float)
        letters = np.bincount(owner, (grams & _LAST) != _SPACE, minlength=len(texts))
        sums = np.stack([np.bincount(owner, bits[:, c], minlength=len(texts)) for c in range(len(self.models))], axis=1)
        n[letters == 0] = np.nan
        return sums / np.where(n == 0, np.nan, n)[:, None]

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        needed = self.cross_entropy(texts)
        blank = np.isnan(needed[:, 0])
        best = np.argmin(np.where(np.isnan(needed), 0, needed), axis=1)
        least = needed[np.arange(len(texts)), best]
        share = 1 / np.exp2(least[:, None] - needed).sum(axis=1)
        return pd.DataFrame(
            {
                "lang_pred": np.where(blank, "und", np.array(self.languages, object)[best]),
                "score": np.where(blank, 0.0, share),
                "rejected": blank | (least > self.limits[best]),
            }
        )


def train(labelled: DataFrame) -> LanguageModels:
    """Models from all rows of ``text, lang`` with both given and a letter in the text.

    Sequences are counted in tasks and summed by Spark. The driver gets one number for each distinct
    sequence of a language, and the limit above which a text is unlike the language: a bit more than
    99 % of its own texts need. Without such rows there are no languages.
    """
    labelled = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = rows["text"].tolist()
                grams = np.concatenate([character_grams(texts[i : i + 200])[0] for i in range(0, len(texts), 200)])
                grams, n = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    counts = stored(labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-counts")
    own = {}
    for (lang,) in counts.select("lang").distinct().collect():
        rows = counts.where(F.col("lang") == lang).select("gram", "n").toPandas()
        own[lang] = rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy()
    models = LanguageModels(own)
    if not own:
        return models
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def own_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                column = [shared.value.languages.index(lang) for lang in part["lang"]]
                yield pd.DataFrame({"lang": part["lang"], "bits": shared.value.cross_entropy(part["text"].tolist())[np.arange(len(part)), column]})

    needed = labelled.mapInPandas(own_bits, "lang string, bits double").where("not isnan(bits)")
    for lang, limit in needed.groupBy("lang").agg(F.percentile_approx("bits", 0.99)).collect():
        models.limits[models.languages.index(lang)] = limit + 1
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A null text or one without letters is ``und`` with score 0. Ties go to the first language by
    name. ``rejected`` marks texts unlike the training texts of the language they come closest to.
    If ``models`` has no language, every text is ``und``. Other columns stay, but for earlier ones of these names.
    """
    if not models.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "rejected": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        texts = texts.tolist()
        return pd.concat([shared.value.identify(texts[i : i + 200]) for i in range(0, len(texts), 200)] or [shared.value.identify([])])

    found = docs.withColumn("__found", identify(F.col(text)))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("lang_pred", "score", "rejected")}).drop("__found")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, chosen by the id's checksum, is held out of training."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    models = train(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), models)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
