"""Removal of lines that repeat across documents.

A first pass over the corpus fills two Bloom filters: hashes seen once, and hashes seen again in
another document. Only lines that the second filter suspects are shuffled, to confirm the repeat on
128-bit digests and to find the first document that holds the line. The filters have a fixed size;
on a corpus too large for it more lines are suspected and shuffled, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.filters import FILTER_BITS, repeated_filter, suspected_hashes
from casegrid.llm.text import read_documents
from casegrid.sources.workspace import stored

LEAST_LENGTH = 10


def line_key(line: bytes) -> bytes:
    """The line as it is compared: without white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def repeatable_keys(text: str | None, least_length: int = LEAST_LENGTH) -> set[bytes]:
    """Distinct keys of a text's lines that are long enough to count as repeats."""
    keys = {line_key(line) for line in (text or "").encode().split(b"\n")}
    return {key for key in keys if len(key) >= least_length and (len(key) >= 4 * least_length or len(key.decode()) >= least_length)}


def key_hashes(text: str | None) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key) for key in repeatable_keys(text)], np.uint64)


def dedupe_lines(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Drop lines that also stand in a document with a smaller ``doc_id``.

    Lines are compared without white space at their ends and with A-Z lower-cased; those of fewer
    than ten code points always stay. ``text`` becomes the remaining lines; ``n_lines`` and
    ``n_dropped`` are added. All lines with one key stay in the first document, also repeats within
    it. A null text counts as one empty line and becomes an empty text. Rows without a ``doc_id``
    neither cause nor suffer removals, rows that share one are one document. Other columns stay.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null")
    suspected = docs.sparkSession.sparkContext.broadcast(repeated_filter(known, key_hashes, bits))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, key) for doc, text in zip(batch["doc_id"], batch["text"]) for key in repeatable_keys(text)]
            hashes = np.array([xxhash.xxh3_64_intdigest(key) for _, key in rows], np.uint64)
            chosen = np.flatnonzero(suspected_hashes(suspected.value, hashes)) if rows else []
            yield pd.DataFrame([(rows[i][0], xxhash.xxh3_128_digest(rows[i][1])) for i in chosen], columns=["doc_id", "line"])

    held = stored(known.mapInPandas(suspects, "doc_id long, line binary"), "suspected-lines")
    first = held.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Stored, so that the join below shares no exchange with the aggregate and a frequent line can be split.
    first = stored(first.select("line", "first"), "first-lines")
    later = held.join(first, "line").where("doc_id > first")
    dropped = later.groupBy("doc_id").agg(F.collect_set("line").alias("__repeated"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def drop(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, repeated):
            lines = (text or "").split("\n")
            kept = lines
            if gone is not None:
                gone = {bytes(line) for line in gone}
                kept = [line for line in lines if xxhash.xxh3_128_digest(line_key(line.encode())) not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(dropped, "doc_id", "left").withColumn("__kept", drop("text", "__repeated"))
    return joined.select(
        *(F.col("__kept.text").alias("text") if c == "text" else c for c in docs.columns if c not in ("n_lines", "n_dropped")),
        "__kept.n_lines",
        "__kept.n_dropped",
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and a digest of the remaining text for every document."""
    kept = dedupe_lines(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
