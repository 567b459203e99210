"""SentencePiece encoding and decoding through a table of distinct marked words.

In the models accepted here no piece crosses from a word into the next whitespace marker, so a text
can be cut before each run of markers and every distinct part segmented once; ids and decoded text
are then joined by position. The result equals that of encoding the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.text import read_documents

MARK = "▁"
_PART = re.compile(f"{MARK}+[^{MARK}]*")
#: Rough size of a task's word table; it starts anew beyond it, which costs time only.
TABLE_BYTES = 64 << 20
#: Bytes of a table entry besides its letters and ids.
_ENTRY = 250
#: Letters that are cut into words at once, but for single longer texts.
_LETTERS = 500_000


def slices(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in runs of bounded length: their words, as separate strings, take many times the space."""
    portion = texts.str.len().fillna(0).cumsum() // _LETTERS
    for _, part in texts.groupby(portion.to_numpy(), sort=False):
        yield part


class WordTable:
    """Each distinct marked word with its ids, as ``render`` returns them."""

    def __init__(self, model: bytes, render: Callable[[list[int]], Any]) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.render = render
        self.ids: dict[str, Any] = {}
        self.size = 0
        #: Words that do not decode to themselves.
        self.changed: dict[str, str] = {}

    def words(self, texts: Iterable[str | None]) -> list[list[str]]:
        """The marked words of each text, after new ones have been segmented."""
        parts = [_PART.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        if self.size > TABLE_BYTES:
            self.ids, self.changed, self.size = {}, {}, 0
        new = [word for word in set().union(*parts) - self.ids.keys() if word != MARK]
        # The library puts one marker in front itself and takes one away when it decodes.
        encoded = self.pieces.encode([word[1:] for word in new])
        self.ids.update(zip(new, map(self.render, encoded)))
        self.size += sum(_ENTRY + 2 * len(word) + 8 * len(ids) for word, ids in zip(new, encoded))
        self.ids[MARK] = self.render([self.pieces.piece_to_id(MARK)])
        decoded = self.pieces.decode(encoded) if new else []
        self.changed.update((word, " " + d) for word, d in zip(new, decoded) if word[1:].replace(MARK, " ") != d)
        return parts

    def decode(self, words: list[str]) -> str:
        if self.changed and not self.changed.keys().isdisjoint(words):
            words = [self.changed.get(word, word) for word in words]
        return "".join(words).replace(MARK, " ")[1:]


def read_model(path: str) -> bytes:
    """A model's bytes, after a check that its pieces stay within marked words.

    The driver reads the file; tasks get the bytes and need no file of their own.
    """
    with open(path, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARK in pieces.id_to_piece(i).lstrip(MARK) for i in range(pieces.vocab_size())):
        raise ValueError(f"{path}: pieces cross whitespace markers")
    if pieces.decode(pieces.encode("  a  b ")) != "  a  b ":
        raise ValueError(f"{path}: the model changes whitespace")
    return model


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``piece_ids``, the ids of each whole text, and ``decoded``, the text they decode to.

    A null or empty text has no ids and decodes to an empty text. Other columns stay as they are,
    but for earlier ones of these two names.
    """

    @F.pandas_udf("piece_ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model, tuple)
        for texts in chain.from_iterable(map(slices, batches)):
            parts = table.words(texts)
            ids = [np.fromiter(chain.from_iterable(map(table.ids.__getitem__, words)), np.int32) for words in parts]
            yield pd.DataFrame({"piece_ids": ids, "decoded": list(map(table.decode, parts))})

    encoded = docs.withColumn("__encoded", encode(F.col(text)))
    return encoded.withColumns({"piece_ids": F.col("__encoded.piece_ids"), "decoded": F.col("__encoded.decoded")}).drop("__encoded")


def piece_digests(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add the number of ids and the SHA-256 digests of the ids and of the decoded text, to compare encodings cheaply.

    Ids are written in decimal and joined by commas; a null or empty text has no ids.
    """

    def digest(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model, lambda ids: ",".join(map(str, ids)))
        for texts in chain.from_iterable(map(slices, batches)):
            rows = []
            for words in table.words(texts):
                ids = ",".join(map(table.ids.__getitem__, words))
                rows.append((ids.count(",") + 1 if ids else 0, digest(ids), digest(table.decode(words))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = docs.withColumn("__encoded", encode(F.col(text)))
    return encoded.withColumns({c: F.col(f"__encoded.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop("__encoded")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece counts and digests for every document; the model defaults to one in the folder ``TOKENIZER_DIR`` names."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(read_documents(spark, folder).select("doc_id", "text"), read_model(path)).drop("text")
