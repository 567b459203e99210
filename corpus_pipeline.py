"""Cleaning and tokenising a text corpus in five stages, each written before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.benchmarks import without_leaks
from casegrid.llm.lines import dedupe_lines
from casegrid.llm.near_duplicates import without_near_duplicates
from casegrid.llm.pieces import encode_pieces, read_model
from casegrid.llm.quality import keep_good
from casegrid.llm.text import read_documents
from casegrid.sources.workspace import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; ``n_chars`` follows the text."""
    return dedupe_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each family of near duplicates."""
    return without_near_duplicates(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(docs, model).select("doc_id", "lang", "source", "piece_ids", "decoded")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unique_lines),
    ("near duplicates", unique_documents),
    ("benchmark decontamination", unseen_benchmarks),
    ("sentencepiece", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
