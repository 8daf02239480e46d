"""Prepare a document corpus for training: filter, de-duplicate, mask secrets and pack.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns; the last returns the packed pieces. A stage's result is written as Parquet and read again,
so a stage can be repeated on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.llm import credentials, lines, packing, quality, simhash
from rentgauge.llm.common import fold, read_table, stage

MIN_QUALITY = 0.3


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the text length brought up to date, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject; a row without an id stays."""
    scores = quality.score_documents(docs, read_table(spark, root, "labels"), fold() != 0)
    poor = scores.where(F.col("score") < MIN_QUALITY).select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that copy earlier ones."""
    return _measured(lines.drop_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials replaced by a placeholder."""
    return _measured(credentials.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, capacity=2048)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed training sequences of the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return docs
