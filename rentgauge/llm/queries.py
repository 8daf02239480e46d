"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.llm import credentials, lines, minhash, packing, quality, rules, search, simhash, unigram, urls
from rentgauge.llm.common import fold, read_table

# Which hosts and paths are allowed or blocked: (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out to measure it."""
    scores = quality.score_documents(read_table(spark, root, "documents"),
                                     read_table(spark, root, "labels"), fold() != 0)
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the base limits and the learned rules keep."""
    return rules.judge_documents(read_table(spark, root, "documents"),
                                 read_table(spark, root, "labels"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), 3, 2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer, 2048)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL and those of its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_pages(read_table(spark, root, "pages"), rules)


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Ids of vocabulary pieces for every document, and the text they decode to.

    The vocabulary ranks its pieces but gives them no log scores. Scores are estimated from the ranks, so a
    text can be cut otherwise than by the merges that made the vocabulary; decoding always gives it back.
    """
    model = unigram.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = unigram.encode_documents(read_table(spark, root, "documents"), model)
    return unigram.decode_documents(encoded, model)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document."""
    return credentials.secret_report(read_table(spark, root, "documents"))


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return search.top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def line_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every line that repeats or nearly repeats an earlier line of the corpus, and that line."""
    return lines.repeated_lines(read_table(spark, root, "documents"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are alike in 85 % of their shingles, directly or through others, and the one to keep."""
    groups = minhash.near_duplicates(read_table(spark, root, "documents"))
    first = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return groups.select("doc_id", "n_shingles", "component_id", first.alias("kept"))
