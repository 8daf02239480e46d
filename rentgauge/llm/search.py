"""Exact top-k search by inner product, scored term by term.

A query is read as a sparse row: each of its non-zero components scatters its weight times the
postings of that component into a dense array of scores, one per candidate. Candidates and queries
are cut into blocks of bounded size, every pair of blocks is one unit of work, and only the best k
of each unit are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HITS = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, terms)`` with each component ``x`` as ``floor(scale * x)``.

    Rows without an id, and vectors that are null or hold a null, NaN or infinity, are left out.
    """
    inside = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(inside)
            .select(F.col("vec_id").cast("bigint"), F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("terms")))


def _matrix(terms: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(terms), width), dtype=np.int64)
    for row, values in zip(out, terms, strict=True):
        row[:len(values)] = values
    return out


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query, ties to the smaller id."""
    width = max(map(len, [*queries["terms"], *block["terms"]]), default=0)
    block = block.sort_values("vec_id", ignore_index=True)
    ids = block["vec_id"].to_numpy()
    weights = _matrix(block["terms"], width).T.copy()
    postings = [np.flatnonzero(w) for w in weights]
    found = []
    for query, row in zip(queries["vec_id"], _matrix(queries["terms"], width), strict=True):
        scores = np.zeros(len(ids), dtype=np.int64)
        for term in np.flatnonzero(row):
            at = postings[term]
            if 4 * len(at) > len(ids):  # mostly filled: add the whole row of weights
                scores += row[term] * weights[term]
            else:
                scores[at] += row[term] * weights[term, at]
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        best = others[np.argsort(-scores[others], kind="stable")[:k]]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(found)


def top_matches(vectors: DataFrame, is_query, k: int = 5, scale: int = 256,
                query_block: int = 2048, candidate_block: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest inner products of each query vector.

    ``is_query`` is a condition on ``vec_id``. A query is compared with every vector of another id;
    with fewer than k of those, all are returned. Vectors of unequal length compare as if padded
    with zeros. A repeated id is a candidate once for each of its rows, and one query.
    """
    terms = whole_vectors(vectors, scale)
    queries = terms.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(terms.count() / candidate_block))
    groups = max(1, math.ceil(queries.count() / query_block))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.select("*", spread(groups).alias("part"), numbers(blocks).alias("block"))
    right = terms.select("*", spread(blocks).alias("block"), numbers(groups).alias("part"))

    def unit(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return best_in_block(asked, block, k)

    hits = (left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
            .applyInPandas(unit, HITS))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
