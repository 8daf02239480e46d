"""Connected components of a large graph by alternating stars, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgauge.llm.common import stage


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the smallest other node of each node as ``low``.

    The minimum is joined back rather than taken over a window: Spark combines it before the
    shuffle and can split the rows of a node that very many links share.
    """
    lows = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lows, "node")


def _larger_to_smaller(links: DataFrame) -> DataFrame:
    return links.where("node > other").select("node", "other").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(node, component)`` of every node of ``edges`` (node, other); the smallest node names it.

    Links with a null end and loops are left out. Each round links the larger neighbours of every
    node to its smallest one, then the smaller ones, which at least halves long chains while the
    number of links never grows. Rounds are written out, so a lost executor costs one round at most.
    """
    flipped = edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    links = stage(_larger_to_smaller(edges.select("node", "other").union(flipped)), "links")
    digest = [F.count("*"), F.bit_xor(F.xxhash64("node", "other"))]
    before = links.agg(*digest).first()
    for _ in range(max_rounds):
        if not before[0]:
            return links.toDF("node", "component")
        flipped = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        large = (_to_smallest(links.union(flipped)).where("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        small = _to_smallest(large)
        links = stage(_larger_to_smaller(
            small.select("node", F.col("low").alias("other"))
            .union(small.select(F.col("other").alias("node"), F.col("low").alias("other")))), "links")
        after = links.agg(*digest).first()
        if after == before:
            stars = links.toDF("node", "component")
            return stars.union(stars.select("component", "component").distinct())
        before = after
    raise RuntimeError("components did not settle")
