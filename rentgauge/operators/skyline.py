"""Skyline (Pareto front) of points where every coordinate is better when higher.

A few strong points first discard most others. Each partition then reduces its points to a local skyline in Arrow batches; the
local skylines are then merged pairwise (the partition count halves each
round), so no step handles more than two partial skylines at once. The
skyline of a union is the skyline of the union of skylines, so the result is
exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRONG_POINTS = 64


def local_skyline(pdf: pd.DataFrame, cols: Sequence[str]) -> pd.DataFrame:
    """Points of ``pdf`` that no other point dominates (>= everywhere, > somewhere).

    Points are visited in descending lexicographic order, so any dominator is
    seen before the points it dominates; each point is tested against the
    skyline so far with one vectorised comparison. Equal points all stay.
    """
    if len(pdf) <= 1:
        return pdf
    ordered = pdf.sort_values(list(cols), ascending=False, kind="mergesort")
    pts = ordered[list(cols)].to_numpy(dtype=np.float64)
    keep = np.zeros(len(pts), dtype=bool)
    sky = np.empty((0, pts.shape[1]))
    for i, p in enumerate(pts):
        if len(sky):
            ge = (sky >= p).all(axis=1)
            gt = (sky > p).any(axis=1)
            if (ge & gt).any():
                continue
        keep[i] = True
        sky = np.vstack([sky, p])
    return ordered[keep]


def drop_clearly_beaten(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` without the rows that one of the ``STRONG_POINTS`` rows of greatest sum dominates."""
    total = sum((F.col(c) for c in cols), F.lit(0.0))
    strong = df.orderBy(total.desc()).limit(STRONG_POINTS).select(*(F.col(c).alias(f"__{c}") for c in cols))
    as_good, better = F.lit(True), F.lit(False)
    for c in cols:
        as_good &= F.col(f"__{c}") >= F.col(c)
        better |= F.col(f"__{c}") > F.col(c)
    return df.join(F.broadcast(strong), as_good & better, "left_anti")


def skyline(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows of ``df`` not dominated on ``cols`` by any other row."""
    cols = list(cols)
    schema = df.schema

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if frames:
            yield local_skyline(pd.concat(frames, ignore_index=True), cols)

    left = drop_clearly_beaten(df, cols)
    parts = max(1, df.rdd.getNumPartitions())
    current = left.mapInPandas(reduce_partition, schema)
    while parts > 1:
        parts = (parts + 1) // 2
        current = current.repartition(parts).mapInPandas(reduce_partition, schema)
    return current
