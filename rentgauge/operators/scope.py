"""Which listings a scoring run covers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgauge.config import DEFAULT_ZIPS
from rentgauge.functions.ranges import priced


def in_scope(property_df: DataFrame, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """Listings whose ZIP is in ``zips``; a null ZIP is never in scope.

    ``isin`` reaches the Parquet scan as a pushed filter.
    """
    return property_df.where(F.col("zip").isin(list(zips)))


def priced_in_scope(property_df: DataFrame, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """In-scope listings whose rent range is published (see ``priced``)."""
    return in_scope(property_df, zips).where(priced(F.col("price_range")))


def keep_in_scope(child: DataFrame, scope: DataFrame, key: str = "property") -> DataFrame:
    """Rows of ``child`` whose listing is in ``scope`` (a left semi-join on id).

    Adaptive execution broadcasts the scope when it is small at run time and
    falls back to a sort-merge join when it is not.
    """
    ids = scope.select(F.col("id").alias("__scope_id"))
    return child.join(ids, child[key] == ids["__scope_id"], "left_semi")


def scope_properties(property_df: DataFrame, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """One row per in-scope listing with its ZIP and whether it counts as priced."""
    return in_scope(property_df, zips).select(
        F.col("id").alias("property"), "zip", priced(F.col("price_range")).alias("priced"))
