"""Scores and ranks of every region in one run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.config import materialize
from rentgauge.operators.facts import listing_facts, scores_of_facts
from rentgauge.operators.sequence import counts_below
from rentgauge.plans.ranking import SCORE_NAMES, blend, score_bounds
from rentgauge.sources.tables import as_tables


def rank_all_regions(spark: SparkSession, source, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``(region, property, amenity, expense, review, school, blend, rank_no)`` of all listings with a ZIP.

    A region is the first two digits of a five-digit ZIP. Its listings are scored, rescaled and ranked
    among themselves, as ``property_rank`` does for one list of ZIPs. Blends equal to six digits
    share a rank. Ranks come from counts over value ranges, so a large region is not sorted in one task.
    """
    t = as_tables(spark, source)
    facts = materialize(listing_facts(t, t["property"].where(F.col("zip").isNotNull()))
                        .withColumn("region", F.expr("zip div 1000").cast("int")))
    scored = materialize(scores_of_facts(facts, "region"))
    bounds = scored.groupBy("region").agg(score_bounds().alias("bounds"))
    blended = materialize(scored.join(bounds, "region").withColumn("blend", blend(F.col("bounds"), weights))
                          .withColumn("order", -F.round("blend", 6)).drop("bounds"))
    return (blended.join(counts_below(blended, ["region"], "order"), ["region", "order"])
            .select("region", "property", *SCORE_NAMES, "blend", (F.col("below") + 1).cast("int").alias("rank_no")))
