"""Scores brought up to date after a scrape, from stored facts and the listings that changed."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.config import DEFAULT_ZIPS, scratch_path
from rentgauge.operators.facts import listing_facts, scores_of_facts
from rentgauge.operators.scope import in_scope, keep_in_scope
from rentgauge.plans.quality import property_duplicates
from rentgauge.plans.ranking import SCORE_NAMES
from rentgauge.sources.tables import ListingTables, as_tables

CHILD_TABLES = ("property_amenity_map", "expenses", "review", "property_school")


def start_facts(t: ListingTables) -> DataFrame:
    """The facts of all listings of ``t``, to be stored for later batches."""
    return listing_facts(t, t["property"]).withColumn("gone", F.lit(False))


def updated_facts(stored: DataFrame, batch: ListingTables, gone: DataFrame) -> DataFrame:
    """The facts to store after a batch; write them to a new place.

    ``batch`` has new and changed listings with all their child rows, which replace what is stored of
    them, and ``gone`` has ids (``property``) of listings that no longer exist. Child rows of other
    listings are not read. An id that is gone stays so, whatever arrives later: a listing scraped anew
    has a new id. So batches can be split or applied again without changing the result.
    """
    gone = gone.select("property").distinct()
    known = gone.unionByName(stored.where("gone").select("property")).distinct()
    arrived = start_facts(batch).join(known, "property", "left_anti")
    replaced = gone.unionByName(batch["property"].select(F.col("id").alias("property")))
    kept = stored.where("not gone").join(replaced, "property", "left_anti")
    return kept.unionByName(arrived).unionByName(known.withColumn("gone", F.lit(True)), allowMissingColumns=True)


def current_scores(stored: DataFrame, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, amenity, expense, review, school)`` of the stored listings in scope."""
    scope = stored.where(~F.col("gone") & F.col("zip").isin(list(zips))).withColumn("scope", F.lit(1))
    return scores_of_facts(scope, "scope").select("property", *SCORE_NAMES)


def batch_tables(t: ListingTables, listings: DataFrame) -> ListingTables:
    """The given listings of ``t`` with their child rows, as a scrape delivers them."""
    children = {name: keep_in_scope(t[name], listings) for name in CHILD_TABLES}
    return ListingTables.from_frames(t.spark, children | {
        "property": listings, "school": t["school"], "lexicon": t["lexicon"]})


def rescore_changes(spark: SparkSession, source, days: int = 7, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """The four scores of every in-scope listing after the scrape of the last ``days`` days.

    Facts of the earlier listings are stored first. Then the later ones arrive, and those of which
    ``property_duplicates`` keeps another copy are gone. Both stores lie under the shared folder.
    """
    t = as_tables(spark, source)
    latest = t["property"].agg(F.max("scraped_at")).first()[0]
    earlier = F.col("scraped_at") <= F.lit(latest and latest - timedelta(days=days)).cast("timestamp_ntz")
    before, after = (scratch_path(spark, f"listing-facts-{name}") for name in ("before", "after"))
    start_facts(batch_tables(t, t["property"].where(earlier))).write.parquet(before)
    gone = property_duplicates(spark, t).where("property != keep_id")
    stored = spark.read.parquet(before)
    updated_facts(stored, batch_tables(t, t["property"].where(~earlier)), gone).write.parquet(after)
    return current_scores(spark.read.parquet(after), zips)
