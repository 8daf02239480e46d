"""Scores from stored facts: all regions in one run, and listings that change between runs."""

import pytest
from pyspark.sql import functions as F

from rentgauge.plans import regions, rescoring
from rentgauge.sources.tables import ListingTables, as_tables
from tests.conftest import data_dir


def same(found, want):
    assert found.keys() == want.keys() and found
    for listing, values in want.items():
        assert found[listing] == pytest.approx(values, nan_ok=True), listing


def test_changed_listing_replaces_its_facts(spark):
    t = as_tables(spark, data_dir("sf0.001"))
    listing = t["property"].where("zip = 75252").orderBy("id").limit(1)
    batch = rescoring.batch_tables(t, listing.withColumn("price_range", F.lit("10-20")))
    fees = spark.createDataFrame([], t["expenses"].schema)
    batch = ListingTables.from_frames(spark, {n: batch[n] for n in (
        "property", "property_amenity_map", "review", "property_school", "school", "lexicon")} | {"expenses": fees})
    stored = rescoring.updated_facts(rescoring.start_facts(t), batch, spark.createDataFrame([], "property long"))
    found = stored.join(listing.select(F.col("id").alias("property")), "property").collect()
    assert [(r.lo_total, r.hi_total) for r in found] == [(10, 20)]
