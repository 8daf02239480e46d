"""The pretrained sentiment network and the rent model."""

import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentgauge.operators.sentiment_model import SentimentModel
from rentgauge.plans import rent_model, scores
from rentgauge.sources.tables import ListingTables, as_tables
from tests.conftest import data_dir


def read(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_model_labels_equal_plain_numpy(spark, sf):
    root = data_dir(sf)
    t = as_tables(spark, root)
    vectors = {w: np.array(v) for w, v in zip(*(read(root, "sentiment_vectors")[c] for c in ("word", "vector")))}
    units = read(root, "sentiment_units")
    model = SentimentModel.load(t["sentiment_vectors"], t["sentiment_units"])
    sents = t["review"].selectExpr("content as sentence").where("content is not null")
    found = model.label_sentences(sents).collect()
    assert len({r.sentiment for r in found}) == 5
    for r in found:
        words = re.findall(r"[^\W\d_]+", r.sentence.lower())
        total = sum((vectors[w] for w in words if w in vectors), np.zeros(8))
        votes = sum(np.tanh(np.dot(u.weights, total) + u.bias) * u.votes for u in units.itertuples())
        assert votes[r.sentiment] >= votes.max() - 1e-9


def test_model_needs_no_known_word(spark):
    t = as_tables(spark, data_dir("sf0.001"))
    model = SentimentModel.load(t["sentiment_vectors"], t["sentiment_units"])
    labels = model.labels(pa.array([["qqq"], [], None, ["terrible"], ["great", "qqq"]], pa.list_(pa.string())))
    assert labels[:3].tolist() == [2, 2, 2] and labels[3] < 2 < labels[4]


def test_review_score_uses_the_model(spark):
    t = as_tables(spark, data_dir("sf0.001"))
    model = SentimentModel.load(t["sentiment_vectors"], t["sentiment_units"])
    labelled = model.label_sentences(scores.review_sentence_sentiment(spark, t).drop("sentiment"))
    want = {r.property: r.score for r in labelled.groupBy("property").agg(
        (F.avg("sentiment") + F.avg("rating")).alias("score")).collect()}
    found = {r.property: r.score for r in scores.review_score_model_sentiment(spark, t).collect()}
    assert found == pytest.approx(want) and found


# --- rents -------------------------------------------------------------------

def with_prices(t, price_range):
    """The tables with another ``price_range`` of each listing."""
    frames = {n: t[n] for n in ("property_amenity_map", "property_school", "school")}
    return ListingTables.from_frames(t.spark, frames | {"property": t["property"].withColumn("price_range", price_range)})


def estimates(spark, t):
    return rent_model.rent_estimate(spark, t).toPandas().set_index("property").sort_index()


@pytest.fixture(scope="module")
def large(spark):
    t = as_tables(spark, data_dir("sf0.1"))
    return t, estimates(spark, t)


def test_estimates_are_as_good_as_the_median(large):
    _, found = large
    known = found[found.rent.notna()]
    train, held = known[known.index % 5 != 0], known[known.index % 5 == 0]
    assert np.isfinite(found.estimate).all() and found.index.is_unique
    assert (held.estimate - held.rent).abs().mean() <= 1.1 * (held.rent - train.rent.median()).abs().mean()


def test_held_out_prices_do_not_matter(spark, large):
    t, found = large
    other = with_prices(t, F.when(F.col("id") % 5 == 0, "9000-9999").otherwise(F.col("price_range")))
    assert estimates(spark, other).estimate.to_numpy() == pytest.approx(found.estimate.to_numpy(), abs=0.02)


def test_dearer_zip_gets_dearer_estimates(spark, large):
    t, found = large
    rents = rent_model.listing_rents(t["property"]).select(F.col("property").alias("id"), "rent")
    tripled = t["property"].join(rents, "id").withColumn("price_range", F.when(
        (F.col("zip") == 75252) & F.col("rent").isNotNull(), F.concat(F.col("rent") * 3, F.lit("-99999")))
        .otherwise(F.col("price_range"))).select(t["property"].columns)
    frames = {n: t[n] for n in ("property_amenity_map", "property_school", "school")}
    after = estimates(spark, ListingTables.from_frames(spark, frames | {"property": tripled}))
    inside = [r.id for r in t["property"].where("zip = 75252").select("id").collect()]
    assert after.estimate[inside].mean() >= 2 * found.estimate[inside].mean()


def test_amenities_that_cost_more_are_learned(spark):
    """Made-up listings whose rent depends on one amenity only."""
    listings = spark.range(2000).selectExpr("id", "'n' as name", "'a' as address", "75252 as zip",
                                            "if(id % 2 = 0, '2000-2500', '1000-1500') as price_range",
                                            "timestamp_ntz'2026-01-01' as scraped_at")
    t = ListingTables.from_frames(spark, {
        "property": listings,
        "property_amenity_map": spark.range(2000).selectExpr("if(id % 2 = 0, 1L, 2L) as amenity", "id as property"),
        "property_school": spark.createDataFrame([], "property long, school long"),
        "school": spark.createDataFrame([], "id long, name string, no_of_students int, rating int")})
    found = estimates(spark, t)
    held = found[found.index % 5 == 0]
    assert (held.estimate - held.rent).abs().mean() < 150


def test_no_rents_to_learn_from(spark):
    t = with_prices(as_tables(spark, data_dir("sf0.001")), F.lit(None).cast("string"))
    found = estimates(spark, t)
    assert (found.estimate == 0).all() and found.rent.isna().all()
