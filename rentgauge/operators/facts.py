"""What the four scores need to know of each listing, apart from all others.

A score weighs a listing against a population, but its own amenities, costs, reviews and schools do not
depend on it. These facts are gathered once, from the listing's child rows, and may be stored. Scores of
any population, or of many side by side, then follow from one short row a listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgauge.functions.arith import ieee_divide
from rentgauge.functions.ranges import priced
from rentgauge.operators import costs, schools, sentiment, weighting
from rentgauge.operators.scope import keep_in_scope
from rentgauge.sources.tables import ListingTables


def listing_facts(t: ListingTables, listings: DataFrame) -> DataFrame:
    """One row for each of ``listings`` (rows of the listing table).

    ``(property, zip, amenities, lo_total, hi_total, sentences, sentiment_sum, rated, rating_sum,
    avg_students, avg_rating)``: how often each amenity is listed, the monthly cost bounds, sums over
    review sentences and means over linked schools. What a listing does not have is null.
    """
    rows = weighting.amenity_rows(t["property_amenity_map"], listings)
    parts = [
        weighting.term_frequency(rows).groupBy("property")
        .agg(F.collect_list(F.struct("amenity", "tf")).alias("amenities")),
        costs.cost_totals(costs.parse_listing_costs(listings.where(priced(F.col("price_range"))), t["expenses"]))
        .select("property", "lo_total", "hi_total"),
        sentiment.property_sentiment_sums(
            sentiment.review_sentences(keep_in_scope(t["review"], listings)), t["lexicon"]),
        schools.school_means(schools.school_links(t["property_school"], t["school"], listings)).drop("links"),
    ]
    facts = listings.select(F.col("id").alias("property"), "zip")
    for part in parts:
        facts = facts.join(part, "property", "left")
    return facts


def scores_of_facts(facts: DataFrame, population: str) -> DataFrame:
    """``(property, zip, <population>, amenity, expense, review, school)`` of each row of ``facts``.

    Each value of the column ``population`` is a scope of its own. Its counts and extremes are
    aggregates, combined before the shuffle and joined back, so a large population is spread over
    many tasks. ``facts`` is read several times and should be stored.
    """
    extremes = facts.groupBy(population).agg(
        F.max("lo_total").alias("top_lo"), F.max("hi_total").alias("top_hi"),
        F.min("avg_students").alias("least_students"), F.min("avg_rating").alias("least_rating"))
    held = facts.select(population, "property", F.inline("amenities"))
    per_amenity = held.groupBy(population, "amenity").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("rows"))
    totals = per_amenity.groupBy(population).agg(F.sum("rows").alias("n_rows"))
    idf = (per_amenity.join(totals, population)
           .select(population, "amenity", F.ln(F.expr("n_rows div df").cast("double")).alias("idf")))
    amenity = (held.join(idf, [population, "amenity"]).groupBy("property")
               .agg(F.sum(F.col("tf") * F.col("idf")).alias("amenity")))
    review = sentiment.score_of_sums(facts).withColumnRenamed("score", "review")
    return (facts.join(extremes, population).join(amenity, "property", "left").join(review, "property")
            .select("property", "zip", population, "amenity",
                    (ieee_divide(F.col("top_lo"), F.col("lo_total"))
                     + ieee_divide(F.col("top_hi"), F.col("hi_total"))).alias("expense"), "review",
                    (ieee_divide(F.col("avg_students"), F.col("least_students"))
                     + ieee_divide(F.col("avg_rating"), F.col("least_rating"))).alias("school")))
