"""The four listing scores, the best-school pick and the descriptive details.

Every statistic is taken after scoping, so changing the ZIP list changes the
scores of listings that stay in scope.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.config import DEFAULT_ZIPS
from rentgauge.functions.arith import ieee_divide
from rentgauge.functions.ranges import price_bounds
from rentgauge.operators import costs, schools, sentiment, weighting
from rentgauge.operators.normalize import inverse_max_ratio, min_ratio
from rentgauge.operators.scope import in_scope, keep_in_scope
from rentgauge.operators.scope import scope_properties as _scope_properties
from rentgauge.operators.sentiment_model import SentimentModel
from rentgauge.sources.tables import ListingTables, as_tables

Source = "str | ListingTables"


# --- scope -----------------------------------------------------------------

def scope_properties(spark: SparkSession, source: Source,
                     zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """In-scope listings with their ZIP and whether each is priced."""
    return _scope_properties(as_tables(spark, source)["property"], zips)


# --- amenities -------------------------------------------------------------

def _amenity_tf(t: ListingTables, zips) -> DataFrame:
    scope = in_scope(t["property"], zips)
    return weighting.term_frequency(weighting.amenity_rows(t["property_amenity_map"], scope))


def amenity_term_frequency(spark: SparkSession, source: Source,
                           zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, amenity, tf)``: how often each in-scope listing lists each amenity."""
    return _amenity_tf(as_tables(spark, source), zips)


def amenity_weights(spark: SparkSession, source: Source,
                    zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(amenity, name, df, n_rows, idf)``: rarity weight of each amenity in scope."""
    t = as_tables(spark, source)
    weights = weighting.idf_weights(weighting.document_frequency(_amenity_tf(t, zips)))
    names = t["amenity"].select(F.col("id").alias("amenity"), "name")
    return (weights.join(names, "amenity", "left")
            .select("amenity", "name", "df", "n_rows", "idf"))


def property_amenity_weights(spark: SparkSession, source: Source,
                             zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, amenity, tf, idf, weight)``: each amenity's share of a listing's score."""
    tf = _amenity_tf(as_tables(spark, source), zips)
    weights = weighting.idf_weights(weighting.document_frequency(tf))
    return weighting.tfidf(tf, weights).select("property", "amenity", "tf", "idf", "weight")


def amenity_score(spark: SparkSession, source: Source,
                  zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, score)``: sum over a listing's amenities of ``tf * ln(N div df)``.

    Rare amenities weigh more; one held by more than half the rows weighs 0.
    Listings without an amenity row get no row.
    """
    return weighting.sum_weights(property_amenity_weights(spark, source, zips))


# --- expenses --------------------------------------------------------------

def cost_range_parse(spark: SparkSession, source: Source,
                     zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(source, property, raw, valid, lo, hi)`` for every rent and fee range in scope."""
    t = as_tables(spark, source)
    return costs.parse_costs(t["property"], t["expenses"], zips)


def property_cost_totals(spark: SparkSession, source: Source,
                         zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """Rent bounds, valid fee count and 64-bit total bounds per priced listing."""
    return costs.cost_totals(cost_range_parse(spark, source, zips))


def expense_score(spark: SparkSession, source: Source,
                  zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, score)`` with ``score = max(L)/L + max(H)/H``.

    ``L`` and ``H`` total the lower and upper bounds of rent plus fees, so
    cheaper listings score higher (at least 2 for positive totals). ``x/0`` is
    +Infinity and ``0/0`` NaN.
    """
    totals = property_cost_totals(spark, source, zips)
    return inverse_max_ratio(totals, ["lo_total", "hi_total"])


def expense_rejects(spark: SparkSession, source: Source,
                    zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """The quarantine of an expense run: invalid rent and fee ranges with a reason."""
    return costs.cost_rejects(cost_range_parse(spark, source, zips))


def fee_share(spark: SparkSession, source: Source,
              zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, zip, rent_hi, fees_hi, fee_share)``: fees' part of the upper cost."""
    t = as_tables(spark, source)
    totals = property_cost_totals(spark, t, zips)
    zip_of = in_scope(t["property"], zips).select(F.col("id").alias("property"), "zip")
    fees_hi = F.col("hi_total") - F.col("rent_hi")
    return (totals.join(zip_of, "property")
            .select("property", "zip", "rent_hi", fees_hi.alias("fees_hi"),
                    F.when(F.col("hi_total") != 0, fees_hi / F.col("hi_total"))
                    .alias("fee_share")))


# --- reviews ---------------------------------------------------------------

def review_sentence_sentiment(spark: SparkSession, source: Source,
                              zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """One row per sentence of each in-scope review with its 0-4 sentiment."""
    return _labelled_sentences(as_tables(spark, source), zips).select(
        "review_id", "position", "property", "sentence", "sentiment", "rating")


def _labelled_sentences(t: ListingTables, zips) -> DataFrame:
    reviews = keep_in_scope(t["review"], in_scope(t["property"], zips))
    return sentiment.label_sentences(sentiment.review_sentences(reviews), t["lexicon"])


def review_score(spark: SparkSession, source: Source, zips: Iterable[int] = DEFAULT_ZIPS,
                 scorer: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``(property, score)``: mean sentence sentiment plus mean star rating.

    Both means run over sentence rows, so a long review weighs more than a
    short one. A listing with no sentence gets no row. ``scorer`` replaces the
    lexicon: it takes the rows of ``sentiment.review_sentences`` and adds a
    column ``sentiment`` from 0 to 4, for example by a pretrained model.
    """
    t = as_tables(spark, source)
    reviews = keep_in_scope(t["review"], in_scope(t["property"], zips))
    sents = sentiment.review_sentences(reviews)
    if scorer is None:
        return sentiment.score_of_sums(sentiment.property_sentiment_sums(sents, t["lexicon"]))
    means = sentiment.sentiment_means(scorer(sents), ["property"])
    return means.select("property", (F.col("avg_sentiment") + F.col("avg_rating")).alias("score"))


def review_score_model_sentiment(spark: SparkSession, source: Source, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``review_score`` with sentences labelled by the pretrained network of the sentiment tables."""
    t = as_tables(spark, source)
    model = SentimentModel.load(t["sentiment_vectors"], t["sentiment_units"])
    return review_score(spark, t, zips, scorer=model.label_sentences)


# --- schools ---------------------------------------------------------------

def _links(t: ListingTables, zips) -> DataFrame:
    return schools.school_links(t["property_school"], t["school"], in_scope(t["property"], zips))


def school_means(spark: SparkSession, source: Source,
                 zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, links, avg_students, avg_rating)`` per in-scope listing with a school."""
    return schools.school_means(_links(as_tables(spark, source), zips))


def school_score(spark: SparkSession, source: Source,
                 zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, score)`` with ``score = S/min(S) + R/min(R)``.

    ``S`` and ``R`` are the listing's mean enrolment and mean school rating, so
    larger and better schools score higher. A null mean gives a null score.
    """
    means = school_means(spark, source, zips)
    return min_ratio(means, ["avg_students", "avg_rating"])


def top_school(spark: SparkSession, source: Source,
               zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, school, name, rating)``: each in-scope listing's best-rated schools, ties kept."""
    return schools.best_schools(_links(as_tables(spark, source), zips))


# --- details ---------------------------------------------------------------

def property_details(spark: SparkSession, source: Source,
                     zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, name, address, zip, minprice, maxprice)`` of in-scope listings.

    ZIP is published as text; prices read the first two range tokens as
    doubles, so ``0-0`` gives 0.0 and 0.0, and an unreadable token gives null.
    """
    p = in_scope(as_tables(spark, source)["property"], zips)
    lo, hi = price_bounds(F.col("price_range"))
    return p.select(F.col("id").alias("property"), "name", "address",
                    F.col("zip").cast("string").alias("zip"),
                    lo.alias("minprice"), hi.alias("maxprice"))


__all__ = [
    "amenity_score", "amenity_term_frequency", "amenity_weights", "cost_range_parse",
    "expense_rejects", "expense_score", "fee_share", "ieee_divide", "property_amenity_weights",
    "property_cost_totals", "property_details", "review_score",
    "review_score_model_sentiment", "review_sentence_sentiment",
    "school_means", "school_score", "scope_properties", "top_school",
]
