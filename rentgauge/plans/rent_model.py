"""What rent a listing's ZIP, amenities and schools suggest.

The typical rent of the ZIP is a median, drawn towards the overall one where few listings tell it.
A ridge regression on sparse features then estimates by what part a listing's amenities and schools
lift or lower it. Medians and parts keep a few absurd rents from moving the rest.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.config import materialize
from rentgauge.functions.ranges import priced, range_bounds
from rentgauge.operators import schools
from rentgauge.sources.tables import ListingTables, as_tables

# The overall median counts as much as so many rents of a ZIP.
PRIOR_RENTS = 20
# Rents further from their ZIP's than this multiple count as that.
MOST = 3.0
PENALTIES = (0.03, 0.3, 3.0, 30.0)
FEATURES = 1 << 16


def listing_rents(listings: DataFrame) -> DataFrame:
    """``(property, zip, rent)``: the lower bound of each published and valid rent range, else null."""
    valid, lo, _ = range_bounds(F.col("price_range"))
    return listings.select(F.col("id").alias("property"), "zip",
                           F.when(priced(F.col("price_range")) & valid, lo).alias("rent"))


def listing_terms(t: ListingTables) -> DataFrame:
    """``(property, terms)``: the distinct amenities and schools of each listing and its schools' mean rating."""
    listings = t["property"].select("id")
    links = schools.school_links(t["property_school"], t["school"], listings)
    rating = F.concat(F.lit("rating:"), F.round("avg_rating").cast("int").cast("string"))

    def term(kind: str, column: str) -> Column:
        return F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")).alias("term")

    terms = (t["property_amenity_map"].select("property", term("amenity", "amenity"))
             .unionByName(links.select("property", term("school", "school")))
             .unionByName(schools.school_means(links).select("property", rating.alias("term"))))
    return terms.where("term is not null").groupBy("property").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def typical_rents(train: DataFrame) -> DataFrame:
    """``(zip, level)``: the median rent of each ZIP (null is one), drawn towards the overall median."""
    overall = train.select(F.percentile("rent", 0.5)).scalar()
    return train.groupBy("zip").agg(
        ((F.count("rent") * F.percentile("rent", 0.5) + PRIOR_RENTS * overall)
         / (F.count("rent") + PRIOR_RENTS)).alias("level"))


def _fit(train: DataFrame, penalty: float):
    return LinearRegression(featuresCol="features", labelCol="part", regParam=penalty, solver="l-bfgs",
                            maxIter=50).fit(train)


def fit_parts(train: DataFrame):
    """The regression of ``part`` on ``features``; a fifth of ``train`` chooses the penalty."""
    checked = F.pmod(F.xxhash64("property"), F.lit(5)) == 0
    learn, check = train.where(~checked), train.where(checked)
    if learn.isEmpty() or check.isEmpty():
        return _fit(train, PENALTIES[-1])
    errors = {}
    for penalty in PENALTIES:
        guess = _fit(learn, penalty).transform(check)
        errors[penalty] = guess.agg(F.avg(F.abs(F.col("prediction") - F.col("part")) * F.col("level"))).first()[0]
    return _fit(train, min(errors, key=errors.get))


def rent_estimate(spark: SparkSession, source, holdout_mod: int = 5) -> DataFrame:
    """``(property, rent, estimate)`` of every listing; ``rent`` is null where none is published.

    The model learns from listings with a rent whose id is not divisible by ``holdout_mod``; the price
    range of the others affects no estimate. Without any rent to learn from, estimates are 0.
    """
    t = as_tables(spark, source)
    rents = materialize(listing_rents(t["property"]).join(listing_terms(t), "property", "left")
                        .withColumn("terms", F.coalesce("terms", F.array().cast("array<string>"))))
    train = rents.where(F.col("rent").isNotNull() & (F.col("property") % holdout_mod != 0))
    if train.isEmpty():
        return rents.select("property", "rent", F.lit(0.0).alias("estimate"))
    levels = typical_rents(train).withColumnRenamed("zip", "of_zip")
    overall = train.select(F.percentile("rent", 0.5)).scalar()
    placed = (rents.join(levels, F.col("zip").eqNullSafe(F.col("of_zip")), "left")
              .withColumn("level", F.greatest(F.coalesce("level", overall), F.lit(1.0)))
              .withColumn("part", F.least(F.col("rent") / F.col("level"), F.lit(MOST)) - 1))
    hashed = materialize(HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
                         .transform(placed).select("property", "rent", "level", "part", "features"))
    model = fit_parts(hashed.where(F.col("rent").isNotNull() & (F.col("property") % holdout_mod != 0)))
    estimate = F.round(F.col("level") * F.greatest(1 + F.col("prediction"), F.lit(0.0)), 2)
    return model.transform(hashed).select("property", "rent", estimate.alias("estimate"))
