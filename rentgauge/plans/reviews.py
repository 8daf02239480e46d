"""Review analytics: sentiment over time, sentiment words, frequent terms,
rarity estimates and a star-rating model."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgauge.config import DEFAULT_ZIPS
from rentgauge.functions.text import tokens
from rentgauge.operators import sentiment
from rentgauge.operators.scope import in_scope, keep_in_scope
from rentgauge.sources.tables import as_tables


def review_sentiment_monthly(spark: SparkSession, source,
                             zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(property, month, reviews, sentences, avg_sentiment, avg_rating)`` per
    in-scope listing and calendar month (UTC) of the review's date."""
    t = as_tables(spark, source)
    reviews = keep_in_scope(t["review"].where(F.col("posted_at").isNotNull()),
                            in_scope(t["property"], zips))
    labelled = sentiment.label_sentences(sentiment.review_sentences(reviews), t["lexicon"])
    return (labelled.withColumn("month", F.trunc(F.to_date("posted_at"), "month"))
            .groupBy("property", "month")
            .agg(F.countDistinct("review_id").alias("reviews"),
                 F.count(F.lit(1)).alias("sentences"),
                 F.avg("sentiment").alias("avg_sentiment"),
                 F.avg("rating").alias("avg_rating")))


def sentiment_word_counts_by_zip(spark: SparkSession, source,
                                 zips: Iterable[int] = DEFAULT_ZIPS, k: int = 10) -> DataFrame:
    """``(zip, sign, rank_no, word, occurrences, reviews)``: the ``k`` most used
    positive and negative lexicon words per ZIP (ties by word)."""
    t = as_tables(spark, source)
    scope = in_scope(t["property"], zips)
    reviews = keep_in_scope(t["review"], scope)
    sents = sentiment.review_sentences(reviews)
    lex = t["lexicon"].where(F.col("polarity") != 0)
    words = (sents.select("review_id", "property", F.explode(tokens(F.col("sentence"))).alias("word"))
             .join(lex, "word"))
    zip_of = scope.select(F.col("id").alias("property"), "zip")
    counts = (words.join(zip_of, "property")
              .groupBy("zip", "word", "polarity")
              .agg(F.count(F.lit(1)).alias("occurrences"),
                   F.countDistinct("review_id").alias("reviews"))
              .withColumn("sign", F.when(F.col("polarity") > 0, F.lit("positive"))
                          .otherwise(F.lit("negative"))))
    w = Window.partitionBy("zip", "sign").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (counts.withColumn("rank_no", F.row_number().over(w))
            .where(F.col("rank_no") <= k)
            .select("zip", "sign", "rank_no", "word", "occurrences", "reviews"))


def review_term_heavy_hitters(spark: SparkSession, source, support: float = 0.001) -> DataFrame:
    """``(word, est_count)``: words of at least ``support`` of all review tokens, counted exactly.

    Counts combine before the shuffle, so it carries one row per task and word.
    """
    r = as_tables(spark, source)["review"]
    counts = (r.select(F.explode(tokens(F.col("content"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count").alias("total"))
    return (counts.crossJoin(total).where(F.col("est_count") >= support * F.col("total"))
            .select("word", "est_count"))


def amenity_df_approx(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """``(amenity, rows, df_est)``: exact rows and HyperLogLog++ distinct listings."""
    m = as_tables(spark, source)["property_amenity_map"].where(F.col("amenity").isNotNull())
    return m.groupBy("amenity").agg(F.count(F.lit(1)).alias("rows"),
                                    F.approx_count_distinct("property", rsd).alias("df_est"))


# --- star-rating model -----------------------------------------------------

def _split(reviews: DataFrame, holdout_mod: int = 5):
    held = F.pmod(F.col("review_id"), F.lit(holdout_mod)) == 0
    text = F.coalesce(F.col("content"), F.lit(""))
    train = reviews.where(~held & F.col("rating").isNotNull() & (F.length(F.trim(text)) > 0))
    test = reviews.where(held & F.col("content").isNotNull())
    return train, test


def train_rating_model(train: DataFrame, seed: int = 42, num_features: int = 1 << 16):
    """TF-IDF of letter-run tokens, then multinomial logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer

    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="content", outputCol="tokens", pattern=r"\p{L}+", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01,
                           elasticNetParam=0.0, family="multinomial"),
    ])
    data = train.select("content", F.col("rating").cast("double").alias("label"))
    return pipeline.fit(data)


def predict_ratings(model, reviews: DataFrame) -> DataFrame:
    """``(review_id, predicted_rating)``: the median star of the predicted distribution,
    which minimises the expected absolute error."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(reviews.select("review_id", F.coalesce("content", F.lit("")).alias("content")))
    probs = vector_to_array("probability")
    cum = F.transform(F.sequence(F.lit(1), F.lit(5)),
                      lambda s: F.aggregate(F.slice(probs, 1, s + 1), F.lit(0.0), lambda a, x: a + x))
    median = F.array_position(F.transform(cum, lambda c: c >= 0.5), F.lit(True))
    return scored.select("review_id", F.greatest(F.lit(1), F.least(F.lit(5), median)).cast("int")
                         .alias("predicted_rating"))


def review_rating_model(spark: SparkSession, source, seed: int = 42,
                        model_path: str | None = None) -> DataFrame:
    """Predicted star rating of every held-out review (``review_id % 5 == 0``)."""
    r = as_tables(spark, source)["review"]
    train, test = _split(r)
    model = train_rating_model(train, seed)
    if model_path:
        model.write().overwrite().save(model_path)
    return predict_ratings(model, test)


def rating_model_report(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """One row: held-out mean absolute error of the model and of the median baseline."""
    r = as_tables(spark, source)["review"]
    train, test = _split(r)
    preds = review_rating_model(spark, source, seed)
    median = train.select(F.percentile("rating", 0.5)).scalar()
    truth = test.where(F.col("rating").isNotNull()).select("review_id", "rating")
    j = truth.join(preds, "review_id")
    return j.agg(F.avg(F.abs(F.col("predicted_rating") - F.col("rating"))).alias("model_mae"),
                 F.avg(F.abs(F.round(median) - F.col("rating"))).alias("baseline_mae"),
                 F.count(F.lit(1)).alias("rows"))
