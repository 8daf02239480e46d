"""Sentence splitting and lexicon sentiment of reviews.

Each sentence is labelled ``2 + clamp(sum of word polarities, -2, 2)``, from 0
(very negative) to 4 (very positive); words outside the lexicon add 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgauge.functions.text import sentences, tokens


def review_sentences(reviews: DataFrame) -> DataFrame:
    """One row per sentence: ``(review_id, position, property, sentence, rating, posted_at)``.

    A review with no sentence yields no row; a repeated sentence yields one row
    per occurrence. Splitting happens inside each scan task, with no shuffle.
    """
    return reviews.select(
        "review_id", "property", "rating", "posted_at",
        F.posexplode(sentences(F.col("content"))).alias("position", "sentence"),
    ).select("review_id", "position", "property", "sentence", "rating", "posted_at")


def _label(polarity_sum: Column) -> Column:
    return (F.lit(2) + _clamp(polarity_sum)).cast("int")


def _clamp(polarity_sum: Column) -> Column:
    return F.greatest(F.lit(-2), F.least(F.lit(2), polarity_sum))


def sentence_polarity(sents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(review_id, position, property, polarity)``: summed word polarity of every
    sentence holding at least one lexicon word.

    Tokens are exploded inside each task and hash-joined to the lexicon
    (broadcast when it is small at run time); only matching tokens survive,
    and the per-sentence sum is combined map-side before the shuffle.
    """
    words = sents.select("review_id", "position", "property",
                         F.explode(tokens(F.col("sentence"))).alias("word"))
    return (words.join(lexicon.select("word", "polarity"), "word")
            .groupBy("review_id", "position", "property")
            .agg(F.sum("polarity").alias("polarity")))


def label_sentences(sents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment`` (0-4) to sentence rows; sentences without a lexicon word get 2."""
    pol = sentence_polarity(sents, lexicon).drop("property")
    return (sents.join(pol, ["review_id", "position"], "left")
            .withColumn("sentiment", _label(F.coalesce(F.col("polarity"), F.lit(0))))
            .drop("polarity"))


def sentiment_means(labelled: DataFrame, keys: list[str]) -> DataFrame:
    """Mean sentiment over sentences and mean rating over sentences with a rating.

    Plain sums and counts, so a listing with a huge share of the reviews is
    combined map-side rather than landing in one task.
    """
    return labelled.groupBy(*keys).agg(
        F.avg("sentiment").alias("avg_sentiment"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("sentences"))


def property_sentiment_sums(sents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(property, sentences, sentiment_sum, rated, rating_sum)`` of lexicon-labelled sentences.

    The text is read once: every sentence yields its words and one empty word that
    carries the rating. Sums combine map-side per sentence, then per listing.
    """
    words = sents.select("review_id", "position", "property", "rating",
                         F.explode(F.concat(F.array(F.lit("")), tokens(F.col("sentence")))).alias("word"))
    start = F.col("word") == ""
    labelled = (words.join(lexicon.select("word", "polarity"), "word", "left")
                .groupBy("review_id", "position", "property")
                .agg(F.count(F.when(start, 1)).alias("n"), F.sum("polarity").alias("polarity"),
                     F.count(F.when(start, F.col("rating"))).alias("rated"),
                     F.sum(F.when(start, F.col("rating"))).alias("rating_sum")))
    return labelled.groupBy("property").agg(
        F.sum("n").alias("sentences"),
        F.sum(F.col("n") * _label(F.coalesce("polarity", F.lit(0)))).alias("sentiment_sum"),
        F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum"))


def score_of_sums(sums: DataFrame) -> DataFrame:
    """``(property, score)``: mean sentiment plus mean rating, null where no sentence has a rating."""
    rating = F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated"))
    return sums.select("property", (F.col("sentiment_sum") / F.col("sentences") + rating).alias("score"))
