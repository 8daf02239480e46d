"""Term frequency and rarity (TF-IDF) weighting of listing amenities.

The rarity weight is ``ln(N div df)``: the quotient is truncated to an integer
before the log, and ``N`` counts rows (repeats included), not listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def amenity_rows(amenity_map: DataFrame, scope: DataFrame) -> DataFrame:
    """Map rows of in-scope listings with a known (non-null) amenity id."""
    from rentgauge.operators.scope import keep_in_scope

    return keep_in_scope(amenity_map.where(F.col("amenity").isNotNull()), scope)


def term_frequency(rows: DataFrame, entity: str = "property", term: str = "amenity") -> DataFrame:
    """``(entity, term, tf)``: rows per pair. Partial aggregation before the shuffle
    collapses repeats, so a listing or amenity holding many rows does not skew it."""
    return rows.groupBy(entity, term).agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame, term: str = "amenity") -> DataFrame:
    """``(term, df, rows)``: distinct entities per term and rows per term."""
    return tf.groupBy(term).agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("rows"))


def idf_weights(df_table: DataFrame, term: str = "amenity") -> DataFrame:
    """``(term, df, n_rows, idf)`` with ``idf = ln(n_rows div df)``.

    ``n_rows`` is the total row count, a scalar taken by a subquery over the
    per-term table (one row per term), so nothing large reaches the driver.
    """
    n_rows = df_table.select(F.sum("rows")).scalar()
    return (df_table
            .withColumn("n_rows", n_rows)
            .withColumn("idf", F.ln(F.expr("n_rows div df").cast("double")))
            .select(term, "df", "n_rows", "idf"))


def tfidf(tf: DataFrame, weights: DataFrame, term: str = "amenity") -> DataFrame:
    """``tf`` joined to its term's weight, with ``weight = tf * idf``.

    The weight table has one row per term (a vocabulary), which adaptive
    execution broadcasts when it is small at run time.
    """
    return (tf.join(weights.select(term, "idf"), term)
            .withColumn("weight", F.col("tf") * F.col("idf")))


def sum_weights(weighted: DataFrame, entity: str = "property") -> DataFrame:
    """``(entity, score)``: the sum of weights per entity."""
    return weighted.groupBy(entity).agg(F.sum("weight").alias("score"))
