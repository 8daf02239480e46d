"""Declared schemas of the listing tables and the score-record stream.

Columns are resolved by name. Ids are 64-bit; timestamps are UTC wall-clock
values without a time zone, so day and month boundaries do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROPERTY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("price_range", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType(), False),
])

AMENITY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("category", T.StringType()),
])

PROPERTY_AMENITY_MAP = T.StructType([
    T.StructField("amenity", T.LongType()),
    T.StructField("property", T.LongType(), False),
])

EXPENSES = T.StructType([
    T.StructField("cost", T.StringType()),
    T.StructField("property", T.LongType(), False),
    T.StructField("fee", T.StringType()),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("property", T.LongType(), False),
    T.StructField("content", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("posted_at", T.TimestampNTZType()),
])

SCHOOL = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("no_of_students", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
])

PROPERTY_SCHOOL = T.StructType([
    T.StructField("property", T.LongType(), False),
    T.StructField("school", T.LongType(), False),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("polarity", T.IntegerType(), False),
])

SENTIMENT_VECTORS = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("vector", T.ArrayType(T.DoubleType()), False),
])

SENTIMENT_UNITS = T.StructType([
    T.StructField("unit", T.LongType(), False),
    T.StructField("weights", T.ArrayType(T.DoubleType()), False),
    T.StructField("bias", T.DoubleType(), False),
    T.StructField("votes", T.ArrayType(T.DoubleType()), False),
])

SCORE_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("msg_ts", T.TimestampNTZType(), False),
    T.StructField("key", T.BinaryType(), False),
    T.StructField("value", T.BinaryType()),
])

TABLES: dict[str, T.StructType] = {
    "property": PROPERTY,
    "amenity": AMENITY,
    "property_amenity_map": PROPERTY_AMENITY_MAP,
    "expenses": EXPENSES,
    "review": REVIEW,
    "school": SCHOOL,
    "property_school": PROPERTY_SCHOOL,
    "lexicon": LEXICON,
    "sentiment_vectors": SENTIMENT_VECTORS,
    "sentiment_units": SENTIMENT_UNITS,
    "score_messages": SCORE_MESSAGES,
}

LISTING_TABLES: tuple[str, ...] = (
    "property", "amenity", "property_amenity_map", "expenses",
    "review", "school", "property_school", "lexicon",
)


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, for reading untrusted files."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
