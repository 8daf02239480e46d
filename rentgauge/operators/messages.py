"""Decoding and recency of raw score records.

Records carry ``(topic, topic_partition, msg_offset, msg_ts, key, value)``.
Rows equal in ``(topic, topic_partition, msg_offset)`` are copies of one
record; recency is ``(msg_ts, msg_offset)``, so a record that arrives late
never replaces one created after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgauge.config import DOUBLE_TOPICS, PROFILE_TOPICS, RECORD_DOUBLE_ORDER, TEXT_TOPICS
from rentgauge.functions.codec import bytes_to_long, bytes_to_text, double_bits, double_from_bits, is_utf8

RECORD_ID = ["topic", "topic_partition", "msg_offset"]


def reject_reason(topic: Column | None = None, key: Column | None = None,
                  value: Column | None = None) -> Column:
    """Why a record cannot be decoded, or null when it can."""
    topic = F.col("topic") if topic is None else topic
    key = F.col("key") if key is None else key
    value = F.col("value") if value is None else value
    is_double = topic.isin(*DOUBLE_TOPICS)
    is_text = topic.isin(*TEXT_TOPICS)
    return (F.when(~(is_double | is_text) | topic.isNull(), F.lit("unknown topic"))
            .when(F.coalesce(F.octet_length(key), F.lit(-1)) != 8, F.lit("key length"))
            .when(is_double & value.isNotNull() & (F.octet_length(value) != 8),
                  F.lit("value length"))
            .when(is_text & value.isNotNull() & ~is_utf8(value), F.lit("invalid utf-8")))


def decode_records(raw: DataFrame, byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """Typed rows of valid records (copies not removed; see ``distinct_records``).

    ``byte_order`` is that of the double values (see ``config.RECORD_DOUBLE_ORDER``).
    """
    is_double = F.col("topic").isin(*DOUBLE_TOPICS)
    is_text = F.col("topic").isin(*TEXT_TOPICS)
    return (raw.where(reject_reason().isNull())
            .withColumn("__bits", F.when(is_double, double_bits(F.col("value"), byte_order)))
            .select("topic", bytes_to_long(F.col("key")).alias("property"),
                    "topic_partition", "msg_offset", "msg_ts",
                    double_from_bits(F.col("__bits")).alias("num_value"),
                    F.when(is_text, bytes_to_text(F.col("value"))).alias("text_value"),
                    F.col("value").isNull().alias("is_tombstone")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Records that cannot be decoded, all columns kept, with the reason."""
    return raw.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record id; copies are byte-identical, so any one is kept."""
    return df.dropDuplicates(RECORD_ID)


def latest_values(decoded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per property: each topic's newest value, and ``updated_at``.

    Per topic the newest record by ``(msg_ts, msg_offset)`` wins; a newest
    tombstone leaves null. The aggregate is a max over structs, so copies and
    arrival order change nothing and it combines map-side before the shuffle.
    """
    keys = keys or ["property"]
    aggs = []
    for t in PROFILE_TOPICS:
        value = "num_value" if t in DOUBLE_TOPICS else "text_value"
        aggs.append(F.max(F.when(F.col("topic") == t,
                                 F.struct("msg_ts", "msg_offset", F.col(value).alias("v"))))
                    .getField("v").alias(t))
    aggs.append(F.max("msg_ts").alias("updated_at"))
    return decoded.groupBy(*keys).agg(*aggs)
