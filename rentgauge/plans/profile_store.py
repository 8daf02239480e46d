"""A stored profile table that new batches of score records merge into.

The store keeps, per property and topic, the recency ``(msg_ts, msg_offset)``
of the value it holds, so a later merge can tell a newer record from a late
one. It is Parquet partitioned by a hash bucket of the property; a merge reads
and rewrites only the buckets its batch touches (dynamic partition overwrite),
after materialising the merged rows so the write does not read its own target.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.config import DOUBLE_TOPICS, PROFILE_TOPICS, RECORD_DOUBLE_ORDER, materialize, scratch_path
from rentgauge.operators import messages as msg
from rentgauge.plans.messages import PROFILE_COLUMNS
from rentgauge.sources.tables import path_status, read_table

DEFAULT_BUCKETS = 64


def recency_rows(decoded: DataFrame) -> DataFrame:
    """Per property: one ``(msg_ts, msg_offset, v)`` struct per topic, and ``updated_at``."""
    aggs = []
    for t in PROFILE_TOPICS:
        value = "num_value" if t in DOUBLE_TOPICS else "text_value"
        aggs.append(F.max(F.when(F.col("topic") == t,
                                 F.struct("msg_ts", "msg_offset", F.col(value).alias("v"))))
                    .alias(t))
    aggs.append(F.max("msg_ts").alias("updated_at"))
    return decoded.groupBy("property").agg(*aggs)


def merge_records(spark: SparkSession, store: str, records: DataFrame,
                  buckets: int = DEFAULT_BUCKETS, byte_order: str = RECORD_DOUBLE_ORDER) -> None:
    """Merge a batch of raw score records into the store at ``store``."""
    bucket = F.pmod(F.xxhash64("property"), F.lit(buckets)).cast("int")
    new = recency_rows(msg.decode_records(records, byte_order)).withColumn("bucket", bucket)
    if path_status(spark, store) is None:
        new.write.mode("overwrite").partitionBy("bucket").parquet(store)
        return
    touched = new.select("bucket").distinct()
    stored = spark.read.parquet(store).join(touched, "bucket", "left_semi")
    merged = (stored.unionByName(new)
              .groupBy("property", "bucket")
              .agg(*[F.max(t).alias(t) for t in PROFILE_TOPICS], F.max("updated_at").alias("updated_at")))
    (materialize(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(store))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored profiles, in the columns of ``property_profile``."""
    s = spark.read.parquet(store)
    return s.select("property", *[F.col(t).getField("v").alias(t) for t in PROFILE_TOPICS],
                    "updated_at").select(*PROFILE_COLUMNS)


def profile_upsert(spark: SparkSession, root: str, store: str | None = None,
                   cut: datetime = datetime(2026, 7, 15), overlap_days: int = 7,
                   byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """Build a store from the records created before ``cut``, then merge a second,
    overlapping batch (everything from ``overlap_days`` before ``cut``) into it.

    The merged store equals the profiles over the whole table.
    """
    from datetime import timedelta

    store = store or scratch_path(spark, "profile-store")
    raw = read_table(spark, root, "score_messages")
    cut_col = F.lit(cut).cast("timestamp_ntz")
    merge_records(spark, store, raw.where(F.col("msg_ts") < cut_col), byte_order=byte_order)
    merge_records(spark, store, raw.where(
        F.col("msg_ts") >= F.lit(cut - timedelta(days=overlap_days)).cast("timestamp_ntz")), byte_order=byte_order)
    return read_store(spark, store)
