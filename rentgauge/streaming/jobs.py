"""The streaming jobs. Each ``start_*`` function starts the query (or
queries) and returns the handles; ``read_*`` functions read the result table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentgauge.config import DEFAULT_ZIPS, RECORD_DOUBLE_ORDER
from rentgauge.operators import messages as msg
from rentgauge.operators import sentiment
from rentgauge.operators.scope import in_scope, keep_in_scope
from rentgauge.plans.messages import PROFILE_COLUMNS, price_changes
from rentgauge.plans.publish import numeric_messages
from rentgauge.streaming import changelog


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# --- archive ---------------------------------------------------------------

def start_archive(records: DataFrame, out_dir: str, checkpoint: str,
                  available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Archive raw records once each, as Parquet partitioned by topic and UTC day.

    Copies of a record (same topic, partition and offset) are dropped by
    streaming de-duplication; the file sink commits each batch exactly once.
    """
    out = (msg.distinct_records(records)
           .withColumn("day", F.to_date("msg_ts")))
    w = (out.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint).partitionBy("topic", "day")
         .outputMode("append"))
    return _trigger(w, available_now, interval).start()


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(
        "topic", "topic_partition", "msg_offset", "msg_ts", "key", "value", "day")


# --- de-duplication --------------------------------------------------------

DEDUP_KEYS = ["topic", "key", "value", "msg_ts"]


def start_dedup(records: DataFrame, out_dir: str, checkpoint: str,
                available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Collapse retries and redeliveries to one record each: the smallest offset
    of every (topic, key, value, msg_ts) group. Nothing is dropped as late."""
    groups = (records.groupBy(*DEDUP_KEYS)
              .agg(F.min(F.struct("msg_offset", "topic_partition")).alias("first")))
    w = (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(changelog.upsert_writer(out_dir)))
    return _trigger(w, available_now, interval).start()


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = changelog.read_current(spark, out_dir, DEDUP_KEYS)
    return cur.select("topic", F.col("first.topic_partition").alias("topic_partition"),
                      F.col("first.msg_offset").alias("msg_offset"), "msg_ts", "key", "value")


# --- hourly rates ----------------------------------------------------------

def start_rates(records: DataFrame, out_dir: str, checkpoint: str,
                available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Per topic, hour of creation and key: records and tombstones, kept current.

    The hourly totals and distinct keys are sums and counts over these rows,
    so a late record simply updates its own hour.
    """
    per_key = (msg.distinct_records(records)
               .groupBy("topic", F.window("msg_ts", "1 hour").getField("start").alias("window_start"),
                        "key")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("tombstones")))
    w = (per_key.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(changelog.upsert_writer(out_dir)))
    return _trigger(w, available_now, interval).start()


def read_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = changelog.read_current(spark, out_dir, ["topic", "window_start", "key"])
    return (cur.groupBy("topic", "window_start")
            .agg(F.sum("records").alias("records"), F.sum("tombstones").alias("tombstones"),
                 F.count(F.lit(1)).alias("keys")))


# --- profiles --------------------------------------------------------------

def start_profiles(records: DataFrame, out_dir: str, checkpoint: str,
                   available_now: bool = False, interval: str | None = None,
                   byte_order: str = RECORD_DOUBLE_ORDER) -> list[StreamingQuery]:
    """Keep one profile row per property current, and quarantine bad records.

    The profile is a streaming aggregate with one state row per property and
    no watermark (attributes never expire); changed profiles are upserted.
    """
    profiles = msg.latest_values(msg.decode_records(records, byte_order)).select(*PROFILE_COLUMNS)
    w = (profiles.writeStream.outputMode("update")
         .option("checkpointLocation", f"{checkpoint}/profiles")
         .foreachBatch(changelog.upsert_writer(f"{out_dir}/profiles")))
    bad = msg.distinct_records(msg.quarantine(records))
    q = (bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
         .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"))
    return [_trigger(w, available_now, interval).start(), _trigger(q, available_now, interval).start()]


def read_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.read_current(spark, f"{out_dir}/profiles", ["property"]).select(*PROFILE_COLUMNS)


# --- price alerts ----------------------------------------------------------

SERIES = ["property", "topic"]


def _alert_batch(out_dir: str, byte_order: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recs = (msg.distinct_records(msg.decode_records(batch, byte_order))
                .where(F.col("topic").isin("minprice", "maxprice") & ~F.col("is_tombstone")))
        changelog.write_batch(recs, f"{out_dir}/records", batch_id)
        touched = spark.read.parquet(f"{out_dir}/records/batch_id={batch_id}").select(*SERIES).distinct()
        history = (spark.read.parquet(f"{out_dir}/records")
                   .where(F.col("batch_id") <= batch_id).drop("batch_id")
                   .join(touched, SERIES, "left_semi"))
        alerts = price_changes(msg.distinct_records(history))
        changelog.write_batch(touched, f"{out_dir}/series", batch_id)
        changelog.write_batch(alerts, f"{out_dir}/alerts", batch_id)
    return run


def start_price_alerts(records: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = False, interval: str | None = None,
                       byte_order: str = RECORD_DOUBLE_ORDER) -> StreamingQuery:
    """Rent-change alerts judged in creation order, corrected by late records.

    Each batch stores its price records, then recomputes the alerts of only the
    series (listing and topic) it touched from their stored history.
    """
    w = (records.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(_alert_batch(out_dir, byte_order)))
    return _trigger(w, available_now, interval).start()


def read_price_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = (spark.read.parquet(f"{out_dir}/series").groupBy(*SERIES)
              .agg(F.max("batch_id").alias("batch_id")))
    alerts = spark.read.parquet(f"{out_dir}/alerts")
    return (alerts.join(latest, SERIES + ["batch_id"], "left_semi")
            .select("property", "topic", "msg_ts", "msg_offset", "old_value", "new_value"))


# --- review scores ---------------------------------------------------------

def start_review_scores(reviews: DataFrame, property_df: DataFrame, lexicon: DataFrame,
                        out_dir: str, checkpoint: str, zips: Iterable[int] = DEFAULT_ZIPS,
                        available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep review scores of in-scope listings current as reviews arrive.

    Each batch stores the sentence and rating sums of its own reviews, so the
    stream holds no state and a replayed batch replaces itself. The new scores of
    the listings it touched are published as ``reviewscore`` messages.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        scoped = keep_in_scope(batch, in_scope(property_df, zips))
        changelog.write_batch(sentiment.property_sentiment_sums(sentiment.review_sentences(scoped), lexicon),
                              f"{out_dir}/sums", batch_id)
        sums = batch.sparkSession.read.parquet(f"{out_dir}/sums").where(F.col("batch_id") <= batch_id)
        touched = sums.where(F.col("batch_id") == batch_id).select("property")
        scored = sentiment.score_of_sums(_total_sums(sums.join(touched, "property", "left_semi")))
        changelog.write_batch(numeric_messages(scored, "reviewscore"), f"{out_dir}/messages", batch_id)

    w = reviews.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(w, available_now, interval).start()


def _total_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("property").agg(
        *(F.sum(c).alias(c) for c in ("sentences", "sentiment_sum", "rated", "rating_sum")))


def read_review_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return sentiment.score_of_sums(_total_sums(spark.read.parquet(f"{out_dir}/sums")))
