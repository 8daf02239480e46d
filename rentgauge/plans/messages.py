"""Jobs over the raw score-record stream as stored: decoding, profiles,
history, compaction and audits.

Jobs that decode values take the ``byte_order`` of the doubles: ``"little"`` for
stored records, the default, and ``"big"`` for messages that the scoring jobs publish.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgauge.config import DOUBLE_TOPICS, PROFILE_TOPICS, RECORD_DOUBLE_ORDER
from rentgauge.functions.arith import is_finite
from rentgauge.operators import messages as msg
from rentgauge.operators.sequence import prior_max
from rentgauge.sources.tables import as_tables

PROFILE_COLUMNS = ["property", *PROFILE_TOPICS, "updated_at"]

# Instants used when no instant is given: between the June and August runs.
DEFAULT_AS_OF = datetime(2026, 7, 15)
DEFAULT_DIFF_FROM = datetime(2026, 7, 1)
DEFAULT_DIFF_TO = datetime(2026, 8, 1)


def _raw(spark: SparkSession, source) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return as_tables(spark, source)["score_messages"]


def message_decode(spark: SparkSession, source, byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """One typed row per distinct valid record (see ``operators.messages``)."""
    return msg.distinct_records(msg.decode_records(_raw(spark, source), byte_order))


def message_quarantine(spark: SparkSession, source) -> DataFrame:
    """Distinct records that cannot be decoded, with the reason."""
    return msg.distinct_records(msg.quarantine(_raw(spark, source)))


def decode_to_tables(spark: SparkSession, source, out_dir: str,
                     byte_order: str = RECORD_DOUBLE_ORDER) -> None:
    """Write decoded records and the quarantine as Parquet under ``out_dir``."""
    message_decode(spark, source, byte_order).write.mode("overwrite").parquet(f"{out_dir}/decoded")
    message_quarantine(spark, source).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def property_profile(spark: SparkSession, source, byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """One row per property: the newest value of each topic and ``updated_at``."""
    return msg.latest_values(msg.decode_records(_raw(spark, source), byte_order)).select(*PROFILE_COLUMNS)


def write_profile(profile: DataFrame, path: str) -> None:
    """Store profiles as a Parquet table keyed by property (replaced on rerun)."""
    profile.repartition("property").write.mode("overwrite").parquet(path)


def profile_as_of(spark: SparkSession, source, as_of: datetime = DEFAULT_AS_OF,
                  byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """Profiles from the records created at or before ``as_of`` only."""
    raw = _raw(spark, source).where(F.col("msg_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    return property_profile(spark, raw, byte_order)


def profile_diff(spark: SparkSession, source, t1: datetime = DEFAULT_DIFF_FROM,
                 t2: datetime = DEFAULT_DIFF_TO, byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """One row per property and topic whose value differs between ``t1`` and ``t2``.

    Both instants are taken in one aggregate: per topic, the newest record up
    to ``t1`` and the newest up to ``t2``. NaN equals NaN; text compares exactly.
    """
    t1c = F.lit(t1).cast("timestamp_ntz")
    t2c = F.lit(t2).cast("timestamp_ntz")
    decoded = msg.decode_records(_raw(spark, source).where(F.col("msg_ts") <= t2c), byte_order)
    aggs = []
    for t in PROFILE_TOPICS:
        value = "num_value" if t in DOUBLE_TOPICS else "text_value"
        rec = F.struct("msg_ts", "msg_offset", F.col(value).alias("v"))
        aggs.append(F.max(F.when((F.col("topic") == t) & (F.col("msg_ts") <= t1c), rec))
                    .getField("v").alias(f"old_{t}"))
        aggs.append(F.max(F.when(F.col("topic") == t, rec)).getField("v").alias(f"new_{t}"))
    both = decoded.groupBy("property").agg(*aggs)
    rows = []
    for t in PROFILE_TOPICS:
        is_num = t in DOUBLE_TOPICS
        old, new = F.col(f"old_{t}"), F.col(f"new_{t}")
        null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
        rows.append(F.struct(
            F.lit(t).alias("topic"),
            (old if is_num else null_d).alias("old_num"), (new if is_num else null_d).alias("new_num"),
            (null_s if is_num else old).alias("old_text"), (null_s if is_num else new).alias("new_text"),
            (~old.eqNullSafe(new)).alias("changed")))
    return (both.select("property", F.inline(F.array(*rows)))
            .where("changed")
            .select("property", "topic", "old_num", "new_num", "old_text", "new_text"))


def profile_filter(profile: DataFrame, zips: Iterable[str] | None = None,
                   pmin: float | None = None, pmax: float | None = None,
                   min_scores: dict[str, float] | None = None) -> DataFrame:
    """Profiles meeting every given criterion; omitted criteria do not filter.

    A null or NaN value fails a criterion on its column; +Infinity passes a minimum.
    """
    def usable(c):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    out = profile
    if zips is not None:
        out = out.where(F.trim(F.col("zip")).isin([str(z).strip() for z in zips]))
    if pmin is not None:
        out = out.where(usable("minprice") & (F.col("minprice") >= F.lit(float(pmin))))
    if pmax is not None:
        out = out.where(usable("maxprice") & (F.col("maxprice") <= F.lit(float(pmax))))
    for c, lo in (min_scores or {}).items():
        if c not in ("amenity", "expense", "reviewscore", "schoolscore", "schoolrating"):
            raise ValueError(f"no minimum can be set on {c!r}")
        out = out.where(usable(c) & (F.col(c) >= F.lit(float(lo))))
    return out


def profile_filter_job(spark: SparkSession, source,
                       zips: Iterable[str] | None = None,
                       pmin: float | None = None, pmax: float | None = None,
                       min_scores: dict[str, float] | None = None,
                       byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """``profile_filter`` over the profiles built from the stored records."""
    return profile_filter(property_profile(spark, source, byte_order), zips, pmin, pmax, min_scores)


def profile_documents(spark: SparkSession, source, byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """``(property, doc)``: each profile as a JSON object for the search index.

    NaN and infinite doubles become JSON null; ``updated_at`` is ISO-8601 UTC.
    """
    p = property_profile(spark, source, byte_order)
    fields = [F.col("property").alias("id")]
    for t in PROFILE_TOPICS:
        c = F.col(t)
        fields.append((F.when(is_finite(c), c) if t in DOUBLE_TOPICS else c).alias(t))
    fields.append(F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("updated_at"))
    return p.select("property", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("doc"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write documents as JSON lines, replacing the previous output."""
    docs.select("doc").write.mode("overwrite").text(path)


def topic_compaction(spark: SparkSession, source) -> DataFrame:
    """The newest record (greatest offset) of each topic and key, as a compacted
    log keeps it; a key whose newest record is a tombstone is dropped."""
    raw = _raw(spark, source)
    newest = (raw.groupBy("topic", "key")
              .agg(F.max(F.struct("msg_offset", "topic_partition", "msg_ts", "value")).alias("r")))
    return (newest.where(F.col("r.value").isNotNull())
            .select("topic", F.col("r.topic_partition").alias("topic_partition"),
                    F.col("r.msg_offset").alias("msg_offset"), F.col("r.msg_ts").alias("msg_ts"),
                    "key", F.col("r.value").alias("value")))


def late_record_audit(spark: SparkSession, source, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Records created more than ``max_delay_seconds`` before a record that arrived
    earlier in the same topic partition, with how late they were."""
    recs = msg.distinct_records(_raw(spark, source)).select(
        "topic", "topic_partition", "msg_offset", "msg_ts")
    scanned = prior_max(recs, ["topic", "topic_partition"], "msg_offset", "msg_ts")
    # A difference of zone-free times, so no clock change of the session's zone enters it.
    gap = "(prior_max - msg_ts)"
    lateness = F.expr(f"extract(day from {gap}) * 86400D + extract(hour from {gap}) * 3600"
                      f" + extract(minute from {gap}) * 60 + extract(second from {gap})")
    return (scanned.where(F.col("prior_max").isNotNull())
            .withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > F.lit(float(max_delay_seconds)))
            .select("topic", "topic_partition", "msg_offset", "msg_ts", "lateness_seconds"))


def _series_window():
    return Window.partitionBy("property", "topic").orderBy("msg_ts", "msg_offset")


def price_change_log(spark: SparkSession, source, byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """Every change of a listing's published min or max price, in creation order."""
    recs = (message_decode(spark, source, byte_order)
            .where(F.col("topic").isin("minprice", "maxprice") & ~F.col("is_tombstone")))
    return price_changes(recs)


def price_changes(recs: DataFrame) -> DataFrame:
    prev = F.lag("num_value").over(_series_window())
    first = F.row_number().over(_series_window()) == 1
    return (recs.select("property", "topic", "msg_ts", "msg_offset",
                        prev.alias("old_value"), F.col("num_value").alias("new_value"),
                        first.alias("__first"))
            .where(~F.col("__first") & ~F.col("old_value").eqNullSafe(F.col("new_value")))
            .drop("__first"))


def profile_history(spark: SparkSession, source, byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """Each value every profile attribute held, with the span it held it.

    A record equal to its predecessor (NaN equal to NaN, tombstone to
    tombstone) continues the version; ``valid_to`` is the next version's start.
    Records sharing one creation instant count as the last of them.
    """
    decoded = message_decode(spark, source, byte_order)
    # At one instant only the last record (highest offset) is the value held.
    recs = (decoded.groupBy("property", "topic", "msg_ts")
            .agg(F.max(F.struct("msg_offset", "num_value", "text_value", "is_tombstone")).alias("r"))
            .select("property", "topic", "msg_ts", "r.*"))
    value = F.struct("num_value", "text_value", "is_tombstone")
    w = _series_window()
    starts = (recs.withColumn("__prev", F.lag(value).over(w))
              .withColumn("__n", F.row_number().over(w))
              .where((F.col("__n") == 1) | ~F.col("__prev").eqNullSafe(value)))
    w2 = Window.partitionBy("property", "topic").orderBy("msg_ts", "msg_offset")
    return starts.select("property", "topic", "num_value", "text_value",
                         F.col("msg_ts").alias("valid_from"),
                         F.lead("msg_ts").over(w2).alias("valid_to"))


def write_history(history: DataFrame, path: str) -> None:
    """Store the history as a table, replaced on each run (no duplicate versions)."""
    history.write.mode("overwrite").partitionBy("topic").parquet(path)
