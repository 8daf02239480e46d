"""Profiles at any instant from dated snapshots and the records after them.

A snapshot holds the newest value of every property and topic up to its instant, and how far it has
read each partition of the log. A later question reads the last snapshot before the instant asked for
and two kinds of records: those created since, and those created before but delivered after the
snapshot was taken. Both are found by ranges of creation time and offset, which Parquet files and row
groups without such records are skipped by.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.config import PROFILE_TOPICS, RECORD_DOUBLE_ORDER
from rentgauge.operators import messages as msg
from rentgauge.plans.messages import PROFILE_COLUMNS
from rentgauge.plans.profile_store import recency_rows

PARTITION = ["topic", "topic_partition"]


def _instant(value: datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def take_snapshot(records: DataFrame, instant: datetime, path: str, byte_order: str = RECORD_DOUBLE_ORDER) -> None:
    """Write the state of all profiles at ``instant``, from the records delivered so far, to a new folder ``path``."""
    (records.groupBy(*PARTITION).agg(F.max("msg_offset").alias("read_to")).coalesce(1)
     .write.parquet(f"{path}/offsets"))
    created = records.where(F.col("msg_ts") <= _instant(instant))
    recency_rows(msg.decode_records(created, byte_order)).write.parquet(f"{path}/profiles")


def records_since(records: DataFrame, offsets: DataFrame, instant: datetime, as_of: datetime) -> DataFrame:
    """The records up to ``as_of`` that a snapshot of ``instant`` with these ``offsets`` does not hold."""
    created_later = F.col("msg_ts") > _instant(instant)
    read_to = offsets.agg(F.min("read_to")).first()[0]
    # The lowest offset lets the scan skip files; the exact one is that of the record's own partition.
    recent = records.where((F.col("msg_ts") <= _instant(as_of))
                           & (created_later | (F.col("msg_offset") > F.lit(-1 if read_to is None else read_to))))
    return (recent.join(offsets, PARTITION, "left")
            .where(created_later | (F.col("msg_offset") > F.coalesce("read_to", F.lit(-1))))
            .select(records.columns))


def profile_from_snapshots(spark: SparkSession, records: DataFrame, snapshots: dict[datetime, str], as_of: datetime,
                           byte_order: str = RECORD_DOUBLE_ORDER) -> DataFrame:
    """``profile_as_of`` with the help of ``snapshots``, the folder of each by its instant.

    Without a snapshot at or before ``as_of``, all records up to then are read.
    """
    known = [instant for instant in snapshots if instant <= as_of]
    if known:
        path = snapshots[max(known)]
        recent = records_since(records, spark.read.parquet(f"{path}/offsets"), max(known), as_of)
        rows = spark.read.parquet(f"{path}/profiles").unionByName(recency_rows(msg.decode_records(recent, byte_order)))
    else:
        rows = recency_rows(msg.decode_records(records.where(F.col("msg_ts") <= _instant(as_of)), byte_order))
    merged = rows.groupBy("property").agg(*(F.max(t)["v"].alias(t) for t in PROFILE_TOPICS),
                                          F.max("updated_at").alias("updated_at"))
    return merged.select(*PROFILE_COLUMNS)
