"""Profiles from snapshots equal those over the whole log, records that arrive late included."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rentgauge.plans import messages, snapshots
from rentgauge.sources.tables import as_tables
from tests.compare import normalise
from tests.conftest import data_dir

JUNE, JULY, AUGUST = datetime(2026, 6, 20), datetime(2026, 7, 20), datetime(2026, 8, 10)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_profiles_equal_those_over_the_whole_log(spark, sf, work_dir):
    log = as_tables(spark, data_dir(sf))["score_messages"]
    # Each snapshot is taken when only part of the log has arrived, so that late records follow it.
    ends = log.groupBy("topic", "topic_partition").agg(F.max("msg_offset").alias("end"))
    taken = {}
    for instant, share in ((JUNE, 0.3), (JULY, 0.6)):
        taken[instant] = f"{work_dir}/{instant:%m}"
        arrived = log.join(ends, ["topic", "topic_partition"]).where(F.col("msg_offset") <= share * F.col("end"))
        snapshots.take_snapshot(arrived.select(log.columns), instant, taken[instant])
    late = snapshots.records_since(log, spark.read.parquet(f"{taken[JULY]}/offsets"), JULY, JULY)
    assert 0 < late.count() < log.count()
    for as_of in (datetime(2026, 6, 2), JUNE, datetime(2026, 7, 1), JULY, AUGUST, datetime(2027, 1, 1)):
        found = snapshots.profile_from_snapshots(spark, log, taken, as_of)
        want = messages.profile_as_of(spark, log, as_of)
        assert found.columns == want.columns
        assert normalise(map(tuple, found.collect())) == normalise(map(tuple, want.collect()))


def test_snapshot_of_no_records(spark, work_dir):
    log = as_tables(spark, data_dir("sf0.001"))["score_messages"]
    snapshots.take_snapshot(log.limit(0), JUNE, f"{work_dir}/none")
    found = snapshots.profile_from_snapshots(spark, log, {JUNE: f"{work_dir}/none"}, AUGUST)
    assert normalise(map(tuple, found.collect())) == normalise(
        map(tuple, messages.profile_as_of(spark, log, AUGUST).collect()))
