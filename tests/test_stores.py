"""Stored profiles and whole-scope results, compared with the batch jobs over the same records."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rentgauge.plans import messages, profile_store
from rentgauge.sources.tables import path_status
from tests.compare import normalise
from tests.conftest import data_dir


def rows(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.mark.parametrize("as_uri", [False, True])
def test_merged_store_equals_profiles(spark, work_dir, as_uri):
    root = data_dir("sf0.001")
    store = Path(work_dir) / "store"
    merged = profile_store.profile_upsert(spark, root, store.as_uri() if as_uri else str(store))
    assert rows(merged) == rows(messages.property_profile(spark, root))


def test_path_status(spark, work_dir):
    (Path(work_dir) / "a").write_text("x")
    assert path_status(spark, work_dir) == "folder"
    assert path_status(spark, (Path(work_dir) / "a").as_uri()) == "file"
    assert path_status(spark, f"{work_dir}/none") is None


def test_filter_without_criteria_keeps_every_profile(spark):
    root = data_dir("sf0.001")
    assert rows(messages.profile_filter_job(spark, root)) == rows(messages.property_profile(spark, root))


def test_lateness_ignores_the_session_time_zone(spark):
    root = data_dir("sf0.001")
    want = rows(messages.late_record_audit(spark, root).select("topic", "msg_offset", "lateness_seconds"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        late = messages.late_record_audit(spark, root)
        assert rows(late.select("topic", "msg_offset", "lateness_seconds")) == want
        assert late.where(F.col("lateness_seconds") <= 3600).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
