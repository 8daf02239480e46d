"""Run a streaming job over everything available now and read its result.

Each function takes the root folder of the tables (the stream source) and an
optional output folder; by default a fresh folder under the session's
``spark.checkpoint.dir`` holds the checkpoint and the result table. Calling
again with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rentgauge.config import DEFAULT_ZIPS, scratch_path
from rentgauge.sources.tables import read_table, read_table_stream
from rentgauge.streaming import jobs


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def message_archive_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    table, ckpt = _dirs(spark, "archive", out_dir)
    src = read_table_stream(spark, root, "score_messages", max_files_per_trigger)
    _finish(jobs.start_archive(src, table, ckpt, available_now=True))
    return jobs.read_archive(spark, table)


def message_dedup_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    table, ckpt = _dirs(spark, "dedup", out_dir)
    src = read_table_stream(spark, root, "score_messages", max_files_per_trigger)
    _finish(jobs.start_dedup(src, table, ckpt, available_now=True))
    return jobs.read_dedup(spark, table)


def message_rate_by_window(spark: SparkSession, root: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    table, ckpt = _dirs(spark, "rates", out_dir)
    src = read_table_stream(spark, root, "score_messages", max_files_per_trigger)
    _finish(jobs.start_rates(src, table, ckpt, available_now=True))
    return jobs.read_rates(spark, table)


def profile_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    table, ckpt = _dirs(spark, "profiles", out_dir)
    src = read_table_stream(spark, root, "score_messages", max_files_per_trigger)
    _finish(jobs.start_profiles(src, table, ckpt, available_now=True))
    return jobs.read_profiles(spark, table)


def price_change_alert_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    table, ckpt = _dirs(spark, "alerts", out_dir)
    src = read_table_stream(spark, root, "score_messages", max_files_per_trigger)
    _finish(jobs.start_price_alerts(src, table, ckpt, available_now=True))
    return jobs.read_price_alerts(spark, table)


def review_score_stream(spark: SparkSession, root: str, zips: Iterable[int] = DEFAULT_ZIPS,
                        out_dir: str | None = None, review_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Review scores kept current from a stream of review files under
    ``review_root`` (default ``root``); listings and lexicon are read from ``root``."""
    table, ckpt = _dirs(spark, "reviewscores", out_dir)
    src = read_table_stream(spark, review_root or root, "review", max_files_per_trigger)
    _finish(jobs.start_review_scores(src, read_table(spark, root, "property"),
                                     read_table(spark, root, "lexicon"), table, ckpt, zips,
                                     available_now=True))
    return jobs.read_review_scores(spark, table)
