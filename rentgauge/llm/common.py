"""Table access and scratch storage shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.config import scratch_path


# How intermediate tables are written.
WRITING = {
    # The table replaces what it was computed from, so shuffle files need not wait for the driver's garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Executors and their Python workers hold several copies of a batch, which would else have 10,000 texts of any length.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the ``with`` block and are put back after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This computes it once, cuts its lineage and survives the loss of any executor. Shuffle files of the
    computation are removed at its end.
    The files stay under ``spark.checkpoint.dir``; give that folder a retention time.
    """
    path = scratch_path(df.sparkSession, name)
    with settings(df.sparkSession, WRITING):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: str = "doc_id", folds: int = 5):
    """Stable fold number of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, target: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids ``(doc_id, label)``, the same ones on every run.

    Rows without an id or label take no part; an id labelled twice keeps its smaller label.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull())
             .groupBy("doc_id").agg(F.min(F.col(target).cast("int")).alias("label")))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
