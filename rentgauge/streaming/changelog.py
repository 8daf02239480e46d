"""A keyed table kept as one folder of changed rows per micro-batch.

Writing batch ``n`` replaces ``{path}/batch_id=n`` (so replaying a batch after
a failure is harmless), and the table's current content is the row of the
highest batch for each key. ``compact`` rewrites the current rows as one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.sources.tables import path_status


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def upsert_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that records each batch's changed rows."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id)
    return run


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key across all recorded batches."""
    if path_status(spark, path) is None:
        raise FileNotFoundError(path)
    changes = spark.read.parquet(path)
    cols = [c for c in changes.columns if c != "batch_id"]
    latest = (changes.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]),
                            F.col("batch_id")).alias("r")))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols if c not in keys])


def compact(spark: SparkSession, path: str, keys: Sequence[str], out_path: str) -> None:
    """Write the current rows of ``path`` as batch 0 of a new table at ``out_path``."""
    write_batch(read_current(spark, path, keys), out_path, 0)
