"""Shared defaults and the location of durable scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# The five ZIP codes a scoring run covers unless the caller names others.
DEFAULT_ZIPS: tuple[int, ...] = (75252, 75080, 75082, 75074, 75093)

# Topics whose values are 8-byte IEEE-754 doubles.
DOUBLE_TOPICS: tuple[str, ...] = (
    "amenity", "expense", "reviewscore", "schoolscore", "schoolrating", "minprice", "maxprice",
)
# Topics whose values are UTF-8 text.
TEXT_TOPICS: tuple[str, ...] = ("name", "address", "zip", "schoolname")

# Byte order of the doubles in the stored score-record stream. Its numeric
# values (prices, ratings, scores, and the NaN and infinities among them) read
# correctly only as little-endian, while this library publishes big-endian.
# Every decoder takes the order as a parameter with this default.
RECORD_DOUBLE_ORDER = "little"

# Profile columns in the order the search index shows them.
PROFILE_TOPICS: tuple[str, ...] = (
    "name", "address", "zip", "minprice", "maxprice", "amenity", "expense",
    "reviewscore", "schoolscore", "schoolname", "schoolrating",
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide durable folder named by ``spark.checkpoint.dir``.

    Jobs that need to cut lineage, keep streaming checkpoints or stage tables
    put them under this folder, so they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/rentgauge/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one small intermediate (for example one row per listing) feeds
    several aggregates, so the work behind it is not repeated for each.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
