"""Declared-schema scans of the listing tables.

A table ``name`` under a root folder is ``{root}/{name}.parquet``: a single
Parquet file or a folder of them (possibly partitioned). Every scan is lazy, so
filters and column pruning reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgauge import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    schema = schemas.nullable(schemas.TABLES[name])
    return spark.read.schema(schema).parquet(table_path(root, name))


def path_status(spark: SparkSession, path: str) -> str | None:
    """``"file"`` or ``"folder"``, or None if nothing is there, as the path's own file system says."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        return None
    return "folder" if store.getFileStatus(place).isDirectory() else "file"


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan one table as a file stream: every new Parquet file is new input.

    ``{root}/{name}.parquet`` may be a folder that receives files over time, or
    one file beside the other tables (the folder is then watched for that name).
    """
    schema = schemas.nullable(schemas.TABLES[name])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if path_status(spark, path) == "file":
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Load the result of a SQL query from a database.

    Give ``partition_column`` with bounds and ``num_partitions`` to read in
    parallel ranges; a single JDBC partition serialises everything after it.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        # Spark's "query" option cannot be combined with partitionColumn, so wrap it.
        reader = (spark.read.format("jdbc").option("url", url)
                  .option("dbtable", f"({query}) AS src")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
        for k, v in properties.items():
            reader = reader.option(k, v)
    return reader.load()


class ListingTables:
    """The listing tables under one root, each scanned once and shared.

    Jobs that combine several scores take one ``ListingTables`` so every table
    is bound to a single scan node; Spark can then reuse shared exchanges.
    """

    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replaced(self, frames: dict[str, DataFrame]) -> "ListingTables":
        """The same tables with some of them replaced by ``frames``."""
        return ListingTables(self.spark, self.root, self._frames | frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "ListingTables":
        """Wrap frames built elsewhere (a JDBC read, a test) under the table names."""
        return cls(spark, "", frames)


def as_tables(spark: SparkSession, source: "str | ListingTables") -> ListingTables:
    """Accept either a root folder of Parquet tables or an existing ``ListingTables``."""
    if isinstance(source, ListingTables):
        return source
    return ListingTables(spark, source)
