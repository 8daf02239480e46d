"""Readers and writers: declared-schema table scans, JDBC, Kafka and Parquet sinks."""

from rentgauge.sources.tables import (
    ListingTables,
    as_tables,
    read_jdbc,
    read_table,
    read_table_stream,
)

__all__ = ["ListingTables", "as_tables", "read_jdbc", "read_table", "read_table_stream"]
