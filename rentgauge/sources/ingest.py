"""Ingest delivered listing tables into typed Parquet tables.

Columns are matched by name ignoring case and cast to the declared types; a
value that cannot be cast, or a null in a required column, rejects its row.
Rejected rows go to a quarantine folder as they were delivered, with the reason;
repeated rows and dirty text are kept. Reruns replace the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge import schemas

PARTITION_BY = {"property": ["zip"]}


def conform(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` rows of one delivered table against its schema.

    Rejected rows are ``(record, reason)``, where ``record`` holds every delivered column.
    """
    declared = schemas.TABLES[name]
    by_lower = {c.lower(): c for c in raw.columns}
    cols, reasons = [], []
    for field in declared.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            value = F.lit(None).cast(field.dataType)
            bad_cast = F.lit(False)
        else:
            value = F.col(f"`{src}`").try_cast(field.dataType)
            bad_cast = F.col(f"`{src}`").isNotNull() & value.isNull()
        cols.append(value.alias(field.name))
        reasons.append(F.when(bad_cast, F.lit(f"{field.name}: cannot cast")))
        if not field.nullable:
            reasons.append(F.when(value.isNull(), F.lit(f"{field.name}: required")))
    record = F.struct(*(F.col(f"`{c}`") for c in raw.columns)).alias("__record")
    typed = raw.select(*cols, record, F.concat_ws("; ", F.array_compact(F.array(*reasons))).alias("__why"))
    ok = typed.where(F.col("__why") == "").drop("__why", "__record")
    bad = typed.where(F.col("__why") != "").select(F.col("__record").alias("record"), F.col("__why").alias("reason"))
    return ok, bad


def load_listing_tables(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Conform and write every listing table; return the per-table row counts.

    ``(table_name, rows_read, rows_written, rows_rejected)``; the tables land
    in ``{out_dir}/{name}.parquet`` (listings partitioned by ZIP) and rejects
    in ``{out_dir}/quarantine/{name}``.
    """
    from rentgauge.config import scratch_path

    out_dir = out_dir or scratch_path(spark, "listing-tables")
    stats = []
    for name in schemas.LISTING_TABLES:
        raw = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
        ok, bad = conform(raw, name)
        writer = ok.write.mode("overwrite")
        if name in PARTITION_BY:
            writer = writer.partitionBy(*PARTITION_BY[name])
        writer.parquet(f"{out_dir}/{name}.parquet")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        written = spark.read.parquet(f"{out_dir}/{name}.parquet").count()
        rejected = spark.read.parquet(f"{out_dir}/quarantine/{name}").count()
        stats.append((name, raw.count(), written, rejected))
    return spark.createDataFrame(
        stats, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")
