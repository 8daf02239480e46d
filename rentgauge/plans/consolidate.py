"""Merge listings scraped more than once, with their amenities, fees, reviews and schools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.config import scratch_path
from rentgauge.plans.quality import duplicate_reviews, property_duplicates
from rentgauge.sources.tables import ListingTables, as_tables, table_path

# The count column that each table of child rows gets in the summary.
CHILDREN = {"property_amenity_map": "amenities", "expenses": "fees", "review": "reviews", "property_school": "schools"}


def clean_tables(spark: SparkSession, source) -> dict[str, DataFrame]:
    """The listing table without copies and its four child tables without repeats.

    Child rows of a copy move to the listing that is kept; rows of unknown listings are dropped.
    """
    t = as_tables(spark, source)
    # Copies and repeats grow with the tables, so no join may broadcast them.
    copies = property_duplicates(spark, t).where("property != keep_id").select("property", "keep_id")
    listings = t["property"].join(copies.select(F.col("property").alias("id")).hint("merge"), "id", "left_anti")
    home = (t["property"].select(F.col("id").alias("property")).distinct()
            .join(copies.distinct().hint("merge"), "property", "left")).hint("merge")

    def moved(name: str) -> DataFrame:
        child = t[name]
        return (child.join(home, "property").withColumn("property", F.coalesce("keep_id", "property"))
                .select(child.columns))

    reviews = moved("review")
    repeats = (duplicate_reviews(spark, ListingTables.from_frames(spark, {"review": reviews}))
               .where("review_id != keep_id").select("review_id").hint("merge"))
    return {
        "property": listings.select(t["property"].columns),
        "property_amenity_map": moved("property_amenity_map").where("amenity is not null").distinct(),
        "expenses": moved("expenses").distinct(),
        "review": reviews.join(repeats, "review_id", "left_anti").select(reviews.columns),
        "property_school": moved("property_school").distinct(),
    }


def consolidate_listings(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """``(property, copies, amenities, fees, reviews, schools)`` of each kept listing.

    The cleaned tables are written as ``{out_dir}/{name}.parquet``, replacing those of an earlier
    run; ``out_dir`` must not be the folder that is read. ``copies`` counts the listing itself.
    """
    out_dir = out_dir or scratch_path(spark, "clean-tables")
    t = as_tables(spark, source)
    for name, table in clean_tables(spark, t).items():
        table.write.mode("overwrite").parquet(table_path(out_dir, name))
    sizes = property_duplicates(spark, t).select("property", F.col("group_size").alias("copies")).distinct()
    kept = spark.read.parquet(table_path(out_dir, "property")).select(F.col("id").alias("property")).distinct()
    rows = reduce(DataFrame.unionByName, (
        spark.read.parquet(table_path(out_dir, name)).select("property", F.lit(count).alias("kind"))
        for name, count in CHILDREN.items()))
    counts = rows.groupBy("property").agg(*(F.count(F.when(F.col("kind") == c, 1)).alias(c) for c in CHILDREN.values()))
    return (kept.join(sizes.hint("merge"), "property", "left").join(counts.hint("merge"), "property", "left")
            .select("property", F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"),
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in CHILDREN.values())))
