"""Catchment areas: listings connected through the schools they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgauge.operators.graph import min_label_components
from rentgauge.sources.tables import as_tables


def school_catchment_components(spark: SparkSession, source) -> DataFrame:
    """``(property, component_id, component_properties, component_schools)``.

    Edges are links whose listing and school both exist; ``component_id`` is
    the smallest listing id of the component.
    """
    t = as_tables(spark, source)
    props = t["property"].select(F.col("id").alias("property")).distinct()
    schools = t["school"].select(F.col("id").alias("school")).distinct()
    edges = (t["property_school"].select("property", "school")
             .join(props, "property", "left_semi").join(schools, "school", "left_semi"))
    labels = min_label_components(edges)
    sizes_p = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_properties"))
    sizes_s = (edges.select("property", "school").distinct().join(labels, "property")
               .groupBy("label").agg(F.countDistinct("school").alias("component_schools")))
    return (labels.join(sizes_p, "label").join(sizes_s, "label")
            .select("property", F.col("label").alias("component_id"),
                    "component_properties", "component_schools"))
