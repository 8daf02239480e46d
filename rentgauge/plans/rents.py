"""Rent distributions per ZIP and typical fee amounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgauge.config import DEFAULT_ZIPS
from rentgauge.functions.ranges import priced, range_bounds
from rentgauge.functions.text import fold_case, squeeze_space
from rentgauge.operators.scope import in_scope, keep_in_scope
from rentgauge.sources.tables import as_tables

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}


def listed_rents(property_df: DataFrame) -> DataFrame:
    """``(zip, rent)``: lower bound of each valid priced range of a listing with a ZIP."""
    valid, lo, _ = range_bounds(F.col("price_range"))
    return (property_df.where(F.col("zip").isNotNull() & priced(F.col("price_range")))
            .select("zip", valid.alias("valid"), lo.alias("rent"))
            .where("valid").drop("valid"))


def exact_quantiles(values: DataFrame, group: str, value: str,
                    quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """Nearest-rank quantiles (value at rank ``ceil(q n)``) per group, exactly.

    Values are first counted per distinct ``(group, value)`` (combined
    map-side), and ranks come from running counts over the distinct values.
    A group holding most rows therefore costs one row per distinct value, not
    one per row.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy(group)
    ranked = (counts.withColumn("__cum", F.sum("__c").over(w))
              .withColumn("n", F.sum("__c").over(totals)))
    aggs = [F.first("n").alias("n")]
    for name, q in quantiles.items():
        target = F.ceil(F.lit(q) * F.col("n"))
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(*aggs)


def rent_quantiles_by_zip(spark: SparkSession, source) -> DataFrame:
    """``(zip, n, p25, p50, p90)``: exact nearest-rank quantiles of listed rent."""
    rents = listed_rents(as_tables(spark, source)["property"])
    return exact_quantiles(rents, "zip", "rent").select("zip", "n", "p25", "p50", "p90")


def rent_quantiles_approx(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """``(zip, n, p25, p50, p90)`` from a quantile sketch (rank error about n/accuracy)."""
    rents = listed_rents(as_tables(spark, source)["property"])
    q = F.percentile_approx("rent", list(QUANTILES.values()), accuracy)
    return (rents.groupBy("zip").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("zip", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)]))


def fee_type_summary(spark: SparkSession, source, zips: Iterable[int] = DEFAULT_ZIPS) -> DataFrame:
    """``(fee_kind, rows, listings, avg_lo, avg_hi, max_hi)`` over valid fees in scope.

    The kind is the fee name case-folded with white space squeezed.
    """
    t = as_tables(spark, source)
    fees = keep_in_scope(t["expenses"], in_scope(t["property"], zips))
    valid, lo, hi = range_bounds(F.col("cost"))
    return (fees.select(squeeze_space(fold_case(F.col("fee"))).alias("fee_kind"), "property",
                        valid.alias("valid"), lo.alias("lo"), hi.alias("hi"))
            .where("valid")
            .groupBy("fee_kind")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("property").alias("listings"),
                 F.avg("lo").alias("avg_lo"), F.avg("hi").alias("avg_hi"),
                 F.max("hi").alias("max_hi")))
