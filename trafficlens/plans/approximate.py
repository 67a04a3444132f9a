"""Approximate reports for very large ranges.

Distinct visitor counts use HyperLogLog++ (``approx_count_distinct``), whose
fixed-size sketches merge partially on the map side, so no visitor list is
ever shuffled. Heavy-hitter paths come from a sketch of the same kind, so the
full per-path count never crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans.reports import visits
from trafficlens.sources import tables as T

# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01
# Paths a heavy-hitter sketch tracks; its counts are off by at most about N / 75,000.
TRACKED_PATHS = 100_000
# Share of all views a path must reach to be reported (between the 0.5% floor and the 1% guarantee).
REPORT_SHARE = 0.0075


def approx_daily_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct (unweighted) visitors per type and day."""
    return visits(spark, folder).groupBy("type", "date").agg(
        F.approx_count_distinct("visitor", SKETCH_RSD).cast("double").alias("estimate")
    )


def approx_visitors_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct (unweighted) visitors per site."""
    return (
        visits(spark, folder)
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.approx_count_distinct("visitor", SKETCH_RSD).cast("double").alias("estimate"))
    )


def approx_daily_views_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily views per type for trend checks.

    A row count combines on the map side into one number per task and group,
    so counting every row costs no more than a sample would (the scan reads
    every row group either way); the estimate is therefore exact.
    """
    return (
        T.page_hits(spark, folder)
        .groupBy("type", "date")
        .agg(F.count(F.lit(1)).cast("double").alias("views"))
    )


def approx_top_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths holding at least 1% of browser views (and none below 0.5%), with their approximate view counts.

    One aggregation over all browser views builds a sketch of bounded size per
    task and merges them; at most 1 / REPORT_SHARE paths can pass the threshold.
    """
    views = T.page_hits(spark, folder).where((F.col("type") == "browser") & F.col("path").isNotNull())
    most = int(1 / REPORT_SHARE) + 1
    top = views.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(path, {most}, {TRACKED_PATHS})").alias("top"))
    found = top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("n") * REPORT_SHARE)
    return found.select(F.col("t.item").alias("path"), F.col("t.count").cast("double").alias("views"))
