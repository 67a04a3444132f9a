"""Calendar tables of the dashboard: bounds, gap-free timelines, chart scale and selectors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def date_bounds(views: DataFrame, today: dt.date) -> DataFrame:
    """(min_date, max_date) of the table; the whole year of ``today`` when it is empty."""
    return views.agg(
        F.coalesce(F.min("date"), F.lit(dt.date(today.year, 1, 1))).alias("min_date"),
        F.coalesce(F.max("date"), F.lit(dt.date(today.year, 12, 31))).alias("max_date"),
    )


def distinct_hosts(views: DataFrame) -> DataFrame:
    """(rank, host): every non-empty host, numbered in ascending ordinal order.

    The distinct step shuffles by host; the numbering then runs over one row
    per host, which is a small table.
    """
    hosts = views.where(F.col("host").isNotNull() & (F.col("host") != "")).select("host").distinct()
    return hosts.select(F.row_number().over(Window.orderBy("host")).cast("int").alias("rank"), "host")


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end inclusive; empty when start is after end."""
    if start > end:
        return spark.createDataFrame([], "date date")
    n = (end - start).days + 1
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def dense_timeline(daily: DataFrame, start: dt.date, end: dt.date, today: dt.date) -> DataFrame:
    """(type, date, visitors, is_today): every day of the range for each type with views in it.

    ``daily`` is the (type, date, visitors) series of the range. Days without
    views read 0. Each type with data expands into its own calendar, which is
    then left-joined to the series.
    """
    in_range = daily.where(F.col("date").between(F.lit(start), F.lit(end)))
    if start > end:
        in_range = in_range.where(F.lit(False))
    types = in_range.select("type").distinct()
    grid = types.select("type", F.explode(F.sequence(F.lit(start), F.lit(max(start, end)))).alias("date"))
    return grid.join(in_range, ["type", "date"], "left").select(
        "type",
        "date",
        F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint").alias("visitors"),
        (F.col("date") == F.lit(today)).alias("is_today"),
    )


def chart_ceiling(peak):
    """Top of the chart scale: the peak rounded up to 100, 1,000, 10,000 or 100,000 by size; at least 100."""

    def round_up(v, m):
        return ((v - 1) / m).cast("bigint") * m + m

    return (
        F.when(peak >= 200_000, round_up(peak, 100_000))
        .when(peak >= 20_000, round_up(peak, 10_000))
        .when(peak >= 2_000, round_up(peak, 1_000))
        .when(peak >= 100, round_up(peak, 100))
        .otherwise(F.lit(100))
        .cast("bigint")
    )


def scale_timeline(timeline: DataFrame) -> DataFrame:
    """Add ``ceiling`` (rounded peak over all types and days) and ``scaled`` = visitors * 100 div ceiling."""
    peak = F.max("visitors").over(Window.partitionBy(F.lit(0)))
    ceiling = chart_ceiling(F.greatest(peak, F.lit(1)))
    return timeline.select("type", "date", "visitors", ceiling.alias("ceiling")).withColumn(
        "scaled", F.floor(F.col("visitors") * 100 / F.col("ceiling")).cast("bigint")
    )


def year_ranges(bounds: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(label, start_date, end_date, selected): ``All`` from the bounds, then every year between them.

    A year is selected when it lies between the years of the filter's start
    and end.
    """
    all_row = bounds.select(
        F.lit("All").alias("label"),
        F.col("min_date").alias("start_date"),
        F.col("max_date").alias("end_date"),
        F.lit(False).alias("selected"),
    )
    years = bounds.select(F.explode(F.sequence(F.year("min_date"), F.year("max_date"))).alias("y"))
    per_year = years.select(
        F.lpad(F.col("y").cast("string"), 4, "0").alias("label"),
        F.make_date(F.col("y"), F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date(F.col("y"), F.lit(12), F.lit(31)).alias("end_date"),
        F.col("y").between(F.lit(start.year), F.lit(end.year)).alias("selected"),
    )
    return all_row.unionByName(per_year)


def drill_ranges(timeline: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(kind, label, start_date, end_date): whole months starting in the range, and days with visitors.

    A month range runs to the month's last day even past ``end``.
    """
    spark = timeline.sparkSession
    firsts = calendar_days(spark, start, end).where(F.dayofmonth("date") == 1)
    months = firsts.select(
        F.lit("month").alias("kind"),
        F.date_format("date", "yyyy-MM").alias("label"),
        F.col("date").alias("start_date"),
        F.last_day("date").alias("end_date"),
    )
    busy = timeline.where(F.col("visitors") > 0).select("date").distinct()
    days = busy.select(
        F.lit("day").alias("kind"),
        F.date_format("date", "yyyy-MM-dd").alias("label"),
        F.col("date").alias("start_date"),
        F.col("date").alias("end_date"),
    )
    return months.unionByName(days)
