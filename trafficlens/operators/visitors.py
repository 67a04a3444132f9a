"""Weighted unique visitors.

The metric of a set of views is the sum, over its distinct visitors, of each
visitor's largest ``mult``: a feed aggregator polling for 192 subscribers
counts 192, and a visitor seen twice counts once. It is computed as two
aggregations: the inner one (per group and visitor) combines partially on the
map side, so a very active visitor ships one row per task, and the outer one
sums the per-visitor maxima per group.

Totals are not sums of daily values, so every range is aggregated from the
views, never from stored daily figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_visitors(views: DataFrame, keys: list[str], name: str = "visitors", visitor: str = "visitor") -> DataFrame:
    """Per group of ``keys``: the sum over distinct visitors of their largest ``mult``."""
    per_visitor = views.groupBy(*keys, visitor).agg(F.max("mult").alias("_mult"))
    return per_visitor.groupBy(*keys).agg(F.sum("_mult").cast("bigint").alias(name))


def daily_visitors(views: DataFrame) -> DataFrame:
    """(type, date, visitors) for every type and day with views."""
    return weighted_visitors(views.where(F.col("type").isNotNull()), ["type", "date"])


def total_visitors(views: DataFrame) -> DataFrame:
    """(type, visitors) over the whole input; each visitor counts once per type."""
    return weighted_visitors(views.where(F.col("type").isNotNull()), ["type"])


def average_daily(daily: DataFrame) -> DataFrame:
    """(type, per_day): mean daily visitors over the days that have views, rounded half up."""
    return daily.groupBy("type").agg(F.floor(F.avg("visitors") + F.lit(0.5)).cast("bigint").alias("per_day"))


def monthly_visitors(views: DataFrame) -> DataFrame:
    """(type, month, visitors) with month as ``yyyy-MM``; each visitor counts once per month."""
    month = F.date_format(F.col("date"), "yyyy-MM").alias("month")
    return weighted_visitors(views.where(F.col("type").isNotNull()).select("*", month), ["type", "month"])


def comma_label(value: Column) -> Column:
    """A whole number with a comma every three digits from the right."""
    return F.format_number(value, 0)


# Headline of each client type: position on the dashboard and title.
HEADLINES = (
    ("browser", 1, "Unique visitors"),
    ("feed", 2, "RSS Readers"),
    ("bot", 3, "Scrapers"),
)


def headline(totals: DataFrame, averages: DataFrame) -> DataFrame:
    """The three headline figures: browser and bot totals, and the feed daily average.

    A type without views has no row.
    """
    figures = totals.join(averages, "type", "left").select(
        "type",
        F.when(F.col("type") == "feed", F.col("per_day")).otherwise(F.col("visitors")).alias("value"),
    )
    position = F.lit(None).cast("int")
    title = F.lit(None).cast("string")
    for type_name, pos, text in reversed(HEADLINES):
        position = F.when(F.col("type") == type_name, F.lit(pos)).otherwise(position)
        title = F.when(F.col("type") == type_name, F.lit(text)).otherwise(title)
    label = F.when(F.col("type") == "feed", F.concat(F.lit("~"), comma_label(F.col("value")), F.lit(" / day"))).otherwise(
        comma_label(F.col("value"))
    )
    return (
        figures.where(F.col("type").isin(*[h[0] for h in HEADLINES]))
        .select(position.alias("position"), "type", title.alias("title"), "value", label.alias("label"))
    )
