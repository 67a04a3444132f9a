"""Reports over the stored fact table (``page_hits``) and the cookie confirmations.

A row's visitor is its ``set_cookie`` when that cookie was confirmed, else its
stored ``uniq``; confirmations count whatever their date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators import breakdowns as B
from trafficlens.operators import calendar as C
from trafficlens.operators import visitors as V
from trafficlens.operators.filters import filter_dates as _filter_dates
from trafficlens.operators.filters import filter_dimensions as _filter_dimensions
from trafficlens.operators.filters import resolve_range
from trafficlens.operators.identity import confirmed_cookies, visitors_seen, with_visitor
from trafficlens.sources import tables as T

# The report window and clock used when a job is run without its own.
REPORT_START = dt.date(2024, 12, 15)
REPORT_END = dt.date(2025, 3, 31)
REPORT_TODAY = dt.date(2025, 3, 15)
SELECTOR_TODAY = dt.date(2025, 6, 30)
FILTER_START = "2024-03-01"
FILTER_END = "2024-05-31"
SAVED_FILTERS = {"type": "browser", "host": "harbor-notes.example"}


def visits(spark: SparkSession, folder: str, ordered: bool = False) -> DataFrame:
    """The fact table with each row's resolved ``visitor``."""
    return with_visitor(T.page_hits(spark, folder), T.confirmations(spark, folder), ordered)


def seen(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    """Each group's visitors with their largest ``mult``: the input of every weighted-visitor figure."""
    return visitors_seen(T.page_hits(spark, folder), T.confirmations(spark, folder), list(keys))


# --- weighted visitors -------------------------------------------------------


def daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted unique visitors per client type and day: the dashboard's timeline series."""
    return V.daily_visitors(seen(spark, folder, "type", "date"))


def total_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted unique visitors per client type over the whole table."""
    return V.total_visitors(seen(spark, folder, "type"))


def average_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily weighted visitors per type over the days with views, rounded half up."""
    return V.average_daily(daily_visitors(spark, folder))


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unique visitors (browsers), RSS readers per day (feeds) and scrapers (bots)."""
    v = seen(spark, folder, "type", "date")
    return V.headline(V.total_visitors(v), V.average_daily(V.daily_visitors(v)))


def monthly_visitors_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted unique visitors per type and calendar month (``yyyy-MM``)."""
    return V.monthly_visitors(seen(spark, folder, "type", "date"))


def per_host_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weighted visitors per site and type; views without a host form their own site."""
    return V.weighted_visitors(seen(spark, folder, "host", "type", "date"), ["host", "type", "date"]).select(
        "host", "type", "date", "visitors"
    )


def feed_subscribers_by_reader_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily subscriber-weighted readers per feed reader product."""
    feeds = seen(spark, folder, "type", "agent", "date").where((F.col("type") == "feed") & F.col("agent").isNotNull())
    return V.weighted_visitors(feeds, ["agent", "date"], name="subscribers")


def feed_subscribers_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber-weighted feed readership per site over the whole history."""
    feeds = seen(spark, folder, "type", "host").where((F.col("type") == "feed") & F.col("host").isNotNull())
    return V.weighted_visitors(feeds, ["host"], name="subscribers")


# --- view counts ---------------------------------------------------------------


def views_by_host_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's views split between browsers, feed readers and bots, with shares per site."""
    counts = T.page_hits(spark, folder).groupBy("host", "type").agg(F.count(F.lit(1)).alias("views"))
    host_total = F.sum("views").over(Window.partitionBy("host"))
    return counts.select("host", "type", "views", (F.col("views") * 100.0 / host_total).alias("share"))


def os_share_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Views per operating system within each client type (NULL os is its own group), with shares."""
    counts = T.page_hits(spark, folder).groupBy("type", "os").agg(F.count(F.lit(1)).alias("views"))
    type_total = F.sum("views").over(Window.partitionBy("type"))
    return counts.select("type", "os", "views", (F.col("views") * 100.0 / type_total).alias("share"))


def _by_dimension(df: DataFrame, value_of) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), value_of(d).alias("value")) for d in B.DIMENSIONS])
    return df.select("*", F.inline(pairs))


def hits_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Views per non-NULL value of each filterable dimension, in one scan and one shuffle."""
    hits = T.page_hits(spark, folder).select(*B.DIMENSIONS)
    expanded = _by_dimension(hits, F.col).where(F.col("value").isNotNull())
    return expanded.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("views"))


def visitors_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted visitors per value of each dimension, each visitor credited to its smallest value.

    One aggregation per visitor computes the smallest value of all seven
    dimensions and the largest ``mult`` at once; a second sums the credits.
    """
    per_visitor = visits(spark, folder).groupBy("visitor").agg(
        *[F.min(d).alias(d) for d in B.DIMENSIONS], F.max("mult").alias("_mult")
    )
    expanded = _by_dimension(per_visitor, F.col).where(F.col("value").isNotNull())
    return expanded.groupBy("dimension", "value").agg(F.sum("_mult").cast("bigint").alias("visitors"))


def busiest_visitors(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` visitors with the most views per type, to spot crawlers that skew reports."""
    per_visitor = visits(spark, folder).groupBy("type", "visitor").agg(
        F.count(F.lit(1)).alias("views"), F.max("mult").alias("max_mult")
    )
    w = Window.partitionBy("type").orderBy(F.col("views").desc(), F.col("visitor").asc())
    return (
        per_visitor.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("type", F.col("rank").cast("int"), "visitor", "views", F.col("max_mult").cast("int"))
    )


def identity_stitch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: views, views the confirmations re-attribute, and distinct visitors before and after."""
    return visits(spark, folder).groupBy("date").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.when(F.col("visitor") != F.col("uniq"), 1)).alias("restitched"),
        F.countDistinct("uniq").alias("visitors_before"),
        F.countDistinct("visitor").alias("visitors_after"),
    )


def cookie_return_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first offer: cookies offered on first visits and how many came back to confirm."""
    offered = (
        T.page_hits(spark, folder)
        .where(F.col("set_cookie").isNotNull())
        .groupBy("set_cookie")
        .agg(F.min("date").alias("first_date"))
    )
    cookies = confirmed_cookies(T.confirmations(spark, folder))
    joined = offered.join(cookies, offered["set_cookie"] == cookies["cookie"], "left")
    return joined.groupBy(F.date_format("first_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("offered"), F.count("cookie").alias("confirmed")
    )


# --- breakdowns --------------------------------------------------------------


def top_hits(spark: SparkSession, folder: str, column: str = "os", n: int = 10) -> DataFrame:
    """Top ``n`` values of any filterable column by views, with Others."""
    return B.top_hits(T.page_hits(spark, folder), column, n)


def top_visitors(spark: SparkSession, folder: str, column: str = "host", n: int = 10) -> DataFrame:
    """Top ``n`` values of any filterable column by weighted visitors, with Others."""
    return B.top_visitors(seen(spark, folder, column), column, n)


def outside_top(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Browser paths that miss the top ``n`` by views: the rows behind the Others figure."""
    browser = T.page_hits(spark, folder).where(F.col("type") == "browser")
    return B.outside_top(B.hits_by(browser, "path"), n).select(
        F.col("value").alias("path"), F.col("count").alias("views")
    )


def breakdown_shares(spark: SparkSession, folder: str, column: str = "agent") -> DataFrame:
    """A views breakdown with percentage shares and labels, Others included."""
    top = B.top_hits(T.page_hits(spark, folder), column)
    return B.with_shares(top, drop_empty=True).select("rank", "value", "count", "share", "label")


def _browser_views(spark, folder):
    return T.page_hits(spark, folder).where(F.col("type") == "browser")


def top_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Most viewed paths by browsers, with Others, shares and the path as link."""
    top = B.with_shares(B.top_hits(_browser_views(spark, folder), "path"))
    return top.select("rank", "value", "count", "share", "label", F.col("value").alias("link"))


def top_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Most viewed query strings by browsers, with Others and shares."""
    top = B.with_shares(B.top_hits(_browser_views(spark, folder), "query"))
    return top.select("rank", "value", "count", "share", "label")


def top_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Referring domains of browser views, with Others, shares and an https link."""
    top = B.with_shares(B.top_hits(_browser_views(spark, folder), "ref_domain"))
    link = F.when(F.col("value").isNotNull(), F.concat(F.lit("https://"), F.col("value")))
    return top.select("rank", "value", "count", "share", "label", link.alias("link"))


def _top_agents(spark, folder, client_type):
    typed = seen(spark, folder, "type", "agent").where(F.col("type") == client_type)
    return B.with_shares(B.top_visitors(typed, "agent")).select("rank", "value", "count", "share", "label")


def top_browsers(spark: SparkSession, folder: str) -> DataFrame:
    """Browsers by weighted unique visitors, with Others and shares."""
    return _top_agents(spark, folder, "browser")


def top_feed_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Feed readers by subscriber-weighted unique visitors, with Others and shares."""
    return _top_agents(spark, folder, "feed")


def top_scrapers(spark: SparkSession, folder: str) -> DataFrame:
    """Bots by unique visitors, with Others and shares."""
    return _top_agents(spark, folder, "bot")


def compact_count_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Views per path with the dashboard's short count label."""
    counts = B.hits_by(T.page_hits(spark, folder), "path")
    return counts.select(F.col("value").alias("path"), "count", B.compact_count(F.col("count")).alias("label"))


def top_referrers_per_host(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Every site's own top referring domains with Others, in one pass over all sites."""
    browser = _browser_views(spark, folder).where(F.col("host").isNotNull() & F.col("ref_domain").isNotNull())
    counts = browser.groupBy("host", F.col("ref_domain").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return B.top_with_others(counts, n, keys=("host",))


# --- calendar ----------------------------------------------------------------


def date_bounds(spark: SparkSession, folder: str, today: dt.date = SELECTOR_TODAY) -> DataFrame:
    """First and last day in the whole fact table; today's year when it is empty."""
    return C.date_bounds(T.page_hits(spark, folder), today)


def distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Every site in the fact table, numbered in ascending order."""
    return C.distinct_hosts(T.page_hits(spark, folder))


def _range_daily(spark, folder, start, end):
    in_range = seen(spark, folder, "type", "date").where(F.col("date").between(F.lit(start), F.lit(end)))
    return V.daily_visitors(in_range)


def dense_timeline(
    spark: SparkSession,
    folder: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    today: dt.date = REPORT_TODAY,
) -> DataFrame:
    """Gap-free daily visitors per type over the range, with today marked."""
    return C.dense_timeline(_range_daily(spark, folder, start, end), start, end, today)


def scaled_timeline(
    spark: SparkSession,
    folder: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    today: dt.date = REPORT_TODAY,
) -> DataFrame:
    """The dense timeline on one 0 to 100 scale under a rounded ceiling."""
    return C.scale_timeline(dense_timeline(spark, folder, start, end, today))


def year_ranges(
    spark: SparkSession,
    folder: str,
    start: str = FILTER_START,
    end: str = FILTER_END,
    today: dt.date = SELECTOR_TODAY,
) -> DataFrame:
    """The year selector: All, then every year of the table, marking the filter's years."""
    s, e = resolve_range(start, end, today)
    return C.year_ranges(C.date_bounds(T.page_hits(spark, folder), today), s, e)


def drill_ranges(
    spark: SparkSession,
    folder: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    today: dt.date = REPORT_TODAY,
) -> DataFrame:
    """Click-through ranges: whole months starting in the range and days with visitors."""
    return C.drill_ranges(dense_timeline(spark, folder, start, end, today), start, end)


# --- selections and identity ---------------------------------------------------


def filter_dates(
    spark: SparkSession,
    folder: str,
    start: str | None = FILTER_START,
    end: str | None = FILTER_END,
    today: dt.date = SELECTOR_TODAY,
) -> DataFrame:
    """Views in an inclusive date range, defaulting to today's whole year."""
    return _filter_dates(T.page_hits(spark, folder), start, end, today).select("seq", "date")


def filter_dimensions(spark: SparkSession, folder: str, filters: dict | None = None) -> DataFrame:
    """Views matching exact equality filters on up to seven columns."""
    chosen = SAVED_FILTERS if filters is None else filters
    return _filter_dimensions(T.page_hits(spark, folder), chosen).select("seq", "host", "type")


def read_stored_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the fact table; rows and files from before the event-id and host columns read NULL there."""
    hits = T.read_stored_hits(spark, T.table_path(folder, "page_hits"))
    return hits.select("event_id", "date", "host", "type", "uniq", "mult", "seq")


def stitch_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Each view with its revised visitor: the confirmed cookie of a first visit, else the stored id."""
    return visits(spark, folder).select("seq", "date", "set_cookie", "uniq", "visitor")


def stitch_identities_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """As ``stitch_identities``, counting only confirmations that arrived after the view."""
    return visits(spark, folder, ordered=True).select("seq", "set_cookie", "uniq", "visitor")
