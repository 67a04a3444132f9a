"""Capture: proxied requests become tracker events.

The tracker sits in a reverse proxy. A request is recorded when its response is
a page or a feed (status 200 with an HTML, Atom or RSS content type) and it is
not a request for the dashboard itself. The tracking cookie advances on every
non-dashboard request, but only recorded requests emit events, so a second
visit that fetched a stylesheet confirms nothing.

All steps are narrow (no shuffle) and run unchanged on a streaming source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import requests as R
from trafficlens.functions.text import blank_to_null, utc_date


def filter_loggable(requests: DataFrame) -> DataFrame:
    """Requests whose response becomes an event: status 200 and an HTML, Atom or RSS content type."""
    return requests.where(R.is_loggable(F.col("status"), F.col("content_type")))


def exclude_dashboard(requests: DataFrame, dashboard_path: str = R.DASHBOARD_PATH) -> DataFrame:
    """Drop requests for the dashboard page and its icon (exact, case-sensitive decoded path)."""
    path = R.decode_path(R.target_path(F.col("target")))
    return requests.where(~R.is_dashboard(path, dashboard_path))


def with_client_ip(requests: DataFrame) -> DataFrame:
    return requests.withColumn("client_ip", R.client_ip(F.col("forwarded_for"), F.col("remote_addr")))


def with_host(requests: DataFrame) -> DataFrame:
    return requests.withColumn("host", R.site_host(F.col("host_header")))


def with_cookie_state(requests: DataFrame, cookie_name: str = R.COOKIE_NAME) -> DataFrame:
    """Add state, set_cookie, uniq and second_visit read from the tracking cookie."""
    cs = R.cookie_state(F.col("cookie_header"), F.col("issued_id"), cookie_name)
    return requests.withColumn("_cookie", cs).select(
        "*",
        F.col("_cookie.state").alias("state"),
        F.col("_cookie.set_cookie").alias("set_cookie"),
        F.col("_cookie.uniq").alias("uniq"),
        F.col("_cookie.second_visit").alias("second_visit"),
    ).drop("_cookie")


# Columns of a captured event, in wire order, with arrival time and order.
EVENT_COLUMNS = (
    "event_id", "ts", "seq", "host", "path", "query", "ip", "user_agent", "referrer",
    "content_type", "set_cookie", "uniq", "second_visit",
)


def capture_events(requests: DataFrame, dashboard_path: str = R.DASHBOARD_PATH) -> DataFrame:
    """One event per recorded request; repeated log lines stay repeated.

    The event id, time and arrival order come from the log (``request_id``,
    ``ts``, ``seq``), so reruns produce the same events. Empty strings are NULL.
    """
    raw_path = R.target_path(F.col("target"))
    decoded = R.decode_path(raw_path)
    kept = requests.where(
        R.is_loggable(F.col("status"), F.col("content_type")) & ~R.is_dashboard(decoded, dashboard_path)
    )
    cs = R.cookie_state(F.col("cookie_header"), F.col("issued_id"))
    return kept.select(
        F.col("request_id").alias("event_id"),
        "ts",
        "seq",
        R.site_host(F.col("host_header")).alias("host"),
        blank_to_null(decoded).alias("path"),
        blank_to_null(R.target_query(F.col("target"))).alias("query"),
        blank_to_null(R.client_ip(F.col("forwarded_for"), F.col("remote_addr"))).alias("ip"),
        blank_to_null(F.col("user_agent")).alias("user_agent"),
        blank_to_null(F.col("referrer")).alias("referrer"),
        blank_to_null(F.col("content_type")).alias("content_type"),
        blank_to_null(cs["set_cookie"]).alias("set_cookie"),
        blank_to_null(cs["uniq"]).alias("uniq"),
        cs["second_visit"].alias("second_visit"),
    )


def confirmations_from_events(events: DataFrame) -> DataFrame:
    """(cookie, seq) of every second visit that was recorded; repeated log lines give one row."""
    return (
        events.where(F.col("second_visit") & F.col("uniq").isNotNull())
        .select(F.col("uniq").alias("cookie"), "seq")
        .distinct()
    )


def capture_rate(requests: DataFrame, dashboard_path: str = R.DASHBOARD_PATH) -> DataFrame:
    """(host, date, requests, loggable, captured) per site and UTC day: how much traffic became events."""
    decoded = R.decode_path(R.target_path(F.col("target")))
    loggable = R.is_loggable(F.col("status"), F.col("content_type"))
    captured = loggable & ~R.is_dashboard(decoded, dashboard_path)
    return requests.groupBy(
        R.site_host(F.col("host_header")).alias("host"), utc_date(F.col("ts")).alias("date")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(loggable, 1)).alias("loggable"),
        F.count(F.when(captured, 1)).alias("captured"),
    )
