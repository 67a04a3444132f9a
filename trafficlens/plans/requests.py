"""Jobs over the proxy's access log: what the tracker captures and how requests are classified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import agents as A
from trafficlens.functions import requests as R
from trafficlens.functions.requests import feed_type
from trafficlens.operators import capture as CAP
from trafficlens.session import scratch_path
from trafficlens.sources import tables as T
from trafficlens.sources import wire


def filter_loggable_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that become events: status 200 with an HTML, Atom or RSS response."""
    return CAP.filter_loggable(T.access_log(spark, folder)).select("request_id", "seq", "content_type")


def exclude_dashboard_requests(spark: SparkSession, folder: str, dashboard_path: str = R.DASHBOARD_PATH) -> DataFrame:
    """The log without the dashboard's own page and icon requests."""
    return CAP.exclude_dashboard(T.access_log(spark, folder), dashboard_path).select("request_id", "seq", "target")


def capture_events(spark: SparkSession, folder: str) -> DataFrame:
    """The wire events the tracker sends for the log's recorded requests."""
    return CAP.capture_events(T.access_log(spark, folder))


def request_client_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's client address: the forwarding header when set, else the peer, port removed."""
    log = T.access_log(spark, folder)
    return log.select("request_id", "seq", R.client_ip(F.col("forwarded_for"), F.col("remote_addr")).alias("client_ip"))


def request_host(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's site: the Host header without port, lower-cased."""
    log = T.access_log(spark, folder)
    return log.select("request_id", "seq", R.site_host(F.col("host_header")).alias("host"))


def request_cookie_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's tracking-cookie state: new visitor, confirming second visit, or known visitor."""
    return CAP.with_cookie_state(T.access_log(spark, folder)).select(
        "request_id", "seq", "state", "set_cookie", "uniq", "second_visit"
    )


def confirmations_from_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cookie confirmations the log produces: recorded second visits, one row per (cookie, seq)."""
    return CAP.confirmations_from_events(CAP.capture_events(T.access_log(spark, folder)))


def export_captured_events(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the captured events as NDJSON files and return the written lines.

    ``output`` defaults to a fresh folder under the session's checkpoint folder.
    """
    target = output or scratch_path(spark, "captured-events")
    wire.write_events(CAP.capture_events(T.access_log(spark, folder)), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def capture_rate_by_host_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and day: requests, recordable requests and captured events."""
    return CAP.capture_rate(T.access_log(spark, folder))


def detect_os(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's operating system from its raw user agent."""
    log = T.access_log(spark, folder)
    return log.select("request_id", "seq", A.operating_system(F.col("user_agent")).alias("os"))


def subscriber_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    """How many readers each request stands for, from the subscriber count in its user agent."""
    log = T.access_log(spark, folder)
    return log.select("request_id", "seq", A.subscriber_count(F.col("user_agent")).alias("mult"))


def referrer_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's referring site."""
    log = T.access_log(spark, folder)
    return log.select("request_id", "seq", A.referrer_domain(F.col("referrer")).alias("ref_domain"))


def _with_agent(log: DataFrame) -> DataFrame:
    return log.withColumn("agent", A.agent(F.col("user_agent")))


def classify_agent(spark: SparkSession, folder: str) -> DataFrame:
    """The client that each request's user agent names."""
    return _with_agent(T.access_log(spark, folder).select("request_id", "seq", "user_agent"))


def classify_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each request as browser, feed or bot: a feed content type first, then what the user agent says."""
    log = T.access_log(spark, folder).select("request_id", "seq", "user_agent", "content_type")
    kind = F.coalesce(feed_type(F.col("content_type")), A.client_type(F.col("user_agent"), F.col("agent")))
    return _with_agent(log).select("request_id", "seq", "agent", kind.alias("type"))


def visitor_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's visitor id: its tracking cookie, or else a stable fingerprint.

    The fingerprint is derived from the feed id in the user agent, from the
    aggregator's name when it reports subscribers, or from address and user agent.
    """
    log = T.access_log(spark, folder)
    cs = R.cookie_state(F.col("cookie_header"), F.col("issued_id"))
    base = _with_agent(
        log.select(
            "request_id",
            "seq",
            "user_agent",
            R.client_ip(F.col("forwarded_for"), F.col("remote_addr")).alias("ip"),
            cs["uniq"].alias("cookie_uniq"),
        )
    )
    fp = A.fingerprint(F.col("ip"), F.col("user_agent"), F.col("agent"))
    return base.select(
        "request_id",
        "seq",
        "ip",
        "agent",
        fp.alias("fingerprint"),
        F.coalesce(F.nullif(F.col("cookie_uniq"), F.lit("")), fp).alias("visitor"),
    )


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Missing pages that are still asked for: requests, those sent by a link, and the site that links most."""
    log = T.access_log(spark, folder).where(F.col("status") == 404)
    once = log.groupBy("request_id").agg(F.min(F.struct("ts", "host_header", "target", "referrer")).alias("r")).select("r.*")
    path = R.decode_path(F.substring_index("target", "?", 1))
    by_site = once.groupBy(
        R.site_host(F.col("host_header")).alias("host"), path.alias("path"), A.referrer_domain(F.col("referrer")).alias("site")
    ).agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
    linked = F.col("site").isNotNull()
    return by_site.groupBy("host", "path").agg(
        F.sum("n").alias("requests"),
        F.coalesce(F.sum(F.when(linked, F.col("n"))), F.lit(0)).alias("linked"),
        F.min(F.when(linked, F.struct(-F.col("n"), "site")))["site"].alias("top_ref_domain"),
        F.max("last").alias("last_seen"),
    )
