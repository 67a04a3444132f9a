"""Enrichment: fill the derived columns of an event before it is stored.

Feed content types mark a view as a feed before any user-agent rule runs.
Then agent, type, os, mult, uniq and ref_domain are filled only where unset,
with type and the visitor fingerprint using the filled agent.

The agent cascade is computed once in its own projection and the rules that
depend on it read the result, which keeps each generated method small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import agents as A
from trafficlens.functions.requests import feed_type
from trafficlens.functions.text import blank_to_null, utc_date, utc_time

# Text columns the fact table stores as NULL when empty.
TEXT_COLUMNS = (
    "event_id", "host", "path", "query", "ip", "user_agent", "referrer", "type", "agent", "os",
    "ref_domain", "set_cookie", "uniq", "content_type",
)


def _unset(c: str):
    return blank_to_null(F.col(c))


def with_agent(df: DataFrame) -> DataFrame:
    current = _unset("agent") if "agent" in df.columns else F.lit(None).cast("string")
    return df.withColumn("agent", F.coalesce(current, A.agent(F.col("user_agent"))))


def with_type(df: DataFrame) -> DataFrame:
    """Add ``type`` where unset: feed content type first, then the user-agent rules."""
    current = _unset("type") if "type" in df.columns else F.lit(None).cast("string")
    by_content = feed_type(F.col("content_type")) if "content_type" in df.columns else F.lit(None).cast("string")
    return df.withColumn(
        "type", F.coalesce(current, by_content, A.client_type(F.col("user_agent"), F.col("agent")))
    )


def with_os(df: DataFrame, probe: A.Probe | None = None) -> DataFrame:
    current = _unset("os") if "os" in df.columns else F.lit(None).cast("string")
    return df.withColumn("os", F.coalesce(current, A.operating_system(F.col("user_agent"), probe)))


def with_multiplier(df: DataFrame, probe: A.Probe | None = None) -> DataFrame:
    """``mult`` where unset (NULL or 0): the subscriber count of the user agent, else 1."""
    current = F.col("mult") if "mult" in df.columns else F.lit(None).cast("bigint")
    return df.withColumn(
        "mult",
        F.when(F.coalesce(current, F.lit(0)) == 0, A.subscriber_count(F.col("user_agent"), probe)).otherwise(current),
    )


def with_visitor_id(df: DataFrame) -> DataFrame:
    """``uniq`` where unset: the fingerprint of the feed id, the aggregator, or address and agent."""
    current = _unset("uniq") if "uniq" in df.columns else F.lit(None).cast("string")
    return df.withColumn(
        "uniq", F.coalesce(current, A.fingerprint(F.col("ip"), F.col("user_agent"), F.col("agent")))
    )


def with_ref_domain(df: DataFrame) -> DataFrame:
    current = _unset("ref_domain") if "ref_domain" in df.columns else F.lit(None).cast("string")
    return df.withColumn("ref_domain", F.coalesce(current, A.referrer_domain(F.col("referrer"))))


def enrich(events: DataFrame) -> DataFrame:
    """Fill agent, type, os, mult, uniq and ref_domain where unset.

    The lower-cased user agent and whether it holds non-ASCII text are
    computed once per row and shared by the substring pre-filters.
    """
    ua = F.coalesce(F.col("user_agent"), F.lit(""))
    staged = events.withColumn("_ua_lower", F.lower(ua)).withColumn("_ua_wide", A.Probe.of(ua).non_ascii)
    probe = A.Probe(F.col("_ua_lower"), F.col("_ua_wide"))
    return (
        staged.transform(with_agent)
        .transform(with_type)
        .transform(with_os, probe)
        .transform(with_multiplier, probe)
        .transform(with_visitor_id)
        .transform(with_ref_domain)
        .drop("_ua_lower", "_ua_wide")
    )


def blank_to_null_columns(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Store empty text as NULL in the given columns, without trimming."""
    return df.withColumns({c: blank_to_null(F.col(c)) for c in columns if c in df.columns})


def with_time_split(events: DataFrame, now_col: str | None = None) -> DataFrame:
    """Add the stored UTC ``date`` and whole-second ``time``; a missing ``ts`` uses ``now_col``."""
    instant = F.col("ts") if now_col is None else F.coalesce(F.col("ts"), F.col(now_col))
    return events.withColumn("date", utc_date(instant)).withColumn("time", utc_time(instant))


def derived_anew(hits: DataFrame) -> DataFrame:
    """Stored views with client, type, system, referrer and reader count by the present rules.

    New values replace stored ones, NULL too. Two things can't be derived from a
    stored view: a type `feed` may rest on the content type, and stays; a reader count that
    the table can't hold keeps the stored one. The visitor id stays, since it may be a cookie.
    """
    readers = A.subscriber_count(F.col("user_agent"))
    named = hits.withColumn("agent", A.agent(F.col("user_agent")))
    kind = F.when(F.col("type") == "feed", F.col("type")).otherwise(A.client_type(F.col("user_agent"), F.col("agent")))
    return named.withColumns({
        "type": kind,
        "os": A.operating_system(F.col("user_agent")),
        "ref_domain": A.referrer_domain(F.col("referrer")),
        "mult": F.when(readers < 2**31, readers.cast("int")).otherwise(F.col("mult")),
    })


# Columns of the stored fact table, in order.
HIT_COLUMNS = (
    "event_id", "date", "time", "host", "path", "query", "ip", "user_agent", "referrer", "type",
    "agent", "os", "ref_domain", "mult", "set_cookie", "uniq", "seq",
)


def to_hits(events: DataFrame, now_col: str | None = None) -> DataFrame:
    """Enriched fact rows from events: date and time split, derived columns filled, empties NULL."""
    enriched = enrich(with_time_split(events, now_col))
    casts = {"mult": "int", "seq": "bigint"}
    return blank_to_null_columns(enriched).select(
        *[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in HIT_COLUMNS]
    )
