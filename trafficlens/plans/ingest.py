"""Jobs over delivered wire lines (``ingest_lines``): validation, decoding, replay protection, loading.

Arrival order of lines is (received_at, delivery_id, line_no). A resent
delivery arrives under its own delivery id, so replays are recognised by
event id, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.requests import feed_type
from trafficlens.functions.text import utc_date
from trafficlens.operators import enrich as E
from trafficlens.operators.identity import dedupe_events
from trafficlens.schema import QUARANTINE
from trafficlens.session import scratch_path
from trafficlens.sources import tables as T
from trafficlens.sources import wire

# Order in which delivered lines arrived.
ARRIVAL_ORDER = ["received_at", "delivery_id", "line_no"]


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return wire.read_event_lines(T.ingest_lines(spark, folder))


def validate_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty delivered line marked valid, or rejected with the first failed check."""
    return wire.validate_lines(T.ingest_lines(spark, folder))


def read_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines decoded into typed events with the tracker's defaults for missing fields."""
    return _events(spark, folder).drop("received_at")


def quarantine_rejected_lines(
    spark: SparkSession, folder: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Write invalid lines with their reason to a quarantine table and return it.

    With ``strict=True`` any invalid line raises before anything is written.
    ``quarantine`` defaults to a fresh folder under the session's checkpoint folder.
    """
    rejected = wire.rejected_lines(T.ingest_lines(spark, folder))
    if strict and not rejected.isEmpty():
        raise ValueError("invalid wire lines in strict mode; nothing was written")
    target = quarantine or scratch_path(spark, "quarantine")
    wire.append_quarantine(spark, rejected, target)
    return spark.read.schema(QUARANTINE).parquet(target)


def event_time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event's stored UTC date and whole-second time; a missing timestamp uses the receipt time."""
    return E.with_time_split(_events(spark, folder), now_col="received_at").select(
        "delivery_id", "line_no", "date", "time"
    )


def blank_to_null_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events (without their timestamp) with empty text fields stored as NULL."""
    return E.blank_to_null_columns(read_event_lines(spark, folder)).drop("ts")


def feed_content_type(spark: SparkSession, folder: str) -> DataFrame:
    """``feed`` for events served with an Atom or RSS content type, else NULL."""
    return _events(spark, folder).select("delivery_id", "line_no", feed_type(F.col("content_type")).alias("feed_type"))


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events enriched into fact rows: date and time, agent, type, os, mult, visitor id, referrer domain."""
    events = wire.with_arrival_seq(_events(spark, folder))
    hits = E.blank_to_null_columns(E.enrich(E.with_time_split(events, now_col="received_at")))
    return hits.select("delivery_id", "line_no", *E.HIT_COLUMNS)


def dedupe_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines not yet stored: the first line per event id wins, ids already in the fact table are dropped."""
    events = _events(spark, folder).select(*ARRIVAL_ORDER, "event_id")
    kept = dedupe_events(events, T.page_hits(spark, folder), ARRIVAL_ORDER)
    return kept.select("delivery_id", "line_no", "event_id")


def confirmations_from_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cookie confirmations carried by valid lines, replays included."""
    events = _events(spark, folder)
    return events.where(F.col("second_visit") & (F.col("uniq") != "")).select(
        "delivery_id", "line_no", F.col("uniq").alias("cookie")
    )


def delivery_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: non-empty lines, valid and rejected lines, and replayed events dropped."""
    lines = T.ingest_lines(spark, folder)
    checked = wire.check_lines(lines)
    per_delivery = checked.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("rejected"),
    )
    events = wire.decode_events(checked).select(*ARRIVAL_ORDER, "event_id")
    kept = dedupe_events(events, T.page_hits(spark, folder), ARRIVAL_ORDER)
    kept_per_delivery = kept.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_kept"))
    latest = lines.groupBy("delivery_id").agg(F.max("received_at").alias("received_at"))
    return (
        per_delivery.join(kept_per_delivery, "delivery_id", "left")
        .join(latest, "delivery_id", "left")
        .select(
            "delivery_id",
            "received_at",
            "lines",
            "valid",
            "rejected",
            (F.col("valid") - F.coalesce(F.col("_kept"), F.lit(0))).alias("replays"),
        )
    )


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of receipt: events, events over a day late, and the largest lateness in seconds."""
    events = _events(spark, folder).where(F.col("ts").isNotNull())
    lateness = F.unix_micros("received_at") - F.unix_micros("ts")
    return events.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lateness > 86_400_000_000, 1)).alias("late_events"),
        (F.max(lateness) / F.lit(1_000_000)).cast("bigint").alias("max_lateness_seconds"),
    )


def ingest_replay_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid line as new, resent or already stored, with the day its event is stored under.

    Only ids decide, so a replay is recognised whatever its timestamp says.
    """
    events = E.with_time_split(_events(spark, folder), now_col="received_at")
    own_key = F.concat_ws("\u0000", F.lit(""), "delivery_id", "line_no")
    key = F.when(F.col("event_id") != "", F.lower("event_id")).otherwise(own_key)
    events = events.select(key.alias("id"), F.struct(*ARRIVAL_ORDER).alias("arrival"), F.col("date").alias("event_date"))
    first = events.groupBy("id").agg(F.min("arrival").alias("first"))
    stored = T.page_hits(spark, folder).where("event_id is not null").select(F.lower("event_id").alias("id"), "date")
    stored = stored.join(first, "id", "left_semi").groupBy("id").agg(F.min("date").alias("stored_date"))
    known = events.join(first, "id").join(stored, "id", "left")
    verdict = F.when(F.col("stored_date").isNotNull(), "stored").when(F.col("arrival") > F.col("first"), "resent")
    return known.select(
        "arrival.delivery_id", "arrival.line_no", "event_date", verdict.otherwise("new").alias("verdict"), "stored_date"
    )
