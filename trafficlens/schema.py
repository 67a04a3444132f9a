"""Schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# One row per proxied HTTP request.
ACCESS_LOG = _struct(
    ("request_id", StringType()),
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("host_header", StringType()),
    ("target", StringType()),
    ("remote_addr", StringType()),
    ("forwarded_for", StringType()),
    ("user_agent", StringType()),
    ("referrer", StringType()),
    ("cookie_header", StringType()),
    ("issued_id", StringType()),
    ("status", IntegerType()),
    ("content_type", StringType()),
)

# The fact table: one row per recorded page or feed view.
HITS = _struct(
    ("event_id", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("host", StringType()),
    ("path", StringType()),
    ("query", StringType()),
    ("ip", StringType()),
    ("user_agent", StringType()),
    ("referrer", StringType()),
    ("type", StringType()),
    ("agent", StringType()),
    ("os", StringType()),
    ("ref_domain", StringType()),
    ("mult", IntegerType()),
    ("set_cookie", StringType()),
    ("uniq", StringType()),
    ("seq", LongType()),
)

# One row per second visit that confirmed a cookie.
CONFIRMATIONS = _struct(("cookie", StringType()), ("seq", LongType()))

# Ids of stored events, with the bucket of the index that holds them.
EVENT_IDS = _struct(("event_id", StringType()), ("bucket", IntegerType()))

# Raw tracker lines as delivered to the ingest endpoint.
INGEST_LINES = _struct(
    ("delivery_id", LongType()),
    ("line_no", IntegerType()),
    ("received_at", TimestampType()),
    ("body", StringType()),
)

# Saved dashboard requests.
DASHBOARD_REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("raw_query", StringType()),
)

# A tracker event: the twelve wire fields in snake case, with the instant as a timestamp.
EVENT_FIELDS = (
    "event_id", "host", "path", "query", "ip", "user_agent", "referrer", "content_type",
    "set_cookie", "uniq",
)
# Wire key of each text field of an event.
WIRE_KEYS = {
    "event_id": "eventId",
    "host": "host",
    "path": "path",
    "query": "query",
    "ip": "ip",
    "user_agent": "userAgent",
    "referrer": "referrer",
    "content_type": "contentType",
    "set_cookie": "setCookie",
    "uniq": "uniq",
}
EVENTS = _struct(
    ("event_id", StringType()),
    ("ts", TimestampType()),
    *[(name, StringType()) for name in EVENT_FIELDS[1:]],
    ("second_visit", BooleanType()),
)

# Rejected wire lines set aside with the check they failed.
QUARANTINE = _struct(
    ("delivery_id", LongType()),
    ("line_no", IntegerType()),
    ("body", StringType()),
    ("reason", StringType()),
)

# Wire events captured from the proxy log, with arrival time and order.
CAPTURED = _struct(
    ("event_id", StringType()),
    ("ts", TimestampType()),
    ("seq", LongType()),
    *[(name, StringType()) for name in EVENT_FIELDS[1:]],
    ("second_visit", BooleanType()),
)

TABLES = {
    "access_log": ACCESS_LOG,
    "page_hits": HITS,
    "cookie_confirmations": CONFIRMATIONS,
    "ingest_lines": INGEST_LINES,
    "dashboard_requests": DASHBOARD_REQUESTS,
}
