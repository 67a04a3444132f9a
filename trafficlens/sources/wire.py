"""The tracker's wire format: newline-delimited JSON events with camelCase keys.

Each delivered line is checked before it is decoded. A line is its text with
every CR and LF removed; empty lines are skipped. It is valid when it starts
with one complete JSON object (text after the object is tolerated), every
known key that is present has the right JSON type, ids are hyphenated UUIDs,
the timestamp is null or an RFC 3339 date-time with an offset, and the
subscriber count in the user agent fits the stored 32-bit column.

Invalid lines are quarantined with a reason instead of failing their batch;
``strict=True`` restores all-or-nothing loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.agents import SUBSCRIBERS_PATTERN, may_contain
from trafficlens.schema import EVENT_FIELDS, QUARANTINE, WIRE_KEYS
from trafficlens.sources.store import has_table

# Hyphenated 8-4-4-4-12 hexadecimal UUID.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# RFC 3339 date-time with a UTC designator or a numeric offset.
RFC3339_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt ]([0-9]{2}:[0-9]{2}):([0-5][0-9]|60)(?:\.([0-9]+))?"
    r"(?:[Zz]|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))\z"
)
# Strict JSON: no single quotes, NaN or infinities.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Wire keys whose values are ids.
ID_KEYS = ("eventId", "setCookie", "uniq")
# Largest subscriber count the fact table's 32-bit column holds.
MAX_STORED_MULT = 2**31 - 1

_WIRE_SCHEMA = ", ".join(f"{k} variant" for k in [*WIRE_KEYS.values(), "timestamp", "secondVisit"]) + (
    ", _corrupt_record string"
)


def clean_line(body: Column) -> Column:
    """The line with every CR and LF removed."""
    return F.regexp_replace(body, "[\r\n]", "")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _text(obj: Column, key: str) -> Column:
    return F.try_variant_get(obj[key], "$", "string")


def parse_instant(text: Column) -> Column:
    """An RFC 3339 text as an instant, truncated to microseconds; NULL when not RFC 3339.

    The offset is subtracted as a number, since casts refuse the larger ones. A
    leap second is the first moment of the next minute.
    """
    part = lambda i: F.regexp_extract(text, RFC3339_PATTERN, i)
    number = lambda i: F.coalesce(part(i).try_cast("bigint"), F.lit(0))
    minute = F.unix_micros(F.concat(part(1), F.lit("T"), part(2), F.lit(":00Z")).try_cast("timestamp"))
    fraction = F.rpad(F.left(part(4), F.lit(6)), 6, "0").try_cast("bigint")
    offset = (number(6) * 60 + number(7)) * F.when(part(5) == "-", -60).otherwise(60)
    micros = minute + (number(3) - offset) * 1_000_000 + F.coalesce(fraction, F.lit(0))
    return F.when(text.rlike(RFC3339_PATTERN), F.timestamp_micros(micros))


def check_lines(lines: DataFrame) -> DataFrame:
    """Add ``_obj`` (the decoded object), ``is_valid`` and ``reason`` to every non-empty line.

    ``reason`` names the first failed check and is NULL exactly for valid lines.
    """
    text = clean_line(F.col("body"))
    parsed = lines.withColumn("_line", text).where(F.col("_line") != "").withColumn(
        "_obj", F.from_json(F.col("_line"), _WIRE_SCHEMA, JSON_OPTIONS)
    )
    obj = F.col("_obj")
    checks: list[tuple[Column, str]] = [
        (obj.isNull() | obj["_corrupt_record"].isNotNull(), "not a JSON object"),
    ]
    for key in WIRE_KEYS.values():
        checks.append((obj[key].isNotNull() & (_kind(obj[key]) != "STRING"), f"{key} is not a string"))
    checks.append(
        (obj["secondVisit"].isNotNull() & (_kind(obj["secondVisit"]) != "BOOLEAN"), "secondVisit is not a boolean")
    )
    ts_kind = _kind(obj["timestamp"])
    checks.append(
        (
            obj["timestamp"].isNotNull()
            & (ts_kind != "VOID")
            & ((ts_kind != "STRING") | parse_instant(_text(obj, "timestamp")).isNull()),
            "timestamp is not an RFC 3339 date-time",
        )
    )
    for key in ID_KEYS:
        value = F.coalesce(_text(obj, key), F.lit(""))
        checks.append(((value != "") & ~value.rlike(UUID_PATTERN), f"{key} is not a UUID"))
    ua = F.coalesce(_text(obj, "userAgent"), F.lit(""))
    digits = F.when(may_contain(ua, " subscriber"), F.regexp_extract(ua, SUBSCRIBERS_PATTERN, 1))
    count = digits.try_cast("bigint")
    checks.append((F.coalesce(count > MAX_STORED_MULT, F.lit(False)), "subscriber count exceeds 32 bits"))
    # One flat CASE with a branch per check: the first failed check names the reason.
    reason = None
    for failed, why in checks:
        cond = F.coalesce(failed, F.lit(False))
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    return parsed.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def validate_lines(lines: DataFrame) -> DataFrame:
    """(delivery_id, line_no, is_valid, reason) for every non-empty line."""
    return check_lines(lines).select("delivery_id", "line_no", "is_valid", "reason")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(delivery_id, line_no, body, reason) of every invalid line, body unchanged."""
    return check_lines(lines).where(~F.col("is_valid")).select("delivery_id", "line_no", "body", "reason")


def decode_events(checked: DataFrame, keep: tuple[str, ...] = ("delivery_id", "line_no", "received_at")) -> DataFrame:
    """Typed events from checked valid lines, with the tracker's defaults.

    Missing text keys read as the empty string, a missing ``secondVisit`` as
    false and a missing or null timestamp as NULL; text keeps case and spaces.
    """
    obj = F.col("_obj")
    fields = [F.coalesce(_text(obj, WIRE_KEYS[name]), F.lit("")).alias(name) for name in EVENT_FIELDS]
    return checked.where(F.col("is_valid")).select(
        *keep,
        fields[0],
        parse_instant(_text(obj, "timestamp")).alias("ts"),
        *fields[1:],
        F.coalesce(F.try_variant_get(obj["secondVisit"], "$", "boolean"), F.lit(False)).alias("second_visit"),
    )


def read_event_lines(lines: DataFrame) -> DataFrame:
    """Decode the valid lines of ``lines`` (delivery_id, line_no, received_at, body) into events."""
    return decode_events(check_lines(lines))


def write_events(events: DataFrame, path: str) -> None:
    """Write events as NDJSON text: all twelve keys present, NULL text as ``""``, no HTML escaping.

    ``timestamp`` is RFC 3339 in UTC with a ``Z`` suffix and microseconds, or
    JSON null when the event has none. The session time zone must be UTC
    (``trafficlens.session.configure`` sets it).
    """
    payload = F.struct(
        *[F.coalesce(F.col(name), F.lit("")).alias(WIRE_KEYS[name]) for name in EVENT_FIELDS[:1]],
        F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        *[F.coalesce(F.col(name), F.lit("")).alias(WIRE_KEYS[name]) for name in EVENT_FIELDS[1:]],
        F.coalesce(F.col("second_visit"), F.lit(False)).alias("secondVisit"),
    )
    line = F.to_json(payload, {"ignoreNullFields": "false"})
    events.select(line.alias("value")).write.mode("overwrite").text(path)


def with_arrival_seq(lines: DataFrame) -> DataFrame:
    """Add ``seq``, one number per line that follows receipt time, delivery and position.

    The second of receipt fills the upper bits, the line's rank among all lines
    received in that second the lower 31.
    """
    second = F.unix_seconds("received_at")
    order = Window.partitionBy(second).orderBy("received_at", "delivery_id", "line_no")
    return lines.withColumn("seq", F.shiftleft(second, 31) + F.row_number().over(order))


def append_quarantine(spark, rejected: DataFrame, path: str) -> None:
    """Append rejected lines to the quarantine table at ``path``, skipping lines it already holds."""
    fresh = rejected
    if has_table(spark, path):
        held = spark.read.schema(QUARANTINE).parquet(path).select("delivery_id", "line_no")
        fresh = rejected.join(held, ["delivery_id", "line_no"], "left_anti")
    fresh.write.mode("append").parquet(path)
