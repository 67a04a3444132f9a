"""Wire lines: validation against an independent Python checker, decoding defaults, time split, export."""

import datetime as dt
import json
import os
import re
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trafficlens.operators.enrich import with_time_split
from trafficlens.plans import ingest
from trafficlens.sources import tables as T
from trafficlens.sources import wire

TEXT_KEYS = ["eventId", "host", "path", "query", "ip", "userAgent", "referrer", "contentType", "setCookie", "uniq"]
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
RFC3339 = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})")
SUBSCRIBERS = re.compile(r"([0-9]+) subscriber", re.IGNORECASE)


def python_check(body):
    """None for skipped lines, True for valid, False for rejected; written independently of the Spark code."""
    line = body.replace("\r", "").replace("\n", "")
    if not line:
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(line.lstrip(" \t"))
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    for k in TEXT_KEYS:
        if k in obj and not isinstance(obj[k], str):
            return False
    if "secondVisit" in obj and not isinstance(obj["secondVisit"], bool):
        return False
    ts = obj.get("timestamp")
    if "timestamp" in obj and ts is not None:
        if not isinstance(ts, str) or not RFC3339.fullmatch(ts):
            return False
        try:
            dt.datetime.fromisoformat(ts.upper().replace("Z", "+00:00")[:19])
        except ValueError:
            return False
    for k in ("eventId", "setCookie", "uniq"):
        if obj.get(k) and not UUID.fullmatch(obj[k]):
            return False
    m = SUBSCRIBERS.search(obj.get("userAgent", ""))
    if m and 2**31 <= int(m.group(1)) <= 2**63 - 1:
        return False
    return True


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_validation_matches_an_independent_checker(spark, data_root, which):
    folder = os.path.join(data_root, which)
    lines = T.ingest_lines(spark, folder)
    got = {(r["delivery_id"], r["line_no"]): (r["is_valid"], r["reason"]) for r in wire.validate_lines(lines).collect()}
    expected = {}
    for r in lines.collect():
        verdict = python_check(r["body"])
        if verdict is not None:
            expected[(r["delivery_id"], r["line_no"])] = verdict
    assert got.keys() == expected.keys()
    wrong = [(k, got[k], expected[k]) for k in expected if got[k][0] != expected[k]]
    assert not wrong, wrong[:5]
    assert all((reason is None) == valid for valid, reason in got.values())


# Made-up wire lines, including deliberately broken ones.
EDGE_LINES = [
    ("{}", True),
    ('{"timestamp":null}', True),
    ("{oops", False),
    ('{"path":1}', False),
    ('{"path":null}', False),
    ('{"uniq":"x"}', False),
    ('{"timestamp":"2024-01-01"}', False),
    ('{"secondVisit":"yes"}', False),
    ('{"userAgent":"3000000000 subscribers"}', False),
    ('{"userAgent":"' + "9" * 20 + ' subscribers"}', True),
    ('{"path":"/a"} trailing text', True),
    ('{"path":"/a","unknown":[1,2]}\r', True),
    ("", None),
    ("\r", None),
]


def test_edge_lines(spark):
    rows = [(1, i, dt.datetime(2025, 4, 1), body) for i, (body, _) in enumerate(EDGE_LINES)]
    lines = spark.createDataFrame(rows, "delivery_id bigint, line_no int, received_at timestamp, body string")
    got = {r["line_no"]: r["is_valid"] for r in wire.validate_lines(lines).collect()}
    expected = {i: v for i, (_, v) in enumerate(EDGE_LINES) if v is not None}
    assert got == expected


def test_defaults_and_time_split(spark):
    rows = [
        (1, 0, dt.datetime(2025, 4, 1, 8, 0, 0), "{}"),
        (1, 1, dt.datetime(2025, 4, 1, 8, 0, 0), '{"timestamp":"2024-01-01T23:30:00.9-02:00","path":" "}'),
    ]
    lines = spark.createDataFrame(rows, "delivery_id bigint, line_no int, received_at timestamp, body string")
    events = wire.read_event_lines(lines)
    split = with_time_split(events, now_col="received_at").orderBy("line_no").collect()
    assert split[0]["path"] == "" and split[0]["second_visit"] is False and split[0]["ts"] is None
    assert (split[0]["date"], split[0]["time"]) == (dt.date(2025, 4, 1), "08:00:00")
    assert (split[1]["date"], split[1]["time"]) == (dt.date(2024, 1, 2), "01:30:00")
    assert split[1]["path"] == " "


def test_export_reads_back_as_the_same_events(spark, sf001):
    from trafficlens.operators.capture import capture_events

    events = capture_events(T.access_log(spark, sf001))
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "events")
    wire.write_events(events, out)
    text = spark.read.text(out)
    first = json.loads(text.first()["value"])
    assert set(first) == {
        "eventId", "timestamp", "host", "path", "query", "ip", "userAgent", "referrer", "contentType",
        "setCookie", "uniq", "secondVisit",
    }
    lines = text.select(
        F.lit(1).cast("bigint").alias("delivery_id"),
        F.monotonically_increasing_id().cast("int").alias("line_no"),
        F.lit(dt.datetime(2025, 4, 1)).alias("received_at"),
        F.col("value").alias("body"),
    )
    back = wire.read_event_lines(lines).select(
        "event_id", "ts", "host", "path", "query", "ip", "user_agent", "referrer", "content_type",
        "set_cookie", "uniq", "second_visit",
    )
    original = events.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("event_id",)],
        "ts",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in
          ("host", "path", "query", "ip", "user_agent", "referrer", "content_type", "set_cookie", "uniq")],
        "second_visit",
    )
    assert back.exceptAll(original).isEmpty() and original.exceptAll(back).isEmpty()


def test_quarantine_rerun_adds_nothing(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    first = ingest.quarantine_rejected_lines(spark, sf001, folder).count()
    assert ingest.quarantine_rejected_lines(spark, sf001, folder).count() == first > 0


def test_strict_mode_fails_before_writing(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    with pytest.raises(ValueError):
        ingest.quarantine_rejected_lines(spark, sf001, folder, strict=True)
    assert not os.path.exists(folder)


def test_blank_to_null_is_idempotent(spark, sf001):
    from trafficlens.operators.enrich import blank_to_null_columns

    once = ingest.blank_to_null_events(spark, sf001)
    twice = blank_to_null_columns(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert "ts" not in once.columns


# Made-up wire lines built from random fields, including wrong types and junk.
_json_scalar = st.one_of(
    st.text(max_size=8), st.integers(-5, 5_000_000_000), st.booleans(), st.none(), st.floats(allow_nan=False, allow_infinity=False)
)
_value = st.one_of(
    st.just("0a1b2c3d-0000-4000-8000-0123456789AB"),
    st.just("2024-01-01T23:30:00.9-02:00"),
    st.just("2024-02-30T00:00:00Z"),
    st.just("3000000000 subscribers"),
    st.just("12 Subscribers"),
    _json_scalar,
)
_keys = st.sampled_from(TEXT_KEYS + ["timestamp", "secondVisit", "other"])
_line = st.builds(
    lambda obj, tail, spaces: (" " * spaces) + json.dumps(obj) + tail,
    st.dictionaries(_keys, _value, max_size=5),
    st.sampled_from(["", " tail", "\r", "}", "{"]),
    st.integers(0, 1),
) | st.sampled_from(["{oops", "[]", "null", '"x"', "{} {}", "{\"path\":\"a\"", ""])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(bodies=st.lists(_line, min_size=1, max_size=40))
def test_validation_agrees_on_generated_lines(spark, bodies):
    rows = [(1, i, dt.datetime(2025, 4, 1), b) for i, b in enumerate(bodies)]
    lines = spark.createDataFrame(rows, "delivery_id bigint, line_no int, received_at timestamp, body string")
    got = {r["line_no"]: r["is_valid"] for r in wire.validate_lines(lines).collect()}
    expected = {i: v for i, b in enumerate(bodies) if (v := python_check(b)) is not None}
    assert got == expected, [(bodies[i], got.get(i), expected.get(i)) for i in expected if got.get(i) != expected[i]]
