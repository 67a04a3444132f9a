"""Capture of proxied requests: recorded responses, dashboard exclusion, host, address and cookie."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficlens.functions import requests as R
from trafficlens.operators import capture as CAP
from trafficlens.schema import ACCESS_LOG

TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def request(**kw):
    # A made-up proxied request; keyword arguments override its fields.
    row = {
        "request_id": "00000000-0000-4000-8000-000000000001",
        "seq": 1,
        "ts": TS,
        "host_header": "example.com",
        "target": "/",
        "remote_addr": "192.0.2.1:5000",
        "forwarded_for": None,
        "user_agent": None,
        "referrer": None,
        "cookie_header": None,
        "issued_id": "11111111-1111-4111-8111-111111111111",
        "status": 200,
        "content_type": "text/html",
    }
    row.update(kw)
    return tuple(row[f.name] for f in ACCESS_LOG.fields)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), ACCESS_LOG)


def test_second_visit_confirms_the_cookie(spark):
    df = frame(spark, request(target="/", cookie_header="stats_id=?test-uuid"))
    ev = CAP.capture_events(df).first()
    assert ev["uniq"] == "test-uuid" and ev["second_visit"] and ev["set_cookie"] is None


def test_first_visit_emits_an_event_with_a_new_cookie(spark):
    df = frame(spark, request(target="/hello", content_type="text/html; charset=utf-8"))
    ev = CAP.capture_events(df).collect()
    assert len(ev) == 1 and ev[0]["path"] == "/hello" and ev[0]["set_cookie"] is not None and ev[0]["uniq"] is None


def test_only_successful_pages_and_feeds_are_recorded(spark):
    df = frame(
        spark,
        request(seq=1, content_type="TEXT/HTML"),
        request(seq=2, status=304),
        request(seq=3, content_type="application/xml"),
        request(seq=4, content_type="application/RSS+xml; charset=utf-8"),
        request(seq=5, content_type=" text/html"),
        request(seq=6, content_type=None),
    )
    assert sorted(r["seq"] for r in CAP.filter_loggable(df).collect()) == [1, 4]


def test_dashboard_requests_are_excluded(spark):
    targets = ["/stats", "/stats/favicon.ico", "/stats/", "/stats/x", "/Stats", "/stats?from=2024-01-01", "/%73tats"]
    df = frame(spark, *[request(seq=i, target=t) for i, t in enumerate(targets)])
    kept = [r["target"] for r in CAP.exclude_dashboard(df).orderBy("seq").collect()]
    assert kept == ["/stats/", "/stats/x", "/Stats"]


def test_path_is_decoded_and_query_kept_raw(spark):
    ev = CAP.capture_events(frame(spark, request(target="/a+b%20c?x=%20"))).first()
    assert ev["path"] == "/a+b c" and ev["query"] == "x=%20"


@pytest.mark.parametrize(
    "value, expected",
    [
        ("192.0.2.1:80", "192.0.2.1"),
        ("[::1]:80", "::1"),
        ("::1", "::1"),
        ("192.0.2.1, 10.0.0.1", "192.0.2.1, 10.0.0.1"),
        ("[::1]", "[::1]"),
        ("10.0.0.7:", "10.0.0.7"),
    ],
)
def test_port_rule(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(R.strip_port(F.col("v"))).first()[0] == expected


def test_client_ip_prefers_a_non_empty_forwarding_header(spark):
    df = frame(
        spark,
        request(seq=1, forwarded_for="100.1.2.3, 10.0.0.1"),
        request(seq=2, forwarded_for=""),
        request(seq=3, forwarded_for="[2001:db8::1]:443"),
    )
    got = df.orderBy("seq").select(R.client_ip(F.col("forwarded_for"), F.col("remote_addr"))).collect()
    assert [r[0] for r in got] == ["100.1.2.3, 10.0.0.1", "192.0.2.1", "2001:db8::1"]


def test_host_is_normalised(spark):
    df = frame(
        spark,
        request(seq=1, host_header="Harbor-Notes.EXAMPLE:443"),
        request(seq=2, host_header="[2001:db8::5]:8443"),
        request(seq=3, host_header=""),
        request(seq=4, host_header=None),
    )
    got = df.orderBy("seq").select(R.site_host(F.col("host_header"))).collect()
    assert [r[0] for r in got] == ["harbor-notes.example", "2001:db8::5", None, None]


@pytest.mark.parametrize(
    "header, state, uniq",
    [
        (None, "new", None),
        ("", "new", None),
        ("stats_id=", "new", None),
        ("other=1; stats_id=abc", "known", "abc"),
        ("stats_id=?abc; x=1", "second", "abc"),
        ("Stats_ID=abc", "new", None),
        ("xstats_id=abc", "new", None),
        ("a=1;  stats_id=abc  ; stats_id=zzz", "known", "abc"),
    ],
)
def test_cookie_state(spark, header, state, uniq):
    df = frame(spark, request(cookie_header=header))
    got = CAP.with_cookie_state(df).first()
    assert (got["state"], got["uniq"]) == (state, uniq)
    assert (got["set_cookie"] is not None) == (state == "new")
    assert got["second_visit"] == (state == "second")


def test_confirmations_need_a_recorded_second_visit(spark):
    df = frame(
        spark,
        request(seq=1, cookie_header="stats_id=?c1"),
        request(seq=1, cookie_header="stats_id=?c1"),
        request(seq=2, cookie_header="stats_id=?c2", content_type="text/css"),
        request(seq=3, cookie_header="stats_id=?c3", target="/stats"),
    )
    got = CAP.confirmations_from_events(CAP.capture_events(df)).collect()
    assert [(r["cookie"], r["seq"]) for r in got] == [("c1", 1)]
