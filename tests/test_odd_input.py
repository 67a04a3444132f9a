"""Input that once was misread or stopped a job; every line and request here is made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.requests import feed_type, target_query
from trafficlens.plans import approximate, loading
from trafficlens.plans.dashboard import parse_requests
from trafficlens.session import scratch_path
from trafficlens.sources import wire


@pytest.mark.parametrize(
    "body, valid",
    [
        ("{'path':'/a'}", False),
        ('{"x":NaN}', False),
        ('{"timestamp":"2025-01-01T10:00:00+19:00"}', True),
        ('{"timestamp":"2016-12-31T23:59:60Z"}', True),
        ('{"timestamp":"2025-01-01T10:00:61Z"}', False),
        ('{"timestamp":"2025-02-30T10:00:00Z"}', False),
        ('{"timestamp":"2025-01-01T10:00:00+24:00"}', False),
    ],
)
def test_wire_lines(spark, body, valid):
    lines = spark.createDataFrame([(1, 0, body)], "delivery_id long, line_no int, body string")
    assert wire.validate_lines(lines).first()["is_valid"] == valid


@pytest.mark.parametrize(
    "text, micros",
    [
        ("2025-01-01T10:00:00.1234567-19:30", "2025-01-02T05:30:00.123456+00:00"),
        ("2025-01-01t10:00:00.5z", "2025-01-01T10:00:00.500000+00:00"),
        ("2016-12-31T23:59:60Z", "2017-01-01T00:00:00+00:00"),
    ],
)
def test_instants(spark, text, micros):
    got = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(wire.parse_instant(F.col("t")))).first()[0]
    assert got == round(datetime.datetime.fromisoformat(micros).timestamp() * 1_000_000)


@pytest.mark.parametrize("odd", ["\u0085", " ", "\r", "\n"])
def test_query_text_is_kept_whole(spark, odd):
    row = spark.createDataFrame([(f"/a?x{odd}y?z",)], "t string").select(target_query(F.col("t"))).first()
    assert row[0] == f"x{odd}y?z"
    requests = spark.createDataFrame([(1, datetime.datetime(2025, 1, 1), f"path=a{odd}b")], "request_id long, requested_at timestamp, raw_query string")
    assert f"a{odd}b" in parse_requests(requests).first().asDict().values()


def test_feed_content_types(spark):
    kinds = ["application/rss+xml", "Application/Atom+XML; charset=utf-8", "text/html", None]
    table = spark.createDataFrame([(k,) for k in kinds], "k string")
    assert [r[0] for r in table.select(feed_type(F.col("k"))).collect()] == ["feed", "feed", None, None]


def test_large_subscriber_counts_are_set_aside(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/access_log.parquet").where("status = 200 and content_type like 'text/html%'").limit(20)
    agents = F.when(F.col("seq") == log.agg(F.min("seq")).first()[0], "Feedwell - 3000000000 subscribers").otherwise("Feedwell - 3 subscribers")
    for table in ("page_hits", "cookie_confirmations"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(10).write.parquet(f"{tmp_path}/{table}.parquet")
    log.withColumn("user_agent", agents).write.parquet(f"{tmp_path}/access_log.parquet")
    store = scratch_path(spark, "odd-input-store")
    stored = loading.load_access_log_hits(spark, str(tmp_path), store)
    rejected = spark.read.parquet(f"{store}/rejected_requests")
    assert stored.count() > 0 and {r.mult for r in stored.collect()} == {3}
    assert rejected.count() >= 1 and {r.reason for r in rejected.collect()} == {"subscriber count exceeds 32 bits"}


def test_heavy_paths_over_all_views(spark, tmp_path, sf001):
    hit = spark.read.parquet(f"{sf001}/page_hits.parquet").where("type = 'browser'").limit(1).drop("path")
    counts = {"/often": 3000, "/one-percent": 120, "/rare": 30} | {f"/tail{i}": 1 for i in range(7000)}
    paths = spark.createDataFrame(list(counts.items()), "path string, n int").select("path", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    paths.drop("i").join(hit, how="cross").write.parquet(f"{tmp_path}/page_hits.parquet")
    got = {r.path: r.views for r in approximate.approx_top_paths(spark, str(tmp_path)).collect()}
    assert got == {"/often": 3000, "/one-percent": 120}
