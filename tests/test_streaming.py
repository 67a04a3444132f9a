"""Streaming jobs end equal to their batch counterparts once the source is drained."""

import tempfile

import pytest

from trafficlens.plans import ingest, loading, reports, requests, streams


def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_capture_stream_equals_batch(spark, sf001):
    got = streams.stream_capture_access_log(spark, sf001, work())
    want = requests.capture_events(spark, sf001).select(*got.columns)
    assert same(got, want)


def test_validate_stream_equals_batch(spark, sf001):
    assert same(streams.stream_validate_event_lines(spark, sf001, work()), ingest.validate_event_lines(spark, sf001))


def test_dedupe_stream_equals_batch(spark, sf001):
    assert same(streams.stream_dedupe_events(spark, sf001, work()), ingest.dedupe_new_events(spark, sf001))


def test_stitch_stream_revises_stored_views(spark, sf001):
    got = streams.stream_stitch(spark, sf001, work())
    assert got.count() == reports.stitch_identities(spark, sf001).count()
    batch = reports.stitch_identities(spark, sf001).select("seq", "set_cookie", "uniq", "visitor")
    # Every view the stored confirmations revise stays revised; streamed confirmations only add revisions.
    assert batch.where("visitor <> uniq").exceptAll(got.where("visitor <> uniq")).isEmpty()


def test_daily_visitors_stream_equals_batch(spark, sf001):
    assert same(streams.stream_daily_visitors(spark, sf001, work()), reports.daily_visitors(spark, sf001))


def test_top_paths_stream_equals_batch(spark, sf001):
    want = reports.top_paths(spark, sf001).select("rank", "value", "count")
    assert same(streams.stream_top_paths(spark, sf001, work()), want)


def test_ingest_stream_equals_batch_ingest(spark, sf001):
    got = streams.stream_ingest_event_lines(spark, sf001, work())
    want = loading.ingest_event_lines(spark, sf001, work())
    assert same(got.drop("visitor"), want.drop("visitor"))


def test_rerunning_a_drained_stream_adds_nothing(spark, sf001):
    w = work()
    first = streams.stream_dedupe_events(spark, sf001, w).count()
    assert streams.stream_dedupe_events(spark, sf001, w).count() == first


def test_batches_that_wrote_no_rows_read_as_empty(spark, sf001):
    from pyspark.sql import functions as F

    from trafficlens.sources import store as S
    from trafficlens.sources import tables as T

    store = work()
    hits = T.page_hits(spark, sf001).limit(5)
    S.append(spark, store, hits=hits.where(F.lit(False)))
    assert S.read_hits(spark, store).isEmpty()
    S.append(spark, store, hits=hits)
    assert S.read_hits(spark, store).count() == 5


def test_streams_of_many_batches_equal_batch_jobs(spark, sf001, monkeypatch):
    """Deliveries arrive as files of their own, are taken one by one, and small files are merged in between."""
    import os

    from trafficlens.sources import store as S
    from trafficlens.sources import tables as T
    from trafficlens.streaming import jobs as J

    monkeypatch.setattr(J, "COMPACT_EVERY", 2)
    base = work()
    landing = os.path.join(base, "landing")
    lines = T.ingest_lines(spark, sf001)
    edges = [None, *lines.selectExpr("unix_seconds(received_at) at").approxQuantile("at", [0.3, 0.7], 0.01), None]
    for low, high in zip(edges, edges[1:]):
        some = lines.where(f"unix_seconds(received_at) >= {low or 0}" + (f" and unix_seconds(received_at) < {high}" if high else ""))
        some.coalesce(1).write.mode("append").parquet(landing)
    J.dedupe_stream(spark, landing, T.page_hits(spark, sf001), f"{base}/ids", f"{base}/ids-state", max_files_per_trigger=1)
    assert same(J.read_kept(spark, f"{base}/ids"), ingest.dedupe_new_events(spark, sf001))
    J.ingest_stream(spark, landing, T.page_hits(spark, sf001), f"{base}/store", f"{base}/state", max_files_per_trigger=1)
    want = loading.ingest_event_lines(spark, sf001, work()).drop("visitor")
    assert same(S.read_hits(spark, f"{base}/store"), want)


def test_daily_visitors_stream_counts_confirmations_that_arrive_between_batches(spark):
    import os

    from trafficlens.schema import HITS
    from trafficlens.streaming import jobs as J

    base = work()
    landing, output, checkpoint = (os.path.join(base, p) for p in ("landing", "output", "checkpoint"))

    def arrive(**view):
        row = {f.name: view.get(f.name) for f in HITS.fields}
        spark.createDataFrame([row], HITS).write.mode("append").parquet(landing)
        J.daily_visitors_stream(spark, landing, output, checkpoint)

    def visitors(*cookies):
        confirmed = spark.createDataFrame([(c, 1) for c in cookies], "cookie string, seq bigint")
        return {r.date.isoformat(): r.visitors for r in J.read_daily_visitors(spark, output, confirmed).collect()}

    import datetime as dt

    day, earlier = dt.date(2025, 1, 2), dt.date(2025, 1, 1)
    arrive(date=day, type="browser", mult=1, set_cookie="c", uniq="print", seq=1)
    assert visitors() == {"2025-01-02": 1}
    arrive(date=day, type="browser", mult=1, uniq="c", seq=2)
    arrive(date=earlier, type="browser", mult=1, uniq="late", seq=3)
    assert visitors("c") == {"2025-01-01": 1, "2025-01-02": 1}
    assert visitors() == {"2025-01-01": 1, "2025-01-02": 2}
