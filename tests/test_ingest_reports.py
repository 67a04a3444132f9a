"""Arrival order, replay verdicts, missing pages and reports over the store that ingest writes."""

import tempfile

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import ingest, loading, reports, requests
from trafficlens.sources import tables as T
from trafficlens.sources import wire


def test_arrival_seq_follows_receipt_delivery_and_position_in_long_deliveries(spark):
    at = F.timestamp_micros(F.lit(1_700_000_000_000_000) + (F.col("id") / 6000).cast("bigint"))
    lines = spark.range(12_000).select(
        at.alias("received_at"), (F.col("id") / 3000).cast("bigint").alias("delivery_id"), (F.col("id") % 3000).alias("line_no")
    )
    rows = wire.with_arrival_seq(lines).orderBy("received_at", "delivery_id", "line_no").collect()
    seqs = [r.seq for r in rows]
    assert seqs == sorted(set(seqs)) and len(seqs) == 12_000


@pytest.mark.parametrize("job", [reports.daily_visitors, reports.headline_metrics, reports.top_browsers])
def test_visitor_reports_scan_the_fact_table_once(spark, sf001, job):
    df = job(spark, sf001)
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    plan = execution.executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "page_hits" in line for line in plan.splitlines()) == 1


def test_new_lines_are_those_that_replay_protection_keeps(spark, sf001):
    told = ingest.ingest_replay_window(spark, sf001)
    assert told.count() == ingest.read_event_lines(spark, sf001).count()
    new = told.where("verdict = 'new'").select("delivery_id", "line_no")
    kept = ingest.dedupe_new_events(spark, sf001).select("delivery_id", "line_no")
    assert new.exceptAll(kept).isEmpty() and kept.exceptAll(new).isEmpty()
    assert told.where("(verdict = 'stored') <> (stored_date is not null)").isEmpty()


def test_broken_links_count_each_missing_request_once(spark, sf001):
    rows = requests.broken_links(spark, sf001).collect()
    missing = T.access_log(spark, sf001).where("status = 404").select("request_id").distinct().count()
    assert sum(r.requests for r in rows) == missing > 0
    assert all(r.linked <= r.requests and (r.linked == 0) == (r.top_ref_domain is None) for r in rows)
    assert len({(r.host, r.path) for r in rows}) == len(rows)


def test_reports_cover_the_store_that_ingest_writes(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-test-")
    first = {(r.host, r.date): r for r in loading.report_after_ingest(spark, sf001, store).collect()}
    kept = ingest.dedupe_new_events(spark, sf001)
    assert sum(r.new_views for r in first.values()) == kept.count() > 0
    assert sum(r.views - r.new_views for r in first.values()) == T.page_hits(spark, sf001).count()
    assert all(0 <= r.returning_visitors and 0 <= r.new_views <= r.views for r in first.values())
    again = loading.report_after_ingest(spark, sf001, store)
    without_id = kept.where("event_id = ''").count()
    assert again.agg(F.sum("new_views")).first()[0] == kept.count() + without_id
