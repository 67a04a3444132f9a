"""Each section of the dashboard equals its own job over the selected rows."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import dashboard, reports
from trafficlens.sources import tables as T

START, END, HOST = "2024-01-01", "2024-12-31", "harbor-notes.example"


@pytest.fixture(scope="module")
def page(spark, sf001):
    found = {}
    for row in dashboard.dashboard_report_sections(spark, sf001, START, END, {"host": HOST}).collect():
        found.setdefault(row.section, set()).add(tuple(row)[1:])
    return found


@pytest.fixture(scope="module")
def selected(spark, sf001):
    folder = tempfile.mkdtemp(prefix="selected-")
    hits = T.page_hits(spark, sf001).where(F.col("date").between(START, END) & (F.col("host") == HOST))
    hits.write.parquet(f"{folder}/page_hits.parquet")
    T.confirmations(spark, sf001).write.parquet(f"{folder}/cookie_confirmations.parquet")
    return folder


@pytest.mark.parametrize(("title", "job"), [
    ("Paths", reports.top_paths), ("Queries", reports.top_queries), ("Referrers", reports.top_referrers),
    ("Browsers", reports.top_browsers), ("RSS Readers", reports.top_feed_readers), ("Scrapers", reports.top_scrapers),
])
def test_breakdowns(spark, selected, page, title, job):
    want = {(r.value, None, r.rank, r["count"], r.label) for r in job(spark, selected).collect() if r["count"] > 0}
    assert page.get(title, set()) == want


def test_headline_and_timeline(spark, selected, page):
    want = {(r.title, None, r.position, r.value, r.label) for r in reports.headline_metrics(spark, selected).collect()}
    assert page["headline"] == want and want
    daily = {(r.type, r.date): r.visitors for r in reports.daily_visitors(spark, selected).collect()}
    assert {(item, day): count for item, day, _, count, _ in page["timeline"] if count} == {k: n for k, n in daily.items() if n}
    assert len(page["timeline"]) == 366 * len({kind for kind, _ in daily})


def test_selectors(spark, sf001, page):
    years = reports.year_ranges(spark, sf001, START, END).collect()
    assert page["years"] == {(r.label, r.start_date, None, int(r.selected), r.end_date.isoformat()) for r in years}
    assert page["hosts"] == {(r.host, None, r["rank"], None, None) for r in reports.distinct_hosts(spark, sf001).collect()}
    assert len(page["months"]) == 12 and ("2024-02", dt.date(2024, 2, 1), None, None, "2024-02-29") in page["months"]


VIEW = "date date, host string, path string, query string, ref_domain string, agent string, type string, os string, visitor string, mult int"


def test_batches_of_requests_equal_one_at_a_time(spark):
    draw = random.Random(3)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(draw.randrange(21))
    views = [
        (day(), draw.choice(["a", "b", None]), draw.choice("pqr"), None, None, None, draw.choice(["feed", "browser"]), None, draw.choice("uvwx"), draw.randrange(6))
        for _ in range(150)
    ]
    asked = [(i, day(), day(), draw.choice(["", "&host=a", "&host=b&type=feed", "&host=", "&path=q", "&os=none"])) for i in range(80)]
    requests = [(i, dt.datetime(2024, 5, 1), f"from={a}&to={b}{more}") for i, a, b, more in asked]
    requests = spark.createDataFrame(requests, "request_id bigint, requested_at timestamp, raw_query string")
    totals, paths = {}, {}
    for i, a, b, more in asked:
        wanted = dict(pair.split("=") for pair in more.split("&") if pair)
        for date, host, path, _, _, _, kind, system, visitor, mult in views:
            held = {"host": host, "path": path, "type": kind, "os": system}
            if a <= date <= b and all(value and held[key] == value for key, value in wanted.items()):
                best = totals.setdefault((i, kind), {})
                best[visitor] = max(mult, best.get(visitor, 0))
                if kind == "browser":
                    paths[i, path] = paths.get((i, path), 0) + 1
    rows = spark.createDataFrame(views, VIEW)
    got = dashboard.visitor_totals_batch(rows, requests).collect()
    assert {(r.request_id, r.type): r.visitors for r in got} == {key: sum(best.values()) for key, best in totals.items()}
    got = dashboard.top_paths_batch(rows, requests).collect()
    assert {(r.request_id, r.value): r["count"] for r in got} == paths and paths


def test_sums_that_requests_read_do_not_grow_with_the_visitors(spark):
    def sums(visitors):
        days = F.explode(F.sequence(F.lit(0), F.lit(9))).alias("day")
        held = spark.range(visitors).select(F.lit(1).cast("bigint").alias("selection"), F.lit("bot").alias("type"), F.col("id").alias("visitor"), F.lit(1).alias("mult"), days)
        return dashboard._range_totals(held, 10).count()

    assert sums(500) == sums(5)
