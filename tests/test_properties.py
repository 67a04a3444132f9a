"""Laws that must hold on any input: generated small tables and the plans Spark builds."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trafficlens.operators import breakdowns as B
from trafficlens.operators import visitors as V
from trafficlens.operators.enrich import enrich
from trafficlens.operators.identity import dedupe_events
from trafficlens.plans import reports
from trafficlens.sources import store as S
from trafficlens.sources import tables as T

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

view_rows = st.lists(
    st.tuples(
        st.sampled_from(["browser", "feed", "bot"]),
        st.integers(0, 3),
        st.sampled_from(["a", "b", "c", "d"]),
        st.integers(1, 5),
        st.sampled_from([None, "/", "/x", "/y", "/z"]),
    ),
    min_size=1,
    max_size=30,
)


def to_views(spark, rows):
    base = dt.date(2024, 1, 1)
    data = [(t, base + dt.timedelta(days=d), v, m, p) for t, d, v, m, p in rows]
    return spark.createDataFrame(data, "type string, date date, visitor string, mult int, path string")


@SETTINGS
@given(rows=view_rows)
def test_daily_and_total_bounds(spark, rows):
    v = to_views(spark, rows)
    daily = V.daily_visitors(v).groupBy("type").agg(F.max("visitors").alias("mx"), F.sum("visitors").alias("sm"))
    joined = daily.join(V.total_visitors(v), "type").collect()
    assert all(r["mx"] <= r["visitors"] <= r["sm"] for r in joined)


@SETTINGS
@given(rows=view_rows, n=st.integers(1, 4))
def test_top_rows_plus_others_equal_the_total(spark, rows, n):
    v = to_views(spark, rows)
    counts = B.hits_by(v, "path")
    top = B.top_with_others(counts, n).collect()
    assert sum(r["count"] for r in top) == v.where(F.col("path").isNotNull()).count()
    assert len([r for r in top if r["value"] is not None]) <= n


event_rows = st.lists(
    st.tuples(st.sampled_from(["", "e1", "E1", "e2", "e3"]), st.integers(0, 1000)), min_size=1, max_size=20, unique_by=lambda r: r[1]
)


@SETTINGS
@given(rows=event_rows, split=st.integers(0, 20))
def test_batches_in_order_equal_one_batch(spark, rows, split):
    rows = sorted(rows, key=lambda r: r[1])
    events = spark.createDataFrame(rows, "event_id string, seq long")
    empty = spark.createDataFrame([], "event_id string")
    whole = sorted(r["seq"] for r in dedupe_events(events, empty, ["seq"]).collect())
    first = spark.createDataFrame(rows[:split], "event_id string, seq long")
    second = spark.createDataFrame(rows[split:], "event_id string, seq long")
    kept_first = dedupe_events(first, empty, ["seq"])
    kept_second = dedupe_events(second, kept_first.select("event_id"), ["seq"])
    assert sorted(r["seq"] for r in kept_first.unionByName(kept_second).collect()) == whole
    replayed = dedupe_events(events.where(F.col("event_id") != ""), kept_first.unionByName(kept_second).select("event_id"), ["seq"])
    assert replayed.isEmpty()


def test_enrichment_is_idempotent(spark, sf001):
    from trafficlens.operators.capture import capture_events

    once = enrich(capture_events(T.access_log(spark, sf001)))
    twice = enrich(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_plans(spark, sf001):
    from trafficlens.plans import ingest, requests

    for job in (reports.daily_visitors, reports.top_browsers, requests.classify_type, ingest.validate_event_lines):
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(reports.top_paths(spark, sf001))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,browser)" in text
    assert "TakeOrderedAndProject" in text


def test_date_filters_prune_stored_days(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    S.append(spark, store, hits=T.page_hits(spark, sf001).where(F.col("date") < F.lit(dt.date(2023, 3, 1))))
    hits = S.read_hits(spark, store).where(F.col("date") == F.lit(dt.date(2023, 2, 1)))
    text = plan_text(hits)
    assert "PartitionFilters: [isnotnull(date" in text


def test_hot_visitor_is_combined_before_the_shuffle(spark):
    # Made-up views where one visitor holds a third of all rows.
    rows = [("bot", 0, "hot", 1, None)] * 40 + [("bot", d % 3, f"v{d}", 2, None) for d in range(80)]
    v = to_views(spark, rows)
    daily = V.daily_visitors(v)
    text = plan_text(daily)
    assert "partial_max(mult" in text and "partial_sum(" in text
    got = {r["date"].day: r["visitors"] for r in daily.collect()}
    assert got[1] == 1 + 2 * 27 and got[2] == 2 * 27 and got[3] == 2 * 26
