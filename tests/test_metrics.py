"""Weighted visitors, identity stitching, replay protection and breakdowns on small built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import breakdowns as B
from trafficlens.operators import calendar as C
from trafficlens.operators import visitors as V
from trafficlens.operators.identity import dedupe_events, with_visitor

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def views(spark, rows):
    return spark.createDataFrame(rows, "type string, date date, visitor string, mult int")


def test_weighted_visitors(spark):
    v = views(
        spark,
        [
            ("feed", D1, "F", 10), ("feed", D1, "F", 12), ("feed", D1, "G", 2), ("feed", D3, "F", 11),
            ("browser", D1, "B", 1), ("browser", D3, "B", 1),
        ],
    )
    daily = {(r["type"], r["date"]): r["visitors"] for r in V.daily_visitors(v).collect()}
    assert daily == {("feed", D1): 14, ("feed", D3): 11, ("browser", D1): 1, ("browser", D3): 1}
    totals = {r["type"]: r["visitors"] for r in V.total_visitors(v).collect()}
    assert totals == {"feed": 14, "browser": 1}
    avg = {r["type"]: r["per_day"] for r in V.average_daily(V.daily_visitors(v)).collect()}
    assert avg == {"feed": 13, "browser": 1}
    head = {r["type"]: (r["position"], r["value"], r["label"]) for r in V.headline(V.total_visitors(v), V.average_daily(V.daily_visitors(v))).collect()}
    assert head == {"browser": (1, 1, "1"), "feed": (2, 13, "~13 / day")}
    dense = C.dense_timeline(V.daily_visitors(v), D1, D3, D2).where(F.col("type") == "feed").orderBy("date").collect()
    assert [(r["visitors"], r["is_today"]) for r in dense] == [(14, False), (0, True), (11, False)]
    assert C.dense_timeline(V.daily_visitors(v), D3, D1, D2).isEmpty()


# Made-up stored views and confirmations; letters stand for ids.
def hits(spark, rows):
    return spark.createDataFrame(rows, "event_id string, set_cookie string, uniq string, seq long")


def confirmations(spark, rows):
    return spark.createDataFrame(rows, "cookie string, seq long")


@pytest.mark.parametrize(
    "stored, confirmed, ordered, expected",
    [
        ([("a", "C", "X", 1)], [("C", 2)], False, ["C"]),
        ([("a", "C", "X", 1)], [], False, ["X"]),
        ([("a", "C", "X", 2)], [("C", 1)], False, ["C"]),
        ([("a", "C", "X", 2)], [("C", 1)], True, ["X"]),
        ([("a", "C", "X", 1), ("b", "D", "X", 2)], [("C", 3)], False, ["C", "X"]),
        ([("a", None, "X", 1), ("b", None, "X", 2)], [("C", 3), ("C", 3)], False, ["X", "X"]),
    ],
)
def test_stitching(spark, stored, confirmed, ordered, expected):
    for split in (True, False):
        out = with_visitor(hits(spark, stored), confirmations(spark, confirmed), ordered=ordered, split_null_keys=split)
        assert [r["visitor"] for r in out.orderBy("seq").collect()] == expected


def test_stitching_keeps_rows_and_is_idempotent(spark, sf001):
    from trafficlens.operators.identity import stitch_identities
    from trafficlens.sources import tables as T

    h, c = T.page_hits(spark, sf001), T.confirmations(spark, sf001)
    once = stitch_identities(h, c)
    twice = stitch_identities(once, c)
    assert once.count() == h.count()
    assert once.exceptAll(twice).isEmpty()


def test_replays_are_dropped(spark):
    events = spark.createDataFrame(
        [("A", 1, "x"), ("a", 2, "y"), ("B", 3, "z"), ("", 4, "p"), ("", 5, "p"), (None, 6, "q"), ("S", 7, "r")],
        "event_id string, seq long, payload string",
    )
    stored = spark.createDataFrame([("s",)], "event_id string")
    kept = dedupe_events(events, stored, ["seq"])
    assert sorted(r["seq"] for r in kept.collect()) == [1, 3, 4, 5, 6]


def test_top_list_ties_nulls_and_others(spark):
    counts = spark.createDataFrame([(f"v{i:02d}", 13 - i) for i in range(1, 13)], "value string, count long")
    top = B.top_with_others(counts).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 12))
    assert top[-1]["value"] is None and top[-1]["count"] == 3
    ten = spark.createDataFrame([(f"v{i:02d}", 5) for i in range(10)], "value string, count long")
    assert B.top_with_others(ten).count() == 10
    tied = spark.createDataFrame([(f"v{i:02d}", 5) for i in range(11)], "value string, count long")
    rows = B.top_with_others(tied).orderBy("rank").collect()
    assert rows[9]["value"] == "v09" and rows[10]["value"] is None and rows[10]["count"] == 5


def test_one_value_per_visitor(spark):
    v = spark.createDataFrame(
        [("u1", "Firefox", 1), ("u1", "Chrome", 1), ("u2", None, 3), ("u2", "Chrome", 1)],
        "visitor string, agent string, mult int",
    )
    got = {r["value"]: r["count"] for r in B.visitors_by(v, "agent").collect()}
    assert got == {"Chrome": 4}


@pytest.mark.parametrize(
    "share, label", [(12.5, "12%"), (2.5, "2%"), (1.96, "2.0%"), (1.25, "1.3%"), (1.15, "1.2%"), (13.5, "14%"), (0.04, "0.0%")]
)
def test_share_labels(spark, share, label):
    df = spark.createDataFrame([(share,)], "s double")
    assert df.select(B.share_label(F.col("s"))).first()[0] == label


@pytest.mark.parametrize(
    "count, label",
    [(999, "999"), (1000, "1K"), (1150, "1.1K"), (1250, "1.2K"), (9999, "10K"), (12500, "12K"), (999999, "1000K"),
     (1500000, "1.5M"), (12500000, "12M")],
)
def test_compact_counts(spark, count, label):
    df = spark.createDataFrame([(count,)], "n long")
    assert df.select(B.compact_count(F.col("n"))).first()[0] == label


@pytest.mark.parametrize("peak, ceiling", [(7, 100), (100, 100), (101, 200), (2001, 3000), (20000, 20000), (200001, 300000)])
def test_chart_ceiling(spark, peak, ceiling):
    df = spark.createDataFrame([(peak,)], "p long")
    assert df.select(C.chart_ceiling(F.col("p"))).first()[0] == ceiling


def test_month_drill_runs_past_the_range(spark):
    timeline = spark.createDataFrame([("browser", dt.date(2024, 1, 20), 3)], "type string, date date, visitors long")
    got = C.drill_ranges(timeline, dt.date(2024, 1, 15), dt.date(2024, 2, 10)).collect()
    kinds = {(r["kind"], r["label"]): (r["start_date"], r["end_date"]) for r in got}
    assert kinds == {
        ("month", "2024-02"): (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
        ("day", "2024-01-20"): (dt.date(2024, 1, 20), dt.date(2024, 1, 20)),
    }


def test_empty_table_bounds_and_years(spark):
    empty = spark.createDataFrame([], "date date, host string")
    today = dt.date(2025, 6, 30)
    bounds = C.date_bounds(empty, today).first()
    assert (bounds["min_date"], bounds["max_date"]) == (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    years = C.year_ranges(C.date_bounds(empty, today), dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()
    assert [(r["label"], r["selected"]) for r in years] == [("All", False), ("2025", True)]
    assert C.distinct_hosts(empty).isEmpty()


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ("2024-03-01", "2024-05-31", (dt.date(2024, 3, 1), dt.date(2024, 5, 31))),
        ("2024-03-01", None, (dt.date(2025, 1, 1), dt.date(2025, 12, 31))),
        ("2024-02-30", "2024-05-31", (dt.date(2025, 1, 1), dt.date(2025, 12, 31))),
        ("2024-3-1", "2024-05-31", (dt.date(2025, 1, 1), dt.date(2025, 12, 31))),
        ("2024-06-01", "2024-05-31", (dt.date(2024, 6, 1), dt.date(2024, 5, 31))),
    ],
)
def test_date_range_defaults(start, end, expected):
    from trafficlens.operators.filters import resolve_range

    assert resolve_range(start, end, dt.date(2025, 6, 30)) == expected


def test_reversed_range_selects_nothing(spark):
    from trafficlens.operators.filters import filter_dates

    v = spark.createDataFrame([(D1,), (D2,)], "date date")
    assert filter_dates(v, "2024-01-02", "2024-01-01", D3).isEmpty()


def test_dimension_filters(spark):
    from trafficlens.operators.filters import filter_dimensions

    v = spark.createDataFrame(
        [("a.test", "browser", None), ("a.test", "bot", "x"), ("A.test", "browser", None), (None, "browser", None)],
        "host string, type string, os string",
    )
    assert filter_dimensions(v, {"host": "a.test", "type": "browser"}).count() == 1
    assert filter_dimensions(v, {"host": ""}).isEmpty()
    assert filter_dimensions(v, {"unknown": "x"}).count() == 4
    assert filter_dimensions(v, {}).count() == 4
    assert filter_dimensions(v, {"os": "x"}).count() == 1
