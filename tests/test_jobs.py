"""Jobs without DuckDB SQL, checked against brute-force pandas versions and their laws."""

import datetime as dt
import os
from urllib.parse import parse_qsl

import pandas as pd
import pytest

from trafficlens.plans import approximate, dashboard, ingest, reports, requests
from trafficlens.sources import tables as T
from trafficlens.sources import wire


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def valid_events(spark, folder):
    return wire.read_event_lines(T.ingest_lines(spark, folder)).toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def brute_kept(events, stored_ids):
    ev = events.sort_values(["received_at", "delivery_id", "line_no"])
    seen = {s.lower() for s in stored_ids if s}
    kept = []
    for r in ev.itertuples():
        if r.event_id == "":
            kept.append((r.delivery_id, r.line_no))
        elif r.event_id.lower() not in seen:
            seen.add(r.event_id.lower())
            kept.append((r.delivery_id, r.line_no))
    return kept


def test_dedupe_matches_sequential_replay_protection(spark, folder):
    events = valid_events(spark, folder)
    stored = table(folder, "page_hits")["event_id"].dropna()
    expected = sorted(brute_kept(events, stored))
    got = sorted((r["delivery_id"], r["line_no"]) for r in ingest.dedupe_new_events(spark, folder).collect())
    assert got == expected


def test_delivery_audit_laws_and_counts(spark, folder):
    audit = ingest.delivery_ingest_audit(spark, folder).toPandas().set_index("delivery_id")
    assert (audit["lines"] == audit["valid"] + audit["rejected"]).all()
    assert (audit["replays"] <= audit["valid"]).all()
    events = valid_events(spark, folder)
    kept = brute_kept(events, table(folder, "page_hits")["event_id"].dropna())
    kept_per = pd.Series([d for d, _ in kept]).value_counts()
    valid_per = events["delivery_id"].value_counts()
    replays = (valid_per - kept_per.reindex(valid_per.index).fillna(0)).astype(int)
    for d, n in replays.items():
        assert audit.loc[d, "replays"] == n


def test_late_event_report(spark, folder):
    events = valid_events(spark, folder)
    events = events[events["ts"].notna()].copy()
    rec = pd.to_datetime(events["received_at"]).dt.tz_localize(None)
    ts = pd.to_datetime(events["ts"]).dt.tz_localize(None)
    micros = (rec - ts) // pd.Timedelta(microseconds=1)
    events["day"] = rec.dt.date
    events["late"] = micros > 86_400_000_000
    events["micros"] = micros
    expected = {
        d: (len(g), int(g["late"].sum()), int(int(g["micros"].max()) / 1_000_000))
        for d, g in events.groupby("day")
    }
    got = {
        r["received_date"]: (r["events"], r["late_events"], r["max_lateness_seconds"])
        for r in ingest.late_event_report(spark, folder).collect()
    }
    assert got == expected


def test_confirmations_from_event_lines(spark, folder):
    events = valid_events(spark, folder)
    expected = sorted(
        (r.delivery_id, r.line_no, r.uniq) for r in events.itertuples() if r.second_visit and r.uniq != ""
    )
    got = sorted(tuple(r) for r in ingest.confirmations_from_event_lines(spark, folder).collect())
    assert got == expected


def brute_parse(raw, requested_at):
    pairs = parse_qsl(raw or "", keep_blank_values=True)
    first = {}
    for k, v in pairs:
        first.setdefault(k, v)

    def day(text):
        if text is None or len(text) != 10:
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None

    lo, hi = day(first.get("from")), day(first.get("to"))
    if lo is None or hi is None:
        year = requested_at.year
        lo, hi = dt.date(year, 1, 1), dt.date(year, 12, 31)
    return lo, hi, {k: first.get(k) for k in ("host", "path", "query", "ref_domain", "agent", "type", "os")}


def test_parse_dashboard_requests(spark, folder):
    reqs = table(folder, "dashboard_requests")
    got = {r["request_id"]: r for r in dashboard.parse_dashboard_requests(spark, folder).collect()}
    assert len(got) == len(reqs)
    for r in reqs.itertuples():
        at = pd.Timestamp(r.requested_at).tz_convert("UTC") if pd.Timestamp(r.requested_at).tzinfo else pd.Timestamp(r.requested_at)
        lo, hi, dims = brute_parse(r.raw_query, at)
        row = got[r.request_id]
        assert (row["from_date"], row["to_date"]) == (lo, hi), r.raw_query
        for k, v in dims.items():
            assert row[k] == v, (r.raw_query, k)


def visitors_of(spark, folder):
    return reports.visits(spark, folder).toPandas()


def test_visitor_totals_batch_equals_one_request_at_a_time(spark, folder):
    views = visitors_of(spark, folder)
    parsed = dashboard.parse_dashboard_requests(spark, folder).collect()
    expected = {}
    for p in parsed:
        sel = views[(views["date"] >= p["from_date"]) & (views["date"] <= p["to_date"])]
        for d in ("host", "path", "query", "ref_domain", "agent", "type", "os"):
            if p[d] is not None:
                sel = sel[sel[d] == p[d]] if p[d] != "" else sel.iloc[0:0]
        per = sel.groupby(["type", "visitor"])["mult"].max().groupby("type").sum()
        for t, v in per.items():
            expected[(p["request_id"], t)] = int(v)
    got = {(r["request_id"], r["type"]): r["visitors"] for r in dashboard.dashboard_visitor_totals_batch(spark, folder).collect()}
    assert got == expected


def test_top_paths_batch_equals_one_request_at_a_time(spark, folder):
    hits = table(folder, "page_hits")
    hits["date"] = pd.to_datetime(hits["date"]).dt.date
    parsed = dashboard.parse_dashboard_requests(spark, folder).collect()
    expected = {}
    for p in parsed:
        sel = hits[(hits["date"] >= p["from_date"]) & (hits["date"] <= p["to_date"]) & (hits["type"] == "browser")]
        for d in ("host", "path", "query", "ref_domain", "agent", "type", "os"):
            if p[d] is not None:
                sel = sel[sel[d] == p[d]] if p[d] != "" else sel.iloc[0:0]
        counts = sel[sel["path"].notna()].groupby("path").size().reset_index(name="n")
        counts = sorted(((int(n), v) for v, n in zip(counts["path"], counts["n"])), key=lambda x: (-x[0], x[1].encode()))
        for rank, (n, v) in enumerate(counts[:10], start=1):
            expected[(p["request_id"], rank)] = (v, n)
        rest = sum(n for n, _ in counts[10:])
        if rest > 0:
            expected[(p["request_id"], 11)] = (None, rest)
    got = {(r["request_id"], r["rank"]): (r["value"], r["count"]) for r in dashboard.dashboard_top_paths_batch(spark, folder).collect()}
    assert got == expected


def test_approximate_reports_are_within_their_bounds(spark, folder):
    views = visitors_of(spark, folder)
    exact = views.groupby(["type", "date"])["visitor"].nunique()
    got = {(r["type"], r["date"]): r["estimate"] for r in approximate.approx_daily_distinct_visitors(spark, folder).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    hosts = views[views["host"].notna()].groupby("host")["visitor"].nunique()
    got = {r["host"]: r["estimate"] for r in approximate.approx_visitors_by_host(spark, folder).collect()}
    assert set(got) == set(hosts.index) and all(abs(got[h] - v) <= 0.05 * v for h, v in hosts.items())
    browser = views[(views["type"] == "browser") & views["path"].notna()]
    n = len(browser)
    per_path = browser.groupby("path").size()
    got = {r["path"]: r["views"] for r in approximate.approx_top_paths(spark, folder).collect()}
    assert all(p in got for p, c in per_path.items() if c >= 0.01 * n)
    assert all(per_path[p] >= 0.005 * n and abs(v - per_path[p]) <= 0.01 * per_path[p] for p, v in got.items())


def test_capture_rate_laws(spark, folder):
    rate = requests.capture_rate_by_host_daily(spark, folder).toPandas()
    assert (rate["captured"] <= rate["loggable"]).all() and (rate["loggable"] <= rate["requests"]).all()
    assert rate["requests"].sum() == len(table(folder, "access_log"))
    assert rate["captured"].sum() == requests.capture_events(spark, folder).count()


def test_dashboard_sections_agree_with_the_single_jobs(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from trafficlens.operators import breakdowns as B

    start, end, today = dt.date(2024, 12, 15), dt.date(2025, 3, 31), dt.date(2025, 3, 15)
    views = reports.visits(spark, sf001)
    page = dashboard.dashboard(views, start.isoformat(), end.isoformat(), None, today, stored=T.page_hits(spark, sf001))
    try:
        timeline = page["timeline"].select("type", "date", "visitors")
        single = reports.dense_timeline(spark, sf001, start, end, today).select("type", "date", "visitors")
        assert timeline.exceptAll(single).isEmpty() and single.exceptAll(timeline).isEmpty()
        in_range = views.where(F.col("date").between(F.lit(start), F.lit(end)))
        paths = B.with_shares(B.top_hits(in_range.where(F.col("type") == "browser"), "path"), drop_empty=True)
        got = page["top_paths"].select("rank", "value", "count", "label")
        want = paths.select("rank", "value", "count", "label")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        readers = B.top_visitors(in_range.where(F.col("type") == "feed"), "agent")
        got = page["top_feed_readers"].select("rank", "value", "count")
        want = readers.where(F.col("count") > 0).select("rank", "value", "count")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    finally:
        page["selection"].unpersist()


def test_a_type_filter_leaves_only_its_own_tables(spark, sf001):
    views = reports.visits(spark, sf001)
    page = dashboard.dashboard(views, "2023-01-01", "2025-12-31", {"type": "feed"}, dt.date(2025, 6, 30))
    try:
        sizes = {name: page[name].count() for name, *_ in dashboard.TABLES}
        assert sizes["top_feed_readers"] > 0
        assert all(n == 0 for name, n in sizes.items() if name != "top_feed_readers")
    finally:
        page["selection"].unpersist()
