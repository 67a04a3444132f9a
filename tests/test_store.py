"""The fact store: old layouts read as NULL, loads appear whole, rewrites replace."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.enrich import derived_anew
from trafficlens.plans import loading
from trafficlens.schema import HITS
from trafficlens.sources import store as S
from trafficlens.sources import tables as T


def test_files_without_event_id_and_host_read_as_null(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="old-layout-"), "hits")
    hits = T.page_hits(spark, sf001)
    old = hits.where(F.col("event_id").isNull()).drop("event_id", "host")
    new = hits.where(F.col("event_id").isNotNull())
    old.write.parquet(os.path.join(folder, "part=old"))
    new.write.parquet(os.path.join(folder, "part=new"))
    back = T.read_stored_hits(spark, folder).drop("part")
    assert back.count() == hits.count()
    assert back.where(F.col("event_id").isNull() & F.col("host").isNotNull()).isEmpty()
    assert back.select(*hits.columns).exceptAll(hits.withColumn(
        "host", F.when(F.col("event_id").isNull(), F.lit(None)).otherwise(F.col("host"))
    )).isEmpty()


def test_append_and_read_back(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    hits = T.page_hits(spark, sf001)
    S.append(spark, store, hits=hits)
    back = S.read_hits(spark, store)
    assert back.exceptAll(hits).isEmpty() and hits.exceptAll(back).isEmpty()


def test_materialized_rerun_replaces(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="stitched-"), "hits")
    first = loading.materialize_stitched_hits(spark, sf001, out).count()
    assert loading.materialize_stitched_hits(spark, sf001, out).count() == first == T.page_hits(spark, sf001).count()


def test_loading_twice_adds_no_event_with_an_id(spark, sf001):
    store = tempfile.mkdtemp(prefix="load-")
    first = loading.load_access_log_hits(spark, sf001, store).where(F.col("event_id").isNotNull()).count()
    again = loading.load_access_log_hits(spark, sf001, store).where(F.col("event_id").isNotNull()).count()
    assert again == first


def test_replay_window_reads_only_the_batch_days(spark, sf001):
    from trafficlens.operators.identity import dedupe_events

    store = tempfile.mkdtemp(prefix="store-")
    hits = T.page_hits(spark, sf001).where(F.col("event_id").isNotNull())
    S.append(spark, store, hits=hits)
    stored = S.read_hits(spark, store)
    day = hits.select(F.min("date")).first()[0]
    replays = hits.where(F.col("date") == F.lit(day)).select("event_id", "seq", "date")
    fresh = spark.createDataFrame([("new-1", 1, day)], "event_id string, seq long, date date")
    batch = replays.unionByName(fresh)
    windowed = dedupe_events(batch, stored, ["seq"], date_col="date")
    assert [r["event_id"] for r in windowed.collect()] == ["new-1"]
    full = dedupe_events(batch, stored, ["seq"])
    assert [r["event_id"] for r in full.collect()] == ["new-1"]
    plan = windowed._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruningexpression" in plan.lower() or "PartitionFilters: [(date" in plan


def test_replay_window_finds_events_without_a_timestamp(spark, sf001):
    store, folder = tempfile.mkdtemp(prefix="load-"), tempfile.mkdtemp(prefix="lines-")
    for name in ("page_hits", "cookie_confirmations"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    # Timestamps are taken out for the test.
    body = F.regexp_replace("body", '"timestamp": ?"[^"]*", ?', "")
    untimed = T.ingest_lines(spark, sf001).where("delivery_id = 1 and line_no < 5 and body like '%eventId%'").withColumn("body", body)
    untimed.write.parquet(f"{folder}/ingest_lines.parquet")
    first = loading.ingest_event_lines(spark, folder, store, replay_window=True).count()
    later = untimed.withColumn("received_at", F.expr("received_at + interval 400 days"))
    later.write.mode("overwrite").parquet(f"{folder}/ingest_lines.parquet")
    assert first > 0
    assert loading.ingest_event_lines(spark, folder, store, replay_window=True).count() == first


def test_load_with_replay_window_matches_full_replay_protection(spark, sf001):
    full = loading.ingest_event_lines(spark, sf001, tempfile.mkdtemp(prefix="load-"))
    windowed = loading.ingest_event_lines(spark, sf001, tempfile.mkdtemp(prefix="load-"), replay_window=True)
    assert full.exceptAll(windowed).isEmpty() and windowed.exceptAll(full).isEmpty()


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def views(spark, *ids, day=1):
    """Made-up views, one per id."""
    rows = [{f.name: None for f in HITS.fields} | {"event_id": i, "date": dt.date(2025, 1, day), "seq": n} for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, HITS)


def test_a_stopped_load_leaves_nothing_and_can_be_repeated(spark, sf001, monkeypatch):
    store, lines = tempfile.mkdtemp(prefix="store-"), T.ingest_lines(spark, sf001).where("delivery_id < 9")
    # Ids are taken out of some lines for the test.
    lines = lines.withColumn("body", F.when(F.col("line_no") % 5 == 0, F.regexp_replace("body", '"eventId": ?"[^"]*", ?', "")).otherwise(F.col("body")))
    written, write = [], S._written

    def stop_before_confirmations(df, path, table, load):
        if table == "confirmations":
            raise InterruptedError
        written.append(table)
        return write(df, path, table, load)

    monkeypatch.setattr(S, "_written", stop_before_confirmations)
    with pytest.raises(InterruptedError):
        loading.add_lines(spark, lines, store)
    assert written == ["hits"]
    assert S.read_hits(spark, store).isEmpty() and S.read_confirmations(spark, store).isEmpty()
    monkeypatch.undo()
    loading.add_lines(spark, lines, store)
    whole = tempfile.mkdtemp(prefix="store-")
    loading.add_lines(spark, lines, whole)
    assert S.read_hits(spark, store).where("event_id is null").count() > 0
    assert same(S.read_hits(spark, store), S.read_hits(spark, whole))
    assert same(S.read_confirmations(spark, store), S.read_confirmations(spark, whole))


def test_a_committed_micro_batch_is_not_added_again(spark):
    store = tempfile.mkdtemp(prefix="store-")
    for batch in (0, 0, 1, 0):
        S.append(spark, store, ("a stream", batch), hits=views(spark, None))
    S.append(spark, store, ("another", 0), hits=views(spark, None))
    assert S.read_hits(spark, store).count() == 3


def test_two_writers_both_count_and_an_unfinished_commit_does_not(spark):
    store = tempfile.mkdtemp(prefix="store-")
    S.append(spark, store, hits=views(spark, "a"))
    other = []

    def change(content):
        if not other:  # another load is committed while this one prepares its own
            other.append(S.append(spark, store, hits=views(spark, "b")))
        return content | {"batches": {"slow": 1}}

    S._commit(spark, store, change)
    assert S.read_hits(spark, store).count() == 2 and S.is_committed(spark, store, "slow", 1)
    with open(os.path.join(store, "commits", "000000009"), "w") as file:
        file.write('{"hits": [')
    assert S.read_hits(spark, store).count() == 2
    S.append(spark, store, hits=views(spark, "c"))
    assert S.read_hits(spark, store).count() == 3


def test_a_small_batch_opens_only_the_buckets_of_its_ids(spark):
    store = tempfile.mkdtemp(prefix="store-")
    S.append(spark, store, hits=views(spark, *(f"id-{i}" for i in range(2000))))
    found = S.ids_like(spark, store, views(spark, "ID-7", "new", None))
    assert len(found.inputFiles()) <= 2 and found.where("event_id = 'id-7'").count() == 1
    assert S.ids_like(spark, store, views(spark, None)).isEmpty()


def test_compaction_keeps_the_rows_and_settles(spark):
    store = tempfile.mkdtemp(prefix="store-")
    S.append(spark, store, hits=views(spark, "a", None, None).unionByName(views(spark, "b", day=2)))
    for batch in range(3):
        S.append(spark, store, hits=views(spark, f"c{batch}", None), confirmations=spark.createDataFrame([("c", batch)], "cookie string, seq bigint"))
    old = S.read_hits(spark, store)
    got = {r.date.day: tuple(r)[1:] for r in loading.compact_stored_hits(spark, store).collect()}
    assert got == {1: (9, 4, 1), 2: (1, 1, 1)}
    new = S.read_hits(spark, store)
    assert same(old, new) and S.read_confirmations(spark, store).count() == 3
    files = set(new.inputFiles())
    assert all(r.files_before == r.files_after for r in loading.compact_stored_hits(spark, store).collect())
    assert set(S.read_hits(spark, store).inputFiles()) == files


def test_views_are_derived_anew_once(spark, sf001, monkeypatch):
    store = tempfile.mkdtemp(prefix="store-")
    S.append(spark, store, hits=T.page_hits(spark, sf001).where("date < date'2023-02-01'"))
    old = S.read_hits(spark, store)
    monkeypatch.setattr(S, "_commit", lambda *_: (_ for _ in ()).throw(InterruptedError))
    with pytest.raises(InterruptedError):
        loading.reenrich_stored_hits(spark, sf001, store)
    monkeypatch.undo()
    assert same(S.read_hits(spark, store), old)
    first = loading.reenrich_stored_hits(spark, sf001, store)
    fresh = S.read_hits(spark, store)
    derived = ["type", "agent", "os", "ref_domain", "mult"]
    assert same(old.drop(*derived), fresh.drop(*derived)) and not same(old.select(*derived), fresh.select(*derived))
    assert same(loading.reenrich_stored_hits(spark, sf001, store), first)


def test_what_a_stored_view_cannot_tell_stays(spark):
    rows = [("feed", "curl/8.0", 5), ("bot", "Reader 3000000000 subscribers", 7), ("bot", "x 12 subscribers", 7), ("browser", None, 3)]
    hits = spark.createDataFrame([(*r, None, "old", "old", "old") for r in rows], "type string, user_agent string, mult int, referrer string, agent string, os string, ref_domain string")
    got = [(r.type, r.mult, r.agent, r.os, r.ref_domain) for r in derived_anew(hits).collect()]
    assert got == [("feed", 1, "curl", None, None), ("feed", 7, "Reader", None, None), ("feed", 12, "x", None, None), ("bot", 1, None, None, None)]
