"""Load jobs: new traffic becomes stored fact rows and confirmations.

Both jobs follow the same order: collect the cookie confirmations first (a
confirmation counts even when its own event is a replay), then enrich, drop
replays against every stored event id, and append. Confirmations and hits become
visible together, so a load that was stopped can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.agents import subscriber_count
from trafficlens.functions.text import utc_date
from trafficlens.operators import capture as CAP
from trafficlens.operators import enrich as E
from trafficlens.operators.identity import confirmed_cookies, dedupe_events, visitors_seen, with_visitor
from trafficlens.plans.ingest import ARRIVAL_ORDER
from trafficlens.session import scratch_path
from trafficlens.sources import store as S
from trafficlens.sources import tables as T
from trafficlens.sources import wire


def load_hits(
    spark: SparkSession,
    events: DataFrame,
    confirmations: DataFrame,
    folder: str,
    store: str,
    order_cols: list[str],
    replay_window: bool = False,
) -> DataFrame:
    """Append enriched, de-duplicated ``events`` and their ``confirmations`` to ``store``.

    ``events`` carry the wire fields, ``seq`` and either ``ts`` or a ``date``
    and ``time``. Replays are dropped against the deployment's fact table in
    ``folder`` and everything already in ``store``; with ``replay_window``
    only the stored days the batch's events fall on are read, unless some have
    no timestamp (exact when a replay keeps its timestamp). Returns the store's hits with each row's
    resolved ``visitor``.
    """
    known = T.page_hits(spark, folder)
    if replay_window:
        existing = known.unionByName(S.read_hits(spark, store))
        dated = events.withColumn("_day", utc_date(F.col("ts")))
        fresh = dedupe_events(dated, existing, order_cols, date_col="_day").drop("_day")
    else:
        existing = known.select("event_id").unionByName(S.ids_like(spark, store, events))
        fresh = dedupe_events(events, existing, order_cols)
    hits = E.to_hits(fresh, now_col="received_at" if "received_at" in events.columns else None)
    S.append(spark, store, hits=hits, confirmations=confirmations)
    confirmed = T.confirmations(spark, folder).unionByName(S.read_confirmations(spark, store))
    return with_visitor(S.read_hits(spark, store), confirmed)


def load_access_log_hits(
    spark: SparkSession, folder: str, store: str | None = None, replay_window: bool = False
) -> DataFrame:
    """Whole batch job: the proxy log becomes enriched, de-duplicated hits and confirmations in a store.

    ``store`` defaults to a fresh folder under the session's checkpoint folder.
    Requests whose user agent states more subscribers than the fact table holds
    are set aside in ``store/rejected_requests`` with the reason.
    """
    target = store or scratch_path(spark, "store")
    events = CAP.capture_events(T.access_log(spark, folder))
    too_many = subscriber_count(F.col("user_agent")) > wire.MAX_STORED_MULT
    rejected = events.where(too_many).withColumn("reason", F.lit("subscriber count exceeds 32 bits"))
    rejected.write.mode("append").parquet(f"{target}/rejected_requests")
    events = events.where(~too_many)
    confirmations = CAP.confirmations_from_events(events)
    return load_hits(spark, events, confirmations, folder, target, ["seq"], replay_window)


def ingest_event_lines(
    spark: SparkSession, folder: str, store: str | None = None, replay_window: bool = False
) -> DataFrame:
    """Whole ingest job: wire lines validated, enriched, de-duplicated and appended to a store.

    Invalid lines are left out (see ``quarantine_rejected_lines``). A line's
    arrival order becomes its ``seq``; a missing timestamp takes the receipt time.
    """
    target = store or scratch_path(spark, "store")
    events = wire.with_arrival_seq(wire.read_event_lines(T.ingest_lines(spark, folder)))
    confirmations = events.where(F.col("second_visit") & (F.col("uniq") != "")).select(
        F.col("uniq").alias("cookie"), "seq"
    )
    return load_hits(spark, events, confirmations, folder, target, ARRIVAL_ORDER, replay_window)


def materialize_stitched_hits(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rewrite the fact table with revised visitor ids, partitioned by day; a rerun replaces it.

    ``output`` defaults to a fresh folder under the session's checkpoint folder.
    """
    target = output or scratch_path(spark, "stitched-hits")
    S.materialize_stitched(T.page_hits(spark, folder), T.confirmations(spark, folder), target)
    return T.read_stored_hits(spark, target).select(
        "event_id", "date", "host", "path", "type", "agent", "mult", "set_cookie", "uniq", "seq"
    )


def start_store(spark: SparkSession, folder: str, store: str) -> None:
    """Fill an empty store with the deployment's fact table and confirmations."""
    if S.is_empty(spark, store):
        S.append(spark, store, hits=T.page_hits(spark, folder), confirmations=T.confirmations(spark, folder))


def add_lines(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Add delivered lines to a store: new events, all confirmations, and rejected lines it doesn't hold yet."""
    held = S.read(spark, store, "quarantine").select("delivery_id", "line_no")
    rejected = wire.rejected_lines(lines).join(held, ["delivery_id", "line_no"], "left_anti")
    events = wire.with_arrival_seq(wire.read_event_lines(lines))
    confirmations = events.where(F.col("second_visit") & (F.col("uniq") != "")).select(F.col("uniq").alias("cookie"), "seq")
    fresh = dedupe_events(events, S.ids_like(spark, store, events), ARRIVAL_ORDER)
    hits = E.to_hits(fresh, now_col="received_at")
    S.append(spark, store, hits=hits, confirmations=confirmations, quarantine=rejected)


def report_after_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the delivered lines, then report daily traffic per site from the store, old and new rows together.

    An empty store starts as the deployment's fact table and confirmations.
    Rejected lines are set aside in the store's quarantine with the reason. Loading
    the same lines again adds no hit that has an event id.
    """
    target = store or scratch_path(spark, "store")
    start_store(spark, folder, target)
    add_lines(spark, T.ingest_lines(spark, folder), target)
    return site_traffic(S.read_hits(spark, target), S.read_confirmations(spark, target), T.page_hits(spark, folder))


def reenrich_stored_hits(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Derive client, type, system, referrer and reader count of all stored views anew, after a change of rules.

    An empty store starts as the deployment's fact table. Readers see the old
    values until all views are written; running it again changes nothing.
    """
    target = store or scratch_path(spark, "store")
    start_store(spark, folder, target)
    S.rewrite(spark, target, "hits", E.derived_anew)
    return S.read_hits(spark, target).select("seq", "date", "type", "agent", "os", "ref_domain", "mult", "uniq")


def compact_stored_hits(spark: SparkSession, store: str) -> DataFrame:
    """Merge the store's small files; per day, its views and the files that readers open before and after."""
    before = S.files_by_part(spark, store).groupBy("part").agg(F.count("*").alias("files_before"))
    S.compact(spark, store)
    after = S.files_by_part(spark, store).groupBy("part").agg(F.sum("rows").alias("views"), F.count("*").alias("files_after"))
    return after.join(before, "part").select(F.col("part").cast("date").alias("date"), "views", "files_before", "files_after")


def site_traffic(hits: DataFrame, confirmations: DataFrame, before: DataFrame) -> DataFrame:
    """(host, date, views, new_views, returning_visitors, visitors); new views are those that ``before`` lacks."""
    day = ["host", "date"]
    counted = hits.select(*day, F.lit(1).alias("now"), F.lit(1).alias("new")).unionByName(
        before.select(*day, F.lit(0).alias("now"), F.lit(-1).alias("new"))
    )
    views = counted.groupBy(*day).agg(F.sum("now").alias("views"), F.sum("new").alias("new_views"))
    seen = visitors_seen(hits, confirmations, day).groupBy(*day, "visitor").agg(F.max("mult").alias("mult"))
    cookies = confirmed_cookies(confirmations)
    known = seen.join(cookies, seen["visitor"] == cookies["cookie"], "left").groupBy(*day).agg(
        F.count("cookie").alias("returning_visitors"), F.sum("mult").alias("visitors")
    )
    same_day = views["host"].eqNullSafe(known["host"]) & views["date"].eqNullSafe(known["date"])
    return views.join(known, same_day).select(
        views["host"], views["date"], "views", "new_views", "returning_visitors", "visitors"
    )
