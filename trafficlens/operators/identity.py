"""Visitor identity: confirmed cookies revise first visits, and replays are dropped.

A first visit is stored with a fingerprint as its visitor id and the cookie the
server offered in ``set_cookie``. When the visitor comes back, the confirmed
cookie becomes the visitor of that first visit, however old it is. Only rows
whose own ``set_cookie`` was confirmed change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import scratch_path


def confirmed_cookies(confirmations: DataFrame) -> DataFrame:
    """One row per confirmed cookie with the arrival order of its latest confirmation."""
    return (
        confirmations.where(F.col("cookie").isNotNull())
        .groupBy("cookie")
        .agg(F.max("seq").alias("_confirmed_seq"))
    )


def with_visitor(
    hits: DataFrame, confirmations: DataFrame, ordered: bool = False, split_null_keys: bool = True
) -> DataFrame:
    """Add ``visitor``: ``set_cookie`` when that cookie was confirmed, else ``uniq``.

    With ``ordered=True`` a confirmation counts only when it arrived at or after
    the row (its ``seq`` is not smaller), as when confirmations are applied to
    the rows already stored.

    Rows without ``set_cookie`` cannot be revised and bypass the join, so they
    never pile up in the single shuffle partition that NULL keys hash to. The
    confirmed-cookie table is joined by shuffle; adaptive execution turns it
    into a broadcast only when its measured size is below the threshold.
    Input that is costly to compute twice passes ``split_null_keys=False`` and
    is joined as a whole; there rows without a cookie join on a key made from
    ``uniq`` that matches nothing.
    """
    cookies = confirmed_cookies(confirmations)
    if not split_null_keys:
        # Rows without a cookie get a key of their own that matches nothing, so
        # they spread over the shuffle instead of meeting in one partition.
        key = F.coalesce(F.col("set_cookie"), F.concat(F.lit("\u0000"), F.col("uniq")))
        keyed = hits.withColumn("_join_key", key)
        joined = keyed.join(cookies, keyed["_join_key"] == cookies["cookie"], "left")
        matched = F.col("_confirmed_seq").isNotNull() & F.col("set_cookie").isNotNull()
        if ordered:
            matched = matched & (F.col("_confirmed_seq") >= F.col("seq"))
        return joined.select(
            *[keyed[c] for c in hits.columns],
            F.when(matched, F.col("set_cookie")).otherwise(F.col("uniq")).alias("visitor"),
        )
    offered = hits.where(F.col("set_cookie").isNotNull())
    joined = offered.join(cookies, offered["set_cookie"] == cookies["cookie"], "left")
    matched = F.col("_confirmed_seq").isNotNull()
    if ordered:
        matched = matched & (F.col("_confirmed_seq") >= F.col("seq"))
    revised = joined.select(
        *[offered[c] for c in hits.columns],
        F.when(matched, F.col("set_cookie")).otherwise(F.col("uniq")).alias("visitor"),
    )
    untouched = hits.where(F.col("set_cookie").isNull()).withColumn("visitor", F.col("uniq"))
    return revised.unionByName(untouched)


def visitors_seen(hits: DataFrame, confirmations: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, visitor, mult): who was seen in each group of ``keys``, with the largest ``mult``.

    Weighted visitors don't depend on how often a visitor was seen, so views are
    combined first. The table is scanned once, and the join with the confirmed
    cookies sees one row per group, offered cookie and stored id.
    """
    seen = hits.groupBy(*keys, "set_cookie", "uniq").agg(F.max("mult").alias("mult"))
    return with_visitor(seen, confirmations, split_null_keys=False).select(*keys, "visitor", "mult")


def stitch_identities(hits: DataFrame, confirmations: DataFrame, ordered: bool = False) -> DataFrame:
    """The fact table with ``uniq`` replaced by the revised visitor id."""
    return with_visitor(hits, confirmations, ordered).withColumn("uniq", F.col("visitor")).drop("visitor")


def _has_id() -> Column:
    return F.coalesce(F.col("event_id"), F.lit("")) != ""


def dedupe_events(
    events: DataFrame, stored_hits: DataFrame, order_cols: list[str], date_col: str | None = None
) -> DataFrame:
    """Events not yet stored: the first copy per event id wins, within the batch and against the store.

    ``order_cols`` give the arrival order and must identify a row (for wire
    lines: receipt time, delivery and position). Rows without an id are all
    kept: each gets a key of its own built from its order columns, which
    matches no stored id, so every row goes through one aggregation.

    The batch's ids are written to the shared checkpoint folder first. Their
    size is then known when the store is read, so a batch below the broadcast
    threshold filters the store's ids where they are scanned, without a shuffle;
    only the ids found in both are anti-joined to the batch.

    With ``date_col`` (the events' UTC day) only the stored days the batch
    touches are read: a semi-join on the store's partition column, which
    dynamic partition pruning turns into a partition filter. This is exact
    when a replay keeps its event timestamp, as the tracker's resends do. An
    event without a timestamp has a null day and may be stored under any, so a
    batch with such an event is compared with all stored days.
    """
    payload = [c for c in events.columns if c not in order_cols]
    own_key = F.concat(F.lit("\u0000"), F.to_json(F.struct(*order_cols)))
    key = F.when(_has_id(), F.lower(F.col("event_id"))).otherwise(own_key)
    firsts = (
        events.groupBy(key.alias("_id"))
        .agg(F.min(F.struct(*order_cols, *payload)).alias("_first"))
        .select("_id", *[F.col("_first")[c].alias(c) for c in events.columns])
    )
    if date_col is not None and events.where(_has_id() & F.col(date_col).isNull()).isEmpty():
        days = events.select(F.col(date_col).alias("date")).distinct()
        stored_hits = stored_hits.join(days, "date", "left_semi")
    stored = stored_hits.where(F.col("event_id").isNotNull()).select(F.lower(F.col("event_id")).alias("_id"))
    ids = events.where(_has_id()).select(F.lower(F.col("event_id")).alias("_id")).distinct()
    path = scratch_path(events.sparkSession, "batch-ids")
    ids.write.parquet(path)
    ids = events.sparkSession.read.schema(ids.schema).parquet(path)
    seen = stored.join(ids, "_id", "left_semi").distinct()
    return firsts.join(seen, "_id", "left_anti").drop("_id")
