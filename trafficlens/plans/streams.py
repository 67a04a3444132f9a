"""Streaming jobs run over a deployment's tables until the source is drained.

Each job keeps its checkpoint and output in fresh folders under the session's
checkpoint folder (or folders the caller names) and returns the result read
back from the sink, which equals the batch job over the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.identity import with_visitor
from trafficlens.schema import CAPTURED
from trafficlens.session import scratch_path
from trafficlens.sources import store as S
from trafficlens.sources import tables as T
from trafficlens.streaming import jobs as J


def _work(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    base = work or scratch_path(spark, name)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def stream_capture_access_log(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Captured events of the proxy log read as a stream."""
    output, checkpoint = _work(spark, "stream-capture", work)
    J.capture_stream(spark, T.table_path(folder, "access_log"), output, checkpoint)
    return spark.read.schema(CAPTURED).parquet(output).select(
        "event_id", "ts", "seq", "host", "ip", "set_cookie", "uniq", "second_visit"
    )


def stream_validate_event_lines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Wire lines validated as they arrive, with rejected lines quarantined."""
    output, checkpoint = _work(spark, "stream-validate", work)
    J.validate_stream(spark, T.table_path(folder, "ingest_lines"), output, checkpoint)
    results = J.read_batches(
        spark, os.path.join(output, "results"), "delivery_id bigint, line_no int, is_valid boolean, reason string, batch int"
    )
    return results.select("delivery_id", "line_no", "is_valid", "reason")


def stream_dedupe_events(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Lines kept by streaming replay protection: each event id once, however late or often resent."""
    output, checkpoint = _work(spark, "stream-dedupe", work)
    J.dedupe_stream(spark, T.table_path(folder, "ingest_lines"), T.page_hits(spark, folder), output, checkpoint)
    return J.read_kept(spark, output)


def stream_stitch(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stored views with visitors revised by stored confirmations and those arriving on the stream."""
    store, checkpoint = _work(spark, "stream-stitch", work)
    J.stitch_stream(spark, T.table_path(folder, "ingest_lines"), store, checkpoint)
    confirmations = T.confirmations(spark, folder).unionByName(S.read_confirmations(spark, store))
    return with_visitor(T.page_hits(spark, folder), confirmations).select("seq", "set_cookie", "uniq", "visitor")


def stream_daily_visitors(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Daily weighted visitors per type, kept current while the fact table streams in."""
    output, checkpoint = _work(spark, "stream-daily", work)
    J.daily_visitors_stream(spark, T.table_path(folder, "page_hits"), output, checkpoint)
    return J.read_daily_visitors(spark, output, T.confirmations(spark, folder))


def stream_top_paths(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Top browser paths with Others, maintained while views stream in."""
    output, checkpoint = _work(spark, "stream-top-paths", work)
    J.top_paths_stream(spark, T.table_path(folder, "page_hits"), output, checkpoint)
    return J.read_top_paths(spark, output)


# Delivered files taken into one micro-batch of the ingest.
FILES_PER_BATCH = 100


def stream_ingest_event_lines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Wire lines loaded continuously into a store; returns the store's hits with resolved visitors."""
    store, checkpoint = _work(spark, "stream-ingest", work)
    J.ingest_stream(spark, T.table_path(folder, "ingest_lines"), T.page_hits(spark, folder), store, checkpoint,
                    max_files_per_trigger=FILES_PER_BATCH)
    confirmations = T.confirmations(spark, folder).unionByName(S.read_confirmations(spark, store))
    return with_visitor(S.read_hits(spark, store), confirmations).withColumn(
        "date", F.col("date").cast("date")
    )
