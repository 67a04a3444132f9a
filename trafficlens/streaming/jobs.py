"""Streaming jobs.

Each job runs a query until its source is drained (``availableNow``) or, with
``trigger_seconds``, keeps running on a processing-time trigger. Results land
in ``output`` under folders keyed by batch id, which the readers below combine, or
in a fact store, which knows the batches it holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import capture as CAP
from trafficlens.operators import enrich as E
from trafficlens.operators.breakdowns import top_with_others
from trafficlens.operators.identity import dedupe_events, visitors_seen
from trafficlens.operators.visitors import daily_visitors
from trafficlens.sources import store as S
from trafficlens.sources import wire
from trafficlens.streaming.sources import read_stream

# Order in which delivered lines arrived.
ARRIVAL_ORDER = ["received_at", "delivery_id", "line_no"]
# Micro-batches between two merges of the store's small files.
COMPACT_EVERY = 20
# State store for the unbounded keyed state of the streaming aggregations.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _run(stream_writer, trigger_seconds: int | None):
    if trigger_seconds:
        return stream_writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch={batch_id}")


def _write_batch(df: DataFrame, base: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to its own folder; a retried batch replaces them."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_folder(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema_ddl: str, before: int | None = None) -> DataFrame:
    """All rows written by earlier batches (or none yet), optionally only batches before ``before``."""
    if not S.has_table(spark, base):
        return spark.createDataFrame([], schema_ddl)
    # The declared schema lets batches that wrote no rows read as empty.
    df = spark.read.schema(schema_ddl).option("basePath", base).parquet(base)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


# --- capture -----------------------------------------------------------------


def capture_stream(spark: SparkSession, log_path: str, output: str, checkpoint: str, trigger_seconds=None,
                   max_files_per_trigger: int | None = None):
    """Capture events continuously from a proxy log landing folder into a Parquet sink."""
    stream = read_stream(spark, log_path, "access_log", max_files_per_trigger)
    events = CAP.capture_events(stream)
    writer = events.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), trigger_seconds)


# --- validation ----------------------------------------------------------------


def validate_stream(spark: SparkSession, lines_path: str, output: str, checkpoint: str, trigger_seconds=None,
                    max_files_per_trigger: int | None = None):
    """Validate wire lines as they arrive; results and rejected lines (quarantine) per batch."""
    stream = read_stream(spark, lines_path, "ingest_lines", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = wire.check_lines(batch).persist()
        try:
            _write_batch(checked.select("delivery_id", "line_no", "is_valid", "reason"),
                         os.path.join(output, "results"), batch_id)
            _write_batch(checked.where(~F.col("is_valid")).select("delivery_id", "line_no", "body", "reason"),
                         os.path.join(output, "quarantine"), batch_id)
        finally:
            checked.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _run(writer, trigger_seconds)


# --- replay protection and loading ---------------------------------------------


def _know(spark: SparkSession, store: str, hits: DataFrame) -> None:
    """Enter the ids of a fact table outside the store into the store's index, once."""
    if not S.is_committed(spark, store, "known", 0):
        S.append(spark, store, ("known", 0), event_ids=S.event_ids(hits))


def dedupe_stream(spark: SparkSession, lines_path: str, hits: DataFrame, output: str, checkpoint: str,
                  trigger_seconds=None, max_files_per_trigger: int | None = None):
    """Keep each event id once, however late or often it is resent.

    Each batch drops ids already stored in ``hits`` or kept by an earlier batch,
    then the first line per id within the batch wins. An index in ``output`` holds
    these ids by hash, so a batch opens only the buckets that its own ids fall into.
    """
    stream = read_stream(spark, lines_path, "ingest_lines", max_files_per_trigger)
    _know(spark, output, hits)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if S.is_committed(spark, output, "dedupe", batch_id):
            return
        events = wire.read_event_lines(batch).select(*ARRIVAL_ORDER, "event_id").persist()
        try:
            kept = dedupe_events(events, S.ids_like(spark, output, events), ARRIVAL_ORDER)
            _write_batch(kept.select("delivery_id", "line_no", "event_id"), os.path.join(output, "kept"), batch_id)
            kept = spark.read.schema("event_id string").parquet(batch_folder(os.path.join(output, "kept"), batch_id))
            S.append(spark, output, ("dedupe", batch_id), event_ids=S.event_ids(kept))
        finally:
            events.unpersist()
        _compact_at_times(spark, output, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _run(writer, trigger_seconds)


def read_kept(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, os.path.join(output, "kept"), "delivery_id bigint, line_no int, event_id string, batch int").select(
        "delivery_id", "line_no", "event_id"
    )


def _compact_at_times(spark: SparkSession, store: str, batch_id: int) -> None:
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        S.compact(spark, store)


def _confirmations(events: DataFrame) -> DataFrame:
    return events.where(F.col("second_visit") & (F.col("uniq") != "")).select(F.col("uniq").alias("cookie"), "seq")


def ingest_stream(spark: SparkSession, lines_path: str, hits: DataFrame, store: str, checkpoint: str,
                  trigger_seconds=None, max_files_per_trigger: int | None = None):
    """Load wire lines continuously into the store in bounded micro-batches.

    Per batch: rejected lines go to quarantine; confirmations of valid lines
    (replays included) are appended; events not yet stored (in ``hits`` or by an
    earlier batch) are enriched and appended by day. All of a batch becomes visible
    at once. Every COMPACT_EVERY batches, small files are merged.
    """
    stream = read_stream(spark, lines_path, "ingest_lines", max_files_per_trigger)
    _know(spark, store, hits)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if S.is_committed(spark, store, "ingest", batch_id):
            return
        checked = wire.check_lines(batch).persist()
        try:
            events = wire.with_arrival_seq(wire.decode_events(checked))
            fresh = dedupe_events(events, S.ids_like(spark, store, events), ARRIVAL_ORDER)
            S.append(spark, store, ("ingest", batch_id), quarantine=checked.where(~F.col("is_valid")),
                     confirmations=_confirmations(events), hits=E.to_hits(fresh, now_col="received_at"))
        finally:
            checked.unpersist()
        _compact_at_times(spark, store, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _run(writer, trigger_seconds)


def stitch_stream(spark: SparkSession, lines_path: str, store: str, checkpoint: str, trigger_seconds=None,
                  max_files_per_trigger: int | None = None):
    """Append each batch's cookie confirmations to the store; stitching applies them on read."""
    stream = read_stream(spark, lines_path, "ingest_lines", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = wire.with_arrival_seq(wire.read_event_lines(batch))
        S.append(spark, store, ("stitch", batch_id), confirmations=_confirmations(events))
        _compact_at_times(spark, store, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _run(writer, trigger_seconds)


# --- continuously maintained reports --------------------------------------------


def daily_visitors_stream(spark: SparkSession, hits_path: str, output: str, checkpoint: str, trigger_seconds=None,
                          max_files_per_trigger: int | None = None):
    """Keep the largest ``mult`` per type, date, offered cookie and stored id; late rows revise old dates.

    The state has no watermark, so it is kept in the RocksDB state store. Each
    trigger appends the updated maxima; ``read_daily_visitors`` resolves visitors
    and sums them, so a confirmation counts however late it arrives.
    """
    _use_rocksdb(spark)
    stream = read_stream(spark, hits_path, "page_hits", max_files_per_trigger)
    maxima = stream.groupBy("type", "date", "set_cookie", "uniq").agg(F.max("mult").alias("mult"))
    base = os.path.join(output, "maxima")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, base, batch_id)

    writer = maxima.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _run(writer, trigger_seconds)


def read_daily_visitors(spark: SparkSession, output: str, confirmations: DataFrame) -> DataFrame:
    maxima = read_batches(spark, os.path.join(output, "maxima"),
                           "type string, date date, set_cookie string, uniq string, mult int, batch int")
    return daily_visitors(visitors_seen(maxima, confirmations, ["type", "date"]))


def top_paths_stream(spark: SparkSession, hits_path: str, output: str, checkpoint: str, trigger_seconds=None,
                     max_files_per_trigger: int | None = None):
    """Keep running browser view counts per path; each trigger appends the counts that changed."""
    _use_rocksdb(spark)
    stream = read_stream(spark, hits_path, "page_hits", max_files_per_trigger)
    counts = (
        stream.where((F.col("type") == "browser") & F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    base = os.path.join(output, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, base, batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _run(writer, trigger_seconds)


def read_top_paths(spark: SparkSession, output: str, n: int = 10) -> DataFrame:
    """The current top paths: the latest running count per path is its largest."""
    counts = read_batches(spark, os.path.join(output, "counts"), "path string, count bigint, batch int")
    latest = counts.groupBy(F.col("path").alias("value")).agg(F.max("count").alias("count"))
    return top_with_others(latest, n)
