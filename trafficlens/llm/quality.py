"""Choosing documents that resemble a labelled target, by importance resampling.

Two generative models are compared: hashed byte n-grams of the target (labelled
good documents) and of the raw corpus. A document's importance is the mean log
ratio of its n-grams' probabilities, times a fixed length, so that long and
short texts compete alike. Gumbel noise turns a top-k choice on importance into
sampling without replacement in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.hashing import text_blocks
from trafficlens.llm.storage import stored

GRAM = 4
BUCKET_BITS = 18
LENGTH = 200
LABELLED_MOST = 50_000


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each run of GRAM bytes, and how many such runs start before each offset."""
    h = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        h = (h << np.uint32(8)) | data[i : i + len(h)]
    h = (h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    sizes = np.maximum(np.diff(offsets) - GRAM + 1, 0)
    whole = np.zeros(len(h) + 1, np.int32)
    np.add.at(whole, offsets[:-1][sizes > 0], 1)
    np.add.at(whole, (offsets[:-1] + sizes)[sizes > 0], -1)
    return h[np.cumsum(whole[:-1]) > 0], np.r_[0, np.cumsum(sizes)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, raw, target) counts of the task's n-grams."""
    raw, target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        chosen = batch.column("target").to_numpy(zero_copy_only=False)
        for row, data, offsets in text_blocks(batch.column("text")):
            grams, ends = _grams(data, offsets)
            raw += np.bincount(grams, minlength=len(raw))
            good = np.repeat(chosen[row : row + len(offsets) - 1], np.diff(ends))
            target += np.bincount(grams[good], minlength=len(raw))
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, raw[used], target[used])], ["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Log of target over raw probability of each n-gram bucket.

    The raw model counts every text of `docs`, the target model those whose
    doc_id is in `target_ids`, which must be small enough to broadcast.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(target_ids.withColumn("target", F.lit(True))), "doc_id", "left")
    marked = marked.select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = marked.mapInArrow(_counts, "bucket bigint, raw bigint, target bigint")
    found = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    both = np.ones((2, 1 << BUCKET_BITS))
    for side, name in zip(both, ("target", "raw"), strict=True):
        side[found["bucket"].to_numpy()] += found[name].to_numpy()
    target, raw = np.log(both / both.sum(axis=1, keepdims=True))
    return target - raw


def with_importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """`docs` with `importance`; texts without n-grams get 0."""
    table = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))
    docs = docs.drop("importance")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = np.zeros(batch.num_rows)
            for row, data, offsets in text_blocks(batch.column("text")):
                grams, ends = _grams(data, offsets)
                sums = np.r_[0, np.cumsum(table.value[grams], dtype=np.float64)]
                count = np.diff(ends)
                means[row : row + len(count)] = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(count, 1)
            yield batch.append_column("importance", pa.array(LENGTH * means))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(weigh, f"{kinds}, importance double")


def _kth_largest(keys: DataFrame, k: int, few: int = 100_000) -> float:
    """The k-th largest `key`, found by counting in ever narrower ranges."""
    low, high, count = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    while count > few and low < high:
        width = (high - low) / 1000
        if low + width == low:
            break
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(999))
        inside = keys.where(F.col("key").between(low, high)).groupBy(place.alias("place"))
        found = inside.agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        for part in sorted(found, key=lambda r: -r.place):
            if k <= part.n:
                break
            k -= part.n
        if (low, high) == (part.low, part.high):
            break
        low, high, count = part.low, part.high, part.n
    if low == high or count > few:
        return low
    some = keys.where(F.col("key").between(low, high)).toArrow()["key"].to_numpy()
    return float(np.sort(some)[-k])


def resampled(docs: DataFrame, target_ids: DataFrame, share: float) -> DataFrame:
    """The `share` of `docs` chosen by importance plus Gumbel noise, with both as columns.

    The noise depends on doc_id and text alone, so a repeated task makes the
    same choice. Equal keys at the boundary, such as those of repeated rows,
    all stay. A null text counts as empty and has importance 0.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)
    weighed = with_importance(docs.drop("key"), log_ratios(docs, target_ids))
    weighed = weighed.withColumn("key", F.col("importance") - F.log(-F.log(uniform)))
    keys = stored(weighed.select("key"), "sampling-keys")
    k = round(share * keys.count())
    return weighed.where(F.col("key") >= (_kth_largest(keys, k) if k else float("inf")))


def good_documents(docs: DataFrame, labels: DataFrame, labelled_most: int = LABELLED_MOST) -> DataFrame:
    """The documents of `docs` that resemble those labelled good, with `importance` and `key`.

    As many stay, in proportion, as `labels(doc_id, quality)` calls good. The
    target model learns from at most `labelled_most` good labels, chosen by
    hash. Without any label every row stays.
    """
    known = labels.where("doc_id is not null and quality is not null")
    share = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    target = known.where("quality = 1").select("doc_id").distinct()
    target = stored(target.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_most), "good-labels")
    return resampled(docs, target, 1.0 if share is None else share)


def quality_sample(spark, folder: str) -> DataFrame:
    """(doc_id, importance, key) of the documents that resemble those labelled good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return good_documents(docs, labels).select("doc_id", "importance", "key")
