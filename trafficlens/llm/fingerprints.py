"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

A fingerprint has one bit per majority vote of its shingles' hashes. Texts are
linked when their fingerprints differ in few bits, and linked texts form
groups. To find all links without comparing all fingerprints:

1. Each fingerprint enters one bucket per block of its bits. With one more
   block than the radius, two linked fingerprints agree on at least one block.
2. Within a bucket, fingerprints are sorted by Gray rank, which puts those that
   share bits side by side, and cut into nodes of bounded size. A node keeps the
   bits that all its members share.
3. Two nodes are compared only if their shared bits differ in no more than the
   radius; below them the same test prunes smaller runs, then fingerprints.

A bucket of any size is thus spread over many node pairs, and each batch of
pairs returns a spanning set of its links, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.storage import stored

SEED = 42
NODE = 256
LEAF = 16
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the text's word shingles, ASCII letters lower-cased; 0 if it has no word."""
    found = text.lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    count = max(1, len(found) - words + 1)
    votes = np.zeros(64, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    for at in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint long) of every row of `docs`; a null text counts as empty."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            made = (fingerprint(t.as_py() or b"", words) for t in texts)
            made = np.fromiter(made, np.uint64, len(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(prints, f"doc_id {kind}, fingerprint bigint")


def _gray_rank(bits):
    """Position of a bit pattern in Gray order: each bit is the parity of the bits above it."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _bucketed(prints: DataFrame, radius: int) -> DataFrame:
    """One row per fingerprint and block of bits: (bucket, fingerprint)."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = [
        F.xxhash64(F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low), F.lit(i))
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    return prints.select(F.explode(F.array(*blocks)).alias("bucket"), "fingerprint")


def _shared(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of `values`: which bits all its members share, and their pattern."""
    ones = np.bitwise_and.reduceat(values, starts)
    return ones | ~np.bitwise_or.reduceat(values, starts), ones


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted (bucket, fingerprint) rows into nodes of at most NODE members of one bucket."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column("bucket").to_numpy()
        prints = batch.column("fingerprint").to_numpy()
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        place = np.arange(len(bucket)) - np.repeat(first, np.diff(np.r_[first, len(bucket)]))
        starts = np.flatnonzero(place % NODE == 0)
        mask, pattern = _shared(prints, starts)
        members = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(prints)], pa.int32()), pa.array(prints))
        columns = [pa.array(bucket[starts]), pa.array(prints[starts]), pa.array(mask), pa.array(pattern), members]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "node", "mask", "pattern", "members"])


def _pairs(a, a_size, b, b_size) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of runs a[i].. x b[i].., in pieces of about PAIRS_AT_ONCE."""
    sizes = a_size * b_size
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS_AT_ONCE, sizes.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
    for low, high in zip(np.r_[0, cuts[:-1] + 1], cuts + 1, strict=False):
        some = slice(low, min(high, len(sizes)))
        run = np.repeat(np.arange(len(sizes))[some], sizes[some])
        at = np.arange(len(run)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
        yield a[run] + at // b_size[run], b[run] + at % b_size[run]


def _leaves(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Members of all nodes, and the start, size, mask and pattern of their runs of LEAF."""
    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    values, offsets = values[offsets[0] : offsets[-1]], offsets - offsets[0]
    sizes = np.diff(offsets)
    per_node = -(-sizes // LEAF)
    first_leaf = np.cumsum(per_node) - per_node
    within = np.arange(per_node.sum()) - np.repeat(first_leaf, per_node)
    starts = np.repeat(offsets[:-1], per_node) + LEAF * within
    ends = np.minimum(starts + LEAF, np.repeat(offsets[1:], per_node))
    return values, starts, ends - starts, *_shared(values, starts), first_leaf, per_node


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links a-b reduced to one link per member, to the smallest value of its group."""
    values, at = np.unique(np.r_[a, b], return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def _linker(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, a_at, a_size, a_mask, a_bits, a_leaf, a_leaves = _leaves(batch.column("left"))
            right, b_at, b_size, b_mask, b_bits, b_leaf, b_leaves = _leaves(batch.column("right"))
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for i, j in _pairs(a_leaf, a_leaves, b_leaf, b_leaves):
                near = np.bitwise_count((a_bits[i] ^ b_bits[j]) & a_mask[i] & b_mask[j]) <= radius
                i, j = i[near], j[near]
                for x, y in _pairs(a_at[i], a_size[i], b_at[j], b_size[j]):
                    x, y = left[x], right[y]
                    close = (np.bitwise_count(x ^ y) <= radius) & (x != y)
                    found.append(spanning_links(x[close], y[close]))
            a, b = spanning_links(*(np.concatenate(side) for side in zip(*found, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `radius` bits of each other."""
    buckets = _bucketed(prints, radius)
    gray = _gray_rank(F.col("fingerprint"))
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = buckets.withColumn("gray", gray).repartitionByRange(parts, "bucket", "gray")
    nodes = stored(
        placed.sortWithinPartitions("bucket", "gray")
        .select("bucket", "fingerprint")
        .mapInArrow(_nodes, "bucket bigint, node bigint, mask bigint, pattern bigint, members array<bigint>"),
        "index-nodes",
    )
    left, right = nodes.alias("l"), nodes.alias("r")
    differing = F.bit_count(
        F.col("l.pattern").bitwiseXOR(F.col("r.pattern")).bitwiseAND(F.col("l.mask")).bitwiseAND(F.col("r.mask"))
    )
    ahead = (F.col("l.node") < F.col("r.node")) | ((F.col("l.node") == F.col("r.node")) & (F.size("l.members") > 1))
    pairs = left.join(right, (F.col("l.bucket") == F.col("r.bucket")) & ahead & (differing <= radius))
    pairs = pairs.select(F.col("l.members").alias("left"), F.col("r.members").alias("right"))
    return pairs.mapInArrow(_linker(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs(doc_id, text, ...)`.

    `fingerprint` is 16 hexadecimal digits; `component_id` is the smallest
    doc_id reachable over links of at most `radius` differing bits, the row's
    own included. Null and word-less texts have fingerprint zero and are linked
    like any other. Repeated rows stay and share a component. A null doc_id
    stays null, and never names a component unless all its rows lack one.
    Other columns are ignored.
    """
    prints = stored(with_fingerprint(docs, words), "fingerprints")
    groups = connected_components(linked_fingerprints(prints.select("fingerprint").distinct(), radius))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    first = first.join(groups, F.col("fingerprint") == F.col("node"), "left")
    first = first.select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    named = first.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = first.join(named, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of `docs` whose doc_id is the smallest of their near-duplicate group.

    Rows that repeat a doc_id are one document and stay or go together, except
    that a row without doc_id always stays.
    """
    others = near_duplicates(docs, words, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
