"""Finding benchmark items inside documents.

A document leaks an item if one of its windows, as many words long as the item,
has a weighted similarity of at least 0.8 with it: the common over the combined
occurrences of five-word shingles, letters A-Z compared without case.

Windows and items get SimHash fingerprints. An index of fingerprint bytes leads
from a window to every item within 23 bits (8 bytes: one of them differs in at
most 2 bits), and the exact similarity decides. Expected distances at the
threshold are near 10 bits. Windows that share no shingle with any item can't
be similar and get no fingerprint.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from trafficlens.llm.hashing import LOWER, run_hashes, shingles, text_blocks, words

SHINGLE = 5
SIMILARITY = 0.8
BITS = 23
ITEMS_AT_ONCE = 10_000
NEAR_BYTES = [[v for v in range(256) if (v ^ b).bit_count() <= BITS // 8] for b in range(256)]


def _votes(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' votes for each of 64 bits."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(2 * bits.astype(np.int8) - 1, axis=0, out=sums[1:])
    return sums


def _prints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little")


class ItemIndex:
    """Items of one shingle size: their shingles, and their fingerprints by length and byte."""

    def __init__(self, size: int, items: list[tuple[int, int, np.ndarray]]):
        """items: (item_id, words, shingle hashes)."""
        self.size = size
        self.items = [(item, Counter(h.tolist())) for item, _, h in items]
        every = np.concatenate([h for *_, h in items])
        owner = np.repeat([n for _, n, _ in items], [len(h) for *_, h in items])
        pairs = np.unique(np.rec.fromarrays([every, owner], names="hash,length"))
        self.hashes, self.lengths = np.array(pairs.hash), np.array(pairs.length)
        self.common = np.zeros(1 << 20, bool)
        self.common[self.hashes >> np.uint64(44)] = True
        self.prints = np.stack([_prints(_votes(h)[-1:])[0] for *_, h in items])
        self.near: dict[int, list[dict[int, list[int]]]] = {}
        for at, (_, length, _) in enumerate(items):
            tables = self.near.setdefault(length, [defaultdict(list) for _ in range(8)])
            for table, byte in zip(tables, self.prints[at], strict=True):
                for value in NEAR_BYTES[byte]:
                    table[value].append(at)

    def leaks(self, hashes: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """(item_id, similarity, first word) of the best window per item.

        hashes: all shingles of one text; hits: places of those that items have.
        """
        votes = _votes(hashes)
        low, high = (np.searchsorted(self.hashes, hashes[hits], side) for side in ("left", "right"))
        starts = defaultdict(set)
        for place, a, b in zip(hits.tolist(), low.tolist(), high.tolist(), strict=True):
            for length in self.lengths[a:b].tolist():
                span = min(length - self.size + 1, len(hashes))
                starts[length].update(range(max(0, place - span + 1), min(place, len(hashes) - span) + 1))
        best: dict[tuple[bool, int], tuple[float, int]] = {}
        for length, found in starts.items():
            span = min(length - self.size + 1, len(hashes))
            begins = np.array(sorted(found))
            prints = _prints(votes[begins + span] - votes[begins])
            for begin, print_ in zip(begins.tolist(), prints, strict=True):
                near = {at for table, byte in zip(self.near[length], print_.tolist(), strict=True) for at in table.get(byte, ())}
                near = [at for at in near if np.bitwise_count(self.prints[at] ^ print_).sum() <= BITS]
                if near:
                    window = Counter(hashes[begin : begin + span].tolist())
                for at in near:
                    item, own = self.items[at]
                    key = (item is None, at if item is None else item)
                    both = (window & own).total()
                    similarity = both / (span + own.total() - both)
                    if similarity >= SIMILARITY and similarity > best.get(key, (0,))[0]:
                        best[key] = similarity, begin
        return ((None if unnamed else item, *found) for (unnamed, item), found in sorted(best.items()))


def _indexes(items: list) -> list[ItemIndex]:
    """One index per shingle size; items of fewer than SHINGLE words are one shingle as a whole."""
    by_size = defaultdict(list)
    for item, text in items:
        data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
        starts, ends, rows = words(data, np.array([0, len(data)]))
        if len(starts):
            size = min(SHINGLE, len(starts))
            by_size[size].append((item, len(starts), shingles(run_hashes(data, starts, ends), rows, size)[0]))
    return [ItemIndex(size, found) for size, found in by_size.items()]


def _item_blocks(benchmark: DataFrame) -> Iterator[list[ItemIndex]]:
    """Indexes of at most ITEMS_AT_ONCE items, which bounds what is broadcast (about 50 MB)."""
    rows = benchmark.select("item_id", "text").distinct().toLocalIterator()
    while some := list(islice(rows, ITEMS_AT_ONCE)):
        yield _indexes([tuple(r) for r in some])


def _found(texts: pa.Array, indexes: list[ItemIndex]) -> Iterator[tuple[int, int, float, int]]:
    """(row, item_id, similarity, first word) of every leak in `texts`."""
    for row, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, rows = words(data, offsets)
        hashed = run_hashes(data, starts, ends)
        for index in indexes:
            hashes, first = shingles(hashed, rows, index.size)
            hits = np.flatnonzero(index.common[hashes >> np.uint64(44)])
            place = np.searchsorted(index.hashes, hashes[hits])
            hits = hits[index.hashes[np.minimum(place, len(index.hashes) - 1)] == hashes[hits]]
            owners = rows[first]
            for text in np.unique(owners[hits]):
                low, high = np.searchsorted(owners, (text, text + 1))
                own = hits[np.searchsorted(hits, low) : np.searchsorted(hits, high)]
                yield from ((row + int(text), *leak) for leak in index.leaks(hashes[low:high], own - low))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) of each document and item it leaks.

    The window reported is the most similar one. Null texts and items without
    words leak nothing; repeated rows of `docs` are reported each; items that
    share an item_id count as variants of one, and items without an item_id are
    reported each, with a null. A benchmark of any size is
    searched in blocks of bounded size, each in one pass over `docs`.
    """
    names = ["doc_id", "item_id", "similarity", "first_word"]
    kind, item = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {kind}, item_id {item}, similarity double, first_word bigint"
    types = [to_arrow_type(benchmark.schema["item_id"].dataType), pa.float64(), pa.int64()]
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_found(batch.column("text"), shared.value))
                ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                rest = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types, 1)]
                if rows:
                    yield pa.RecordBatch.from_arrays([ids, *rest], names)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that leak no benchmark item, unchanged."""
    for block in _item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[r[0] for r in _found(batch.column("text"), shared.value)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every benchmark item that the documents table leaks, by document."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
