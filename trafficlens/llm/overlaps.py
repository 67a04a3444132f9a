"""Documents whose sets of word shingles have a high Jaccard similarity, by an exact join.

Two sets with at least `percent` percent of their union in common share almost all
of their shingles. So of each set, in one order for all, only as many are looked
at as may be missing from the other set, plus one or two.

1. Documents with equal sets are one set from here on.
2. Shingles are ordered by how often they occur, rare ones first, so that a
   passage that many texts share is looked at last. Counts are kept in CELLS
   cells by hash; several shingles may share one, which only affects speed.
3. An inverted list per shingle names the sets that have it among their first.
   Small sets are compared if they share one of their pairs of listed shingles,
   large ones with all sets in their lists. The size at which a set counts as
   large is where enumerating pairs starts to cost more rows than scanning lists.
4. Within a list, sets are first compared with a single one, the likely original
   of the others. What is linked then needs no comparison among itself, so a group
   of very many similar texts takes about one comparison each. All other pairs
   are compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.hashing import LOWER, mixed, run_hashes, shingles, text_blocks, words
from trafficlens.llm.storage import stored

CELL_BITS = 20
CELLS = 1 << CELL_BITS
SLICE = 1 << 14
SEEN = 1 << 18
SCANS = 3


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _shingled(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, shingle hashes, their rows) of blocks of texts; short texts are one shingle."""
    for row, data, offsets in text_blocks(texts):
        data = LOWER[data]
        starts, ends, rows = words(data, offsets)
        hashed = run_hashes(data, starts, ends)
        found, first = shingles(hashed, rows, size)
        found, owners = [found], [rows[first]]
        lengths = np.bincount(rows, minlength=len(offsets) - 1)
        for length in range(1, size):
            short = lengths[rows] == length
            if short.any():
                whole, first = shingles(hashed[short], rows[short], length)
                found.append(whole)
                owners.append(rows[short][first])
        yield row, len(offsets) - 1, np.concatenate(found), np.concatenate(owners)


def _uses(docs: DataFrame, size: int) -> np.ndarray:
    """Occurrences of shingles by cell: CELLS counts, whatever the size of `docs`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for *_, found, _ in _shingled(batch.column("text"), size):
                np.add.at(cells, _cell(found), 1)
        slices = pa.FixedSizeListArray.from_arrays(pa.array(cells), SLICE).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS // SLICE)), slices], ["slice", "uses"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, uses in zip(batch.column("slice").to_pylist(), batch.column("uses"), strict=True):
                sums[at] = sums.get(at, 0) + uses.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(list(sums.values()))], ["slice", "uses"])

    schema, total = "slice bigint, uses array<bigint>", np.zeros((CELLS // SLICE, SLICE), np.int64)
    added = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).toArrow()
    for at, uses in zip(added["slice"].to_pylist(), added["uses"], strict=True):
        total[at] = uses.values.to_numpy()
    return total.ravel()


def _missing(size, percent: int):
    """How many shingles of a set of `size` may be missing from a similar one."""
    return size * (100 - percent) // 100


def _distinct(found: np.ndarray, owners: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's shingles once, by `order` and hash."""
    places = np.lexsort((found, *order, owners))
    found, owners = found[places], owners[places]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], owners[new]


def _set_ids(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per set, whatever the order of its shingles."""
    sums, ends = np.r_[np.uint64(0), np.cumsum(mixed(found + np.uint64(1)))], np.cumsum(sizes)
    return mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _members(docs: DataFrame, size: int) -> DataFrame:
    """`docs(doc_id, text_id, text)` as (doc_id, text_id, set_id, n_shingles)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, count, found, owners in _shingled(batch.column("text"), size):
                found, owners = _distinct(found, owners)
                sizes, some = np.bincount(owners, minlength=count), batch.slice(row, count)
                arrays = [some.column("doc_id"), some.column("text_id"), pa.array(_set_ids(found, sizes)), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text_id", "set_id", "n_shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_id bigint, set_id bigint, n_shingles bigint"
    return stored(docs.mapInArrow(sets, schema), "shingle-sets")


def _rarest(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(shingle, set_id, n, at) of the first shingles of each set, the rarest at place 0.

    A set that the task met lately is left out, so one with very many copies has few rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_uses(docs, size))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SEEN, np.int64)
        for batch in batches:
            for _, count, found, owners in _shingled(batch.column("text"), size):
                found, owners = _distinct(found, owners, shared.value[_cell(found)])
                sizes = np.bincount(owners, minlength=count)
                ids, at = _set_ids(found, sizes), np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                new = np.zeros(count, bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= (seen[ids & (SEEN - 1)] != ids) | (ids == 0)
                seen[ids & (SEEN - 1)] = ids
                taken = at < np.repeat(np.where(new, _missing(sizes, percent) + 2, 0), sizes)
                owners = owners[taken]
                arrays = [found[taken].view(np.int64), ids[owners], sizes[owners].astype(np.int32), at[taken].astype(np.int32)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["shingle", "set_id", "n", "at"])

    return docs.select("text").mapInArrow(rarest, "shingle bigint, set_id bigint, n int, at int")


def _entries(lists: DataFrame, percent: int) -> DataFrame:
    """(key, set_id, n, rest, large): what sets have to share to be compared.

    `rest` bounds the shingles that a set can have in common with another one if
    `key` is the first thing that they share.
    """
    missing = F.floor(F.col("n") * (100 - percent) / 100).cast("int")
    own = Window.partitionBy("shingle")
    lists = lists.withColumns(
        {"length": F.count("*").over(own), "low": F.min("set_id").over(own), "high": F.max("set_id").over(own), "largest": F.max("n").over(own)}
    )
    lists = lists.where("low < high").drop("low", "high").dropDuplicates(["shingle", "set_id"])
    lists = stored(lists, "inverted-lists")

    # Rows by size, in steps of a tenth: pairs that a set's shingles make, or entries that are
    # compared, at most SCANS times each however long their list is.
    step = F.floor(F.log(1.1, "n")).alias("step")
    costs = lists.groupBy(step).agg(F.sum((missing + 1) / 2), F.sum(F.least("length", F.lit(SCANS))), F.max("n")).orderBy("step").collect()
    totals = [sum(pairs for _, pairs, *_ in costs[:i]) + sum(scans for *_, scans, _ in costs[i:]) for i in range(len(costs) + 1)]
    small = max((n for *_, n in costs[: int(np.argmin(totals))]), default=0)

    order = "sort_array(collect_list(struct(at, shingle)))"
    own = lists.where(F.col("n") <= small).groupBy("set_id", "n").agg(F.expr(order).alias("own"))
    pairs = F.expr(
        "flatten(transform(own, (x, i) -> transform(slice(own, i + 2, size(own)), "
        "y -> struct(xxhash64(x.shingle, y.shingle) as key, n - y.at + 1 as rest))))"
    )
    pairs = own.select("set_id", "n", F.explode(pairs).alias("pair")).select("pair.key", "set_id", "n", "pair.rest")
    scanned = lists.where((F.col("at") <= missing) & (F.col("largest") > small))
    scanned = scanned.select(F.col("shingle").alias("key"), "set_id", "n", (F.col("n") - F.col("at")).alias("rest"))
    # A pair of small sets that meets in a list has met before, unless it isn't similar.
    return stored(pairs.withColumn("large", F.lit(True)).unionByName(scanned.withColumn("large", F.col("n") > small)), "set-keys")


def _may_match(a: str, b: str, percent: int) -> Column:
    common = F.least(F.col(f"{a}.rest"), F.col(f"{b}.rest"))
    return (F.col(f"{a}.large") | F.col(f"{b}.large")) & ((100 + percent) * common >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n")))


def _compared(size: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                some, sets = batch.slice(at, 64), []
                for texts in (some.column("own"), some.column("other")):
                    blocks = [(found, owners + row) for row, _, found, owners in _shingled(texts, size)]
                    sets.append(_distinct(*map(np.concatenate, zip(*blocks, strict=True))))
                found, owners = map(np.concatenate, zip(*sets, strict=True))
                union = np.bincount(_distinct(found, owners)[1], minlength=some.num_rows)
                common = np.bincount(owners, minlength=some.num_rows) - union
                yield some.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    return compare


def _similar(pairs: DataFrame, docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of `pairs(a, b)` whose whole sets are similar, read from one document per set."""
    pairs = stored(pairs, "set-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    one = members.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_id")).alias("one"))
    same = docs["doc_id"].eqNullSafe(F.col("one.doc_id")) & (docs["text_id"] == F.col("one.text_id"))
    texts = docs.join(one, same).select("set_id", "text").dropDuplicates(["set_id"])
    own, other = (texts.select(F.col("set_id").alias(side), F.col("text").alias(name)) for side, name in (("a", "own"), ("b", "other")))
    return stored(pairs.join(own, "a").join(other, "b").mapInArrow(_compared(size, percent), "a bigint, b bigint"), "set-links")


def _pairs(a: str, b: str, rows: DataFrame) -> DataFrame:
    low, high = (choose(F.col(f"{a}.set_id"), F.col(f"{b}.set_id")) for choose in (F.least, F.greatest))
    return rows.select(low.alias("a"), high.alias("b")).distinct()


def _open(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """`entries` with their `component`, for keys whose sets aren't all linked yet."""
    known = entries.join(groups, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    key = Window.partitionBy("key")
    known = known.withColumns({"lowest": F.min("component").over(key), "highest": F.max("component").over(key)})
    return stored(known.where("lowest < highest").select(*entries.columns, "component"), "open-keys")


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs(doc_id, text, ...)`.

    A document's set holds the distinct runs of `size` words, letters A-Z as a-z; a
    shorter text is one run as a whole. Documents are linked if `percent` percent (more
    than 50) of the union of their sets is common to both; `component_id` is the smallest doc_id
    reachable over links, the row's own included. Null and word-less texts have no
    shingles and are linked with nothing. Repeated rows stay and share a component;
    a null doc_id stays null. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    members = _members(docs, size)
    filled = members.where("n_shingles > 0")
    entries = _entries(_rarest(docs, size, percent), percent)

    # In each list, the set with the fewest rare shingles of its own is likely to be what others were copied from.
    fields = F.struct((F.col("n") - F.col("rest")).alias("own"), "set_id", "n", "rest", "large")
    led = entries.select(fields.alias("one"), F.min(fields).over(Window.partitionBy("key")).alias("lead"))
    led = led.where((F.col("one.set_id") != F.col("lead.set_id")) & _may_match("one", "lead", percent))
    links = _similar(_pairs("one", "lead", led), docs, members, size, percent)

    open_ = _open(entries, connected_components(links))
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    apart = open_.alias("x").join(open_.alias("y"), apart & _may_match("x", "y", percent))
    groups = connected_components(links.unionByName(_similar(_pairs("x", "y", apart), docs, members, size, percent)))

    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(groups, F.col("set_id") == F.col("node"), "left")
    first = first.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    named = first.join(first.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    found = members.join(named.select("set_id", "component_id"), "set_id", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"))


def document_overlaps(spark, folder: str) -> DataFrame:
    """Groups of similar texts in the whole documents table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
