"""Phrases whose words stand together more often than their parts suggest.

A phrase is counted only if the phrases that it consists of are frequent, so
lengths are counted one after the other:

1. Frequent words get ids by frequency, language by language. Ranks of two words
   that follow each other are a cell of a large matrix, which is cut into tiles of
   TILE x TILE cells. A task counts a tile that many pairs fall into in a dense
   array, addressed by rank, and all others as sorted coordinates.
2. Frequent pairs get ids by frequency in turn, and a pair with the word after it
   is a cell of the next matrix.

At most HEAD ids are sent to the tasks (8 MB of keys), whatever the vocabulary.
Rarer words and phrases keep their 64-bit keys as coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.hashing import BASE, LOWER, SPACE, mixed, run_hashes, text_blocks, words
from trafficlens.llm.storage import stored

UPPER_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BREAKS = ".,;:!?\n\x0b\x0c\r"
TILE_BITS = 10
HEAD = 1 << (2 * TILE_BITS)
DENSE = 1 << (2 * TILE_BITS - 4)
AT_ONCE = 1 << 21

BREAK = np.zeros(256, bool)
BREAK[list(BREAKS.encode())] = True


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, uses) of every word of `docs(lang, text)`."""
    found = docs.select("lang", F.explode(F.split("text", f"[ \t{BREAKS}]+")).alias("word")).where("word <> ''")
    found = found.groupBy("lang", "word").agg(F.count("*").alias("uses"))
    phrase = F.translate("word", UPPER_LETTERS, UPPER_LETTERS.lower()).alias("phrase")
    return found.groupBy("lang", phrase).agg(F.sum("uses").alias("uses"))


def _language_keys(langs: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    coded = langs.dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(lang.as_py()) for lang in coded.dictionary], np.uint64)
    return known[coded.indices.to_numpy()]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of what `left` and `right` make together."""
    return mixed(left * np.uint64(BASE) + right)


def _keyed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros(batch.num_rows, np.uint64)
        for row, data, offsets in text_blocks(batch.column("phrase")):
            keys[row : row + len(offsets) - 1] = run_hashes(data, offsets[:-1], offsets[1:])
        keys = _joined(_language_keys(batch.column("lang")), keys)
        yield batch.append_column("key", pa.array(keys.view(np.int64)))


def _keyed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield batch.append_column("key", pa.array(_joined(left, right).view(np.int64)))


class Ranks:
    """The most frequent phrases of one length by rank."""

    def __init__(self, phrases: DataFrame, head: int):
        """phrases: (lang, uses, key); those with the most uses are taken, `head` at most."""
        sizes = phrases.groupBy(F.floor(F.log2("uses")).alias("size")).count().collect()
        least, taken = 0, 0
        for size, count in sorted(sizes, reverse=True):
            taken += count
            if taken > head:
                least = 1 << (size + 1)
                break
        ordered = phrases.where(F.col("uses") >= least).orderBy("lang", F.desc("uses"), "key").select("key")
        self.all = not least
        self.keys = ordered.toArrow()["key"].to_numpy().view(np.uint64)
        self._index()

    def _index(self):
        """Sort the keys, and note where those with the same upper bits start: one or two, as a rule."""
        self.order = np.argsort(self.keys)
        self.sorted = self.keys[self.order]
        bits = len(self.keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.sorted >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each key, -1 if it has none."""
        found = np.full(len(keys), -1)
        upper = (keys >> self.shift).astype(np.int64)
        at, end = self.starts[upper], self.starts[upper + 1]
        open_ = np.flatnonzero(at < end)
        at, end = at[open_], end[open_]
        while len(open_):
            same = self.sorted[at] == keys[open_]
            found[open_[same]] = self.order[at[same]]
            more = ~same & (at + 1 < end)
            open_, at, end = open_[more], at[more] + 1, end[more]
        return found


def _cells(left: np.ndarray, right: np.ndarray, rows: Ranks, columns: Ranks) -> Iterator[tuple[np.ndarray, ...]]:
    """(left, right, count) of distinct pairs of keys."""
    i, j = rows.of(left), columns.of(right)
    ranked = (i >= 0) & (j >= 0)
    rare = ~ranked
    if rare.any():
        _, at, counts = np.unique(_joined(left[rare], right[rare]), return_index=True, return_counts=True)
        yield left[rare][at], right[rare][at], counts
    i, j, within = i[ranked], j[ranked], (1 << TILE_BITS) - 1
    tiles = (i >> TILE_BITS) << TILE_BITS | j >> TILE_BITS
    filled = np.bincount(tiles, minlength=HEAD)
    for tile in np.flatnonzero(filled >= DENSE):
        own = tiles == tile
        counts = np.bincount((i[own] & within) << TILE_BITS | j[own] & within, minlength=HEAD)
        cell = np.flatnonzero(counts)
        row, column = tile >> TILE_BITS << TILE_BITS, (tile & within) << TILE_BITS
        yield rows.keys[row + (cell >> TILE_BITS)], columns.keys[column + (cell & within)], counts[cell]
    sparse = filled[tiles] < DENSE
    cell, counts = np.unique(i[sparse] << (2 * TILE_BITS) | j[sparse], return_counts=True)
    yield rows.keys[cell >> (2 * TILE_BITS)], columns.keys[cell & (HEAD - 1)], counts


def _pairs(batch: pa.RecordBatch, size: int, units: Ranks, single: Ranks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of each phrase of `size` words and of the word after it, if frequent parts allow them to be."""
    langs = _language_keys(batch.column("lang"))
    for row, data, offsets in text_blocks(batch.column("text")):
        data = LOWER[data]
        starts, ends, rows = words(data, offsets, SPACE | BREAK)
        if len(starts) <= size:
            continue
        word = _joined(langs[row + rows], run_hashes(data, starts, ends))
        piece = np.cumsum(BREAK[data])[starts]
        phrase = word
        for length in range(1, size):
            phrase = _joined(phrase[:-1], word[length:])
        within = (rows[size:] == rows[:-size]) & (piece[size:] == piece[:-size])
        if units.all:  # a phrase without rank isn't frequent
            frequent = units.of(phrase) >= 0
            within &= frequent[:-1] & frequent[1:]
        if single.all:
            within &= single.of(word)[size:] >= 0
        yield phrase[:-1][within], word[size:][within]


def _longer(docs: DataFrame, size: int, units: DataFrame, single: DataFrame, least: int, head: int) -> DataFrame:
    """(lang, phrase, uses, key) of frequent phrases of one word more than the `size` words of `units`."""
    ranks = Ranks(units, head)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, ranks if size == 1 else Ranks(single, head)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = shared.value
        held, held_size = [], 0

        def counted():
            for cells in _cells(*map(np.concatenate, zip(*held, strict=True)), rows, columns):
                arrays = [pa.array(values.view(np.int64)) for values in cells]
                yield pa.RecordBatch.from_arrays(arrays, ["left", "right", "uses"])

        for batch in batches:
            for pairs in _pairs(batch, size, rows, columns):
                held.append(pairs)
                held_size += len(pairs[0])
                if held_size >= AT_ONCE:
                    yield from counted()
                    held, held_size = [], 0
        if held:
            yield from counted()

    found = docs.mapInArrow(count, "left bigint, right bigint, uses bigint")
    found = found.groupBy("left", "right").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least)
    found = found.mapInArrow(_keyed_pairs, "left bigint, right bigint, uses bigint, key bigint")
    first = units.select("lang", F.col("phrase").alias("first"), F.col("key").alias("left"))
    last = single.select(F.col("phrase").alias("last"), F.col("key").alias("right"))
    named = found.join(first, "left").join(last, "right")
    return stored(named.select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), "uses", "key"), "phrases")


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, head: int = HEAD) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases of 2 to `longest` words that occur `least` times.

    Letters A-Z count as a-z. Phrases don't reach over punctuation marks or line
    ends. All counts are per language; a null `lang` counts as `und`, a null text
    as empty. `a` counts the phrase and `n` all words. The phrase is cut into two
    parts, counted by `l` and `r`, where the score a * a / (l * r), in millionths,
    is lowest, the first such place on ties. A phrase is left out if a longer one
    contains it in at least `absorbed` percent of its uses. Repeated rows count
    each; other columns are ignored. `head` bounds the ids sent to each task.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every = stored(word_counts(docs), "words")
    frequent = every.where(F.col("uses") >= least)
    single = stored(frequent.mapInArrow(_keyed_words, "lang string, phrase string, uses bigint, key bigint"), "frequent-words")
    levels = [single]
    for size in range(1, longest):
        levels.append(_longer(docs, size, levels[-1], single, least, head))

    counts, longer = levels[0], levels[1]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    for level in levels[2:]:
        longer = longer.unionByName(level)
    uses = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("uses").alias(name))
    size = F.size(F.split("phrase", " "))
    cut = longer.select("lang", "phrase", F.col("uses").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.withColumns({"first": _part(1, F.col("k")), "rest": _part(F.col("k") + 1, size)})
    cut = cut.join(uses("first", "l"), ["lang", "first"]).join(uses("rest", "r"), ["lang", "rest"])
    exact = "cast({} as decimal(16, 0))"
    score = F.expr(f"{exact.format('a')} * {exact.format('a')} * 1000000 div ({exact.format('l')} * {exact.format('r')})")
    scored = cut.withColumn("score", score.cast("bigint")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    inner = F.expr(
        "flatten(transform(sequence(2, greatest(2, size(split(phrase, ' ')) - 1)), "
        "s -> transform(sequence(1, size(split(phrase, ' ')) - s + 1), i -> array_join(slice(split(phrase, ' '), i, s), ' '))))"
    )
    outer = longer.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "uses")
    outer = outer.groupBy("lang", "phrase").agg(F.max("uses").alias("outer"))
    own = scored.join(outer, ["lang", "phrase"], "left").where(F.col("outer").isNull() | (100 * F.col("outer") < absorbed * F.col("a")))
    total = every.groupBy("lang").agg(F.sum("uses").alias("n"))
    return own.join(total, "lang").select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def top_collocations(spark, folder: str, most: int = 2000) -> DataFrame:
    """Each language's `most` best collocations in the whole documents table, ranked."""
    found = collocations(spark.read.parquet(f"{folder}/documents.parquet"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
