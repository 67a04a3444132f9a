"""Hashes of words and character runs for whole Arrow batches at once.

Texts of a batch lie in one buffer, so numpy can hash all their words without
a Python step per word. A prefix sum of character times power gives the hash
of any run as a difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= size:
        size = 1 << size.bit_length()
        inverse = pow(BASE, -1, 1 << 64)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, inverse, np.uint64)])
    return _powers, _inverses


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about `limit` bytes; null counts as empty.

    Working block by block bounds the memory whatever the batch holds; a text
    longer than `limit` is a block of its own.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], (offsets[row : end + 1] - offsets[row]).astype(np.int64)
        row = end


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word: runs of bytes that aren't in `space`, ASCII white space at first, within one text."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~space[data]
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = solid[first]
    starts = np.flatnonzero(begins)
    ends = solid[:-1] & ~solid[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = solid[last]
    ends = np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each run."""
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingles(word_hashes: np.ndarray, word_rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of first word) of each run of `size` words within one text."""
    count = max(0, len(word_hashes) - size + 1)
    h = np.zeros(count, np.uint64)
    for i in range(size):
        h = h * np.uint64(BASE) + word_hashes[i : i + count]
    first = np.flatnonzero(word_rows[:count] == word_rows[size - 1 : size - 1 + count])
    return mixed(h[first]), first
