"""Texts as numpy arrays: bytes, words and hashes of whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text handled at once; a longer text makes a block of its own
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, one text after another, and where each text starts,
    with the end as last entry. A null text is empty. Nothing is copied per text."""
    column = column.cast(pa.large_binary())
    starts = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    if not len(column) or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``most`` bytes, so that
    memory follows the longest text and not the number of rows in a batch."""
    for batch in batches:
        ends = utf8(batch.column(column))[1][1:]
        at = 0
        while at < len(batch):
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        x = np.full(n, base, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(max(BLOCK_BYTES * 2, 1 << int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text column, and the row it stands in."""
    data, texts = utf8(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = ~inside
    last[1:] &= inside[:-1]
    last[0] = False
    # A word also starts and ends where one text meets the next.
    joints = texts[1:-1]
    joints = np.unique(joints[(joints > 0) & (joints < len(data))])
    joints = joints[inside[joints] & inside[joints - 1]]
    first[joints] = last[joints] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    rows = np.searchsorted(texts, starts, "right") - 1
    return SpanHasher(data)(starts, ends), rows


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and their rows. A row with fewer
    words has one shingle of all its words."""
    n = len(hashes)
    if not n:
        return hashes, rows
    begin = np.searchsorted(rows, rows, "left")
    end = np.searchsorted(rows, rows, "right")
    keep = np.flatnonzero((np.arange(n) + size <= end) | (np.arange(n) == begin))
    out = np.zeros(len(keep), np.uint64)
    for k in range(size):
        at = keep + k
        there = at < end[keep]
        out = np.where(there, mix(out * np.uint64(3) + hashes[np.minimum(at, n - 1)]), out)
    return out, rows[keep]
