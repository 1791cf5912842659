"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

Every term of a text votes with its weight on each bit of the fingerprint: for a one where
its own hash has one, else against. Texts that share most of their terms so share most of
their bits. For the search, the bits are cut into blocks, and each of several tables is keyed
by another choice of them. Two fingerprints that differ in at most ``radius`` bits agree in
all blocks but ``radius``, so they meet in at least one table, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrays import blocks, mix, shingles, word_hashes
from fundlens.llm.common import stored

BITS = 256         # a multiple of 64; more bits tell moderately similar texts apart better
TERM_WORDS = 2     # a term is so many neighbouring words
RADIUS = 7
BLOCKS = 9         # more blocks mean longer keys, so fewer candidates, but more tables
_TERMS_AT_ONCE = 1 << 13
_STEP = np.uint64(0x9E3779B97F4A7C15)


def sim_hashes(column: pa.Array, bits: int = BITS, term_words: int = TERM_WORDS) -> np.ndarray:
    """The fingerprint of every text, one row of ``bits / 64`` signed integers each.

    A term that occurs n times weighs 1 + ln n. A text without words has only zero bits.
    """
    terms, rows = shingles(*word_hashes(column), term_words)
    order = np.lexsort((terms, rows))
    terms, rows = terms[order], rows[order]
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])][:len(terms)])
    weights = (1 + np.log(np.diff(np.r_[new, len(terms)]))).astype(np.float32)
    terms, rows = terms[new], rows[new]
    salts = np.arange(1, bits // 64 + 1, dtype=np.uint64) * _STEP
    ends = np.searchsorted(rows, np.arange(len(column) + 1))
    out = np.zeros((len(column), bits // 8), np.uint8)
    for row in range(len(column)):
        votes = np.zeros(bits, np.float64)
        for at in range(ends[row], ends[row + 1], _TERMS_AT_ONCE):
            part = slice(at, min(at + _TERMS_AT_ONCE, ends[row + 1]))
            ones = np.unpackbits(mix(terms[part, None] + salts).view(np.uint8), axis=1)
            votes += 2 * (weights[part] @ ones.astype(np.float32)) - weights[part].sum()
        out[row] = np.packbits(votes > 1e-3)  # ties count as zeros, whatever the rounding
    return out.view(np.int64)


def add_fingerprints(docs: DataFrame, columns: dict[str, str], bits: int = BITS,
                     term_words: int = TERM_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each text column, ``array<long>``.

    ``columns`` maps text columns to the names of their fingerprints; columns of those names
    are replaced. A null or blank text has only zero bits, equal texts have equal
    fingerprints, and rows are neither merged nor dropped.
    """
    rest = [c for c in docs.columns if c not in columns.values()]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, next(iter(columns))):
            arrays = [batch.column(c) for c in rest]
            for text in columns:
                values = sim_hashes(batch.column(text), bits, term_words)
                ends = np.arange(len(batch) + 1, dtype=np.int32) * (bits // 64)
                arrays.append(pa.ListArray.from_arrays(ends, values.ravel()))
            yield pa.record_batch(arrays, [*rest, *columns.values()])

    kept = docs.select(rest)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
                       + [f"`{name}` array<long>" for name in columns.values()])
    return kept.mapInArrow(fingerprints, schema)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                       lambda total, x: total + x)


def likeness(a: Column, b: Column, bits: int = BITS) -> Column:
    """The share of equal bits: 1 for equal texts, near 0.5 for unrelated ones."""
    return 1 - distance(a, b) / F.lit(float(bits))


def block_masks(bits: int, n_blocks: int) -> list[list[int]]:
    """Per block of neighbouring bits, its mask on each 64-bit part of a fingerprint."""
    cuts = [bits * k // n_blocks for k in range(n_blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [[signed(m >> 64 * k & (1 << 64) - 1) for k in range(bits // 64)] for m in masks]


def table_keys(fingerprint: Column, bits: int, radius: int, n_blocks: int) -> Column:
    """One key per table: the hash of all blocks but ``radius``, each time other ones."""
    masks = block_masks(bits, n_blocks)
    keys = []
    for number, chosen in enumerate(combinations(range(n_blocks), n_blocks - radius)):
        mask = [sum(masks[b][k] for b in chosen) for k in range(bits // 64)]
        keys.append(F.xxhash64(F.lit(number), *[
            F.get(fingerprint, F.lit(k)).bitwiseAND(F.lit(m).cast("long"))
            for k, m in enumerate(mask) if m]))
    return F.array(*keys)


def find_within(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS,
                n_blocks: int = BLOCKS, bits: int = BITS) -> DataFrame:
    """``query, fingerprint, bits_apart`` for every fingerprint of the column ``fingerprint``
    of ``fingerprints`` that differs from one of ``queries`` in at most ``radius`` bits.

    Each pair of different values comes once, however many rows share them; a join on the
    fingerprint gives the rows. An equal fingerprint counts as found. Null fingerprints
    match nothing. ``n_blocks`` must exceed ``radius``.
    """
    if not 0 <= radius < n_blocks:
        raise ValueError("n_blocks must exceed radius")

    def keyed(df: DataFrame, name: str) -> DataFrame:
        distinct = stored(df.where("fingerprint IS NOT NULL").select(
            F.col("fingerprint").alias(name)).distinct())
        return distinct.select(name, F.explode(table_keys(F.col(name), bits, radius, n_blocks)).alias("key"))

    apart = distance(F.col("query"), F.col("fingerprint"))
    return keyed(queries, "query").join(keyed(fingerprints, "fingerprint"), "key").where(
        apart <= radius).select("query", "fingerprint", apart.alias("bits_apart")).distinct()
