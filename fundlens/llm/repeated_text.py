"""Remove text that stands word for word elsewhere in the corpus, down to the byte.

Every string of ``length`` bytes that also starts earlier is removed. Such strings are
found by sorting, as in a suffix array, but no task holds the whole corpus:

1. In each window of ``length`` bytes the short string with the smallest hash is its
   anchor. Equal windows have equal anchors at the same place, so only passages around
   the same anchor need to be compared. Neighbouring windows mostly share one. The bytes
   on the anchor's longer side within the window are part of its key, so that a common
   phrase in varied surroundings does not bring all of them together.
2. Passages whose anchor occurs once are done. Of equal passages, all but the first are
   repeats.
3. Different passages around one anchor are lined up on it and sorted column by column
   from the right: each round inserts one symbol of every passage and updates the order
   and the common prefixes of neighbours, as in column-wise construction of the
   Burrows-Wheeler transform of a collection. Neighbours with ``length`` bytes in common
   are equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrays import BLOCK_BYTES, SpanHasher, blocks, utf8
from fundlens.llm.common import stored, table

LENGTH = 100        # bytes of a repeated string
ANCHOR_BYTES = 24
SORTED_AT_ONCE = 20_000  # passages lined up together, more if one anchor has more


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring numbers."""
    step = 1
    while step * 2 <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:len(x) - (width - step)], x[width - step:]) if width > step else x


def passages(data: np.ndarray, texts: np.ndarray, length: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: the text they stand in, where the
    first starts, how many there are, how far on the anchor is, and hashes of the anchor
    with its longer side and of the run's bytes."""
    side = (length - anchor) // 2  # every window has as many bytes before or after its anchor
    found = []
    ends = np.repeat(texts[1:], np.diff(texts))
    place_bits = np.uint64((BLOCK_BYTES + length).bit_length())
    for begin in range(0, len(data) - length + 1, BLOCK_BYTES):
        part = data[begin:begin + BLOCK_BYTES + length - 1]
        spans = SpanHasher(part)
        at = np.arange(len(part) - anchor + 1)
        hashes = spans(at, at + anchor)
        # The place in the low bits makes the first of equal anchors win.
        ranked = (hashes >> place_bits << place_bits) | at.astype(np.uint64)
        best = (_smallest(ranked, length - anchor + 1)
                & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
        start = np.arange(len(best))
        inside = start + begin + length <= ends[begin:begin + len(best)]
        best[~inside] = -1
        before = best - start >= side
        edge = np.flatnonzero(np.r_[True, (best[1:] != best[:-1]) | (before[1:] != before[:-1]), True])
        first, last = edge[:-1], edge[1:]
        first, last = first[best[first] >= 0], last[best[first] >= 0]
        row = np.searchsorted(texts, first + begin, "right") - 1
        left, place = before[first], best[first]
        keys = spans(place - side * left, place + anchor + side * ~left) ^ left.astype(np.uint64)
        found.append({"row": row, "start": first + begin - texts[row], "windows": last - first,
                      "shift": best[first] - first, "anchor": keys,
                      "passage": spans(first, last + length - 1)})
    names = ("row", "start", "windows", "shift", "anchor", "passage")
    return {n: np.concatenate([f[n] for f in found]) if found else np.zeros(0, np.int64) for n in names}


def later_windows(lines: list[bytes], shifts: np.ndarray, windows: np.ndarray, order: np.ndarray,
                  length: int, reach: int) -> np.ndarray:
    """Which windows of the passages also stand in an earlier one: a matrix of passages by
    columns, True where such a window starts. ``order`` ranks the passages from the first
    on; column ``reach`` is where the anchors are lined up."""
    n, columns = len(lines), reach + length + 1
    flat = np.frombuffer(b"".join(lines), np.uint8)
    sizes = np.fromiter(map(len, lines), np.int64, n)
    begins = reach - shifts
    row = np.repeat(np.arange(n), sizes)
    symbols = np.zeros((columns, n), np.uint8)
    symbols[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[row], row] = flat
    later = np.zeros((columns, n), bool)
    sorted_, common = np.arange(n), np.zeros(n + 1, np.int64)
    for column in range(columns - 1, -1, -1):
        own = symbols[column][sorted_]
        moved = np.argsort(own, kind="stable")
        own = own[moved]
        # Two neighbours that start alike share one symbol more than all between them did.
        alike = np.flatnonzero(own[1:] == own[:-1]) + 1
        grown = np.zeros(n + 1, np.int64)
        if len(alike):
            ranges = np.stack([moved[alike - 1] + 1, moved[alike] + 1], axis=1).ravel()
            grown[alike] = np.minimum.reduceat(common, ranges)[::2] + 1
        sorted_, common = sorted_[moved], grown
        starts_here = (begins <= column) & (column < begins + windows)
        if column <= reach and starts_here.any():
            group = np.flatnonzero(common[:n] < length)  # where a new string begins
            ranks = np.where(starts_here, order, n)[sorted_]
            first = np.repeat(np.minimum.reduceat(ranks, group), np.diff(np.r_[group, n]))
            later[column][sorted_] = (ranks > first) & (ranks < n)
    return later.T


def _compare(rows: pa.Table, length: int, reach: int) -> pa.RecordBatch:
    """Byte ranges of the passages in ``rows`` that an earlier passage also has."""
    get = lambda name: rows.column(name).to_numpy()
    docs, starts, shifts, windows = get("doc_id"), get("start"), get("shift"), get("windows")
    order = np.empty(len(docs), np.int64)
    order[np.lexsort((starts + shifts, docs))] = np.arange(len(docs))
    later = later_windows(rows.column("bytes").to_pylist(), shifts, windows, order, length, reach)
    edges = np.diff(np.pad(later, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    _, last = np.nonzero(edges == -1)
    base = starts[row] - (reach - shifts[row])
    return pa.record_batch([pa.array(docs[row]), pa.array(base + first),
                            pa.array(base + last + length - 1)], ["doc_id", "from", "to"])


def repeated_ranges(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """``doc_id, from, to``: byte ranges that cover every string of ``length`` bytes that
    also starts earlier, in a document with a smaller ``doc_id`` or further up in the same
    one. Ranges may overlap. ``docs`` has ``doc_id, text``; rows without an id take no part."""
    reach = length - anchor

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            got = passages(*utf8(batch.column("text")), length, anchor)
            ids = batch.column("doc_id").to_numpy()[got.pop("row").astype(np.int64)]
            yield pa.record_batch([pa.array(ids, pa.int64()), *[
                pa.array(v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int64))
                for v in got.values()]], ["doc_id", *got])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SORTED_AT_ONCE:
                rows = pa.Table.from_batches(waiting)
                keys = rows.column("anchor").to_numpy()
                whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
                if whole:
                    yield _compare(rows.slice(0, whole), length, reach)
                waiting = rows.slice(whole).to_batches()
        if sum(map(len, waiting)):
            yield _compare(pa.Table.from_batches(waiting), length, reach)

    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = docs.mapInArrow(cut, "doc_id long, start long, windows long, shift long, anchor long, "
                                 "passage long")
    again = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    shared = stored(found.join(again.select("anchor"), "anchor"))
    firsts = stored(shared.groupBy("anchor", "passage").agg(
        F.min(F.struct("doc_id", "start", "windows", "shift")).alias("first"),
        F.count("*").alias("times")))
    end = F.col("start") + F.col("windows") + (length - 1)
    copies = shared.join(firsts.where("times > 1"), ["anchor", "passage"]).where(
        "doc_id != first.doc_id OR start != first.start").select(
        "doc_id", F.col("start").alias("from"), end.alias("to"))
    varied = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    compared = firsts.join(varied, "anchor").select("anchor", "first.*").join(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id")
    lines = compared.select("anchor", "doc_id", "start", "windows", "shift", F.expr(
        f"substring(text, int(start + 1), int(windows + {length - 1}))").alias("bytes"))
    later = lines.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "doc_id long, from long, to long")
    return copies.unionByName(later)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text without strings that also start earlier:
    ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Texts are taken as UTF-8 bytes, a null text as empty; ``kept`` are the remaining bytes,
    which may begin or end inside a character. ``n_spans`` counts the gaps. Rows that
    share an id must share their text. A document without an id stays whole.
    """
    ranges = repeated_ranges(docs, length).groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.sort_array(F.collect_set(F.struct("from", "to"))).alias("ranges"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            out = []
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())
            for doc_id, text, ranges in zip(ids, texts.to_pylist(), batch.column("ranges")):
                text, kept, at, spans, removed = text or b"", [], 0, 0, 0
                if ranges.is_valid:
                    starts, ends = (ranges.values.field(k).to_numpy() for k in (0, 1))
                    reached = np.maximum.accumulate(ends)
                    new = np.flatnonzero(np.r_[True, starts[1:] > reached[:-1]])
                    spans = len(new)
                    for a, b in zip(starts[new], reached[np.r_[new[1:], len(starts)] - 1]):
                        kept.append(text[at:a])
                        removed, at = removed + int(b - a), int(b)
                kept.append(text[at:])
                out.append((doc_id, len(text), removed, spans, b"".join(kept)))
            columns = list(zip(*out))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(
        ranges, F.col("doc_id") == F.col("cut_id"), "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
