"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each shingle sends arrivals of a Poisson process, whose rate is its weight, to the
registers of the document's signature; a register keeps the earliest. Two signatures
agree in a register with the probability Jaccard similarity of the documents. Signatures
are cut into bands, documents that share a band are compared by their exact shingle sets,
and connected documents form a class.

Equal texts are merged first. Then every text is compared with the text that comes first in
most of its band buckets, which links nearly all of a group of copies at once. Texts that
share a small bucket but no class yet are then all compared. In large buckets they first
meet a few partners, among them the text with the most neighbours, for as long as that
leaves at most half of them apart. What is still apart then is compared in full, in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrays import blocks, mix, shingles, word_hashes
from fundlens.llm.common import stored, table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 5
STARS = 3          # partners that each text still apart meets in a round
SMALL_BUCKET = 64  # members up to which texts still apart are all compared at once
BLOCK_SHINGLES = 100_000  # shingles on either side of a block of comparisons
COLUMNS = 4096     # shingles counted at once within a block


def weighted_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their rows, and how often each occurs there."""
    found, rows = shingles(*word_hashes(column), size)
    if not len(found):
        return found, rows, np.zeros(0, np.int64)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])])
    return found[new], rows[new], np.diff(np.r_[new, len(found)])


def prob_min_hash(items: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int,
                  size: int) -> np.ndarray:
    """ProbMinHash signatures, ``n_rows`` by ``size``: the item that arrived first in each
    register. An item stops sending once its next arrival is later than all registers of
    its row. Rows without items have zeros."""
    first = np.full(n_rows * size, np.inf)
    winner = np.zeros(n_rows * size, np.uint64)
    time = np.zeros(len(items))
    sent, burst = 0, 1
    while len(items):
        number = np.arange(sent, sent + burst, dtype=np.uint64)
        draw = mix(items[:, None] + (number + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
        wait = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
        arrival = time[:, None] + np.cumsum(wait, axis=1) / weights[:, None]
        register = rows[:, None] * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        latest = first.reshape(n_rows, size).max(axis=1)
        early = arrival < latest[rows][:, None]
        at, when = register[early], arrival[early]
        np.minimum.at(first, at, when)
        won = first[at] == when
        winner[at[won]] = np.broadcast_to(items[:, None], early.shape)[early][won]
        time = arrival[:, -1]
        active = time < first.reshape(n_rows, size).max(axis=1)[rows]
        items, rows, weights, time = items[active], rows[active], weights[active], time[active]
        sent, burst = sent + burst, min(burst * 8, 256)
    return winner.reshape(n_rows, size)


def sketch(docs: DataFrame, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    """``doc_id``, a digest of the text and the hashes of the signature's bands; a text
    without words has no bands."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in blocks(batches):
            items, rows, weights = weighted_shingles(batch.column("text"), shingle_words)
            winners = prob_min_hash(items, rows, weights.astype(float), len(batch),
                                    bands * band_rows).reshape(len(batch), bands, band_rows)
            keys = np.broadcast_to(salt, (len(batch), bands)).copy()
            for k in range(band_rows):
                keys = mix(keys * np.uint64(5) + winners[:, :, k])
            filled = np.bincount(rows, minlength=len(batch)) > 0
            ends = np.r_[0, np.cumsum(filled * bands)].astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, keys[filled].ravel().view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("digest"), lists],
                                  ["doc_id", "digest", "bands"])

    texts = docs.select(F.col("doc_id").cast("long"), "text",
                        F.unhex(F.sha1(F.col("text").cast("binary"))).alias("digest"))
    return texts.mapInArrow(signed, "doc_id long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the set of its shingle hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            items, rows, _ = weighted_shingles(batch.column("text"), shingle_words)
            ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(batch)))].astype(np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, items.view(np.int64))],
                ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sets, "doc_id long, shingles array<long>")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``): the smallest node that it is
    connected to. Labels spread to neighbours and then jump to their own label's label."""
    both = stored(edges.union(edges.select("b", "a")).distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.min("a")).alias("root")))
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        spread = roots.join(near, roots.node == near.a).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = stored(spread.join(above, F.col("root") == F.col("up")).select(
            "node", "old", F.least("root", "top").alias("root")))
        roots = jumped.select("node", "root")
        if jumped.where("old != root").isEmpty():
            return roots


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` (``a, b``) whose shingle sets have at least that Jaccard similarity."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    size_a, size_b = F.size("a_set"), F.size("b_set")
    return both.where(F.least(size_a, size_b) >= similarity * F.greatest(size_a, size_b)).where(
        shared >= similarity * (size_a + size_b - shared))


def _merge(roots: DataFrame, similar: DataFrame) -> tuple[DataFrame, bool]:
    """``roots`` after joining the classes of similar texts, and whether there were any."""
    links = stored(similar.select(F.col("own").alias("a"), F.col("root").alias("b")).distinct())
    if links.isEmpty():
        return roots, False
    merged = components(links).select(F.col("node").alias("old"), F.col("root").alias("new"))
    return stored(roots.join(merged, roots.root == merged.old, "left").select(
        "id", F.coalesce("new", "root").alias("root"))), True


def _still_apart(buckets: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """The members of all buckets that hold more than one class, with their classes, the
    bucket's size ``n``, its most frequent class ``main`` and ``stars``: members that are
    partners for all. The first star is the one with the most neighbours, which the original
    of many edited copies has; the others are drawn anew each turn."""
    members = buckets.join(roots, "id")
    star = lambda k: F.min(F.struct(
        F.lit(k).alias("draw"), (F.xxhash64("id", F.lit(turn * STARS + k)) if k else -F.col("near"))
        .alias("rank"), "id", "root"))
    apart = stored(members.groupBy("bucket").agg(
        F.array(*[star(k) for k in range(STARS)]).alias("stars"), F.count("*").alias("n"),
        F.mode("root", True).alias("main"),
        F.min("root").alias("low"), F.max("root").alias("high")).where("low < high"))
    return stored(members.join(apart.select("bucket", "n", "main", "stars"), "bucket"))


def _drawn(members: DataFrame) -> DataFrame:
    """Each text of ``members`` with the stars that most of its buckets drew, one for each
    draw, as far as they are of another class."""
    others = F.filter("stars", lambda star: star.root != F.col("root"))
    drawn = members.select("id", F.col("root").alias("own"), F.explode(others).alias("star")).groupBy(
        "id", "own", "star.draw").agg(F.mode("star", True).alias("star"))
    return drawn.select(F.col("id").alias("a"), "own", F.col("star.id").alias("b"),
                        "star.root").distinct()


def _all_apart(members: DataFrame) -> DataFrame:
    """All pairs of ``members`` that share a bucket but no class."""
    left = members.select("bucket", F.col("id").alias("a"), F.col("root").alias("own"))
    right = members.select("bucket", F.col("id").alias("b"), "root")
    return left.join(right, "bucket").where("own < root").select("a", "own", "b", "root")


def _similar_classes(left: pa.Table, right: pa.Table, similarity: float) -> pa.RecordBatch:
    """``own, root``: different classes of which ``left`` and ``right`` hold similar texts."""
    def side(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sets = rows.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        return (rows.column("root").to_numpy(), sizes, sets.flatten().to_numpy(),
                np.repeat(np.arange(len(rows)), sizes))

    (own, size_a, items_a, rows_a), (root, size_b, items_b, rows_b) = side(left), side(right)
    common = np.intersect1d(items_a, items_b)
    shared = np.zeros((len(own), len(root)), np.float32)
    for at in range(0, len(common), COLUMNS):
        part = common[at:at + COLUMNS]
        held = []
        for items, rows, n in ((items_a, rows_a, len(own)), (items_b, rows_b, len(root))):
            column = np.minimum(np.searchsorted(part, items), len(part) - 1)
            there = part[column] == items
            held.append(np.zeros((n, len(part)), np.float32))
            held[-1][rows[there], column[there]] = 1
        shared += held[0] @ held[1].T
    a, b = np.nonzero((own[:, None] != root) & (
        shared >= similarity * (size_a[:, None] + size_b - shared.astype(float))))
    links = np.unique(np.stack([own[a], root[b]], axis=1), axis=0)
    return pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["own", "root"])


def _compare_all(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``own, root`` for all similar texts of ``members`` that share a bucket but no class.

    Members outside their bucket's main class meet all others. Both sides are dealt into
    parts of about ``BLOCK_SHINGLES``, and each two parts are compared in a group of their own.
    """
    sized = stored(members.select("bucket", "id", "root", (F.col("root") != F.col("main")).alias("minor"))
                   .join(sets.select(F.col("doc_id").alias("id"), F.size("shingles").alias("size")), "id"))
    parts = lambda size: F.ceil(F.coalesce(F.sum(size), F.lit(0)) / BLOCK_SHINGLES).cast("int")
    dealt = stored(sized.groupBy("bucket").agg(
        parts(F.when(F.col("minor"), F.col("size"))).alias("lefts"), parts(F.col("size")).alias("rights")))
    placed = sized.join(dealt, "bucket")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = placed.where("minor").select("bucket", "id", "root", F.lit(True).alias("is_left"),
                                        part("lefts").alias("i"), every("rights").alias("j"))
    right = placed.select("bucket", "id", "root", F.lit(False).alias("is_left"),
                          every("lefts").alias("i"), part("rights").alias("j"))

    def compare(rows: pa.Table) -> pa.Table:
        is_left = rows.column("is_left")
        return pa.Table.from_batches([_similar_classes(
            rows.filter(is_left), rows.filter(pc.invert(is_left)), similarity)])

    return left.union(right).join(sets.withColumnRenamed("doc_id", "id"), "id").groupBy(
        "bucket", "i", "j").applyInArrow(compare, "own long, root long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY,
                           shingle_words: int = SHINGLE_WORDS, bands: int = BANDS,
                           band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``).

    ``class_id`` is the smallest ``doc_id`` of the documents it is linked to, directly or
    through others. Equal texts are always linked, empty ones too; a null text is a class
    of its own. A text of fewer words than a shingle has one shingle of all its words.
    """
    sketched = stored(sketch(docs, shingle_words, bands, band_rows))
    texts = stored(sketched.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    placed = texts.select("id", F.explode("bands").alias("bucket"))
    shared = stored(placed.groupBy("bucket").agg(
        F.min("id").alias("star"), F.count("*").alias("n")).where("n > 1"))
    buckets = stored(placed.join(shared, "bucket"))

    # First, every text meets the one that comes first in most of its buckets.
    nearest = stored(buckets.groupBy("id").agg(
        F.mode(F.when(F.col("star") != F.col("id"), F.col("star")), True).alias("star")))
    sets = stored(shingle_sets(docs.select("doc_id", "text").join(
        nearest.select(F.col("id").alias("doc_id")), "doc_id"), shingle_words)
        .dropDuplicates(["doc_id"]))
    roots = nearest.select("id", F.col("id").alias("root"))
    pairs = nearest.where("star IS NOT NULL").select(
        F.col("id").alias("a"), F.col("id").alias("own"),
        F.col("star").alias("b"), F.col("star").alias("root"))
    roots, _ = _merge(roots, _similar(pairs, sets, similarity))

    # Then small buckets are compared in full, and in large ones all that are still apart
    # meet a few partners, as long as that links most of them.
    near = buckets.groupBy("id").agg(F.sum("n").alias("near"))
    members = _still_apart(buckets.select("id", "bucket").join(near, "id"), roots, 0)
    large = members.where(F.col("n") > SMALL_BUCKET)
    pairs = _all_apart(members.where(F.col("n") <= SMALL_BUCKET)).union(_drawn(large)).distinct()
    before = large.where("root != main").count()
    roots, _ = _merge(roots, _similar(pairs, sets, similarity))
    turn = 1
    while before:
        large = _still_apart(large.select("id", "bucket", "near"), roots, turn)
        apart = large.where("root != main").count()
        if not apart:
            break
        if 2 * apart > before:
            roots, _ = _merge(roots, _compare_all(large, sets, similarity))
            break
        roots, _ = _merge(roots, _similar(_drawn(large), sets, similarity))
        before, turn = apart, turn + 1
    classes = texts.join(roots, "id", "left").select(
        F.col("digest").alias("text_digest"), F.coalesce("root", "id").alias("class_id"))
    return sketched.join(classes, F.col("digest") == F.col("text_digest"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents").select("doc_id", "text"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of every class: the one with the smallest ``doc_id``."""
    spare = near_duplicate_classes(docs, **settings).where("doc_id != class_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
