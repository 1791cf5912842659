"""Remove passages of lines that other documents already hold.

Lines are grouped into chunks that don't overlap. A rolling hash over the hashes of two
neighbouring lines decides whether a chunk ends between them, so lines inserted before a
passage shift nothing. The longer the lines, the likelier a boundary: chunks hold some
``CHUNK_WORDS`` words however the text is broken into lines. Only hashes and positions are
exchanged to find chunks that occur again; the text of those is then compared byte by byte.
The first occurrence of every chunk stays, so nothing vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import WORD_CHARACTER, let, stored, table, words

CHUNK_WORDS = 16   # lines of so many words are chunks of their own; shorter ones are grouped
LONG_LINE = 50     # words from which a single repeated line goes


def chunk_bounds(lines: Column, chunk_words: int = CHUNK_WORDS,
                 long_line: int = LONG_LINE) -> Column:
    """The chunks of an array of lines, in order.

    Each has ``start`` and ``end`` (line numbers from 1), ``next`` (the start of the chunk
    after it, or 0), ``passage`` (two lines with words or more, or one long line) and
    ``hash``. Lines without a word belong to no chunk.
    """
    def chunks(filled: Column) -> Column:
        def ends_here(line: Column, i: Column) -> Column:
            after = F.get(filled, i + 1)
            rolling = F.pmod(F.xxhash64(line["hash"], after["hash"]), F.lit(chunk_words))
            return after.isNull() | (rolling < F.greatest(line["n"], after["n"]))

        ends = F.filter(F.transform(filled, lambda line, i: F.when(ends_here(line, i), i)),
                        lambda i: i.isNotNull())
        return let(ends, lambda last: F.transform(last, lambda end, k: let(
            F.coalesce(F.get(last, k - 1) + 1, F.lit(0)), lambda start: F.struct(
                F.get(filled, start)["at"].alias("start"),
                F.get(filled, end)["at"].alias("end"),
                F.coalesce(F.get(filled, end + 1)["at"], F.lit(0)).alias("next"),
                ((end > start) | (F.get(filled, end)["n"] >= long_line)).alias("passage"),
                F.xxhash64(F.transform(F.slice(filled, start + 1, end - start + 1),
                                       lambda line: line["hash"])).alias("hash")))))

    return let(F.filter(F.transform(lines, lambda line, i: F.struct(
        (i + 1).alias("at"), F.size(words(line)).alias("n"), F.xxhash64(line).alias("hash"))),
        lambda line: line["n"] > 0), chunks)


def repeated_ranges(copies: Column) -> Column:
    """``from`` and ``to`` of the lines to remove, given a document's repeated chunks in order.

    Neighbouring chunks are joined. A joined run goes if it holds a passage: a chunk that is
    one by itself, or two chunks that also stand side by side where they first occur.
    """
    beside = lambda a, b: F.coalesce(b["start"] == a["next"], F.lit(False))

    def passage(all_: Column, c: Column, i: Column) -> Column:
        after = F.get(all_, i + 1)
        return c["passage"] | (beside(c, after) & (
            after["first"]["doc"] == c["first"]["doc"]) & beside(c["first"], after["first"]))

    def ranges(all_: Column) -> Column:
        where = lambda test: F.filter(F.transform(all_, lambda c, i: F.when(test(c, i), i)),
                                      lambda i: i.isNotNull())
        starts = where(lambda c, i: (i == 0) | ~beside(F.get(all_, i - 1), c))
        ends = where(lambda c, i: ~beside(c, F.get(all_, i + 1)))
        holds = let(F.transform(all_, lambda c, i: F.coalesce(passage(all_, c, i), F.lit(False))),
                    lambda flags: F.zip_with(starts, ends, lambda s, e: F.struct(
                        F.get(all_, s)["start"].alias("from"), F.get(all_, e)["end"].alias("to"),
                        F.exists(F.slice(flags, s + 1, e - s + 1), lambda x: x).alias("goes"))))
        return F.filter(holds, lambda r: r["goes"])

    return let(copies, ranges)


def differing_hashes(pieces: DataFrame) -> list[int]:
    """Hashes in ``pieces`` (``hash``, ``piece``) that stand for more than one text.

    With 64-bit hashes some n * n / 2**65 of n chunks share one by chance: a few hundred of
    100 billion, so the list is short at any size.
    """
    return [r["hash"] for r in pieces.groupBy("hash").agg(
        F.min("piece").alias("a"), F.max("piece").alias("b")).where("a <> b").select("hash").collect()]


def remove_repeated_chunks(docs: DataFrame, **cutting) -> DataFrame:
    """``docs`` without the passages that occur earlier (smaller ``doc_id``, then earlier
    line), and with the long ``n_removed_lines``.

    A passage is a run of repeated chunks with two lines or more, or a line of ``long_line``
    words. Other columns stay; an own ``n_removed_lines`` is replaced. ``cutting`` takes
    ``chunk_words`` and ``long_line``. A null text stays null; documents without an id stay
    whole; equal rows count as one document and are cut alike. Chunks whose hashes agree but
    whose bytes differ stay, and so do blank lines outside a passage. An empty table stays so.
    """
    text_key = F.xxhash64("text")  # rows that share an id but not the text are told apart
    chunks = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.struct("doc_id", text_key.alias("text")).alias("doc"),
        F.explode(chunk_bounds(F.split("text", "\n"), **cutting)).alias("c")).select("doc", "c.*")
    repeated = stored(chunks.groupBy("hash").agg(
        F.count("*").alias("times"), F.min(F.struct("doc", "start", "next")).alias("first"))
        .where("times > 1").drop("times"))
    found = chunks.join(repeated, "hash").withColumn(
        "copy", F.struct("doc", "start") != F.struct("first.doc", "first.start"))
    lists = found.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct(
        "start", "end", "next", "passage", "hash", "copy", "first"))).alias("chunks"))
    marked = stored(docs.select(F.struct("*").alias("row"), F.struct(
        "doc_id", text_key.alias("text")).alias("doc")).join(lists, "doc", "left").drop("doc"))

    text = lambda: F.split("row.text", "\n")
    pieces = marked.where("chunks IS NOT NULL").select(F.explode(let(text(), lambda x: F.transform(
        "chunks", lambda c: F.struct(c["hash"].alias("hash"), F.array_join(F.filter(
            F.slice(x, c["start"], c["end"] - c["start"] + 1),
            lambda line: line.rlike(WORD_CHARACTER)), "\n").alias("piece"))))).alias("p")).select("p.*")
    differing = differing_hashes(pieces)

    copies = F.filter("chunks", lambda c: c["copy"] & ~c["hash"].isin(differing))
    cut = marked.withColumn("ranges", F.coalesce(repeated_ranges(copies), F.array()))
    # What stays stands before, between and after the removed ranges.
    rest = let(F.struct(text().alias("lines"), F.col("ranges")), lambda s: F.array_join(F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(s["ranges"])), lambda k: let(
            F.coalesce(F.get(s["ranges"], k - 1)["to"], F.lit(0)), lambda done: F.slice(
                s["lines"], done + 1, F.coalesce(F.get(s["ranges"], k)["from"] - 1,
                                                 F.size(s["lines"])) - done)))), "\n"))
    n_removed = F.aggregate("ranges", F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1)
    return cut.select(F.col("row").withField(
        "text", F.when(F.size("ranges") > 0, rest).otherwise(F.col("row.text"))).withField(
        "n_removed_lines", n_removed.cast("long")).alias("row")).select("row.*")


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document holds:
    ``doc_id, text, n_removed_lines``."""
    return remove_repeated_chunks(table(spark, data_dir, "documents").select("doc_id", "text"))


def drop_repeated_passages(docs: DataFrame, **cutting) -> DataFrame:
    """``docs`` without repeated passages and without documents of which nothing is left.

    Columns stay as they are, but ``n_chars`` is the new length where text was removed.
    Documents that had no words before stay.
    """
    cut = remove_repeated_chunks(docs, **cutting)
    changed = F.col("n_removed_lines") > 0
    cut = cut.where(~changed | F.col("text").rlike(WORD_CHARACTER))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return cut.select(docs.columns)
