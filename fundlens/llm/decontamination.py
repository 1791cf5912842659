"""Find benchmark items quoted in documents, with a few edits allowed.

An item with a budget of k edits is cut into k + 1 pieces. If the item stands in a
document with at most k edits, at least one piece stands there unchanged (pigeonhole). All
pieces are looked up at once in one pass over each text, and every hit is checked with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrays import blocks
from fundlens.llm.common import table

ERROR_RATE = 0.05     # edits allowed per character of an item
ITEMS_AT_ONCE = 4000  # items searched for in one pass; their index takes some 40 MB


def plain(text: str) -> str:
    """Lower case with single spaces: case and line breaks don't count as edits."""
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` cut into ``budget + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def edit_distance(item: str, text: str, budget: int) -> int | None:
    """The fewest edits that turn ``item`` into some part of ``text``; None above
    ``budget``. One machine word, here a Python integer, holds a whole column of the
    dynamic programme."""
    n = len(item)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    ones, top = (1 << n) - 1, 1 << (n - 1)
    plus, minus, score, best = ones, 0, n, n
    for c in text:
        equal = places.get(c, 0)
        across = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(diagonal | plus) & ones, plus & diagonal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = (up << 1) & ones, (down << 1) & ones
        plus, minus = down | ~(across | up) & ones, up & across
    return best if best <= budget else None


class ItemIndex:
    """Finds a set of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(key, text, int(len(text) * error_rate))
                      for key, text in ((k, plain(t)) for k, t in items) if text]
        found = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, budget):
                found[piece].append((number, at))
        self.pieces = ahocorasick.Automaton()
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """The items that stand in ``text`` and their edit distances."""
        if not self.items:
            return {}
        text = plain(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, places) in self.pieces.iter(text):
            for number, at in places:
                starts[number].add(end + 1 - length - at)
        out: dict[int, int] = {}
        for number, begins in starts.items():
            key, item, budget = self.items[number]
            best, checked = None, None
            for start in sorted(begins):
                if text.startswith(item, max(start, 0)):
                    best = 0
                    break
                if checked is not None and start <= checked:
                    continue
                # One stretch also covers the starts up to a budget further on.
                window = text[max(0, start - budget):start + len(item) + 2 * budget]
                distance = edit_distance(item, window, budget)
                checked = start + budget
                if distance is not None and (best is None or distance < best):
                    best = distance
            if best is not None:
                out[key] = min(best, out.get(key, best))
        return out


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
               items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``docs`` with ``found``: the benchmark items that stand in ``text``, each with its
    edit distance, ``array<struct<item_id, distance>>``.

    ``items`` has ``item_id, text``. Case and white space don't count. Null or blank items
    and null texts match nothing; a column ``found`` that ``docs`` has is replaced. Items
    are taken in blocks, each with a pass over the texts, so that a long benchmark costs
    time and not memory.
    """
    out = docs.withColumn("found", F.array().cast("array<struct<item_id: long, distance: int>>"))

    def searcher(block: list[tuple[int, str]]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, error_rate)
            for batch in blocks(batches):
                old = batch.column("found").to_pylist()
                found = [was + [{"item_id": k, "distance": d}
                                for k, d in sorted(index.search(text or "").items())]
                         for was, text in zip(old, batch.column("text").to_pylist())]
                at = batch.schema.get_field_index("found")
                yield batch.set_column(at, batch.schema.field(at),
                                       pa.array(found, batch.schema.field(at).type))
        return search

    block: list[tuple[int, str]] = []
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long"), "text").distinct()
    for row in rows.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == items_at_once:
            out, block = out.mapInArrow(searcher(block), out.schema), []
    return out.mapInArrow(searcher(block), out.schema) if block else out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id, item_id, distance``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("found").alias("hit")).select("doc_id", "hit.*")


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """``docs`` without those that quote a benchmark item."""
    return find_items(docs, items, **settings).where("size(found) = 0").select(docs.columns)
