"""Rearrange texts so that a model learns to fill in a missing middle part.

A text is cut at two of its units (a run of letters, or any other character) into prefix,
middle and suffix, and written with the middle last. To find the characters at which two
units stand, the units are kept in a skip list: each express lane joins ``FAN`` nodes of the
lane below and carries how many units and how many characters (code points) it passes over.
A search runs along the top lane while it stays short of the wanted unit and then steps down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrays import blocks
from fundlens.llm.common import table

FAN = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FIM_PERCENT = 90   # texts that are rearranged
SPM_PERCENT = 20   # of those, texts written with the suffix first
SEED = 1


class UnitList:
    """A skip list over the units of a text, found by rank in about log n steps."""

    def __init__(self, widths: np.ndarray):
        """``widths`` has the characters of each unit, in order."""
        self.size = len(widths)
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > FAN:
            below, starts = self.lanes[-1], np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append((np.add.reduceat(below[0], starts), np.add.reduceat(below[1], starts)))

    def characters_before(self, rank: int) -> int:
        """How many characters stand before unit ``rank`` (from 0; the size gives them all)."""
        units = characters = node = 0
        for unit_widths, character_widths in reversed(self.lanes):
            near = slice(node, node + FAN)
            for passed, wide in zip(unit_widths[near].tolist(), character_widths[near].tolist()):
                if units + passed > rank:
                    break
                units, characters, node = units + passed, characters + wide, node + 1
            node *= FAN
        return characters


def unit_widths(text: str) -> np.ndarray:
    """The characters of each unit of ``text``: a run of A-Z and a-z, or one other character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((points | 32) >= 97) & ((points | 32) <= 122)
    starts = np.flatnonzero(~letter | np.r_[True, ~letter[:-1]][:len(letter)])
    return np.diff(np.r_[starts, len(points)])


def rearrange(text: str, key: str, fim_percent: int = FIM_PERCENT,
              spm_percent: int = SPM_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the text as written."""
    units = UnitList(unit_widths(text))
    digest = hashlib.sha256(key.encode()).hexdigest()
    draw = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draw[2] % 100 >= fim_percent:
        return units.size, "plain", None, None, text
    low, high = (units.characters_before(rank) for rank in sorted(
        d % (units.size + 1) for d in draw[:2]))
    before, middle, after = text[:low], text[low:high], text[high:]
    if draw[3] % 100 < spm_percent:
        return units.size, "spm", low, high - low, SUFFIX + after + PREFIX + before + MIDDLE + middle
    return units.size, "psm", low, high - low, PREFIX + before + SUFFIX + after + MIDDLE + middle


def restored(output: Column, form: Column) -> Column:
    """The original text, from the text as written and its form."""
    # The text before the first mark is empty; part 2 is the prefix in one form, the suffix in the other.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(
        form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)


def fill_in_middle(docs: DataFrame, seed: int = SEED, fim_percent: int = FIM_PERCENT,
                   spm_percent: int = SPM_PERCENT) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts the units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``. Cuts and form depend on ``seed`` and ``doc_id`` only, so
    repeated rows are treated alike. A null text counts as empty. An empty text, or one that
    already holds one of the marks, stays plain, with null character counts. A null
    ``doc_id`` draws like an empty one. Other columns are not returned.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in blocks(batches):
            rows = [rearrange(text or "", f"{seed}:{'' if i is None else i}", fim_percent, spm_percent)
                    for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*rows), kinds)],
                                  ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        written, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, "
                 "prefix_chars long, middle_chars long, output string")


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the restored text."""
    return fill_in_middle(table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
