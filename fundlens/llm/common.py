"""Expressions and storage shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import work_path

# Words are maximal runs of anything but ASCII white space.
SPACES = "[ \\t-\\r]+"
WORD_CHARACTER = "[^ \\t-\\r]"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Inside a higher-order function an outer expression would be computed again for every
    element; a lambda variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fraction(*values: Column) -> Column:
    """A number in [0, 1) that depends only on ``values``: a repeatable random draw."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * F.lit(2.0 ** -53)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    This cuts the lineage and survives lost executors. The session's owner clears the
    checkpoint folder; each call writes a folder of its own. A table of distinct keys that
    is stored before a join on them also leaves Spark free to split a hot key's partition,
    which it can't do right above the aggregate.
    """
    path = work_path(df.sparkSession, "text", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
