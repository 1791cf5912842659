"""Reusing an intermediate table across passes, spreading a thin scan, and broadcasting
only tables whose size has been checked."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame read from a reliable checkpoint.

    The checkpoint lives in the session's shared checkpoint folder, so a lost executor
    does not lose it, and it cuts the lineage for the passes that follow. The table is
    persisted while the checkpoint is written, so it is computed only once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = df.checkpoint(eager=True)
    finally:
        df.unpersist()
    return out


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` over the session's cores, but only when its scan
    yields fewer splits than that.

    A large input already arrives in many splits and is returned unchanged, with no
    shuffle added; an input stored as a single unsplittable block would otherwise run
    all of its per-row work in one task. Choose ``keys`` so that no single key value
    holds a large share of the rows. A stream is returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


# Largest row count a lookup table may have to be broadcast to every task. Rows here are
# a few narrow columns, so this is at most tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a large table.
    Beyond the limit the join stays a shuffle join, and adaptive execution may still
    switch it to a broadcast from the sizes it measures at run time. A stream is
    returned unchanged.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
