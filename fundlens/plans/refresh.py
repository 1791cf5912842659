"""Keeping a stored raw panel up to date as new, late and amended filings arrive.

A stored panel is a folder with one sub-folder of data per version and a small ``versions``
table that says which version is current and up to which file date its filings count. A
refresh finds the fund-quarters that later filings touch and recomputes only those. The new
version is written beside the old one, and becomes current by one added row. A refresh that
stops before that leaves readers on the old version, and the next one starts over.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.expressions import STUDY_END, STUDY_START
from fundlens.operators.estimates import eps_forecast_change
from fundlens.operators.fx import usd_cross_rates
from fundlens.operators.holdings import holdings_panel, position_values
from fundlens.plans.storage import PANEL_SCHEMA, read_panel, write_table
from fundlens.reuse import materialize
from fundlens.session import work_path
from fundlens.sources.tables import read_table

KEYS = ["fundno", "rdate", "market"]
VALUES = ["eps_diff", "amt", "chg_amt", "asset"]
VERSIONS = "version long, filed_through date, folder string"


def current_version(spark: SparkSession, store: str):
    """The latest row of the store's ``versions`` table, or None for an empty store."""
    try:
        versions = spark.read.schema(VERSIONS).parquet(f"{store}/versions")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return None
        raise
    return versions.orderBy(F.desc("version")).first()


def stored_panel(spark: SparkSession, store: str) -> DataFrame:
    """The current version of a stored panel; empty if there is none yet."""
    current = current_version(spark, store)
    if current is None:
        return spark.createDataFrame([], PANEL_SCHEMA)
    return read_panel(spark, f"{store}/{current['folder']}")


def write_version(panel: DataFrame, store: str) -> str:
    """Write ``panel`` as a new version that nobody reads yet; returns its folder's name."""
    folder = f"panel-{uuid.uuid4().hex}"
    write_table(panel, f"{store}/{folder}", "rdate")
    return folder


def make_current(spark: SparkSession, store: str, folder: str, filed_through: dt.date) -> None:
    """Switch readers of the store to ``folder``."""
    current = current_version(spark, store)
    number = current["version"] + 1 if current else 1
    spark.createDataFrame([(number, filed_through, folder)], VERSIONS).coalesce(1) \
        .write.mode("append").parquet(f"{store}/versions")


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values, and the old values."""
    old = before.select(*KEYS, *[F.col(v).alias(f"old_{v}") for v in VALUES], F.lit(True).alias("known"))
    # A market is never null in a panel row, so plain equality matches all keys.
    both = after.join(old, KEYS, "left")
    same = F.lit(True)
    for v in VALUES:
        same = same & F.col(v).eqNullSafe(F.col(f"old_{v}"))
    return both.where(F.col("known").isNull() | ~same).select(
        *KEYS, F.when(F.col("known"), "changed").otherwise("added").alias("status"),
        *VALUES, *[f"old_{v}" for v in VALUES])


def refresh_panel(estimates: DataFrame, fx_rates: DataFrame, holdings: DataFrame, store: str,
                  filed_through: dt.date = STUDY_END) -> DataFrame:
    """Bring the panel stored in ``store`` up to the filings of ``filed_through``.

    Returns the rows that were added or changed. An empty store is filled. Filings count as
    new if their file date is after the one the stored version reaches; without new ones
    nothing is written and no rows return. Forecasts and rates are taken as unchanged.
    """
    spark = holdings.sparkSession
    current, before = current_version(spark, store), stored_panel(spark, store)
    since = current["filed_through"] + dt.timedelta(days=1) if current else STUDY_START
    later = position_values(holdings, max(since, STUDY_START), filed_through)
    touched = materialize(later.select("fundno", "rdate").distinct())
    # There are only so many report dates; naming them lets the scan skip all other quarters.
    dates = [r["rdate"] for r in touched.select("rdate").distinct().collect()]
    if not dates:
        return panel_changes(before, before.limit(0))
    positions = position_values(holdings.where(F.col("rdate").isin(dates)), STUDY_START, filed_through)
    redone = materialize(holdings_panel(
        positions.join(touched, ["fundno", "rdate"], "left_semi"),
        eps_forecast_change(estimates).where(F.col("fpedats").isin(dates)), usd_cross_rates(fx_rates)))
    changes = panel_changes(before.join(touched, ["fundno", "rdate"], "left_semi"), redone)
    kept = before.join(touched, ["fundno", "rdate"], "left_anti")
    make_current(spark, store, write_version(kept.unionByName(redone), store), filed_through)
    return changes


def holdings_panel_refresh(spark: SparkSession, data_dir: str, store: str | None = None,
                           filed_through: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """What changes in the raw panel once the filings after ``filed_through`` arrive.

    Stores the panel of the earlier filings, refreshes it with the later ones and returns the
    rows that were added or changed. Without ``store``, a new folder under the session's
    checkpoint folder is used, so every run starts from the earlier panel.
    """
    tables = [read_table(spark, data_dir, name) for name in ("estimates", "fx_rates", "holdings")]
    store = store or work_path(spark, "holdings_panel_refresh", uuid.uuid4().hex)
    refresh_panel(*tables, store, filed_through)
    return refresh_panel(*tables, store)
