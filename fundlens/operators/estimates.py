"""Consensus forecast operators: the input filter, the nearest snapshot per fiscal
period and the change from one period's forecast to the next.

Plan shape. The snapshot pick is a top-1 per ``(ticker, cusip, fpedats)``; Spark plans
it as a partial ``WindowGroupLimit`` before the shuffle and a final one after, so
repeated rows and revisions of one key shrink map-side and no key, however hot, sends
its raw rows to one task. The lag then shuffles by ``cusip`` only the picked rows, at
most one per ticker and fiscal period of a security.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import STUDY_END, STUDY_START, in_window

# The forecast item the study uses: quarterly primary-basis EPS consensus at the one-
# and two-quarter horizons (horizon codes are text).
EPS_MEASURE = "EPS"
PRIMARY_FLAG = "P"
QUARTERLY = "QTR"
QUARTER_HORIZONS = ("6", "7")

SNAPSHOT_COLUMNS = ["ticker", "cusip", "fpedats", "statpers", "fpi", "curcode", "meanest"]


def filter_eps_estimates(estimates: DataFrame, start: dt.date = STUDY_START,
                         end: dt.date = STUDY_END, measure: str = EPS_MEASURE,
                         estflag: str = PRIMARY_FLAG, fiscalp: str = QUARTERLY,
                         horizons=QUARTER_HORIZONS) -> DataFrame:
    """Rows of the chosen forecast item taken strictly before the period ends.

    Comparisons are exact text matches; every test is a plain column predicate, so all
    of them reach the Parquet scan as pushed filters.
    """
    return estimates.where(
        (F.col("measure") == measure)
        & (F.col("estflag") == estflag)
        & (F.col("fiscalp") == fiscalp)
        & F.col("fpi").isin(*horizons)
        & (F.col("fpedats") > F.col("statpers"))
        & in_window("fpedats", start, end))


def nearest_snapshot(filtered: DataFrame, keys=("ticker", "cusip", "fpedats")) -> DataFrame:
    """Per ``keys``, the row whose snapshot is nearest the period end.

    All snapshots precede the period end, so the nearest is the latest. Ties on
    ``statpers`` go to the lowest ``fpi``, then ``curcode``, then ``meanest``, with
    NULLs last. A NULL ticker groups with other NULL tickers of that security.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col("statpers").desc(), F.col("fpi").asc_nulls_last(),
        F.col("curcode").asc_nulls_last(), F.col("meanest").asc_nulls_last())
    return (filtered.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1)
            .select(*SNAPSHOT_COLUMNS))


def lag_difference(snapshots: DataFrame, key: str = "cusip", value: str = "meanest",
                   order=("fpedats", "ticker")) -> DataFrame:
    """Per ``key`` in ``order``, the value minus the previous row's value.

    Rows whose previous value is missing (including each key's first row) drop; a
    missing current value gives a missing difference. Gaps between periods and changes
    of currency are not checked. The tie-break ``ticker`` sorts NULLs last.
    """
    first, *rest = order
    w = Window.partitionBy(key).orderBy(F.col(first).asc(),
                                        *[F.col(c).asc_nulls_last() for c in rest])
    prev = F.lag(value).over(w)
    return (snapshots.withColumn("__prev", prev)
            .where(F.col("__prev").isNotNull())
            .withColumn("eps_diff", F.col(value) - F.col("__prev")))


def eps_forecast_change(estimates: DataFrame, start: dt.date = STUDY_START,
                        end: dt.date = STUDY_END) -> DataFrame:
    """Change in the consensus EPS forecast between successive fiscal periods.

    Columns: ``cusip, ticker, fpedats, curcode, market, eps_diff``; ``market`` is the
    forecast currency.
    """
    snaps = nearest_snapshot(filter_eps_estimates(estimates, start, end))
    diffs = lag_difference(snaps)
    return diffs.select("cusip", "ticker", "fpedats", "curcode",
                        F.col("curcode").alias("market"), "eps_diff")
