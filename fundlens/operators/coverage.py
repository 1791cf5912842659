"""Which reported positions reach the raw panel, and why the others drop out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import STUDY_END, STUDY_START, in_window
from fundlens.operators.holdings import HOME_COUNTRY
from fundlens.reuse import materialize


def forecast_keys(changes: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per security and report date with a forecast change, and whether any of its
    currencies has a dollar rate that day. Being unique, the keys never multiply positions."""
    rated = rates.select(F.col("datadate").alias("fpedats"), F.col("tocurd").alias("curcode"),
                         F.lit(True).alias("rated")).distinct()
    return changes.select("cusip", "fpedats", "curcode").distinct().join(
        rated, ["fpedats", "curcode"], "left").groupBy("cusip", F.col("fpedats").alias("rdate")).agg(
        F.coalesce(F.bool_or("rated"), F.lit(False)).alias("rated"))


def position_outcomes(holdings: DataFrame, changes: DataFrame, rates: DataFrame,
                      start: dt.date = STUDY_START, end: dt.date = STUDY_END,
                      country: str = HOME_COUNTRY) -> DataFrame:
    """Per report date and outcome: positions, funds and the share of that date's positions.

    The outcome is the first reason that applies: ``no_price``, ``outside_window`` (file
    date), ``other_country``, ``no_forecast_change``, ``no_rate``, else ``used``. Repeated
    rows all count, so the outcomes add up to the table.
    """
    keys = materialize(forecast_keys(changes, rates))
    outcome = (F.when(F.col("prc").isNull(), "no_price")
               .when(~in_window("fdate", start, end), "outside_window")
               .when(~F.col("country").eqNullSafe(country), "other_country")
               .when(F.col("rated").isNull(), "no_forecast_change")
               .when(~F.col("rated"), "no_rate").otherwise("used"))
    # A fund's rows are counted before the shuffle, so a large fund costs one row per task.
    per_fund = holdings.join(keys, ["cusip", "rdate"], "left").groupBy(
        "rdate", outcome.alias("outcome"), "fundno").agg(F.count(F.lit(1)).alias("rows"))
    counts = per_fund.groupBy("rdate", "outcome").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("funds"))
    of_date = F.sum("rows").over(Window.partitionBy("rdate"))
    return counts.select("rdate", "outcome", "rows", "funds", (F.col("rows") / of_date).alias("share"))
