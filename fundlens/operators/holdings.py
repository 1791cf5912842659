"""Holdings operators: position values, the match of positions to forecast changes and
rates, and the fund-quarter-market panel.

Plan shape at scale. Holdings are by far the largest input; they are scanned once with
their filters pushed to Parquet, and joined to the forecast changes on ``(cusip, rdate)``
in a shuffle join. Hashing on both keys spreads a widely held security over its report
dates, and adaptive execution splits any partition that is still skewed (or turns the
join into a broadcast when the measured forecast side is small). The panel aggregate is
partial before its shuffle, so a fund holding a tenth of all rows costs one partial row
per map task. The foreign fund-quarter test and the dollar rates meet the aggregated panel,
not the positions: market and date, and so the rate, are fixed within a panel group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import (STUDY_END, STUDY_START, in_window,
                                            position_value, round_half_away)
from fundlens.operators.fx import dollars_per_unit, usd_cross_rates
from fundlens.reuse import materialize, spread

HOME_COUNTRY = "UNITED STATES"
HOME_MARKET_CODE = "US"


def position_values(holdings: DataFrame, start: dt.date = STUDY_START,
                    end: dt.date = STUDY_END, country: str = HOME_COUNTRY) -> DataFrame:
    """Money value and change in value of each home-country fund position.

    Keeps rows with a price, a file date in the window and ``country`` exactly equal to
    ``country``; repeated rows and amended filings all stay.
    """
    kept = holdings.where(F.col("prc").isNotNull() & in_window("fdate", start, end)
                          & (F.col("country") == country))
    # A thin scan is spread on fund, security and date together: one security held by
    # most funds, or one fund holding a large share of rows, still hashes over many tasks.
    return (spread(kept, "fundno", "cusip", "rdate")
            .select("rdate", "fundno", "cusip", "assets",
                    position_value("shares", "prc").alias("amt"),
                    position_value("change", "prc").alias("chg_amt")))


def match_forecasts(positions: DataFrame, changes: DataFrame) -> DataFrame:
    """Inner join of positions to forecast changes on security and report date."""
    eps = changes.select("cusip", F.col("fpedats").alias("rdate"), "curcode", "market",
                         "eps_diff")
    return positions.join(eps, ["cusip", "rdate"])


def foreign_fund_quarters(positions: DataFrame, changes: DataFrame,
                          home_code: str = HOME_MARKET_CODE) -> DataFrame:
    """Distinct ``(rdate, fundno)`` holding a matched security whose market differs
    from ``home_code``; a NULL market never qualifies."""
    return (match_forecasts(positions, changes)
            .where(F.col("market") != home_code)
            .select("rdate", "fundno").distinct())


def in_dollars(value: Column, rate: Column) -> Column:
    """``value`` converted at ``rate`` units per dollar. A rate of zero raises an error,
    whatever the session's ANSI setting."""
    return F.when(rate == 0, F.raise_error(F.lit("a dollar rate is zero")).cast("double")) \
        .otherwise(value / rate)


def _of_foreign_fund_quarters(rows: DataFrame, home_code: str) -> DataFrame:
    """Those ``rows`` whose fund-quarter has a row of a market other than ``home_code``."""
    fund_quarter = Window.partitionBy("fundno", "rdate")
    return rows.withColumn("__foreign", F.bool_or(F.col("market") != home_code).over(
        fund_quarter)).where("__foreign").drop("__foreign")


def matched_positions(positions: DataFrame, changes: DataFrame, rates: DataFrame,
                      home_code: str = HOME_MARKET_CODE) -> DataFrame:
    """Positions of foreign fund-quarters with their forecast change and dollar rate,
    each converted to dollars, before averaging. Every match is a row.

    The foreign fund-quarters are found first and stored, from keys alone, when this is
    called. The semi join with them leaves a large fund's quarter free to be split, as a
    window over it would not."""
    foreign = materialize(foreign_fund_quarters(positions, changes, home_code))
    matched = match_forecasts(positions, changes).join(foreign, ["rdate", "fundno"], "left_semi")
    rate = rates.select(F.col("datadate").alias("rdate"), F.col("tocurd").alias("curcode"),
                        "usd_to_currency_rate")
    rated = matched.join(rate, ["rdate", "curcode"])
    r = F.col("usd_to_currency_rate")
    return rated.select(
        "fundno", "rdate", "cusip", "market", "eps_diff", "usd_to_currency_rate", "amt",
        "chg_amt", "assets",
        in_dollars(F.col("eps_diff"), r).alias("usd_eps_diff"),
        in_dollars(F.col("amt"), r).alias("usd_amt"),
        in_dollars(F.col("chg_amt"), r).alias("usd_chg_amt"))


def holdings_panel(positions: DataFrame, changes: DataFrame, rates: DataFrame,
                   home_code: str = HOME_MARKET_CODE) -> DataFrame:
    """Per fund, report date and market: mean dollar forecast change, mean dollar
    position value and change, and mean fund size.

    Means: ``eps_diff`` to 3 decimals, amounts and ``asset`` to whole units, ties away
    from zero. Only fund-quarters holding at least one matched security whose market
    differs from ``home_code`` are kept, and of those the markets that have a rate. The test
    also counts matches without a rate. A rate that is missing makes the converted means
    missing; a rate of zero in a held market is an error.
    """
    means = match_forecasts(positions, changes).groupBy("fundno", "rdate", "market").agg(
        F.avg("eps_diff").alias("eps_diff"), F.avg("amt").alias("amt"),
        F.avg("chg_amt").alias("chg_amt"), F.avg("assets").alias("asset"))
    dollars = F.when(F.col("zero_rate"), F.raise_error(F.lit("a dollar rate is zero"))
                     .cast("double")).otherwise(F.col("dollars"))
    priced = _of_foreign_fund_quarters(means, home_code).join(
        dollars_per_unit(rates), ["rdate", "market"]).withColumn("dollars", dollars)
    converted = lambda mean: F.coalesce(F.col(mean) / F.nullif("one_rate", F.lit(0.0)),
                                        F.col(mean) * F.col("dollars"))
    return priced.select(
        "fundno", "rdate", "market", round_half_away(converted("eps_diff"), 3).alias("eps_diff"),
        round_half_away(converted("amt"), 0).alias("amt"),
        round_half_away(converted("chg_amt"), 0).alias("chg_amt"),
        round_half_away("asset", 0).alias("asset"))


def build_holdings_panel(estimates: DataFrame, fx_rates: DataFrame, holdings: DataFrame,
                         home_code: str = HOME_MARKET_CODE,
                         start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """The raw panel from the three raw inputs."""
    from fundlens.operators.estimates import eps_forecast_change
    return holdings_panel(position_values(holdings, start, end),
                          eps_forecast_change(estimates, start, end),
                          usd_cross_rates(fx_rates, start=start, end=end), home_code)
