"""Portfolios of funds sorted by a measure, and their returns over the following months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.ols import fit_ols
from fundlens.reuse import materialize

PORTFOLIOS = 5
HOLDING_MONTHS = 3


def month_number(date) -> F.Column:
    """Calendar months as consecutive integers."""
    return F.year(date) * 12 + F.month(date)


def sort_into_portfolios(exposures: DataFrame, measures, portfolios: int = PORTFOLIOS) -> DataFrame:
    """``measure, portfolio, fundno, rdate``: per report date and measure, funds in equal
    groups from the lowest values (1) to the highest. Ties go by fund; dates with fewer funds
    than groups are left out. ``exposures`` has one row per fund and date."""
    long = exposures.select("fundno", "rdate", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("m")).select(
        "fundno", "rdate", "m.*").where(F.col("value").isNotNull())
    date = Window.partitionBy("measure", "rdate")
    ranked = long.withColumn("n", F.count(F.lit(1)).over(date)).withColumn(
        "rank", F.row_number().over(date.orderBy("value", "fundno")))
    group = F.ceil(F.lit(portfolios) * F.col("rank") / F.col("n")).cast("int")
    return ranked.where(F.col("n") >= portfolios).select("measure", group.alias("portfolio"), "fundno", "rdate")


def portfolio_returns(members: DataFrame, excess: DataFrame, factors, portfolios: int = PORTFOLIOS,
                      months: int = HOLDING_MONTHS) -> DataFrame:
    """``measure, portfolio, at``, mean excess return and factors per month.

    A fund is held for the ``months`` calendar months after its report date. Its share
    classes are averaged first, so every fund weighs the same. The last portfolio minus the
    first is one of its own, in months that have both.
    """
    columns = ["excess_ret", *factors]
    complete = excess.dropna(subset=columns)
    fund_months = complete.groupBy("fundno", month_number("caldt").alias("at")).agg(
        *[F.avg(c).alias(c) for c in columns])
    held = members.select("measure", "portfolio", "fundno", F.explode(F.sequence(
        month_number("rdate") + 1, month_number("rdate") + months)).alias("at"))
    monthly = materialize(held.join(fund_months, ["fundno", "at"]).groupBy("measure", "portfolio", "at").agg(
        *[F.avg(c).alias(c) for c in columns]))
    last, first = (monthly.where(F.col("portfolio") == p) for p in (portfolios, 1))
    spread = last.join(first.select("measure", "at", F.col("excess_ret").alias("low")), ["measure", "at"]).select(
        "measure", F.lit(f"{portfolios}-1").alias("portfolio"), "at",
        (F.col("excess_ret") - F.col("low")).alias("excess_ret"), *factors)
    return monthly.withColumn("portfolio", F.col("portfolio").cast("string")).unionByName(spread)


def portfolio_alphas(monthly: DataFrame, factors) -> DataFrame:
    """Per measure and portfolio: months, mean excess return and the alpha over ``factors``
    with its classical error and t-value."""
    means = monthly.groupBy("measure", "portfolio").agg(F.avg("excess_ret").alias("mean_excess_ret"))
    fits = fit_ols(monthly, ["measure", "portfolio"], "excess_ret", list(factors))
    alpha, error = F.col("coef")[0], F.col("se")[0]
    return fits.join(means, ["measure", "portfolio"]).select(
        "measure", "portfolio", F.col("nobs").alias("months"), "mean_excess_ret", alpha.alias("alpha"),
        error.alias("std_error"), F.try_divide(alpha, error).alias("t_value"))
