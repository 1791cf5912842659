"""Fund return operators: the share-class-to-fund bridge, the monthly factor match,
excess returns and per-fund four-factor loadings.

The link tables are bounded by the number of share classes and funds and the factor
table by the calendar (one row per month), so the factor table is broadcast once its
row count is checked and the link joins are left to adaptive execution; the return rows are never shuffled for a join, only for
the distinct and the per-fund moments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import STUDY_END, STUDY_START, in_window
from fundlens.operators.ols import coefficient_table, fit_ols
from fundlens.reuse import broadcast_if_small

FACTORS = ("mktrf", "smb", "hml", "umd")
LOADING_NAMES = ("alpha", "beta_mkt", "beta_smb", "beta_hml", "beta_umd")
TERM_NAMES = ("(Intercept)",) + FACTORS

MATCH_COLUMNS = ["fundno", "caldt", "mret", "year", "month", "date", "dateff", "mktrf",
                 "smb", "hml", "rf", "umd", "excess_ret"]


def returns_bridge(class_links: DataFrame, fund_links: DataFrame, fund_returns: DataFrame,
                   start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Distinct ``(fundno, caldt, mret)``: share-class returns mapped to funds.

    A link seen at any report date in the window holds for every month. Classes of one
    fund with equal returns collapse; unequal returns stay as separate rows.
    """
    links = (fund_links.where(in_window("rdate", start, end))
             .select("wficn", "fundno").distinct())
    classes = class_links.select("crsp_fundno", "wficn").join(links, "wficn")
    rets = fund_returns.where(in_window("caldt", start, end))
    return (rets.join(classes, "crsp_fundno")
            .select("fundno", "caldt", "mret").distinct())


def monthly_factor_match(bridge: DataFrame, factors: DataFrame,
                         start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Fund returns with that calendar month's factors and the excess return.

    Factor months are selected on ``date`` and matched on the year and month of
    ``dateff``; the factor table has one row per month and is broadcast after its row
    count is checked.
    """
    fac = (factors.where(in_window("date", start, end))
           .withColumn("year", F.year("dateff")).withColumn("month", F.month("dateff")))
    rets = bridge.withColumn("year", F.year("caldt")).withColumn("month", F.month("caldt"))
    joined = rets.join(broadcast_if_small(fac), ["year", "month"])
    return joined.select(*MATCH_COLUMNS[:-1], (F.col("mret") - F.col("rf")).alias("excess_ret"))


def excess_returns(matched: DataFrame) -> DataFrame:
    """Rows with a present excess return."""
    return matched.where(F.col("excess_ret").isNotNull() & ~F.isnan("excess_ret"))


def factor_fits(excess: DataFrame, factors=FACTORS) -> DataFrame:
    """Per-fund least-squares fits of excess return on an intercept and the factors,
    over rows with every factor present."""
    rows = excess
    for f in factors:
        rows = rows.where(F.col(f).isNotNull() & ~F.isnan(f))
    return fit_ols(rows, ["fundno"], "excess_ret", list(factors))


def factor_loadings(fits: DataFrame) -> DataFrame:
    """One row per fund: alpha and the four betas."""
    return fits.select("fundno", *[F.col("coef")[i].alias(n) for i, n in enumerate(LOADING_NAMES)])


def fund_regression_terms(fits: DataFrame) -> DataFrame:
    """Per fund and term: estimate, classical error, t, two-sided p and rows used."""
    return coefficient_table(fits, ["fundno"], TERM_NAMES)


def fund_loadings_fit(fits: DataFrame) -> DataFrame:
    """Per fund: rows, rank, R-squared about the mean and residual standard error."""
    r2 = F.when(F.col("tss") > 0, 1 - F.col("rss") / F.col("tss"))
    sigma = F.when(F.col("df_resid") > 0, F.sqrt(F.col("rss") / F.col("df_resid")))
    return fits.select("fundno", "nobs", "rank", r2.alias("r2"), sigma.alias("sigma"))
