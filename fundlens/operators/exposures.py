"""Fund-quarter exposure measures, their standardization and per-fund profiles.

The measures come from one grouped aggregate over the clean panel keyed by fund and
report date (partial before the shuffle). The amounts are the panel's logged values.
Per side (US and non-US rows) it sums amounts, amount-weighted EPS changes, and
averages the sensitivities ``chg_amt / eps_diff`` under the study's missing-value rules:
a non-zero change over a zero EPS change is a signed infinity, zero over zero is
skipped, an empty sum is 0 and an empty mean is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import finite_nonzero, is_finite, r_ratio

NON_US_TOLERANCE = 1e-10
MEASURES = ["intl_share", "eps_diff_us", "eps_diff_non_us", "eps_diff_us_wt",
            "eps_diff_non_us_wt", "eps_diff_sen_us", "eps_diff_sen_non_us"]
SUM_COLUMNS = ["fundno", "rdate", "total_amt", "amt_us", "amt_non_us"] + MEASURES


def fund_quarter_sums(clean: DataFrame) -> DataFrame:
    """Per fund-quarter exposure measures with raw (unstandardized) sensitivities."""
    us = F.col("is_us") == 1
    non = F.col("is_us") == 0
    ratio = r_ratio("chg_amt", "eps_diff")
    wprod = F.col("eps_diff") * F.col("amt")
    sums = clean.groupBy("fundno", "rdate").agg(
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("total_amt"),
        F.coalesce(F.sum(F.when(us, F.col("amt"))), F.lit(0.0)).alias("amt_us"),
        F.coalesce(F.sum(F.when(non, F.col("amt"))), F.lit(0.0)).alias("amt_non_us"),
        F.coalesce(F.sum(F.when(us, wprod)), F.lit(0.0)).alias("__w_us"),
        F.coalesce(F.sum(F.when(non, wprod)), F.lit(0.0)).alias("__w_non"),
        F.avg(F.when(us, ratio)).alias("eps_diff_sen_us"),
        F.avg(F.when(non, ratio)).alias("eps_diff_sen_non_us"))
    share = F.when(F.col("total_amt") != 0, F.col("amt_non_us") / F.col("total_amt"))
    step1 = sums.select(
        "fundno", "rdate", "total_amt", "amt_us", "amt_non_us", share.alias("intl_share"),
        F.when(F.col("amt_us") > 0, F.col("__w_us") / F.col("amt_us")).alias("eps_diff_us"),
        F.when(F.col("amt_non_us") > 0, F.col("__w_non") / F.col("amt_non_us"))
        .alias("eps_diff_non_us"),
        "eps_diff_sen_us", "eps_diff_sen_non_us")
    return step1.select(
        "fundno", "rdate", "total_amt", "amt_us", "amt_non_us", "intl_share", "eps_diff_us",
        "eps_diff_non_us",
        (F.col("eps_diff_us") * (1 - F.col("intl_share"))).alias("eps_diff_us_wt"),
        (F.col("eps_diff_non_us") * F.col("intl_share")).alias("eps_diff_non_us_wt"),
        "eps_diff_sen_us", "eps_diff_sen_non_us")


def keep_two_sided(sums: DataFrame, tol: float = NON_US_TOLERANCE) -> DataFrame:
    """Fund-quarters with a non-US amount and finite, non-zero sensitivities on both
    sides."""
    return sums.where((F.abs("amt_non_us") > tol) & finite_nonzero("eps_diff_sen_us")
                      & finite_nonzero("eps_diff_sen_non_us"))


def standardize(df: DataFrame, columns) -> DataFrame:
    """Replace each column by its z-score over all rows (sample standard deviation).

    The means and deviations are one global aggregate, applied as literals.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s")]
    stats = df.agg(*aggs).first()
    out = df
    for c in columns:
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        if m is None or s is None or s == 0:
            z = F.lit(None).cast("double")
        else:
            z = (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(c, z)
    return out


def fund_exposures(clean: DataFrame) -> DataFrame:
    """Kept fund-quarters with standardized sensitivities."""
    kept = keep_two_sided(fund_quarter_sums(clean))
    return standardize(kept, ["eps_diff_sen_us", "eps_diff_sen_non_us"]).select(*SUM_COLUMNS)


def market_weights(clean: DataFrame) -> DataFrame:
    """Per fund-quarter and market: the logged amount, the fund-quarter's total and the
    market's share of it.

    The clean panel has one row per fund, date and market, so the total is a window
    sum over at most one row per studied market; the share is missing when the total
    is 0 or the amount is missing, as ``intl_share`` is.
    """
    fq = Window.partitionBy("fundno", "rdate")
    total = F.coalesce(F.sum("amt").over(fq), F.lit(0.0))
    with_total = clean.select("fundno", "rdate", "market", "amt", total.alias("total_amt"))
    share = F.when(F.col("total_amt") != 0, F.col("amt") / F.col("total_amt"))
    return with_total.select("fundno", "rdate", "market", "amt", "total_amt",
                             share.alias("share"))


def fund_means(exposures: DataFrame, measures=MEASURES) -> DataFrame:
    """Per fund, the mean of each measure over its quarters, skipping missing values."""
    return exposures.groupBy("fundno").agg(
        *[F.avg(F.when(~F.isnan(m), F.col(m))).alias(m) for m in measures])


def fund_profile(exposures: DataFrame, loadings: DataFrame) -> DataFrame:
    """Per fund mean measures with its four-factor alpha (funds on both sides only)."""
    return fund_means(exposures).join(loadings.select("fundno", "alpha"), "fundno")


def intl_share_trend(exposures: DataFrame) -> DataFrame:
    """Mean international share per report date over the kept fund-quarters."""
    share = F.when(~F.isnan("intl_share"), F.col("intl_share"))
    return exposures.groupBy("rdate").agg(F.avg(share).alias("mean_intl_share"),
                                          F.count(share).alias("funds"))


ATTRIBUTION_XS = ["eps_diff_sen_us", "eps_diff_sen_non_us", "intl_share"]
# The share-weighted variant: US and non-US amount-weighted EPS changes scaled by the
# fund's share on that side, beside the share itself.
WEIGHTED_ATTRIBUTION_XS = ["eps_diff_us_wt", "eps_diff_non_us_wt", "intl_share"]


def attribution_sample(profile: DataFrame, y: str = "alpha", xs=ATTRIBUTION_XS) -> DataFrame:
    """Funds with the outcome and every regressor present and finite."""
    cond = is_finite(y)
    for x in xs:
        cond = cond & is_finite(x)
    return profile.where(cond)


def market_shares(clean: DataFrame, exposures: DataFrame, markets) -> DataFrame:
    """Per fund, the mean over its kept quarters of each market's share of all amounts.

    A market that a quarter lacks has a share of 0; quarters whose amounts add up to nothing
    are left out."""
    totals = exposures.where(F.abs("total_amt") > NON_US_TOLERANCE).select("fundno", "rdate", "total_amt")
    amounts = clean.where(F.col("market").isin(*markets)).groupBy("fundno", "rdate").agg(
        *[F.sum(F.when(F.col("market") == m, F.col("amt"))).alias(m) for m in markets])
    return totals.join(amounts, ["fundno", "rdate"], "left").groupBy("fundno").agg(
        *[F.avg(F.coalesce(F.col(m) / F.col("total_amt"), F.lit(0.0))).alias(m) for m in markets])
