"""Jobs for the second hypothesis: fund-quarter exposures, per-fund profiles and the
cross-fund regression of four-factor alpha on EPS sensitivities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import exposures as exp_ops
from fundlens.operators import ols, portfolios
from fundlens.operators.cleaning import HOME_MARKET, STUDY_MARKETS
from fundlens.operators.qr import fit_qr
from fundlens.operators.returns import FACTORS
from fundlens.plans.cleaning import clean_panel
from fundlens.plans.reference_sql import EXPOSURE, with_ctes
from fundlens.reuse import materialize
from fundlens.plans.returns import excess_returns, factor_loadings

ATTRIBUTION_TERMS = ["(Intercept)"] + exp_ops.ATTRIBUTION_XS
WEIGHTED_ATTRIBUTION_TERMS = ["(Intercept)"] + exp_ops.WEIGHTED_ATTRIBUTION_XS


def fund_quarter_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund-quarter exposure measures before filters and standardization."""
    return exp_ops.fund_quarter_sums(clean_panel(spark, data_dir))


FUND_QUARTER_SUMS_SQL = with_ctes(*EXPOSURE, select="SELECT * FROM fq_all")


def fund_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund-quarter international share, weighted EPS changes and standardized
    sensitivities."""
    return exp_ops.fund_exposures(clean_panel(spark, data_dir))


FUND_EXPOSURES_SQL = with_ctes(*EXPOSURE, select="SELECT * FROM exposures")


def intl_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean international share of fund holdings per report date."""
    return exp_ops.intl_share_trend(fund_exposures(spark, data_dir))


INTL_SHARE_TREND_SQL = with_ctes(*EXPOSURE, select="""
SELECT rdate, avg(intl_share) FILTER (WHERE NOT isnan(intl_share)) AS mean_intl_share,
       count(intl_share) FILTER (WHERE NOT isnan(intl_share)) AS funds
FROM exposures GROUP BY rdate""")


def fund_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund mean exposure measures with its four-factor alpha."""
    return exp_ops.fund_profile(fund_exposures(spark, data_dir),
                                factor_loadings(spark, data_dir))


def attribution_fit(profile: DataFrame, xs=exp_ops.ATTRIBUTION_XS) -> DataFrame:
    """The cross-fund least-squares fit of alpha on ``xs`` (by default the
    sensitivities and share)."""
    sample = exp_ops.attribution_sample(profile, xs=xs)
    return ols.fit_ols(sample, [], "alpha", xs, count_all=True)


def alpha_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fund regression of alpha on mean standardized sensitivities and share."""
    profile = materialize(fund_profile(spark, data_dir))
    return ols.coefficient_table(attribution_fit(profile), [], ATTRIBUTION_TERMS)


def alpha_attribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of the cross-fund alpha regression."""
    profile = materialize(fund_profile(spark, data_dir))
    stats = ols.fit_statistics(attribution_fit(profile), [], len(exp_ops.ATTRIBUTION_XS))
    return stats.select("nobs", "r2", "adj_r2", "sigma", "f_stat", "f_p_value")


def alpha_attribution_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fund regression of alpha on the funds' mean share-weighted EPS changes
    (US and non-US) and international share.

    The share-weighted measures are built for every fund-quarter beside the
    sensitivities; this fits them in the sensitivities' place, over the same funds'
    profiles, with the same coefficient table.
    """
    profile = materialize(fund_profile(spark, data_dir))
    fit = attribution_fit(profile, exp_ops.WEIGHTED_ATTRIBUTION_XS)
    return ols.coefficient_table(fit, [], WEIGHTED_ATTRIBUTION_TERMS)


def fund_exposures_market_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund-quarter and studied market, the share of the fund-quarter's logged
    amounts held in that market: the input a per-market attribution needs."""
    return exp_ops.market_weights(clean_panel(spark, data_dir))


FUND_EXPOSURES_MARKET_WEIGHTS_SQL = with_ctes(*EXPOSURE, select="""
SELECT fundno, rdate, market, amt, total_amt,
       CASE WHEN total_amt <> 0 THEN amt / total_amt END AS share
FROM (SELECT fundno, rdate, market, amt,
             COALESCE(sum(amt) OVER (PARTITION BY fundno, rdate), 0.0) AS total_amt
      FROM clean)""")


def alpha_attribution_by_market(spark: SparkSession, data_dir: str,
                                markets=STUDY_MARKETS, base: str = HOME_MARKET) -> DataFrame:
    """Cross-fund regression of alpha on each fund's mean share in each studied market, to
    see which market exposures go with alpha. ``base`` is the market left out. Small markets
    often rise and fall together, so the fit goes by orthogonal factors."""
    abroad = [m for m in markets if m != base]
    clean = materialize(clean_panel(spark, data_dir))
    shares = exp_ops.market_shares(clean, exp_ops.fund_exposures(clean), abroad)
    profile = shares.join(factor_loadings(spark, data_dir).select("fundno", "alpha"), "fundno")
    fit = fit_qr(exp_ops.attribution_sample(profile, xs=abroad), [], "alpha", abroad)
    return ols.coefficient_table(fit, [], ["(Intercept)", *abroad])


def response_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and alpha of funds sorted by how strongly they respond to EPS changes, over
    the quarter after each report, and of the strongest minus the weakest."""
    members = portfolios.sort_into_portfolios(fund_exposures(spark, data_dir),
                                              ["eps_diff_sen_us", "eps_diff_sen_non_us"])
    monthly = portfolios.portfolio_returns(members, excess_returns(spark, data_dir), FACTORS)
    return portfolios.portfolio_alphas(materialize(monthly), FACTORS)


__all__ = ["fund_quarter_sums", "fund_exposures", "intl_share_trend", "fund_profile",
           "alpha_attribution", "alpha_attribution_fit", "alpha_attribution_weighted",
           "fund_exposures_market_weights", "alpha_attribution_by_market", "response_portfolios"]
