"""Jobs for the first hypothesis: the two-way fixed-effects regression of logged
position changes on EPS forecast changes, a US indicator, logged fund size and the
EPS-by-US interaction, absorbing one effect per fund and one per report date."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.distributions import t_two_sided_p
from fundlens.functions.expressions import is_finite, log_size, signed_log10
from fundlens.operators import cleaning as clean_ops
from fundlens.operators import fixed_effects as fe
from fundlens.operators.cell_effects import fit_cells
from fundlens.operators.cleaning import HOME_MARKET, STUDY_MARKETS
from fundlens.plans.cleaning import clean_panel
from fundlens.plans.panel import matched_positions
from fundlens.reuse import materialize

OUTCOME = "chg_amt"
COLUMNS = [OUTCOME] + fe.RESPONSE_TERMS


def absorb_effects(sample: DataFrame, columns, method: str = "exact"):
    """Absorb fund and date effects from ``columns``, exactly or, if asked for, by
    ``alternating`` demeaning; the residuals come back checkpointed. The exact method
    solves one equation per report date, of which a study window has forty."""
    absorb = fe.absorb_alternating if method == "alternating" else fe.absorb_exact
    resid, info = absorb(sample, columns)
    return materialize(resid), info


def _absorbed(spark: SparkSession, data_dir: str, method: str = "exact"):
    sample = materialize(fe.response_sample(clean_panel(spark, data_dir)))
    resid, info = absorb_effects(sample, COLUMNS, method)
    return sample, resid, info


def _term_table(spark: SparkSession, fit: dict, se_key: str, df_resid,
                terms=fe.RESPONSE_TERMS) -> DataFrame:
    rows = []
    for j, term in enumerate(terms):
        est = fit["coef"][j]
        se = fit[se_key][j]
        rows.append((term, None if not np.isfinite(est) else float(est),
                     None if not np.isfinite(se) else float(se)))
    df = spark.createDataFrame(rows, "term string, estimate double, std_error double")
    t = F.try_divide(F.col("estimate"), F.col("std_error"))
    return df.select("term", "estimate", "std_error", t.alias("t_value"),
                     t_two_sided_p(t, F.lit(float(df_resid))).alias("p_value"),
                     F.lit(fit["nobs"]).cast("bigint").alias("nobs"))


def response_fit(spark: SparkSession, data_dir: str, method: str = "exact") -> dict:
    """The fitted regression as a dict of estimates, errors and fit statistics."""
    sample, resid, info = _absorbed(spark, data_dir, method)
    return fe.fit_absorbed(resid, sample, OUTCOME, fe.RESPONSE_TERMS, info, cluster="rdate")


def holdings_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table with classical errors."""
    fit = response_fit(spark, data_dir)
    return _term_table(spark, fit, "se", fit["df_resid"])


def holdings_response_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table with errors clustered by report date (G - 1 degrees)."""
    fit = response_fit(spark, data_dir)
    return _term_table(spark, fit, "se_cluster", max(fit["clusters"] - 1, 0))


def holdings_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics: rows, funds, dates, components, residual degrees of freedom,
    residual sum of squares, R-squared and within R-squared."""
    fit = response_fit(spark, data_dir)
    row = (fit["nobs"], fit["funds"], fit["dates"], fit["components"], fit["df_resid"],
           float(fit["rss"]), None if fit["r2"] is None else float(fit["r2"]),
           None if fit["r2_within"] is None else float(fit["r2_within"]))
    return spark.createDataFrame([row], "nobs bigint, funds bigint, dates bigint, "
                                        "components bigint, df_resid bigint, rss double, "
                                        "r2 double, r2_within double")


def fixed_effects_absorb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-sample columns with fund and report-date effects removed exactly."""
    _, resid, _ = _absorbed(spark, data_dir)
    return resid.select("fundno", "rdate", "market",
                        *[F.col(fe._safe(c)).alias(fe.RESIDUAL_NAMES[c]) for c in COLUMNS])


def holdings_response_by_market(spark: SparkSession, data_dir: str,
                                markets=STUDY_MARKETS, base: str = HOME_MARKET) -> DataFrame:
    """The fixed-effects response with one EPS slope per studied market instead of one
    slope plus a US difference, to see which markets drive the response.

    Regressors: ``eps_diff`` times each market's indicator, an indicator for each market
    other than ``base`` and logged fund size; fund and report-date effects are absorbed
    exactly as in :func:`holdings_response`. A market with no rows, or whose slope is
    not identified, gets missing estimates. Errors are classical, with the absorbed
    effects counted in the degrees of freedom.
    """
    terms = fe.market_terms(markets, base)
    sample = materialize(fe.market_response_sample(clean_panel(spark, data_dir),
                                                   markets, base))
    resid, info = absorb_effects(sample, [OUTCOME] + terms)
    fit = fe.fit_absorbed(resid, sample, OUTCOME, terms, info, cluster=None)
    return _term_table(spark, fit, "se", fit["df_resid"], terms)


def holdings_response_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-effects response with one EPS slope per calendar year of the report
    date, beside the US indicator, logged fund size and the EPS-by-US product, to see
    whether the response changes over the study's years.

    Fund and report-date effects are absorbed exactly as in :func:`holdings_response`;
    the years are the sample's own (at most one per year of the study window). Errors
    are classical, with the absorbed effects counted in the degrees of freedom.
    """
    clean = materialize(clean_panel(spark, data_dir))
    years = sorted(r[0] for r in clean.select("year").where(F.col("year").isNotNull())
                   .distinct().collect())
    terms = fe.year_terms(years)
    sample = fe.year_response_sample(clean, years)
    resid, info = absorb_effects(sample, [OUTCOME] + terms)
    fit = fe.fit_absorbed(resid, sample, OUTCOME, terms, info, cluster=None)
    return _term_table(spark, fit, "se", fit["df_resid"], terms)


def holdings_response_alternating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same coefficient table from alternating demeaning run to convergence; the
    job fails rather than return unconverged slopes."""
    fit = response_fit(spark, data_dir, method="alternating")
    return _term_table(spark, fit, "se", fit["df_resid"])


def stock_sample(matched: DataFrame, markets=STUDY_MARKETS, home: str = HOME_MARKET) -> DataFrame:
    """Single positions with the outcome and regressors of the response: the rows of
    ``matched_positions`` cleaned as the panel is, with bounds from all of them."""
    valid = materialize(clean_ops.filter_valid_assets(matched, "assets").select(
        "fundno", "rdate", "market", "assets", "usd_eps_diff", "usd_chg_amt"))
    lo, hi, _ = clean_ops.trim_bounds(valid, "usd_eps_diff")
    kept = clean_ops.restrict_markets(clean_ops.trim_to_bounds(valid, lo, hi, "usd_eps_diff"), markets)
    is_us = (F.col("market") == home).cast("double")
    rows = kept.select(
        "fundno", "rdate", signed_log10("usd_chg_amt", "usd_chg_amt").alias("chg_amt"),
        F.col("usd_eps_diff").alias("eps_diff"), is_us.alias("is_us"), log_size("assets").alias("asset"),
        (F.col("usd_eps_diff") * is_us).alias("eps_diff:is_us"))
    return rows.where(is_finite("chg_amt") & F.col("asset").isNotNull())


def stock_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response regression on single stock positions instead of market averages: does a
    fund trade a stock when that stock's forecast changes? Errors are classical."""
    fit = fit_cells(stock_sample(matched_positions(spark, data_dir)), OUTCOME, fe.RESPONSE_TERMS)
    return _term_table(spark, fit, "se", fit["df_resid"])
