"""Jobs on fund returns: the link bridge, factor match, excess returns, their summary
and the per-fund four-factor regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import describe as desc_ops
from fundlens.operators import returns as ret_ops
from fundlens.operators.rolling import rolling_ols
from fundlens.plans.reference_sql import RETURNS, with_ctes
from fundlens.reuse import materialize
from fundlens.sources.tables import read_table


def returns_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share-class returns mapped to funds through the two link tables."""
    return ret_ops.returns_bridge(read_table(spark, data_dir, "class_links"),
                                  read_table(spark, data_dir, "fund_links"),
                                  read_table(spark, data_dir, "fund_returns"))


RETURNS_BRIDGE_SQL = with_ctes(*RETURNS, select="SELECT * FROM bridge")


def monthly_factor_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund returns aligned with the calendar month's factors, with excess return."""
    return ret_ops.monthly_factor_match(returns_bridge(spark, data_dir),
                                        read_table(spark, data_dir, "factors"))


MONTHLY_FACTOR_MATCH_SQL = with_ctes(*RETURNS, select="SELECT * FROM factor_match")


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-month excess returns with factors, without missing excess returns."""
    return ret_ops.excess_returns(monthly_factor_match(spark, data_dir))


EXCESS_RETURNS_SQL = with_ctes(
    *RETURNS, select="SELECT * FROM factor_match WHERE excess_ret IS NOT NULL "
                     "AND NOT isnan(excess_ret)")


def excess_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of excess returns and the four factors before missing
    returns are dropped."""
    matched = materialize(monthly_factor_match(spark, data_dir))
    return desc_ops.describe_columns(matched, ["excess_ret", "mktrf", "smb", "hml", "umd"])


EXCESS_RETURN_SUMMARY_SQL = with_ctes(*RETURNS, select="\n UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, min({c}) AS min, quantile_cont({c}, 0.25) AS q1,
       quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3,
       max({c}) AS max, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM factor_match"""
    for c in ("excess_ret", "mktrf", "smb", "hml", "umd")))


def factor_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fund four-factor fits (moment arrays and fit statistics)."""
    return ret_ops.factor_fits(excess_returns(spark, data_dir))


def factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fund four-factor alpha and betas."""
    return ret_ops.factor_loadings(factor_fits(spark, data_dir))


def fund_regression_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund, the coefficient table of the four-factor regression."""
    return ret_ops.fund_regression_terms(factor_fits(spark, data_dir))


def fund_loadings_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund fit statistics of the four-factor regression."""
    return ret_ops.fund_loadings_fit(factor_fits(spark, data_dir))


def factor_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` factor months of the study window by effective date: the factor
    columns the study fetches (``dateff mktrf smb hml rf umd``), for a quick look."""
    from fundlens.functions.expressions import in_window
    factors = read_table(spark, data_dir, "factors").where(in_window("date"))
    return factors.select("dateff", "mktrf", "smb", "hml", "rf", "umd").orderBy("dateff").limit(n)


FACTOR_PREVIEW_SQL = with_ctes(*RETURNS, select="""
SELECT dateff, mktrf, smb, hml, rf, umd FROM fac
WHERE date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
ORDER BY dateff LIMIT 6""")


def returns_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` fund-month returns of the link bridge by fund, date and return
    (missing returns first), for a quick look."""
    return (returns_bridge(spark, data_dir)
            .orderBy("fundno", "caldt", F.col("mret").asc_nulls_first()).limit(n))


RETURNS_PREVIEW_SQL = with_ctes(*RETURNS, select="""
SELECT * FROM bridge ORDER BY fundno, caldt, mret ASC NULLS FIRST LIMIT 6""")


def rolling_fund_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's four-factor alpha and betas over the 36 months up to each month, where at
    least 24 of them have returns, to see how performance changes over time."""
    excess = excess_returns(spark, data_dir).withColumn("at", F.year("caldt") * 12 + F.month("caldt") - 1)
    fits = rolling_ols(excess, "fundno", "at", "excess_ret", ret_ops.FACTORS)
    month = F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))
    return fits.select("fundno", month.alias("month"),
                       *[F.col("coef")[i].alias(name) for i, name in enumerate(ret_ops.LOADING_NAMES)],
                       F.col("se")[0].alias("alpha_std_error"), "nobs", "months")
