"""Jobs that clean and describe the raw panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import cleaning as clean_ops
from fundlens.operators import describe as desc_ops
from fundlens.plans.panel import holdings_panel
from fundlens.plans.reference_sql import CLEAN, with_ctes
from fundlens.reuse import materialize


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw panel, computed once and checkpointed for multi-pass jobs."""
    return materialize(holdings_panel(spark, data_dir))


def asset_filtered_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw panel rows with a present, finite, non-zero fund size."""
    return clean_ops.filter_valid_assets(holdings_panel(spark, data_dir))


ASSET_FILTERED_PANEL_SQL = with_ctes(*CLEAN, select="SELECT * FROM asset_panel")


def _bounds_frame(spark, lo, hi, n) -> DataFrame:
    return spark.createDataFrame([(lo, hi, n)], "q_low double, q_high double, n bigint")


def trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1% and 99% quantiles of the EPS change over the asset-filtered panel."""
    valid = clean_ops.filter_valid_assets(raw_panel(spark, data_dir))
    return _bounds_frame(spark, *clean_ops.trim_bounds(valid))


TRIM_BOUNDS_SQL = with_ctes(*CLEAN, select="SELECT q_low, q_high, n FROM bounds")


def trim_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 1% and 99% quantiles for very large panels (rank error at most
    n/10000); the exact bounds remain the default for trimming."""
    valid = clean_ops.filter_valid_assets(holdings_panel(spark, data_dir))
    return _bounds_frame(spark, *clean_ops.trim_bounds_approx(valid))


def trimmed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset-filtered rows whose EPS change lies inside the global bounds."""
    valid = clean_ops.filter_valid_assets(raw_panel(spark, data_dir))
    lo, hi, _ = clean_ops.trim_bounds(valid)
    return clean_ops.trim_to_bounds(valid, lo, hi)


TRIMMED_PANEL_SQL = with_ctes(*CLEAN, select="SELECT * FROM trimmed")


def market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per market after trimming, ranked by count then market."""
    return desc_ops.ranked_counts(trimmed_panel(spark, data_dir), "market")


MARKET_COUNTS_SQL = with_ctes(*CLEAN, select="""
SELECT market, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, market ASC NULLS FIRST) AS INTEGER)
         AS rank
FROM trimmed GROUP BY market""")


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, trimmed, market-restricted and log-scaled panel."""
    return clean_ops.clean_panel(raw_panel(spark, data_dir))


CLEAN_PANEL_SQL = with_ctes(*CLEAN, select="SELECT * FROM clean")


def clean_panel_usd_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel whose trim bounds come from USD-market rows only."""
    return clean_ops.clean_panel(raw_panel(spark, data_dir), markets=("USD",),
                                 bounds_from_market="USD")


CLEAN_PANEL_USD_TRIM_SQL = with_ctes(*CLEAN, select="""
, usd_panel AS (SELECT * FROM asset_panel WHERE market = 'USD'),
usd_bounds AS (
  SELECT quantile_cont(eps_diff, 0.01) AS q_low, quantile_cont(eps_diff, 0.99) AS q_high
  FROM usd_panel
)
SELECT fundno, rdate, market, eps_diff,
       CASE WHEN chg_amt = 0 THEN 0.0 ELSE sign(amt) * log10(abs(amt) + 1) END AS amt,
       CASE WHEN chg_amt = 0 THEN 0.0 ELSE sign(chg_amt) * log10(abs(chg_amt) + 1) END
         AS chg_amt,
       CASE WHEN asset > 0 THEN ln(asset) END AS asset,
       CAST(year(rdate) AS INTEGER) AS year, 1 AS is_us
FROM usd_panel u, usd_bounds b
WHERE u.eps_diff >= b.q_low AND u.eps_diff <= b.q_high""")


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, funds and dates at each stage from the raw panel to the model sample."""
    raw = raw_panel(spark, data_dir)
    lo, hi, _ = clean_ops.trim_bounds(clean_ops.filter_valid_assets(raw))
    return clean_ops.stage_counts(raw, lo, hi)


CLEANING_STAGE_COUNTS_SQL = with_ctes(*CLEAN, select="""
, complete AS (
  SELECT * FROM clean
  WHERE chg_amt IS NOT NULL AND NOT isnan(chg_amt) AND abs(chg_amt) < 'inf'::DOUBLE
    AND eps_diff IS NOT NULL AND NOT isnan(eps_diff) AND abs(eps_diff) < 'inf'::DOUBLE
    AND asset IS NOT NULL AND NOT isnan(asset) AND abs(asset) < 'inf'::DOUBLE
)
SELECT 'raw' AS stage, count(*) AS rows, count(DISTINCT fundno) AS funds,
       count(DISTINCT rdate) AS dates FROM raw_panel
UNION ALL SELECT 'asset_filter', count(*), count(DISTINCT fundno), count(DISTINCT rdate)
  FROM asset_panel
UNION ALL SELECT 'trim', count(*), count(DISTINCT fundno), count(DISTINCT rdate) FROM trimmed
UNION ALL SELECT 'markets', count(*), count(DISTINCT fundno), count(DISTINCT rdate) FROM clean
UNION ALL SELECT 'complete', count(*), count(DISTINCT fundno), count(DISTINCT rdate)
  FROM complete""")


def eps_change_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of the USD-market EPS change before trimming, on 512 points."""
    valid = clean_ops.filter_valid_assets(raw_panel(spark, data_dir))
    return desc_ops.kernel_density(valid.where(F.col("market") == "USD"), "eps_diff")


EPS_CHANGE_DENSITY_SQL = with_ctes(*CLEAN, select="""
, vals AS (SELECT eps_diff AS v FROM asset_panel WHERE market = 'USD' AND eps_diff IS NOT NULL),
st AS (
  SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM vals
),
bw AS (
  SELECT n, lo, hi, (hi - lo) / 511.0 AS step,
         0.9 * (CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.34) END) * pow(n, -0.2) AS h
  FROM st
),
grid AS (SELECT i FROM range(0, 512) t(i))
SELECT CAST(g.i + 1 AS INTEGER) AS point, b.lo + g.i * b.step AS x,
       sum(exp(-0.5 * ((b.lo + g.i * b.step - v.v) / b.h) ^ 2)) / (b.n * b.h * sqrt(2 * pi()))
         AS density
FROM grid g, bw b, vals v
GROUP BY g.i, b.lo, b.step, b.n, b.h""")


def yearly_eps_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, correlation of non-US EPS changes with logged position changes."""
    clean = clean_panel(spark, data_dir)
    rows = clean.where((F.col("is_us") == 0) & F.col("eps_diff").isNotNull()
                       & F.col("chg_amt").isNotNull())
    return desc_ops.pearson_by(rows, ["year"], "eps_diff", "chg_amt", "cor_eps_logchg")


YEARLY_EPS_CORR_SQL = with_ctes(*CLEAN, select="""
SELECT year,
       CASE WHEN regr_sxx(chg_amt, eps_diff) > 0 AND regr_syy(chg_amt, eps_diff) > 0
            THEN regr_sxy(chg_amt, eps_diff)
                 / sqrt(regr_sxx(chg_amt, eps_diff) * regr_syy(chg_amt, eps_diff))
       END AS cor_eps_logchg
FROM clean WHERE is_us = 0 AND eps_diff IS NOT NULL AND chg_amt IS NOT NULL
GROUP BY year""")


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean EPS change and mean logged position change per report date and market."""
    return desc_ops.group_means(clean_panel(spark, data_dir), ["rdate", "market", "is_us"],
                                {"mean_eps_diff": "eps_diff", "mean_log_chg": "chg_amt"})


MARKET_SUMMARY_SQL = with_ctes(*CLEAN, select="""
SELECT rdate, market, is_us, avg(eps_diff) AS mean_eps_diff, avg(chg_amt) AS mean_log_chg,
       count(*) AS count
FROM clean GROUP BY rdate, market, is_us""")
