"""Cleaning, returns and exposure jobs against reference SQL over the same inputs."""

import pytest

from fundlens.plans import cleaning, exposures, returns
from fundlens.sources import tables
from oracle import assert_same

CASES = [
    (tables.input_scan, tables.INPUT_SCAN_SQL),
    (cleaning.asset_filtered_panel, cleaning.ASSET_FILTERED_PANEL_SQL),
    (cleaning.trim_bounds, cleaning.TRIM_BOUNDS_SQL),
    (cleaning.trimmed_panel, cleaning.TRIMMED_PANEL_SQL),
    (cleaning.market_counts, cleaning.MARKET_COUNTS_SQL),
    (cleaning.clean_panel, cleaning.CLEAN_PANEL_SQL),
    (cleaning.clean_panel_usd_trim, cleaning.CLEAN_PANEL_USD_TRIM_SQL),
    (cleaning.cleaning_stage_counts, cleaning.CLEANING_STAGE_COUNTS_SQL),
    (cleaning.eps_change_density, cleaning.EPS_CHANGE_DENSITY_SQL),
    (cleaning.yearly_eps_corr, cleaning.YEARLY_EPS_CORR_SQL),
    (cleaning.market_summary, cleaning.MARKET_SUMMARY_SQL),
    (returns.returns_bridge, returns.RETURNS_BRIDGE_SQL),
    (returns.monthly_factor_match, returns.MONTHLY_FACTOR_MATCH_SQL),
    (returns.excess_returns, returns.EXCESS_RETURNS_SQL),
    (returns.excess_return_summary, returns.EXCESS_RETURN_SUMMARY_SQL),
    (returns.factor_preview, returns.FACTOR_PREVIEW_SQL),
    (returns.returns_preview, returns.RETURNS_PREVIEW_SQL),
    (exposures.fund_quarter_sums, exposures.FUND_QUARTER_SUMS_SQL),
    (exposures.fund_exposures, exposures.FUND_EXPOSURES_SQL),
    (exposures.intl_share_trend, exposures.INTL_SHARE_TREND_SQL),
    (exposures.fund_exposures_market_weights, exposures.FUND_EXPOSURES_MARKET_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), sql, data_dir, rel=1e-8, abs_=1e-9) > 0


def test_approximate_bounds_are_within_rank_tolerance(spark, sf001):
    import numpy as np
    from fundlens.operators import cleaning as ops
    from fundlens.plans.panel import holdings_panel
    valid = ops.filter_valid_assets(holdings_panel(spark, sf001))
    vals = np.sort([r[0] for r in valid.select("eps_diff").collect() if r[0] is not None])
    lo, hi, n = ops.trim_bounds_approx(valid)
    assert n == len(vals)
    for q, p in ((lo, 0.01), (hi, 0.99)):
        # The places in the sorted values between which the result lies.
        first = np.searchsorted(vals, q, "left") - (q not in vals)
        last = np.searchsorted(vals, q, "right") - (q in vals)
        target = (n - 1) * p
        assert first - 0.001 * n <= target <= last + 0.001 * n


@pytest.mark.parametrize("n", [1, 100, 800, 5000])
def test_approximate_quantiles_of_small_panels(spark, n):
    from fundlens.operators.quantiles import approx_quantiles
    values = spark.range(n).selectExpr("double(id) AS x")
    found, (lo, hi) = approx_quantiles(values, "x", [0.01, 0.99])
    assert found == n
    assert abs(lo - 0.01 * (n - 1)) <= 0.001 * n and abs(hi - 0.99 * (n - 1)) <= 0.001 * n


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_held_zero_rate_is_an_error(spark, ansi):
    from pyspark.sql import functions as F
    from fundlens.operators.holdings import in_dollars
    rates = spark.createDataFrame([(6.0, 2.0), (1.0, None), (None, 4.0)], "v double, r double")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        dollars = in_dollars(F.col("v"), F.col("r"))
        assert rates.agg(F.avg(dollars)).first()[0] == 3.0
        with pytest.raises(Exception, match="rate is zero"):
            rates.selectExpr("v", "0D AS r").agg(F.avg(dollars)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_stage_counts_never_grow(spark, odd):
    rows = cleaning.cleaning_stage_counts(spark, odd).collect()
    assert [r.stage for r in rows] == ["raw", "asset_filter", "trim", "markets", "complete"]
    for a, b in zip(rows, rows[1:]):
        assert b.rows <= a.rows and b.funds <= a.funds and b.dates <= a.dates


def test_market_rank_order(spark, sf001):
    rows = sorted(cleaning.market_counts(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all((a.n, b.market) >= (b.n, a.market) for a, b in zip(rows, rows[1:]))


def test_standardized_sensitivities(spark, sf001):
    import math
    df = exposures.fund_exposures(spark, sf001)
    from pyspark.sql import functions as F
    s = df.agg(F.avg("eps_diff_sen_us"), F.stddev_samp("eps_diff_sen_us"),
               F.avg("eps_diff_sen_non_us"), F.stddev_samp("eps_diff_sen_non_us")).first()
    assert abs(s[0]) < 1e-12 and math.isclose(s[1], 1.0) and abs(s[2]) < 1e-12
    assert math.isclose(s[3], 1.0)


def test_market_shares_sum_to_one_per_fund_quarter(spark, sf001):
    pdf = exposures.fund_exposures_market_weights(spark, sf001).toPandas()
    sums = pdf.dropna(subset=["share"]).groupby(["fundno", "rdate"])["share"].sum()
    assert len(sums) > 0 and (sums - 1.0).abs().max() < 1e-9
    assert pdf.groupby(["fundno", "rdate", "market"]).size().max() == 1
