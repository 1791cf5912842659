"""Operators on small tables built here, with hand-worked expected values."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.functions import expressions as ex
from fundlens.operators import cleaning, describe, estimates, exposures, fx, ols, quantiles
from fundlens.operators import returns as rets

D = dt.date
EST_SCHEMA = ("ticker string, cusip string, fpedats date, statpers date, measure string, "
              "estflag string, fiscalp string, fpi string, curcode string, meanest double")


def est_row(fpedats, statpers, meanest, fpi="6", ticker="A", cusip="00000001", cur="USD"):
    return (ticker, cusip, fpedats, statpers, "EPS", "P", "QTR", fpi, cur, meanest)


def test_window_bounds_inclusive(spark):
    df = spark.createDataFrame([(D(2014, 12, 31),), (D(2015, 1, 1),), (D(2024, 12, 31),),
                                (D(2025, 1, 1),)], "d date")
    kept = sorted(r.d for r in df.where(ex.in_window("d")).collect())
    assert kept == [D(2015, 1, 1), D(2024, 12, 31)]


def test_nearest_snapshot_takes_latest_before_period_end(spark):
    end = D(2020, 3, 31)
    rows = [est_row(end, D(2020, 2, 20), 1.0), est_row(end, D(2020, 3, 19), 2.0),
            est_row(end, D(2020, 3, 31), 3.0), est_row(end, D(2020, 4, 2), 4.0)]
    df = estimates.filter_eps_estimates(spark.createDataFrame(rows, EST_SCHEMA))
    out = estimates.nearest_snapshot(df).collect()
    assert [r.statpers for r in out] == [D(2020, 3, 19)]


def test_nearest_snapshot_tie_goes_to_lower_horizon(spark):
    end = D(2020, 6, 30)
    rows = [est_row(end, D(2020, 6, 18), 2.0, fpi="7"), est_row(end, D(2020, 6, 18), 1.0, fpi="6")]
    out = estimates.nearest_snapshot(spark.createDataFrame(rows, EST_SCHEMA)).collect()
    assert [(r.fpi, r.meanest) for r in out] == [("6", 1.0)]


def test_lag_difference_between_periods(spark):
    rows = [est_row(D(2020, 3, 31), D(2020, 3, 19), 1.0),
            est_row(D(2020, 6, 30), D(2020, 6, 18), 1.5),
            est_row(D(2020, 12, 31), D(2020, 12, 17), 1.25)]
    out = estimates.eps_forecast_change(spark.createDataFrame(rows, EST_SCHEMA)).collect()
    got = sorted((r.fpedats, r.eps_diff) for r in out)
    assert got == [(D(2020, 6, 30), 0.5), (D(2020, 12, 31), -0.25)]


def test_lag_difference_missing_values(spark):
    rows = [est_row(D(2020, 3, 31), D(2020, 3, 19), 1.0),
            est_row(D(2020, 6, 30), D(2020, 6, 18), None),
            est_row(D(2020, 9, 30), D(2020, 9, 17), 2.0)]
    out = estimates.eps_forecast_change(spark.createDataFrame(rows, EST_SCHEMA)).collect()
    assert [(r.fpedats, r.eps_diff) for r in out] == [(D(2020, 6, 30), None)]


def test_two_tickers_give_a_within_period_difference(spark):
    end = D(2020, 3, 31)
    rows = [est_row(end, D(2020, 3, 19), 1.0, ticker="A"),
            est_row(end, D(2020, 3, 19), 1.5, ticker="B")]
    out = estimates.eps_forecast_change(spark.createDataFrame(rows, EST_SCHEMA)).collect()
    assert [(r.ticker, r.eps_diff) for r in out] == [("B", 0.5)]


def test_cross_rate_and_conversion(spark):
    schema = "datadate date, fromcurd string, tocurd string, exratd decimal(18,8)"
    from decimal import Decimal
    rows = [(D(2020, 3, 31), "GBP", "USD", Decimal("1.25")),
            (D(2020, 3, 31), "GBP", "JPY", Decimal("150")),
            (D(2020, 3, 30), "GBP", "EUR", Decimal("1.1")),
            (D(2020, 3, 30), "GBP", "USD", Decimal("1.2"))]
    rates = {(r.datadate, r.tocurd): r.usd_to_currency_rate
             for r in fx.usd_cross_rates(spark.createDataFrame(rows, schema)).collect()}
    assert rates == {(D(2020, 3, 31), "USD"): 1.0, (D(2020, 3, 31), "JPY"): 120.0}
    assert 2400 / rates[(D(2020, 3, 31), "JPY")] == 20.0


def test_position_value_rounding(spark):
    df = spark.createDataFrame([(5.0,), (-5.0,), (None,)], "q double")
    away = [r[0] for r in df.select(ex.position_value("q", F.lit(0.5))).collect()]
    even = [r[0] for r in df.select(ex.position_value("q", F.lit(0.5), ex.round_half_even)).collect()]
    assert away == [3.0, -3.0, 0.0]
    assert even == [2.0, -2.0, 0.0]


def test_asset_filter_and_log(spark):
    # NaN is read as missing by the readers; here it is built directly.
    vals = [None, float("nan"), float("inf"), 0.0, -5.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "asset double")
    kept = cleaning.filter_valid_assets(df)
    got = sorted((r.asset, r.lg) for r in kept.select("asset", ex.log_size("asset").alias("lg")).collect())
    assert got[0] == (-5.0, None)
    assert got[1][0] == 10.0 and math.isclose(got[1][1], math.log(10.0))


def test_exact_quantiles_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    lo, hi, n = cleaning.trim_bounds(df, "v")
    assert n == 4 and math.isclose(lo, 1.03) and math.isclose(hi, 9.82)
    kept = sorted(r.v for r in cleaning.trim_to_bounds(df, lo, hi, "v").collect())
    assert kept == [2.0, 4.0]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    vals = np.round(rng.standard_t(3, size=5000), 2)
    vals[:700] = 0.5
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    n, got = quantiles.exact_quantiles(df, "v", probs, accuracy=200)["v"]
    assert n == 5000
    np.testing.assert_allclose(got, np.quantile(vals, probs), rtol=0, atol=1e-12)


def test_exact_quantiles_widen_brackets_that_miss(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vals = np.round(rng.normal(size=4000), 2)
    df = spark.createDataFrame([(float(v), float(-v)) for v in vals], "v double, w double").repartition(3)
    passes, look = [], quantiles._look_inside
    monkeypatch.setattr(quantiles, "_look_inside", lambda *a: passes.append(1) or look(*a))
    probs = [0.0, 0.013, 0.5, 0.9, 1.0]
    # A coarse sketch and no margin: brackets are single values, far from the wanted ranks.
    got = quantiles.exact_quantiles(df, ["v", "w"], probs, accuracy=5, margin=0.0)
    assert len(passes) > 1
    np.testing.assert_allclose(got["v"][1], np.quantile(vals, probs), atol=1e-12)
    np.testing.assert_allclose(got["w"][1], np.quantile(-vals, probs), atol=1e-12)


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert quantiles.exact_quantiles(df, "v", [0.5])["v"] == (0, [None])


def test_describe_columns(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    r = describe.describe_columns(df, ["x"]).first()
    assert (r.q1, r.median, r.q3, r.mean, r.nulls, r.min, r.max) == (1.75, 3.0, 5.5, 4.25, 1, 1.0, 10.0)


def test_kernel_density(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    rows = {r.point: r for r in describe.kernel_density(df, "v").collect()}
    assert len(rows) == 512 and rows[1].x == 1.0 and math.isclose(rows[512].x, 10.0)
    vals = np.array([1.0, 2.0, 4.0, 10.0])
    iqr = np.quantile(vals, 0.75) - np.quantile(vals, 0.25)
    h = 0.9 * min(vals.std(ddof=1), iqr / 1.34) * 4 ** -0.2
    assert math.isclose(h, 1.908785, rel_tol=1e-6)
    assert math.isclose(rows[1].density, 0.112997, rel_tol=1e-5)


def test_kernel_density_equals_the_full_sum_on_wide_data(spark):
    # A tight cluster and a few far outliers: most grid points lie beyond the reach of
    # most values, and some points are reached by no value at all.
    vals = np.concatenate([np.linspace(-1.0, 1.0, 200), [500.0, 900.0, 1000.0]])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    got = describe.kernel_density(df, "v").orderBy("point").toPandas()
    n = len(vals)
    iqr = np.quantile(vals, 0.75) - np.quantile(vals, 0.25)
    h = 0.9 * min(vals.std(ddof=1), iqr / 1.34) * n ** -0.2
    grid = vals.min() + np.arange(512) * (vals.max() - vals.min()) / 511
    full = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(axis=1)
    expected = full / (n * h * math.sqrt(2 * math.pi))
    assert list(got.point) == list(range(1, 513))
    np.testing.assert_allclose(got.x.values, grid, rtol=1e-12, atol=1e-9)
    np.testing.assert_allclose(got.density.values, expected, rtol=1e-9, atol=0.0)
    assert (got.density == 0.0).sum() > 0


def test_signed_log_gates_on_raw_change(spark):
    df = spark.createDataFrame([(999.0, 0.0), (999.0, -99.0)], "amt double, chg_amt double")
    out = cleaning.log_scale(df.select(F.lit(1).cast("bigint").alias("fundno"),
                                       F.lit(D(2020, 3, 31)).alias("rdate"),
                                       F.lit("USD").alias("market"), F.lit(0.1).alias("eps_diff"),
                                       "amt", "chg_amt", F.lit(5.0).alias("asset"))).collect()
    assert [(r.amt, r.chg_amt) for r in out] == [(0.0, 0.0), (3.0, -2.0)]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 1.0, 3.0)], "g int, x double, y double")
    assert describe.pearson_by(df, ["g"], "x", "y", "c").first().c is None


CLEAN_SCHEMA = "fundno bigint, rdate date, is_us int, amt double, eps_diff double, chg_amt double"


def test_exposure_shares_and_weighted_means(spark):
    rows = [(1, D(2020, 3, 31), 1, 4.0, 0.5, 1.0), (1, D(2020, 3, 31), 0, 1.0, 1.0, 1.0),
            (1, D(2020, 3, 31), 0, 3.0, -1.0, 1.0)]
    r = exposures.fund_quarter_sums(spark.createDataFrame(rows, CLEAN_SCHEMA)).first()
    assert (r.intl_share, r.eps_diff_us, r.eps_diff_non_us) == (0.5, 0.5, -0.5)
    assert (r.eps_diff_us_wt, r.eps_diff_non_us_wt) == (0.25, -0.25)


def test_us_only_quarter_is_dropped(spark):
    rows = [(1, D(2020, 3, 31), 1, 4.0, 0.5, 1.0)]
    sums = exposures.fund_quarter_sums(spark.createDataFrame(rows, CLEAN_SCHEMA))
    assert sums.first().amt_non_us == 0.0
    assert exposures.keep_two_sided(sums).count() == 0


@pytest.mark.parametrize("pairs,expected", [
    ([(2.0, 1.0), (0.0, 0.0)], 2.0),
    ([(2.0, 1.0), (3.0, 0.0)], math.inf),
    ([(3.0, 0.0), (-3.0, 0.0)], "nan"),
])
def test_sensitivity_missing_value_rules(spark, pairs, expected):
    rows = [(1, D(2020, 3, 31), 0, 1.0, e, c) for c, e in pairs]
    r = exposures.fund_quarter_sums(spark.createDataFrame(rows, CLEAN_SCHEMA)).first()
    if expected == "nan":
        assert math.isnan(r.eps_diff_sen_non_us)
    else:
        assert r.eps_diff_sen_non_us == expected


def test_standardize(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "s double")
    assert sorted(r.s for r in exposures.standardize(df, ["s"]).collect()) == [-1.0, 0.0, 1.0]


def test_bridge_collapses_equal_class_returns(spark):
    cl = spark.createDataFrame([(10, 100), (11, 100), (12, 100)], "crsp_fundno bigint, wficn bigint")
    fl = spark.createDataFrame([(100, 1, D(2020, 3, 31))], "wficn bigint, fundno bigint, rdate date")
    fr = spark.createDataFrame([(10, D(2020, 5, 31), 0.01), (11, D(2020, 5, 31), 0.01),
                                (12, D(2020, 5, 31), 0.02)],
                               "crsp_fundno bigint, caldt date, mret double")
    bridge = rets.returns_bridge(cl, fl, fr)
    assert sorted(r.mret for r in bridge.collect()) == [0.01, 0.02]
    fac = spark.createDataFrame([(D(2020, 5, 1), D(2020, 5, 29), 0.1, 0.0, 0.0, 0.001, 0.0)],
                                "date date, dateff date, mktrf double, smb double, hml double, "
                                "rf double, umd double")
    assert rets.monthly_factor_match(bridge, fac).count() == 2


def test_pooled_ols_matches_worked_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 5.0), (4.0, 6.0)], "x double, y double")
    fit = ols.fit_ols(df, [], "y", ["x"])
    terms = {r.term: r for r in ols.coefficient_table(fit, [], ["(Intercept)", "x"]).collect()}
    assert math.isclose(terms["(Intercept)"].estimate, 0.5, abs_tol=1e-12)
    assert math.isclose(terms["(Intercept)"].std_error, 0.387298, rel_tol=1e-5)
    assert math.isclose(terms["x"].estimate, 1.4, rel_tol=1e-12)
    assert math.isclose(terms["x"].std_error, 0.141421, rel_tol=1e-5)
    assert math.isclose(terms["x"].p_value, 0.010051, rel_tol=1e-4)
    stats = ols.fit_statistics(fit, [], 1).first()
    assert math.isclose(stats.r2, 0.98) and math.isclose(stats.adj_r2, 0.97)


def test_single_row_fund_gets_alpha_only(spark):
    df = spark.createDataFrame([(7, 0.02, 0.1, 0.2, 0.3, 0.4)],
                               "fundno bigint, excess_ret double, mktrf double, smb double, "
                               "hml double, umd double")
    r = rets.factor_loadings(rets.factor_fits(df)).first()
    assert r.alpha == 0.02 and r.beta_mkt is None and r.beta_umd is None


def test_collinear_regressor_is_null(spark):
    rng = np.random.default_rng(0)
    x1 = rng.normal(size=50)
    rows = [(float(a), float(2 * a), float(b), float(1 + 3 * a + b + e))
            for a, b, e in zip(x1, rng.normal(size=50), rng.normal(scale=0.1, size=50))]
    df = spark.createDataFrame(rows, "a double, a2 double, b double, y double")
    r = ols.fit_ols(df, [], "y", ["a", "a2", "b"]).first()
    assert r.coef[2] is None and r.rank == 3
    X = np.column_stack([np.ones(50), x1, [r_[2] for r_ in rows]])
    b, *_ = np.linalg.lstsq(X, [r_[3] for r_ in rows], rcond=None)
    np.testing.assert_allclose([r.coef[0], r.coef[1], r.coef[3]], b, rtol=1e-9)


def test_pooled_fit_over_no_rows(spark):
    df = spark.createDataFrame([], "x double, y double")
    fit = ols.fit_ols(df, [], "y", ["x"])
    terms = ols.coefficient_table(fit, [], ["(Intercept)", "x"]).collect()
    assert [(t.estimate, t.nobs) for t in terms] == [(None, 0), (None, 0)]
    stats = ols.fit_statistics(fit, [], 1).first()
    assert stats.nobs == 0 and stats.r2 is None and stats.f_p_value is None


def test_home_code_selects_foreign_fund_quarters(spark):
    from fundlens.operators import holdings
    q = D(2020, 3, 31)
    pos = spark.createDataFrame(
        [(q, 1, "00000001", 10.0, 100.0, 5.0), (q, 2, "00000001", 20.0, 100.0, 5.0),
         (q, 2, "00000002", 20.0, 200.0, 5.0)],
        "rdate date, fundno bigint, cusip string, assets double, amt double, chg_amt double")
    changes = spark.createDataFrame(
        [("00000001", "A", q, "USD", "USD", 0.1), ("00000002", "B", q, "EUR", "EUR", 0.2)],
        "cusip string, ticker string, fpedats date, curcode string, market string, eps_diff double")
    us = {r.fundno for r in holdings.foreign_fund_quarters(pos, changes, "US").collect()}
    usd = {r.fundno for r in holdings.foreign_fund_quarters(pos, changes, "USD").collect()}
    assert us == {1, 2} and usd == {2}
    rates = spark.createDataFrame([(q, "USD", 1.0), (q, "EUR", 0.5)],
                                  "datadate date, tocurd string, usd_to_currency_rate double")
    rows = holdings.matched_positions(pos, changes, rates, "USD").collect()
    assert sorted((r.fundno, r.cusip) for r in rows) == [(2, "00000001"), (2, "00000002")]
    panel = {(r.fundno, r.market): r for r in holdings.holdings_panel(pos, changes, rates).collect()}
    assert set(panel) == {(1, "USD"), (2, "USD"), (2, "EUR")}
    assert panel[(2, "EUR")].amt == 400.0 and panel[(2, "EUR")].eps_diff == 0.4


def test_repeated_rates_count_each_time_and_unheld_zero_rates_do_no_harm(spark):
    from fundlens.operators import holdings
    q = D(2020, 3, 31)
    pos = spark.createDataFrame(
        [(q, 1, "00000001", 10.0, 100.0, 5.0), (q, 1, "00000001", 30.0, 300.0, 5.0)],
        "rdate date, fundno bigint, cusip string, assets double, amt double, chg_amt double")
    changes = spark.createDataFrame(
        [("00000001", "A", q, "EUR", "EUR", 0.2)],
        "cusip string, ticker string, fpedats date, curcode string, market string, eps_diff double")
    quotes = "datadate date, tocurd string, usd_to_currency_rate double"
    rates = [(q, "EUR", 0.5), (q, "EUR", 1.0), (q, "JPY", 0.0)]
    row = holdings.holdings_panel(pos, changes, spark.createDataFrame(rates, quotes)).first()
    # 100 and 300 at 0.5 and at 1: the mean of 200, 600, 100 and 300.
    assert (row.amt, row.eps_diff, row.chg_amt, row.asset) == (300.0, 0.3, 8.0, 20.0)
    held = spark.createDataFrame(rates + [(q, "EUR", 0.0)], quotes)
    with pytest.raises(Exception, match="a dollar rate is zero"):
        holdings.holdings_panel(pos, changes, held).collect()


def test_collinear_terms_count_in_degrees_of_freedom_when_asked(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 3.0), (3.0, 6.0, 2.0), (4.0, 8.0, 6.0),
                                (5.0, 10.0, 3.0)], "x double, twice double, y double")
    by_rank, by_terms = (ols.fit_ols(df, [], "y", ["x", "twice"], count_all=c).first()
                         for c in (False, True))
    assert (by_rank.df_resid, by_terms.df_resid) == (3, 2)
    # Slope 0.7; residual sum of squares 14 - 0.7 * 7 = 9.1; x varies by 10.
    assert by_terms.se[1] == pytest.approx((9.1 / 2 / 10) ** 0.5)
    assert by_terms.coef[2] is None


def test_a_converted_tie_rounds_away_from_zero(spark):
    """3489847439 at 1.04 is exactly 3355622537.5."""
    import datetime as dt

    from fundlens.operators.holdings import holdings_panel
    day = dt.date(2020, 3, 31)
    positions = spark.createDataFrame([(day, 1, "A", 1.0, 3489847439.0, 0.0)],
                                      "rdate date, fundno long, cusip string, assets double, amt double, chg_amt double")
    changes = spark.createDataFrame([("A", day, "EUR", "EUR", 0.5)],
                                    "cusip string, fpedats date, curcode string, market string, eps_diff double")
    rates = spark.createDataFrame([(day, "EUR", 1.04)], "datadate date, tocurd string, usd_to_currency_rate double")
    assert holdings_panel(positions, changes, rates).first()["amt"] == 3355622538.0
