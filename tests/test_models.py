"""Regression jobs against NumPy least squares on the same rows."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from fundlens.operators import fixed_effects as fe
from fundlens.plans import exposures, response, returns
from fundlens.plans.cleaning import clean_panel


def _lstsq(X, y):
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    res = y - X @ b
    rank = np.linalg.matrix_rank(X)
    s2 = res @ res / (len(y) - rank)
    return b, np.sqrt(np.diag(s2 * np.linalg.pinv(X.T @ X))), res


def test_factor_loadings_match_numpy(spark, sf001):
    ex = returns.excess_returns(spark, sf001).toPandas().dropna(
        subset=["excess_ret", "mktrf", "smb", "hml", "umd"])
    got = returns.fund_regression_terms(spark, sf001).toPandas()
    for fund, g in ex.groupby("fundno"):
        X = np.column_stack([np.ones(len(g)), g[["mktrf", "smb", "hml", "umd"]].values])
        if len(g) <= 5:
            continue
        b, se, _ = _lstsq(X, g["excess_ret"].values)
        mine = got[got.fundno == fund].set_index("term").loc[list(returns.ret_ops.TERM_NAMES)]
        np.testing.assert_allclose(mine["estimate"].values, b, rtol=1e-7, atol=1e-10)
        np.testing.assert_allclose(mine["std_error"].values, se, rtol=1e-6)
        assert (mine["nobs"] == len(g)).all()


def test_loadings_fit(spark, sf001):
    fit = returns.fund_loadings_fit(spark, sf001).toPandas().set_index("fundno")
    assert ((fit["r2"] <= 1) & (fit["rank"] <= 5)).all()
    ex = returns.excess_returns(spark, sf001).toPandas().dropna(
        subset=["excess_ret", "mktrf", "smb", "hml", "umd"])
    for fund, g in ex.groupby("fundno"):
        if len(g) > 5:
            y = g["excess_ret"].values
            _, _, res = _lstsq(np.column_stack([np.ones(len(g)), g[["mktrf", "smb", "hml", "umd"]].values]), y)
            mine = fit.loc[fund]
            assert (mine["nobs"], mine["rank"]) == (len(g), 5)
            assert math.isclose(mine["r2"], 1 - res @ res / ((y - y.mean()) ** 2).sum(), rel_tol=1e-7)
            assert math.isclose(mine["sigma"], math.sqrt(res @ res / (len(g) - 5)), rel_tol=1e-7)


def test_alpha_attribution_matches_numpy(spark, sf001):
    prof = exposures.fund_profile(spark, sf001).toPandas()
    xs = ["eps_diff_sen_us", "eps_diff_sen_non_us", "intl_share"]
    prof = prof.dropna(subset=["alpha"] + xs)
    prof = prof[np.isfinite(prof[["alpha"] + xs]).all(axis=1)]
    X = np.column_stack([np.ones(len(prof)), prof[xs].values])
    b, se, res = _lstsq(X, prof["alpha"].values)
    got = exposures.alpha_attribution(spark, sf001).toPandas().set_index("term")
    np.testing.assert_allclose(got.loc[["(Intercept)"] + xs, "estimate"].values, b, rtol=1e-7)
    np.testing.assert_allclose(got.loc[["(Intercept)"] + xs, "std_error"].values, se, rtol=1e-6)
    fit = exposures.alpha_attribution_fit(spark, sf001).first()
    tss = ((prof.alpha - prof.alpha.mean()) ** 2).sum()
    assert fit.nobs == len(prof) and math.isclose(fit.r2, 1 - res @ res / tss, rel_tol=1e-8)


def test_weighted_alpha_attribution_matches_numpy(spark, sf001):
    prof = exposures.fund_profile(spark, sf001).toPandas()
    xs = ["eps_diff_us_wt", "eps_diff_non_us_wt", "intl_share"]
    prof = prof.dropna(subset=["alpha"] + xs)
    prof = prof[np.isfinite(prof[["alpha"] + xs]).all(axis=1)]
    X = np.column_stack([np.ones(len(prof)), prof[xs].values])
    b, se, _ = _lstsq(X, prof["alpha"].values)
    got = exposures.alpha_attribution_weighted(spark, sf001).toPandas().set_index("term")
    np.testing.assert_allclose(got.loc[["(Intercept)"] + xs, "estimate"].values, b, rtol=1e-7)
    np.testing.assert_allclose(got.loc[["(Intercept)"] + xs, "std_error"].values, se, rtol=1e-6)
    assert (got["nobs"] == len(prof)).all()


def test_per_market_response_matches_dummy_regression(spark, sf001):
    from fundlens.operators.cleaning import STUDY_MARKETS
    pdf = clean_panel(spark, sf001).toPandas()
    pdf = pdf[np.isfinite(pdf[["chg_amt", "eps_diff", "asset"]].astype(float)).all(axis=1)]
    cols, names = [], []
    for m in STUDY_MARKETS:
        cols.append(pdf.eps_diff.values * (pdf.market == m).values)
        names.append(f"eps_diff:market{m}")
    for m in STUDY_MARKETS[1:]:
        cols.append((pdf.market == m).values.astype(float))
        names.append(f"market{m}")
    cols.append(pdf.asset.values)
    names.append("asset")
    fd = pd.get_dummies(pdf.fundno.astype(str)).values.astype(float)
    dd = pd.get_dummies(pdf.rdate.astype(str)).values.astype(float)[:, 1:]
    X = np.hstack([np.column_stack(cols), fd, dd])
    b, se, _ = _lstsq(X, pdf.chg_amt.values.astype(float))
    got = response.holdings_response_by_market(spark, sf001).toPandas().set_index("term")
    assert list(got.index) == names
    np.testing.assert_allclose(got["estimate"].values, b[:len(names)], rtol=1e-7)
    np.testing.assert_allclose(got["std_error"].values, se[:len(names)], rtol=1e-6)
    assert (got["nobs"] == len(pdf)).all()


def test_per_year_response_matches_dummy_regression(spark, sf001):
    pdf = clean_panel(spark, sf001).toPandas()
    pdf = pdf[np.isfinite(pdf[["chg_amt", "eps_diff", "asset"]].astype(float)).all(axis=1)]
    years = sorted(pdf.year.unique())
    cols = [pdf.eps_diff.values * (pdf.year == y).values for y in years]
    cols += [pdf.is_us.values.astype(float), pdf.asset.values,
             pdf.eps_diff.values * pdf.is_us.values]
    names = [f"eps_diff:year{y}" for y in years] + ["is_us", "asset", "eps_diff:is_us"]
    fd = pd.get_dummies(pdf.fundno.astype(str)).values.astype(float)
    dd = pd.get_dummies(pdf.rdate.astype(str)).values.astype(float)[:, 1:]
    X = np.hstack([np.column_stack(cols), fd, dd])
    b, se, _ = _lstsq(X, pdf.chg_amt.values.astype(float))
    got = response.holdings_response_by_year(spark, sf001).toPandas().set_index("term")
    assert list(got.index) == names
    np.testing.assert_allclose(got["estimate"].values, b[:len(names)], rtol=1e-7)
    np.testing.assert_allclose(got["std_error"].values, se[:len(names)], rtol=1e-6)
    assert (got["nobs"] == len(pdf)).all()


def test_per_market_response_leaves_an_absent_market_unidentified(spark, sf001):
    got = response.holdings_response_by_market(
        spark, sf001, markets=("USD", "EUR", "XXX")).toPandas().set_index("term")
    assert got.loc[["eps_diff:marketXXX", "marketXXX"], "estimate"].isna().all()
    assert got.loc[["eps_diff:marketUSD", "eps_diff:marketEUR"], "estimate"].notna().all()


def _dummy_fit(pdf):
    y = pdf["chg_amt"].values
    X = pdf[["eps_diff", "is_us", "asset", "eps_diff__x__is_us"]].values
    fd = pd.get_dummies(pdf.fundno.astype(str)).values.astype(float)
    dd = pd.get_dummies(pdf.rdate.astype(str)).values.astype(float)[:, 1:]
    return _lstsq(np.hstack([X, fd, dd]), y)


@pytest.mark.parametrize("job", [response.holdings_response,
                                 response.holdings_response_alternating])
def test_fixed_effects_match_dummy_regression(spark, sf001, job):
    pdf = fe.response_sample(clean_panel(spark, sf001)).toPandas()
    b, se, _ = _dummy_fit(pdf)
    got = job(spark, sf001).toPandas().set_index("term").loc[fe.RESPONSE_TERMS]
    np.testing.assert_allclose(got["estimate"].values, b[:4], rtol=1e-8)
    np.testing.assert_allclose(got["std_error"].values, se[:4], rtol=1e-6)
    assert (got["nobs"] == len(pdf)).all()


def test_fit_statistics(spark, sf001):
    pdf = fe.response_sample(clean_panel(spark, sf001)).toPandas()
    _, _, res = _dummy_fit(pdf)
    fit = response.holdings_response_fit(spark, sf001).first()
    assert fit.nobs == len(pdf) and fit.funds == pdf.fundno.nunique()
    assert fit.dates == pdf.rdate.nunique()
    assert math.isclose(fit.rss, res @ res, rel_tol=1e-9)
    tss = ((pdf.chg_amt - pdf.chg_amt.mean()) ** 2).sum()
    assert math.isclose(fit.r2, 1 - fit.rss / tss, rel_tol=1e-9)


def test_absorbed_columns_are_orthogonal_to_effects(spark, sf001):
    pdf = response.fixed_effects_absorb(spark, sf001).toPandas()
    for col in ["chg_amt_r", "eps_diff_r", "is_us_r", "asset_r", "eps_diff_is_us_r"]:
        assert pdf.groupby("fundno")[col].sum().abs().max() < 1e-8
        assert pdf.groupby("rdate")[col].sum().abs().max() < 1e-8


def test_clustered_errors(spark, sf001):
    pdf = fe.response_sample(clean_panel(spark, sf001)).toPandas()
    absorbed = response.fixed_effects_absorb(spark, sf001).toPandas()
    cols = ["eps_diff_r", "is_us_r", "asset_r", "eps_diff_is_us_r"]
    X, y = absorbed[cols].values, absorbed["chg_amt_r"].values
    inv = np.linalg.inv(X.T @ X)
    b = inv @ X.T @ y
    e = y - X @ b
    scores = pd.DataFrame(X * e[:, None]).groupby(absorbed.rdate.values).sum().values
    g, n, k = len(scores), len(y), 4 + pdf.fundno.nunique()
    v = inv @ (scores.T @ scores) @ inv * g / (g - 1) * (n - 1) / (n - k)
    got = response.holdings_response_clustered(spark, sf001).toPandas().set_index("term")
    np.testing.assert_allclose(got.loc[fe.RESPONSE_TERMS, "std_error"].values,
                               np.sqrt(np.diag(v)), rtol=1e-7)


def _small_panel(spark):
    rows = [(0, 0, 1, 2), (0, 1, 3, 7), (0, 2, 2, 9), (1, 0, 5, 20), (1, 1, 4, 19),
            (2, 1, 2, 25), (2, 2, 9, 43)]
    day = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [(f, day + dt.timedelta(days=t), float(x), float(y)) for f, t, x, y in rows],
        "fundno bigint, rdate date, x double, y double")


def test_exact_absorption_on_unbalanced_panel(spark):
    sample = _small_panel(spark)
    resid, info = fe.absorb_exact(sample, ["y", "x"], keep=())
    pdf = resid.toPandas()
    slope = (pdf.x * pdf.y).sum() / (pdf.x ** 2).sum()
    assert math.isclose(slope, 2.0, rel_tol=1e-12)
    assert info["components"] == 1 and info["funds"] == 3 and info["dates"] == 3
    raw = sample.toPandas()
    cols = raw[["x", "y"]]
    once = (cols - raw.groupby("fundno")[["x", "y"]].transform("mean")
            - raw.groupby("rdate")[["x", "y"]].transform("mean") + cols.mean())
    wrong = (once.x * once.y).sum() / (once.x ** 2).sum()
    assert math.isclose(wrong, 2.426357, rel_tol=1e-6)


def test_alternating_fails_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        fe.absorb_alternating(_small_panel(spark), ["y", "x"], keep=(), max_iter=2)


def test_a_round_of_alternating_demeaning_is_one_small_query(spark):
    tracker, runs = spark.sparkContext.statusTracker(), {}
    for tol in (1e-3, 1e-12):
        spark.sparkContext.setJobGroup(f"demeaning to {tol}", "")
        _, info = fe.absorb_alternating(_small_panel(spark), ["y", "x"], keep=(), tol=tol)
        runs[tol] = info["iterations"], len(tracker.getJobIdsForGroup(f"demeaning to {tol}"))
    spark.sparkContext.setJobGroup("", "")
    rounds, jobs = (b - a for a, b in zip(runs[1e-3], runs[1e-12]))
    assert rounds > 5 and jobs <= 3 * rounds
