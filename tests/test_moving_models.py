"""Stock-level response, rolling alpha, sorted portfolios and market attribution against
NumPy and pandas on the same rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fundlens.operators import cell_effects, portfolios, rolling
from fundlens.operators.returns import FACTORS
from fundlens.plans import exposures, panel, response, returns
from fundlens.plans.cleaning import clean_panel


def lstsq(columns, y, absorbed=0):
    """Least squares with collinear columns left out in order: estimates and errors."""
    keep = []
    for j in range(columns.shape[1]):
        if np.linalg.matrix_rank(columns[:, [*keep, j]], tol=1e-7 * np.sqrt(len(y))) > len(keep):
            keep.append(j)
    x = columns[:, keep]
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    left = len(y) - len(keep) - absorbed
    coef, se = np.full(columns.shape[1], np.nan), np.full(columns.shape[1], np.nan)
    coef[keep] = b
    if left > 0:
        r = y - x @ b
        se[keep] = np.sqrt(r @ r / left * np.diag(np.linalg.pinv(x.T @ x)))
    return coef, se


def with_dummies(pdf, terms, y):
    """The same regression with one column per fund and date, effects first."""
    effects = pd.get_dummies(pdf[["fundno", "rdate"]].astype(str)).to_numpy(float)
    x = np.column_stack([effects, pdf[terms]])
    b = np.linalg.lstsq(x, pdf[y], rcond=None)[0]
    r = pdf[y] - x @ b
    left = len(pdf) - np.linalg.matrix_rank(x)
    errors = np.sqrt(r @ r / left * np.diag(np.linalg.pinv(x.T @ x)))
    return b[-len(terms):], errors[-len(terms):], left


def test_stock_response_matches_dummies(spark, sf0001):
    matched = panel.matched_positions(spark, sf0001).toPandas()
    rows = matched[np.isfinite(matched.assets) & (matched.assets != 0)]
    low, high = rows.usd_eps_diff.quantile([0.01, 0.99])
    rows = rows[rows.usd_eps_diff.between(low, high) & (rows.assets > 0)
                & rows.market.isin(["USD", "EUR", "CNY", "JPY", "KRW", "CAD", "DKK"])].copy()
    rows["y"] = np.sign(rows.usd_chg_amt) * np.log10(rows.usd_chg_amt.abs() + 1)
    rows["is_us"], rows["size"] = (rows.market == "USD").astype(float), np.log(rows.assets)
    rows["both"] = rows.usd_eps_diff * rows.is_us
    coef, se, _ = with_dummies(rows, ["usd_eps_diff", "is_us", "size", "both"], "y")
    got = response.stock_response(spark, sf0001).toPandas().set_index("term").loc[
        ["eps_diff", "is_us", "asset", "eps_diff:is_us"]]
    assert (got["nobs"] == len(rows)).all()
    np.testing.assert_allclose(got["estimate"], coef, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(got["std_error"], se, rtol=1e-6)


def test_cells_of_disconnected_funds_and_collinear_terms(spark):
    rng = np.random.default_rng(5)
    rows = []
    for fund, dates in ((1, (1, 2, 3)), (2, (2, 3)), (3, (8, 9)), (4, (9,))):
        for _ in range(40):
            x = float(rng.normal() + fund)
            rows.append((fund, int(rng.choice(dates)), x, 2 * x, float(fund), float(rng.normal() + 3 * x)))
    frame = spark.createDataFrame(rows, "fundno long, rdate int, x double, twice double, level double, y double")
    fit = cell_effects.fit_cells(frame, "y", ["x", "twice", "level"])
    coef, se, left = with_dummies(frame.toPandas(), ["x"], "y")
    assert fit["coef"][0] == pytest.approx(coef[0]) and fit["se"][0] == pytest.approx(se[0])
    assert fit["df_resid"] == left and np.isnan(fit["coef"][1:]).all()
    assert cell_effects.fit_cells(frame.limit(0), "y", ["x"])["nobs"] == 0


def test_rolling_alpha_matches_one_fit_per_window(spark, sf001):
    excess = returns.excess_returns(spark, sf001).toPandas().dropna(subset=list(FACTORS))
    excess["at"] = [d.year * 12 + d.month for d in excess.caldt]
    got = returns.rolling_fund_alpha(spark, sf001).toPandas()
    assert not got.duplicated(["fundno", "month"]).any() and (got.month.map(lambda d: d.day) == 1).all()
    mine = {(r.fundno, r.month.year * 12 + r.month.month): r for r in got.itertuples()}
    wanted = 0
    for fund, rows in list(excess.groupby("fundno"))[:12]:
        for at in sorted(rows["at"].unique()):
            part = rows[(rows["at"] > at - 36) & (rows["at"] <= at)]
            if part["at"].nunique() < 24:
                assert (fund, at) not in mine
                continue
            wanted += 1
            r = mine[fund, at]
            coef, se = lstsq(np.column_stack([np.ones(len(part)), part[list(FACTORS)]]), part.excess_ret.to_numpy())
            np.testing.assert_allclose(r[3:8], coef, rtol=1e-6, atol=1e-10)
            assert r.alpha_std_error == pytest.approx(se[0], rel=1e-6)
            assert (r.nobs, r.months) == (len(part), part["at"].nunique())
    assert wanted > 50


def test_rolling_fits_with_gaps_and_collinear_months(spark):
    rng = np.random.default_rng(2)
    rows = [(g, m, float(rng.normal()), float(m < 30), float(rng.normal()))
            for g in (1, 2) for m in range(60) if m % 7 or g == 1 for _ in range(2)]
    frame = spark.createDataFrame([*rows, (3, 1, None, 1.0, 1.0)], "g long, m int, x double, step double, y double")
    pdf = frame.toPandas().dropna()
    got = rolling.rolling_ols(frame, "g", "m", "y", ["x", "step"], window=12, least=9).collect()
    assert len(got) > 80 and {r["g"] for r in got} == {1, 2}
    for r in got:
        part = pdf[(pdf.g == r["g"]) & (pdf.m <= r["m"]) & (pdf.m > r["m"] - 12)]
        coef, se = lstsq(np.column_stack([np.ones(len(part)), part[["x", "step"]]]), part.y.to_numpy())
        np.testing.assert_allclose([np.nan if v is None else v for v in r["coef"]], coef, rtol=1e-8)
        np.testing.assert_allclose([np.nan if v is None else v for v in r["se"]], se, rtol=1e-8)


def test_portfolios_match_pandas(spark, sf001):
    measures = ["eps_diff_sen_us", "eps_diff_sen_non_us"]
    funds = exposures.fund_exposures(spark, sf001).toPandas()
    excess = returns.excess_returns(spark, sf001).toPandas().dropna(subset=["excess_ret", *FACTORS])
    excess["at"] = [d.year * 12 + d.month for d in excess.caldt]
    monthly = excess.groupby(["fundno", "at"])[["excess_ret", *FACTORS]].mean().reset_index()
    got = {(r["measure"], r["portfolio"]): r for r in exposures.response_portfolios(spark, sf001).collect()}
    for measure in measures:
        held = []
        for date, group in funds.groupby("rdate"):
            group = group.sort_values([measure, "fundno"])
            if len(group) >= 5:
                for rank, fund in enumerate(group.fundno, 1):
                    held += [(-(-5 * rank // len(group)), fund, date.year * 12 + date.month + k) for k in (1, 2, 3)]
        series = pd.DataFrame(held, columns=["p", "fundno", "at"]).merge(monthly, on=["fundno", "at"]).groupby(
            ["p", "at"])[["excess_ret", *FACTORS]].mean()
        want = {str(p): series.loc[p] for p in series.index.levels[0]}
        both = want["5"].join(want["1"][["excess_ret"]], rsuffix="_low", how="inner")
        want["5-1"] = both.assign(excess_ret=both.excess_ret - both.excess_ret_low)
        assert {p for m, p in got if m == measure} == set(want)
        for p, rows in want.items():
            coef, se = lstsq(np.column_stack([np.ones(len(rows)), rows[list(FACTORS)]]), rows.excess_ret.to_numpy())
            r = got[measure, p]
            assert r["months"] == len(rows) and r["mean_excess_ret"] == pytest.approx(rows.excess_ret.mean())
            assert (r["alpha"], r["std_error"]) == pytest.approx((coef[0], se[0]), rel=1e-6)


def test_portfolios_with_ties_few_funds_and_missing_months(spark):
    d = dt.date
    rows = [(f, d(2020, 3, 31), 1.0 if f < 8 else 2.0) for f in range(10)] + [(f, d(2020, 6, 30), 1.0) for f in range(4)]
    members = portfolios.sort_into_portfolios(spark.createDataFrame(rows, "fundno long, rdate date, m double"), ["m"])
    got = {r["fundno"]: r["portfolio"] for r in members.collect()}
    assert members.count() == 10 and got == {f: f // 2 + 1 for f in range(10)}
    excess = spark.createDataFrame([(0, d(2020, 4, 30), 1.0, 0.5), (0, d(2020, 4, 30), 3.0, 0.5), (1, d(2020, 4, 9), 4.0, 0.5),
                                    (9, d(2020, 4, 30), 9.0, 0.5), (9, d(2020, 6, 30), 1.0, 0.1), (9, d(2020, 7, 31), 1.0, 0.1)],
                                   "fundno long, caldt date, excess_ret double, f double")
    monthly = {(r["portfolio"], r["at"] - 2020 * 12): r["excess_ret"] for r in portfolios.portfolio_returns(
        members, excess, ["f"]).collect()}
    assert monthly == {("1", 4): 3.0, ("5", 4): 9.0, ("5", 6): 1.0, ("5-1", 4): 6.0}


def test_market_attribution_matches_numpy(spark, sf001):
    abroad = ["EUR", "CNY", "JPY", "KRW", "CAD", "DKK"]
    clean = clean_panel(spark, sf001).toPandas()
    kept = exposures.fund_exposures(spark, sf001).toPandas()
    kept = kept[kept.total_amt.abs() > 1e-10]
    wide = clean.pivot_table(index=["fundno", "rdate"], columns="market", values="amt", aggfunc="sum").reindex(columns=abroad)
    shares = kept.join(wide, on=["fundno", "rdate"])
    shares[abroad] = shares[abroad].div(shares.total_amt, axis=0).fillna(0.0)
    np.testing.assert_allclose(shares[abroad].sum(axis=1), shares.intl_share, atol=1e-9)
    alphas = returns.factor_loadings(spark, sf001).toPandas().set_index("fundno")["alpha"]
    means = shares.groupby("fundno")[abroad].mean().join(alphas, how="inner").dropna()
    coef, se = lstsq(np.column_stack([np.ones(len(means)), means[abroad]]), means.alpha.to_numpy())
    got = exposures.alpha_attribution_by_market(spark, sf001).toPandas().set_index("term").loc[["(Intercept)", *abroad]]
    np.testing.assert_allclose(got.estimate.astype(float), coef, rtol=1e-6, atol=1e-12)
    np.testing.assert_allclose(got.std_error.astype(float), se, rtol=1e-6)
    assert (got.nobs == len(means)).all()


def test_orthogonal_factors_keep_digits_that_products_lose(spark):
    from fundlens.operators import ols, qr
    rng = np.random.default_rng(4)
    rows = []
    for group in (1, 2):
        for _ in range(300):
            a, b = rng.normal(size=2)
            near = a + 1e-6 * b  # nearly the same regressor
            rows.append((group, float(a), float(near), float(2 * a), float(5 + a - 2 * near + 1e-7 * rng.normal())))
    rows += [(3, 1.0, 2.0, 2.0, 7.0), (None, 1.0, None, 2.0, 7.0)]
    frame = spark.createDataFrame(rows, "g long, a double, near double, twice double, y double").repartition(7)
    got = {r["g"]: r for r in qr.fit_qr(frame, ["g"], "y", ["a", "near", "twice"]).collect()}
    lost = {r["g"]: r for r in ols.fit_ols(frame, ["g"], "y", ["a", "near", "twice"]).collect()}
    pdf = frame.toPandas()
    for group in (1, 2):
        part = pdf[pdf.g == group]
        x = np.column_stack([np.ones(300), part[["a", "near"]]])
        want = np.linalg.lstsq(x, part.y, rcond=None)[0]
        np.testing.assert_allclose(got[group]["coef"][:3], want, rtol=1e-7)
        r = part.y - x @ want
        errors = np.sqrt(r @ r / 297 * np.diag(np.linalg.inv(x.T @ x)))
        np.testing.assert_allclose(got[group]["se"][:3], errors, rtol=1e-3)
        assert got[group]["coef"][3] is None and (got[group]["nobs"], got[group]["rank"]) == (300, 3)
        assert lost[group]["coef"][2] is None  # products can't tell the two apart
    assert got[3]["coef"] == pytest.approx([7.0, None, None, None]) and got[3]["se"] == [None] * 4
    assert set(got) == {1, 2, 3}
    whole = qr.fit_qr(frame.where("g = 1"), [], "y", ["a", "near"]).first()
    np.testing.assert_allclose(whole["coef"], got[1]["coef"][:3], rtol=1e-9)
    assert qr.fit_qr(frame.limit(0), [], "y", ["a"]).count() == 0
