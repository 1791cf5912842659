"""Properties that must hold for any input: invariance to constants absorbed by the
fixed effects, to row order and to partition count."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundlens.operators import fixed_effects as fe
from fundlens.operators import ols, quantiles

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _panel(seed, funds, dates):
    rng = np.random.default_rng(seed)
    rows = []
    day = dt.date(2020, 3, 31)
    for f in range(funds):
        for t in range(dates):
            for _ in range(int(rng.integers(0, 3))):
                x = float(rng.normal())
                rows.append((f, day + dt.timedelta(days=91 * t), x,
                             float(2 * x + f * 0.3 - t * 0.1 + rng.normal(scale=0.5))))
    return rows


def _slope(spark, rows):
    df = spark.createDataFrame(rows, "fundno bigint, rdate date, x double, y double")
    resid, info = fe.absorb_exact(df, ["y", "x"], keep=())
    fit = fe.fit_absorbed(resid, df, "y", ["x"], info, cluster=None)
    return fit["coef"][0]


@SETTINGS
@given(seed=st.integers(0, 10_000), shift=st.floats(-50, 50))
def test_fixed_effect_slopes_ignore_fund_and_date_constants(spark, seed, shift):
    rows = _panel(seed, 6, 5)
    if len({r[0] for r in rows}) < 2 or len(rows) < 10:
        return
    base = _slope(spark, rows)
    moved = [(f, d, x, y + shift * (f % 3) - shift * 0.5 * d.month) for f, d, x, y in rows]
    assert abs(_slope(spark, moved) - base) <= 1e-9 * max(1.0, abs(base))


@SETTINGS
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 9))
def test_least_squares_ignores_row_order_and_partitions(spark, seed, parts):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(60, 2))
    y = 1 + x @ [0.5, -2] + rng.normal(scale=0.1, size=60)
    rows = [(int(i % 3), float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "g bigint, a double, b double, y double")
    first = {r.g: r.coef for r in ols.fit_ols(df, ["g"], "y", ["a", "b"]).collect()}
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(parts)
    second = {r.g: r.coef for r in ols.fit_ols(shuffled, ["g"], "y", ["a", "b"]).collect()}
    for g in first:
        np.testing.assert_allclose(first[g], second[g], rtol=1e-10)


@SETTINGS
@given(values=st.lists(st.integers(-30, 30), min_size=1, max_size=80), parts=st.integers(1, 6))
def test_quantiles_ignore_partitions(spark, values, parts):
    df = spark.createDataFrame([(float(v) / 4,) for v in values], "v double").repartition(parts)
    n, got = quantiles.exact_quantiles(df, "v", [0.01, 0.5, 0.99])["v"]
    assert n == len(values)
    np.testing.assert_allclose(got, np.quantile(np.array(values) / 4, [0.01, 0.5, 0.99]),
                               atol=1e-12)
