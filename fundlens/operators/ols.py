"""Ordinary least squares over Spark DataFrames, one fit per group or one overall.

Every pass over observations is a distributed aggregate. Per group, Spark computes the
row count, the means and the centred cross-products (``n * covar_pop``, which Spark
accumulates with a numerically stable one-pass update and merges map-side, so a group
of any size costs one partial state per task). Only that small moment row per group
reaches Python, where a vectorized batch function solves the normal equations on the
executors.

Regressors enter in their listed order. A regressor whose remaining sum of squares,
after the earlier ones are accounted for, is negligible beside its own is collinear:
its estimate and errors are NULL and the others are estimated without it. The
intercept is ``mean(y) - mean(x) . b``, so a group of one row still gets an intercept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.distributions import t_two_sided_p

COLLINEAR_TOL = 1e-10


def _pair_name(i: int, j: int) -> str:
    return f"__c{i}_{j}"


def moments(df: DataFrame, keys, y: str, xs) -> DataFrame:
    """Per group: ``n``, means and centred cross-products of ``xs`` and ``y`` over rows
    where all are present."""
    cols = list(xs) + [y]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    rows = df.where(complete)
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.avg(c).alias(f"__m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(_pair_name(i, j)))
    grouped = rows.groupBy(*keys) if keys else rows.groupBy()
    return grouped.agg(*aggs)


def identified_set(sxx: np.ndarray, ref: np.ndarray, tol: float = COLLINEAR_TOL):
    """Indices of regressors that are not collinear with earlier ones.

    Sequential elimination (the sweep): a regressor is kept when its sum of squares,
    after removing the kept earlier regressors, exceeds ``tol`` times ``ref``.
    """
    a = sxx.astype(float).copy()
    k = a.shape[0]
    keep = []
    for j in range(k):
        pivot = a[j, j]
        if not (ref[j] > 0) or not np.isfinite(pivot) or pivot <= tol * ref[j]:
            continue
        keep.append(j)
        row = a[j, :] / pivot
        for i in range(k):
            if i != j:
                a[i, :] -= a[i, j] * row
        a[j, :] = 0.0
        a[:, j] = 0.0
    return keep


def solve_normal(sxx: np.ndarray, sxy: np.ndarray, syy: float, n: int, *,
                 intercept: bool, xbar=None, ybar: float = 0.0, ref=None,
                 extra_df: int = 0, tol: float = COLLINEAR_TOL, count_all: bool = False):
    """Least squares from cross-products.

    ``sxx, sxy, syy`` are centred when ``intercept`` is true and raw otherwise.
    ``extra_df`` counts parameters absorbed elsewhere (fixed effects) for the residual
    degrees of freedom; with ``count_all`` collinear terms count there as well. Returns a dict with ``coef`` and ``se`` (intercept first when
    present; NaN marks an unidentified term), ``rank``, ``rss``, ``df_resid``, ``xtx_inv``
    and ``keep``.
    """
    k = sxx.shape[0]
    ref = np.diag(sxx) if ref is None else np.asarray(ref, dtype=float)
    keep = identified_set(sxx, ref, tol)
    coef = np.full(k, np.nan)
    se = np.full(k, np.nan)
    inv = np.zeros((0, 0))
    if keep:
        sub = sxx[np.ix_(keep, keep)]
        inv = np.linalg.inv(sub)
        b = inv @ sxy[keep]
        coef[keep] = b
        rss = float(syy - b @ sxy[keep])
    else:
        b = np.zeros(0)
        rss = float(syy)
    rss = max(rss, 0.0)
    rank = len(keep) + (1 if intercept else 0)
    df_resid = int(n - (k + intercept if count_all else rank) - extra_df)
    sigma2 = rss / df_resid if df_resid > 0 else np.nan
    if keep and df_resid > 0:
        se[keep] = np.sqrt(sigma2 * np.diag(inv))
    out = {"keep": keep, "rank": rank, "rss": rss, "df_resid": df_resid, "xtx_inv": inv,
           "sigma2": sigma2}
    if intercept:
        xb = np.asarray(xbar, dtype=float)[keep] if keep else np.zeros(0)
        a = float(ybar - xb @ b) if keep else float(ybar)
        a_var = sigma2 * (1.0 / n + (xb @ inv @ xb if keep else 0.0)) if df_resid > 0 else np.nan
        out["coef"] = np.concatenate([[a], coef])
        out["se"] = np.concatenate([[np.sqrt(a_var) if df_resid > 0 else np.nan], se])
    else:
        out["coef"] = coef
        out["se"] = se
    return out


def _fit_schema(keys_schema: list[T.StructField]) -> T.StructType:
    return T.StructType(keys_schema + [
        T.StructField("nobs", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("rss", T.DoubleType()),
        T.StructField("tss", T.DoubleType()),
        T.StructField("df_resid", T.LongType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("se", T.ArrayType(T.DoubleType())),
    ])


def _nan_to_none(values):
    return [None if not np.isfinite(v) else float(v) for v in values]


def fit_ols(df: DataFrame, keys, y: str, xs, tol: float = COLLINEAR_TOL,
            count_all: bool = False) -> DataFrame:
    """One least-squares fit with an intercept per group of ``keys`` (or overall).

    Returns one row per group: keys, ``nobs, rank, rss, tss, df_resid`` and arrays
    ``coef`` and ``se`` ordered intercept, then ``xs``. ``count_all`` takes collinear terms
    off the residual degrees of freedom too.
    """
    keys = list(keys)
    xs = list(xs)
    k = len(xs)
    mom = moments(df, keys, y, xs)
    key_fields = [f for f in mom.schema.fields if f.name in keys]
    schema = _fit_schema(key_fields)

    def solve(batches):
        for pdf in batches:
            out = []
            for r in pdf.to_dict("records"):
                n = int(r["__n"])
                if n == 0:
                    rec = {kk: r[kk] for kk in keys}
                    rec.update(nobs=0, rank=0, rss=None, tss=None, df_resid=0,
                               coef=[None] * (k + 1), se=[None] * (k + 1))
                    out.append(rec)
                    continue
                cov = np.zeros((k + 1, k + 1))
                for i in range(k + 1):
                    for j in range(i, k + 1):
                        v = r[_pair_name(i, j)]
                        v = 0.0 if v is None or pd.isna(v) else float(v)
                        cov[i, j] = cov[j, i] = v * n
                means = np.array([float(r[f"__m{i}"]) for i in range(k + 1)])
                res = solve_normal(cov[:k, :k], cov[:k, k], cov[k, k], n, intercept=True,
                                   xbar=means[:k], ybar=means[k], tol=tol,
                                   count_all=count_all)
                rec = {kk: r[kk] for kk in keys}
                rec.update(nobs=n, rank=res["rank"], rss=res["rss"], tss=float(cov[k, k]),
                           df_resid=res["df_resid"], coef=_nan_to_none(res["coef"]),
                           se=_nan_to_none(res["se"]))
                out.append(rec)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return mom.mapInPandas(solve, schema)


def coefficient_table(fits: DataFrame, keys, terms) -> DataFrame:
    """One row per group and term: estimate, classical error, t and two-sided p."""
    keys = list(keys)
    names = F.array(*[F.lit(t) for t in terms])
    zipped = F.arrays_zip(names.alias("term"), F.col("coef").alias("estimate"),
                          F.col("se").alias("std_error"))
    rows = fits.select(*keys, "nobs", "df_resid", F.inline(zipped))
    t = F.try_divide(F.col("estimate"), F.col("std_error"))
    return rows.select(*keys, "term", "estimate", "std_error", t.alias("t_value"),
                       t_two_sided_p(t, F.col("df_resid").cast("double")).alias("p_value"),
                       "nobs")


def fit_statistics(fits: DataFrame, keys, n_slopes: int) -> DataFrame:
    """Count, rank, R-squared, adjusted R-squared, residual error and the F test."""
    from fundlens.functions.distributions import f_upper_p
    r2 = F.when(F.col("tss") > 0, 1 - F.col("rss") / F.col("tss"))
    dfr = F.col("df_resid").cast("double")
    sigma = F.when(F.col("df_resid") > 0, F.sqrt(F.col("rss") / dfr))
    adj = F.when(F.col("df_resid") > 0,
                 1 - (1 - r2) * (F.col("nobs") - 1).cast("double") / dfr)
    df1 = F.lit(float(n_slopes))
    f_stat = F.when((F.col("df_resid") > 0) & (r2 < 1),
                    (r2 / df1) / ((1 - r2) / dfr))
    return fits.select(*keys, "nobs", "rank", r2.alias("r2"), adj.alias("adj_r2"),
                       sigma.alias("sigma"), f_stat.alias("f_stat"),
                       f_upper_p(f_stat, df1, dfr).alias("f_p_value"), "rss", "tss",
                       "df_resid")
