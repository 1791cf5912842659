"""Least squares by orthogonal factors, for regressors that are nearly collinear.

Sums of squares and products square the condition of a regression, which costs half of all
digits. Here every task reduces its rows of ``[1, xs, y]`` to a small triangular factor, and
factors are merged in two levels by factoring them again. The last factor gives the
same estimates as the stacked rows would, and nothing is ever squared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.ols import _fit_schema, _nan_to_none

TOLERANCE = 1e-10   # part of a regressor's own length that earlier ones must leave of it
MERGE_TASKS = 64    # partial factors of one group meet in so many places first
MOST_FACTORS = 100_000  # factors a task holds before it passes them on


def factor(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``, square whatever their number."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def solve_factor(r: np.ndarray, n: int, tol: float = TOLERANCE) -> dict:
    """Estimates and classical errors from the factor of ``[1, xs, y]`` over ``n`` rows.

    Regressors enter in order; one of which the earlier ones leave nothing gets NaN."""
    k = r.shape[1] - 2
    keep = [0]
    for j in range(1, k + 1):
        length = np.linalg.norm(r[1:, j])  # about the regressor's mean
        left = abs(np.linalg.qr(r[:, [*keep, j]], mode="r")[-1, -1])
        if length > tol * abs(r[0, j]) and left > tol * length:
            keep.append(j)
    whole = np.linalg.qr(r[:, [*keep, k + 1]], mode="r")
    inverse = np.linalg.inv(whole[:-1, :-1])
    coef, se = np.full(k + 1, np.nan), np.full(k + 1, np.nan)
    coef[keep] = inverse @ whole[:-1, -1]
    rss, left = float(whole[-1, -1] ** 2), n - len(keep)
    if left > 0:
        se[keep] = np.sqrt(rss / left * (inverse ** 2).sum(axis=1))
    return {"nobs": n, "rank": len(keep), "rss": rss, "tss": float((r[1:, k + 1] ** 2).sum()),
            "df_resid": left, "coef": _nan_to_none(coef), "se": _nan_to_none(se)}


def fit_qr(df: DataFrame, keys, y: str, xs, tol: float = TOLERANCE) -> DataFrame:
    """One fit with an intercept per group of ``keys`` (or overall), as ``ols.fit_ols`` returns it.

    Rows with a missing value are left out; groups without complete rows give no row.
    """
    keys, columns = list(keys), [*xs, y]
    k = len(columns) + 1
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    rows = df.where(complete).select(*keys, *[F.col(c).cast("double").alias(f"__x{i}") for i, c in enumerate(columns)])
    key_fields = [rows.schema[c] for c in keys]
    names = [f"__x{i}" for i in range(k - 1)]
    frame = lambda found: pd.DataFrame([(*key, n, r.ravel().tolist()) for key, (n, r) in found.items()],
                                       columns=[*keys, "n", "r"])

    def reduce_rows(batches):
        found: dict = {}
        for batch in batches:
            groups = batch.groupby(keys, dropna=False) if keys else [((), batch)]
            for key, group in groups:
                values = np.column_stack([np.ones(len(group)), group[names].to_numpy(float)])
                n, r = found.get(key, (0, np.zeros((0, k))))
                found[key] = n + len(group), factor(np.vstack([r, values]))
            if len(found) > MOST_FACTORS:
                yield frame(found)
                found = {}
        if found:
            yield frame(found)

    def merge(batches):
        for batch in batches:
            yield pd.DataFrame(
                [(*key, n, factor(np.concatenate([np.reshape(r, (k, k)) for r in parts])).ravel().tolist())
                 for *key, n, parts in batch[[*keys, "n", "r"]].itertuples(index=False)], columns=[*keys, "n", "r"])

    def solve(batches):
        for batch in merge(batches):
            yield pd.DataFrame([{**dict(zip(keys, key)), **solve_factor(np.reshape(r, (k, k)), int(n), tol)}
                                for *key, n, r in batch.itertuples(index=False)], columns=[f.name for f in schema.fields])

    schema = _fit_schema(key_fields)
    partial = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields] + ["n long", "r array<double>"])
    together = [F.sum("n").alias("n"), F.collect_list("r").alias("r")]
    spot = F.pmod(F.spark_partition_id(), F.lit(MERGE_TASKS)).alias("spot")
    first = rows.mapInPandas(reduce_rows, partial).groupBy(*keys, spot).agg(*together).mapInPandas(merge, partial)
    return first.groupBy(*keys).agg(*together).where("n IS NOT NULL").mapInPandas(solve, schema)
