"""Least squares over moving windows of months, from one row of moments per group and month.

A group's months come together as one short array, however many rows they stand for. Each
window adds up its own months' moments about the window's means, so that no running sum is
ever subtracted and a month that has left the window has no trace in the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.ols import moments, solve_normal

WINDOW_MONTHS = 36
LEAST_MONTHS = 24


def merged(n: np.ndarray, means: np.ndarray, products: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, means and cross-products about the means of several sets of rows together."""
    total = n.sum()
    mean = n @ means / total
    apart = means - mean
    return int(total), mean, products.sum(axis=0) + (apart * n[:, None]).T @ apart


def rolling_ols(rows: DataFrame, key: str, month: str, y: str, xs, window: int = WINDOW_MONTHS,
                least: int = LEAST_MONTHS) -> DataFrame:
    """One fit with an intercept per ``key`` and ``month`` over that month and the ``window - 1``
    before it, if at least ``least`` of them have rows.

    ``month`` counts months as integers. Returns ``key, month, coef, se, nobs, months`` with
    the intercept first; a term collinear with earlier ones is null. Rows with a missing
    value are left out, and months without rows are not filled.
    """
    xs = list(xs)
    k = len(xs) + 1
    monthly = moments(rows, [key, month], y, xs)
    names = [c for c in monthly.columns if c not in (key, month)]
    per_key = monthly.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        F.col(month).cast("int").alias("at"), F.array(*[F.col(c).cast("double") for c in names]).alias("v")))).alias("m"))
    upper = np.triu_indices(k)

    def fits(batches):
        for batch in batches:
            out = []
            for group, cells in zip(batch[key], batch["m"]):
                at = np.array([c["at"] for c in cells])
                values = np.array([c["v"] for c in cells])
                n, means = values[:, 0], values[:, 1:k + 1]
                products = np.zeros((len(at), k, k))
                products[:, upper[0], upper[1]] = values[:, k + 1:] * n[:, None]
                products[:, upper[1], upper[0]] = products[:, upper[0], upper[1]]
                for last in range(len(at)):
                    first = int(np.searchsorted(at, at[last] - window, "right"))
                    if last - first + 1 < least:
                        continue
                    part = slice(first, last + 1)
                    total, mean, cross = merged(n[part], means[part], products[part])
                    fit = solve_normal(cross[:-1, :-1], cross[:-1, -1], cross[-1, -1], total, intercept=True,
                                       xbar=mean[:-1], ybar=mean[-1])
                    known = lambda values: [float(v) if np.isfinite(v) else None for v in values]
                    out.append((group, int(at[last]), known(fit["coef"]), known(fit["se"]), total, last - first + 1))
            yield pd.DataFrame(out, columns=[key, month, "coef", "se", "nobs", "months"])

    return per_key.mapInPandas(fits, f"{key} {rows.schema[key].dataType.simpleString()}, {month} int, "
                                     "coef array<double>, se array<double>, nobs long, months int")
