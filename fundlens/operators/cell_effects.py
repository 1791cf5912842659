"""Two-way fixed effects on single positions, from one row of moments per fund and date.

Both effects are constant within a fund's report date (a cell), so the raw rows are needed
only once, for each cell's row count, means and cross-products about those means. What varies
within cells is free of both effects already. What varies between cells is a panel of cell
means weighted by their rows, with at most one row per fund and date, from which the effects
are removed exactly. Both parts' cross-products add up to those of the full regression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.fixed_effects import _components_from_matrix, _date_index, date_matrix
from fundlens.operators.ols import solve_normal
from fundlens.reuse import materialize


def cell_moments(rows: DataFrame, columns, fund: str, date: str) -> DataFrame:
    """Per fund and date: ``n``, the mean ``m<i>`` of each column and the cross-products
    ``c<i>_<j>`` about the means. Partial sums meet in the shuffle, never raw rows."""
    k = len(columns)
    return rows.groupBy(fund, date).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[(F.covar_pop(columns[i], columns[j]) * F.count(F.lit(1))).alias(f"c{i}_{j}")
          for i in range(k) for j in range(i, k)])


def fit_cells(rows: DataFrame, y: str, xs, fund: str = "fundno", date: str = "rdate") -> dict:
    """Least squares of ``y`` on ``xs`` with one effect per fund and one per date.

    ``rows`` must have no missing values. Returns ``coef`` and classical ``se`` in the order
    of ``xs`` (NaN for a term that is collinear with earlier ones or the effects),
    ``df_resid`` and ``nobs``. Only date-by-date and term-by-term sums reach the driver.
    """
    columns = [*xs, y]
    k = len(columns)
    cells = materialize(cell_moments(rows, columns, fund, date))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    index, dates = _date_index(cells, date)
    if not dates:
        return {"coef": np.full(k - 1, np.nan), "se": np.full(k - 1, np.nan), "df_resid": 0, "nobs": 0}
    means = [f"m{i}" for i in range(k)]
    indexed = cells.join(F.broadcast(index), date).select(fund, "__t", F.col("n").alias("__n"), *means)
    of_fund = Window.partitionBy(fund)
    weighted = lambda c: F.sum(F.col("__n") * F.col(c)).over(of_fund) / F.sum("__n").over(of_fund)

    demeaned = indexed.select("__t", "__n", *[(F.col(m) - weighted(m)).alias(m) for m in means])
    b = np.zeros((len(dates), k))
    for r in demeaned.groupBy("__t").agg(*[F.sum(F.col("__n") * F.col(m)).alias(m) for m in means]).collect():
        b[r["__t"]] = [r[m] for m in means]
    a = date_matrix(indexed.select(fund, "__t", "__n"), fund, len(dates))
    linked = np.abs(a) > 0
    np.fill_diagonal(linked, False)
    components = _components_from_matrix(linked)
    free = [t for component in components for t in component[1:]]
    effects = np.zeros((len(dates), k))
    if free:
        effects[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
    of_date = rows.sparkSession.createDataFrame(
        [(t, [float(v) for v in effects[t]]) for t in range(len(dates))], "__t int, effects array<double>")
    shifted = indexed.join(F.broadcast(of_date), "__t").select(fund, "__n", *[
        (F.col(m) - F.get("effects", F.lit(i))).alias(m) for i, m in enumerate(means)])
    between = shifted.select("__n", *[(F.col(m) - weighted(m)).alias(m) for m in means]).agg(*[
        F.sum(F.col("__n") * F.col(f"m{i}") * F.col(f"m{j}")).alias(f"c{i}_{j}") for i, j in pairs]).first()

    # Spread of every regressor about its overall mean, to judge what the effects leave of it.
    totals = cells.agg(F.sum("n").alias("n"), F.count_distinct(fund).alias("funds"),
                       *[F.sum(f"c{i}_{j}").alias(f"c{i}_{j}") for i, j in pairs],
                       *[(F.sum(F.col("n") * F.col(m)) / F.sum("n")).alias(m) for m in means]).first()
    around = cells.agg(*[F.sum(F.col("n") * (F.col(m) - F.lit(totals[m])) ** 2).alias(m) for m in means]).first()
    products = np.zeros((k, k))
    for i, j in pairs:
        products[i, j] = products[j, i] = totals[f"c{i}_{j}"] + between[f"c{i}_{j}"]
    spread = [totals[f"c{i}_{i}"] + around[f"m{i}"] for i in range(k - 1)]
    fit = solve_normal(products[:-1, :-1], products[:-1, -1], products[-1, -1], totals["n"], intercept=False,
                       ref=spread, extra_df=totals["funds"] + len(dates) - len(components))
    return {"coef": fit["coef"], "se": fit["se"], "df_resid": fit["df_resid"], "nobs": totals["n"]}
