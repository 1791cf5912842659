"""Two-way fixed effects on an unbalanced fund-by-date panel.

Exact absorption (the default). Subtracting fund means and date means once is wrong
on an unbalanced panel; the exact residual of each column on one indicator per fund and
one per date is found by concentrating out the fund effects (Wansbeek and Kapteyn,
1989):

1. Subtract fund means (a window partitioned by fund on data already hash-partitioned
   by fund, so no further shuffle).
2. Aggregate the date-by-date matrix ``A[t,s] = n_t 1(t=s) - sum_f n_ft n_fs / n_f`` and
   the per-date sums ``B[t]`` of the fund-demeaned columns. ``A`` is built from one
   bounded count vector per fund, summed per task into at most ``T^2`` partial cells:
   the shuffle carries partial sums, never pairs of rows.
3. Solve ``A g = B`` on the driver (``T`` is the number of report dates), fixing one
   date per connected component of the fund-date graph.
4. Broadcast ``g`` (``T`` rows), subtract it, and subtract fund means again.

Alternating demeaning (for panels with many dates, where the ``T x T`` system is too
large) repeats fund and date demeaning until the largest change is below a tolerance, and
raises if it does not converge. Its rounds run on each fund's row counts per date.

The regression of the absorbed outcome on the absorbed regressors has no intercept
(Frisch-Waugh-Lovell). Classical errors use ``n - k - (funds + dates - components)``
degrees of freedom; clustered errors sum ``x * residual`` per cluster.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.expressions import is_finite
from fundlens.operators.ols import solve_normal
from fundlens.reuse import materialize

RESPONSE_TERMS = ["eps_diff", "is_us", "asset", "eps_diff:is_us"]
RESIDUAL_NAMES = {"chg_amt": "chg_amt_r", "eps_diff": "eps_diff_r", "is_us": "is_us_r",
                  "asset": "asset_r", "eps_diff:is_us": "eps_diff_is_us_r"}


def _safe(name: str) -> str:
    return name.replace(":", "__x__")


def response_sample(clean: DataFrame) -> DataFrame:
    """Complete clean-panel rows with the outcome and the four regressors, including
    the product ``eps_diff * is_us`` beside both main effects."""
    rows = clean.where(is_finite("chg_amt") & is_finite("eps_diff") & is_finite("asset"))
    return rows.select("fundno", "rdate", "market", F.col("chg_amt").cast("double"),
                       F.col("eps_diff").cast("double"), F.col("is_us").cast("double"),
                       F.col("asset").cast("double"),
                       (F.col("eps_diff") * F.col("is_us")).cast("double")
                       .alias(_safe("eps_diff:is_us")))


def market_terms(markets, base: str = "USD") -> list[str]:
    """Regressors of the per-market response: one EPS slope per market, one level shift
    per market other than ``base`` and logged fund size, in that order."""
    return ([f"eps_diff:market{m}" for m in markets]
            + [f"market{m}" for m in markets if m != base] + ["asset"])


def market_response_sample(clean: DataFrame, markets, base: str = "USD") -> DataFrame:
    """Complete clean-panel rows of ``markets`` with the outcome and the regressors of
    :func:`market_terms`: ``eps_diff`` times each market's indicator, the indicators
    of the markets other than ``base``, and logged fund size."""
    rows = clean.where(is_finite("chg_amt") & is_finite("eps_diff") & is_finite("asset")
                       & F.col("market").isin(*markets))
    ind = {m: (F.col("market") == m).cast("double") for m in markets}
    return rows.select(
        "fundno", "rdate", "market", F.col("chg_amt").cast("double"),
        *[(F.col("eps_diff").cast("double") * ind[m]).alias(_safe(f"eps_diff:market{m}"))
          for m in markets],
        *[ind[m].alias(_safe(f"market{m}")) for m in markets if m != base],
        F.col("asset").cast("double"))


def distinct_dates(sample: DataFrame, date: str = "rdate") -> list:
    """The sample's distinct non-missing dates in order."""
    found = sample.select(date).where(F.col(date).isNotNull()).distinct()
    return sorted(r[0] for r in found.collect())


def year_terms(years) -> list[str]:
    """Regressors of the per-year response: one EPS slope per calendar year, then the US
    indicator, logged fund size and the EPS-by-US product as in the pooled model."""
    return [f"eps_diff:year{y}" for y in years] + ["is_us", "asset", "eps_diff:is_us"]


def year_response_sample(clean: DataFrame, years) -> DataFrame:
    """Complete clean-panel rows with the outcome and the regressors of
    :func:`year_terms`. Year levels need no terms: report-date effects absorb them."""
    rows = clean.where(is_finite("chg_amt") & is_finite("eps_diff") & is_finite("asset"))
    eps = F.col("eps_diff").cast("double")
    return rows.select(
        "fundno", "rdate", "market", F.col("chg_amt").cast("double"),
        *[(eps * (F.col("year") == y).cast("double")).alias(_safe(f"eps_diff:year{y}"))
          for y in years],
        F.col("is_us").cast("double"), F.col("asset").cast("double"),
        (eps * F.col("is_us")).cast("double").alias(_safe("eps_diff:is_us")))


def _date_index(sample: DataFrame, date: str, dates=None) -> tuple[DataFrame, list]:
    dates = distinct_dates(sample, date) if dates is None else sorted(dates)
    spark = sample.sparkSession
    field = sample.schema[date]
    idx = spark.createDataFrame([(d, i) for i, d in enumerate(dates)],
                                T.StructType([T.StructField(date, field.dataType),
                                              T.StructField("__t", T.IntegerType())]))
    return idx, dates


def _components_from_matrix(a: np.ndarray) -> list[list[int]]:
    t = a.shape[0]
    seen = [False] * t
    comps = []
    for start in range(t):
        if seen[start]:
            continue
        queue = deque([start])
        seen[start] = True
        comp = []
        while queue:
            u = queue.popleft()
            comp.append(u)
            for v in np.nonzero(a[u])[0]:
                if not seen[v]:
                    seen[v] = True
                    queue.append(int(v))
        comps.append(sorted(comp))
    return comps


def _date_system(indexed: DataFrame, fund: str, size: int) -> np.ndarray:
    """The matrix ``A`` of rows that carry their date's index ``__t``."""
    return date_matrix(indexed.groupBy(fund, "__t").agg(F.count(F.lit(1)).alias("__n")), fund, size)


def date_matrix(counts: DataFrame, fund: str, size: int) -> np.ndarray:
    """The matrix ``A`` from the row count ``__n`` per fund and date, summed per task."""
    per_fund = counts.groupBy(fund).agg(F.collect_list(F.struct("__t", "__n")).alias("cells"))

    def partial(batches):
        acc = np.zeros((size, size))
        for pdf in batches:
            for cells in pdf["cells"]:
                ts = np.array([c["__t"] for c in cells], dtype=int)
                ns = np.array([c["__n"] for c in cells], dtype=float)
                nf = ns.sum()
                acc[np.ix_(ts, ts)] -= np.outer(ns, ns) / nf
                acc[ts, ts] += ns
        rows, cols = np.nonzero(acc)
        yield pd.DataFrame({"t": rows.astype("int32"), "s": cols.astype("int32"),
                            "v": acc[rows, cols]})

    cells = (per_fund.select("cells").mapInPandas(partial, "t int, s int, v double")
             .groupBy("t", "s").agg(F.sum("v").alias("v")).collect())
    a = np.zeros((size, size))
    for r in cells:
        a[r["t"], r["s"]] = r["v"]
    return a


def _subtract_effects(base: DataFrame, g: np.ndarray, cols, fund: str, date: str, keep) -> DataFrame:
    """``cols`` less their date effects ``g`` (a row per date index) and then their fund means."""
    gdf = base.sparkSession.createDataFrame(
        [(int(t), *[float(v) for v in g[t]]) for t in range(len(g))],
        T.StructType([T.StructField("__t", T.IntegerType())]
                     + [T.StructField(f"__g_{c}", T.DoubleType()) for c in cols]))
    fw = Window.partitionBy(fund)
    shifted = base.join(F.broadcast(gdf), "__t").select(
        fund, date, *keep, *[(F.col(c) - F.col(f"__g_{c}")).alias(c) for c in cols])
    return shifted.select(fund, date, *keep,
                          *[(F.col(c) - F.avg(c).over(fw)).alias(c) for c in cols])


def _date_sums(base: DataFrame, cols, fund: str, size: int) -> np.ndarray:
    """Per date index, the sums of ``cols`` less their fund means."""
    fw = Window.partitionBy(fund)
    demeaned = base.select("__t", *[(F.col(c) - F.avg(c).over(fw)).alias(c) for c in cols])
    sums = np.zeros((size, len(cols)))
    for r in demeaned.groupBy("__t").agg(*[F.sum(c).alias(c) for c in cols]).collect():
        sums[r["__t"]] = [r[c] for c in cols]
    return sums


def absorb_exact(sample: DataFrame, columns, fund: str = "fundno", date: str = "rdate",
                 keep=("market",), dates=None):
    """Residuals of ``columns`` on fund and date indicators, exactly.

    Returns ``(residuals, info)``: residual columns named ``<col>`` alongside ``fund``,
    ``date`` and ``keep`` columns, and ``info`` with ``funds``, ``dates``,
    ``components`` and ``nobs``. ``dates`` may pass the sample's distinct dates when the
    caller has already gathered them; rows with a missing date are left out.
    """
    cols = [_safe(c) for c in columns]
    idx, dates = _date_index(sample, date, dates)
    size = len(dates)
    base = materialize(sample.join(F.broadcast(idx), date).repartition(fund))
    b = _date_sums(base, cols, fund, size)
    a = _date_system(base, fund, size)
    off = a.copy()
    np.fill_diagonal(off, 0.0)
    comps = _components_from_matrix(np.abs(off) > 0)
    g = np.zeros((size, len(cols)))
    free = [t for comp in comps for t in comp[1:]]
    if free:
        g[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
    resid = _subtract_effects(base, g, cols, fund, date, keep)
    info = dict(_sample_stats(base, fund, cols), dates=size, components=len(comps))
    return resid, info


def _sample_stats(base: DataFrame, fund: str, cols) -> dict:
    """Rows, distinct funds and the population variance of each column, in one pass."""
    row = base.agg(F.count(F.lit(1)).alias("__n"), F.count_distinct(fund).alias("__f"),
                   *[F.var_pop(c).alias(c) for c in cols]).first()
    return {"nobs": int(row["__n"]), "funds": int(row["__f"]),
            "var_pop": {c: float(row[c] or 0.0) for c in cols}}


def connected_components(edges: DataFrame, left: str, right: str, max_iter: int = 1000) -> int:
    """Number of connected components of a bipartite graph given as edge rows, by
    minimum-label propagation (one pair of grouped aggregates per round)."""
    e = materialize(edges.select(left, right).distinct())
    labels = e.groupBy(right).agg(F.min(F.col(right).cast("string")).alias("label"))
    for _ in range(max_iter):
        lab_left = e.join(labels, right).groupBy(left).agg(F.min("label").alias("label"))
        new = e.join(lab_left, left).groupBy(right).agg(F.min("label").alias("label"))
        new = materialize(new)
        changed = (new.join(labels.withColumnRenamed("label", "__old"), right)
                   .where(F.col("label") != F.col("__old")).count())
        labels = new
        if changed == 0:
            return labels.select("label").distinct().count()
    raise RuntimeError("connected components did not converge")


def _pass_on(per_fund: DataFrame, step: np.ndarray) -> np.ndarray:
    """What remains per date, in sum over its rows, of the date effects ``step`` once each
    fund's mean of them is taken out of its rows. One job, summed per task."""
    size, width = step.shape

    def partial(batches):
        acc = np.zeros((size, width))
        for pdf in batches:
            ts, ns = np.concatenate(pdf["ts"].values), np.concatenate(pdf["ns"].values).astype(float)
            of = np.repeat(np.arange(len(pdf)), pdf["ts"].map(len))
            for j in range(width):
                mean = np.bincount(of, ns * step[ts, j]) / np.bincount(of, ns)
                acc[:, j] += np.bincount(ts, ns * mean[of], minlength=size)
        at = np.nonzero(acc.any(axis=1))[0]
        yield pd.DataFrame({"t": at.astype("int32")} | {f"v{j}": acc[at, j] for j in range(width)})

    names = [f"v{j}" for j in range(width)]
    rows = per_fund.mapInPandas(partial, ", ".join(["t int", *[f"{v} double" for v in names]])).groupBy("t").agg(
        *[F.sum(v).alias(v) for v in names]).collect()
    out = np.zeros((size, width))
    for r in rows:
        out[r["t"]] = [r[v] for v in names]
    return out


def absorb_alternating(sample: DataFrame, columns, fund: str = "fundno", date: str = "rdate",
                       keep=("market",), tol: float = 1e-12, max_iter: int = 10_000):
    """Residuals of ``columns`` on fund and date indicators by alternating demeaning.

    Each round subtracts fund means and then date means. After the first, a value only
    changes by means of what the round before subtracted, and these depend on nothing but
    the fund's and the date's row counts. So the rounds run on one row per fund, one job
    each, and the sum of all date means is subtracted from the columns once.

    Rounds continue until no value can change by more than ``tol`` times the largest
    absolute value; otherwise ``RuntimeError`` is raised. Rows with a missing date are left
    out.
    """
    cols = [_safe(c) for c in columns]
    idx, dates = _date_index(sample, date)
    size = len(dates)
    base = materialize(sample.select(fund, date, *keep, *cols).join(F.broadcast(idx), date).repartition(fund))
    scale = base.agg(F.greatest(*[F.max(F.abs(c)) for c in cols]).alias("m")).first()["m"] or 1.0
    counts = materialize(base.groupBy(fund, "__t").agg(F.count(F.lit(1)).alias("__n")))
    per_fund = materialize(counts.groupBy(fund).agg(F.collect_list(F.struct("__t", "__n")).alias("cells")).select(
        F.col("cells.__t").alias("ts"), F.col("cells.__n").alias("ns")))
    rows = np.ones((size, 1))
    for r in counts.groupBy("__t").agg(F.sum("__n").alias("n")).collect():
        rows[r["__t"]] = r["n"]
    step = _date_sums(base, cols, fund, size) / rows
    g, before = np.zeros_like(step), np.inf
    for it in range(1, max_iter + 1):
        g += step
        # A fund's mean is at most the largest date mean of the round before.
        largest = np.abs(step).max(initial=0.0)
        if before + largest <= tol * scale:
            info = dict(_sample_stats(base, fund, cols), dates=size,
                        components=connected_components(counts, fund, "__t"), iterations=it)
            return _subtract_effects(base, g, cols, fund, date, keep), info
        before, step = largest, _pass_on(per_fund, step) / rows
    raise RuntimeError(f"alternating demeaning did not converge in {max_iter} rounds")


def fit_absorbed(resid: DataFrame, raw: DataFrame, y: str, xs, info: dict,
                 cluster: str | None = "rdate"):
    """No-intercept least squares on absorbed columns.

    ``raw`` supplies the unabsorbed columns for collinearity tests and the R-squared
    about the mean, unless ``info`` already carries their variances. Returns a dict with estimates, classical and clustered errors and
    fit statistics.
    """
    y_c = _safe(y)
    x_c = [_safe(x) for x in xs]
    allc = x_c + [y_c]
    k = len(x_c)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i in range(k + 1):
        for j in range(i, k + 1):
            aggs.append(F.sum(F.col(allc[i]) * F.col(allc[j])).alias(f"__p{i}_{j}"))
    prods = resid.agg(*aggs).first()
    n = int(prods["__n"])
    m = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            m[i, j] = m[j, i] = float(prods[f"__p{i}_{j}"] or 0.0)
    var = info.get("var_pop")
    if var is None or not all(c in var for c in allc):
        row = raw.agg(*[F.var_pop(c).alias(c) for c in allc]).first()
        var = {c: float(row[c] or 0.0) for c in allc}
    ref = np.array([var[c] * n for c in x_c])
    tss_raw = var[y_c] * n
    absorbed_df = info["funds"] + info["dates"] - info["components"]
    res = solve_normal(m[:k, :k], m[:k, k], m[k, k], n, intercept=False, ref=ref,
                       extra_df=absorbed_df, count_all=True)
    out = {"coef": res["coef"], "se": res["se"], "df_resid": res["df_resid"],
           "rss": res["rss"], "nobs": n, "keep": res["keep"],
           "r2": 1 - res["rss"] / tss_raw if tss_raw > 0 else None,
           "r2_within": 1 - res["rss"] / m[k, k] if m[k, k] > 0 else None, **info}
    if cluster is not None and res["keep"]:
        keep = res["keep"]
        b = res["coef"][keep]
        e = F.col(y_c)
        for j, bj in zip(keep, b):
            e = e - F.lit(float(bj)) * F.col(x_c[j])
        scores = (resid.withColumn("__e", e).groupBy(cluster)
                  .agg(*[F.sum(F.col(x_c[j]) * F.col("__e")).alias(f"__s{j}") for j in keep])
                  .collect())
        g = len(scores)
        s = np.array([[float(r[f"__s{j}"]) for j in keep] for r in scores])
        meat = s.T @ s
        inv = res["xtx_inv"]
        big_k = k + info["funds"]
        vc = inv @ meat @ inv
        if g > 1 and n > big_k:
            vc = vc * (g / (g - 1)) * ((n - 1) / (n - big_k))
            se_cl = np.full(k, np.nan)
            se_cl[keep] = np.sqrt(np.maximum(np.diag(vc), 0.0))
        else:
            se_cl = np.full(k, np.nan)
        out["se_cluster"] = se_cl
        out["clusters"] = g
    else:
        out["se_cluster"] = np.full(k, np.nan)
        out["clusters"] = 0
    return out
