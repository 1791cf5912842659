"""Descriptive summaries: counts, correlations, group means, a kernel density curve and
column distribution summaries. Every pass over rows is a distributed aggregate; only
results bounded by the number of groups, grid points or columns reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.quantiles import exact_quantiles

DENSITY_POINTS = 512
# Beyond this many bandwidths the Gaussian kernel exp(-z^2 / 2) underflows to exactly 0.0
# in double precision (it does so from about 38.6), so leaving those grid points out of
# a value's sum changes nothing.
KERNEL_REACH = 40.0


def ranked_counts(df: DataFrame, key: str = "market") -> DataFrame:
    """Rows per ``key`` as ``n`` and its rank by ``n`` descending, then ``key``.

    The ranking window has no partition, but it runs after the aggregate, over one
    row per distinct key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(key).asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def pearson_by(df: DataFrame, keys, x: str, y: str, name: str) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per group over complete pairs; NULL for
    fewer than two pairs or a constant column, never an error."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return df.groupBy(*keys).agg(F.try_divide(sxy, F.sqrt(sxx * syy)).alias(name))


def group_means(df: DataFrame, keys, means: dict, count_name: str = "count") -> DataFrame:
    """Per group, the mean of each column (NULLs skipped) and the row count."""
    aggs = [F.avg(src).alias(dst) for dst, src in means.items()]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias(count_name))


def kernel_density(df: DataFrame, column: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of ``column`` on ``points`` even grid points.

    Bandwidth ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)`` (``sd`` when the IQR is 0), the
    grid spanning the smallest to the largest value. Values are first collapsed to
    distinct values with counts (a partial aggregate); each distinct value then adds its
    kernel to the grid points within ``KERNEL_REACH`` bandwidths of it (a generated
    sequence), summed per point with a partial aggregate. The sum is the exact sum over
    all values, since every left-out term is 0.0, and a value touches at most ``points``
    grid points, usually far fewer.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"),
                     F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(stats["n"])
    spark = df.sparkSession
    grid = spark.range(points).select((F.col("id") + 1).cast("int").alias("point"))
    if n == 0:
        return grid.select("point", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density"))
    sd, lo, hi = stats["sd"], float(stats["lo"]), float(stats["hi"])
    _, (q1, q3) = exact_quantiles(vals, "v", (0.25, 0.75))["v"]
    iqr = q3 - q1
    spread = None if sd is None else (sd if iqr == 0 else min(sd, iqr / 1.34))
    h = None if spread is None else 0.9 * spread * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    x = F.lit(lo) + F.col("i").cast("double") * F.lit(step)
    if h is None or h == 0:
        return grid.select("point", (F.lit(lo) + (F.col("point") - 1) * F.lit(step)).alias("x"),
                           F.lit(None).cast("double").alias("density"))
    hist = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    reach = KERNEL_REACH * h
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - F.lit(lo + reach)) / F.lit(step))
                       .cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("v") - F.lit(lo - reach)) / F.lit(step))
                   .cast("int"))
    near = (hist.select("v", "c", first.alias("__first"), last.alias("__last"))
            .where(F.col("__first") <= F.col("__last")))
    z = (x - F.col("v")) / F.lit(h)
    contrib = (near.select("v", "c", F.explode(F.sequence("__first", "__last")).alias("i"))
               .groupBy("i").agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("s")))
    contrib = grid.join(contrib.select((F.col("i") + 1).cast("int").alias("point"), "s"),
                        "point", "left").select(
        (F.col("point") - 1).alias("i"), F.coalesce("s", F.lit(0.0)).alias("s"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    return contrib.select((F.col("i") + 1).cast("int").alias("point"),
                          (F.lit(lo) + F.col("i").cast("double") * F.lit(step)).alias("x"),
                          (F.col("s") * F.lit(norm)).alias("density"))


def describe_columns(df: DataFrame, columns) -> DataFrame:
    """Per column: min, quartiles, mean, max over present values, and the NULL count.

    Quartiles are exact (linear interpolation at zero-based ranks) and come from the
    distributed quantile search; min, mean, max and NULL counts from one aggregate.
    """
    columns = list(columns)
    aggs = []
    for c in columns:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.avg(v).alias(f"{c}__mean"), F.count_if(v.isNull()).alias(f"{c}__nulls")]
    basic = df.agg(*aggs).first()
    quarts = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    rows = []
    for c in columns:
        _, (q1, med, q3) = quarts[c]
        rows.append((c, basic[f"{c}__min"], q1, med, basic[f"{c}__mean"], q3,
                     basic[f"{c}__max"], int(basic[f"{c}__nulls"])))
    schema = ("column_name string, min double, q1 double, median double, mean double, "
              "q3 double, max double, nulls bigint")
    return df.sparkSession.createDataFrame(
        [tuple(None if v is None else (float(v) if i not in (0, 7) else v)
               for i, v in enumerate(r)) for r in rows], schema)
