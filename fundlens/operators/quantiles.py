"""Exact and approximate quantiles.

Exact quantiles interpolate linearly between the values at zero-based ranks
``floor((n-1)p)`` and ``ceil((n-1)p)`` of the ``n`` non-missing values.

Finding those two values does not require gathering the column into one task:

1. One aggregate gives ``n`` and approximate quantiles (Greenwald-Khanna sketches,
   merged map-side) just below and just above each wanted probability.
2. A second pass counts, per bracket, the values below the lower bracket end and
   histograms the values inside it, then a running sum over the small in-bracket
   histogram locates the values at the two ranks.

The bracket holds about ``4 n / accuracy`` rows, so the only sort outside the map side
is over that sliver. Brackets are checked to contain the wanted ranks; one that does not is
widened by the counts already known, and both passes are repeated for it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10_000


def _long_values(df: DataFrame, columns) -> DataFrame:
    """``(k, v)`` rows of the non-missing values of each column, ``k`` its index."""
    if len(columns) == 1:
        v = F.col(columns[0]).cast("double")
        out = df.select(F.lit(0).alias("k"), v.alias("v"))
    else:
        pairs = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v"))
                          for i, c in enumerate(columns)])
        out = df.select(F.inline(pairs))
    return out.where(F.col("v").isNotNull() & ~F.isnan("v"))


def _ranks(n: int, p: float):
    r = (n - 1) * p
    lo = math.floor(r)
    hi = math.ceil(r)
    return r, lo, hi


def _look_inside(vals: DataFrame, brackets) -> dict:
    """Per bracket ``(k, j, low, high, lo, hi)``: how many values lie below it and up to its
    end, and the values at the ranks ``lo`` and ``hi``, or None where it doesn't hold them."""
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("j", T.IntegerType()),
                           T.StructField("L", T.DoubleType()), T.StructField("U", T.DoubleType()),
                           T.StructField("lo", T.LongType()), T.StructField("hi", T.LongType())])
    bdf = vals.sparkSession.createDataFrame(brackets, schema)
    joined = vals.join(F.broadcast(bdf), "k").where(F.col("v") <= F.col("U"))
    inside = F.when(F.col("v") >= F.col("L"), F.col("v"))
    hist = joined.groupBy("k", "j", "lo", "hi", inside.alias("vv")).agg(F.count(F.lit(1)).alias("c"))
    w = (Window.partitionBy("k", "j").orderBy(F.col("vv").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hist = hist.withColumn("cum", F.sum("c").over(w)).withColumn("start", F.col("cum") - F.col("c"))
    at = lambda rank: F.max(F.when((F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("cum")), F.col("vv")))
    rows = hist.groupBy("k", "j").agg(
        F.coalesce(F.sum(F.when(F.col("vv").isNull(), F.col("c"))), F.lit(0)).alias("below"),
        F.sum("c").alias("upto"), at("lo").alias("lo"), at("hi").alias("hi")).collect()
    return {(r["k"], r["j"]): r for r in rows}


def exact_quantiles(df: DataFrame, columns, probs, accuracy: int = DEFAULT_ACCURACY,
                    margin: float = 2.0):
    """Exact quantiles of each column.

    Returns ``{column: (n, [q for each prob])}``; quantiles are ``None`` when the
    column has no values. Brackets reach ``margin / accuracy`` to either side of a wanted
    probability at first, the sketch's error bound with room to spare.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    probs = list(probs)
    vals = _long_values(df, columns)
    result = {c: (0, [None] * len(probs)) for c in columns}
    # Per wanted quantile, how far its bracket reaches below and above its probability.
    reach = {(k, j): (margin / accuracy,) * 2 for k in range(len(columns)) for j in range(len(probs))}
    while reach:
        wanted = list(reach)
        ends = [(max(0.0, probs[j] - reach[k, j][0]), min(1.0, probs[j] + reach[k, j][1])) for k, j in wanted]
        stats = {r["k"]: r for r in vals.groupBy("k").agg(
            F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"),
            F.percentile_approx("v", [e for pair in ends for e in pair], accuracy).alias("q")).collect()}
        brackets = []
        for i, ((k, j), (low, high)) in enumerate(zip(wanted, ends)):
            if k not in stats:
                del reach[k, j]
                continue
            row = stats[k]
            result[columns[k]] = (int(row["n"]), result[columns[k]][1])
            brackets.append((k, j, float(row["least"] if low == 0.0 else row["q"][2 * i]),
                             float(row["most"] if high == 1.0 else row["q"][2 * i + 1]),
                             *_ranks(int(row["n"]), probs[j])[1:]))
        found = _look_inside(vals, brackets) if brackets else {}
        for k, j, _, _, lo, hi in brackets:
            n, r = int(stats[k]["n"]), found.get((k, j))
            if r is not None and r["lo"] is not None and r["hi"] is not None:
                rank = _ranks(n, probs[j])[0]
                result[columns[k]][1][j] = r["lo"] + (rank - lo) * (r["hi"] - r["lo"])
                del reach[k, j]
                continue
            # Widen by twice the ranks that the bracket is known to have missed by.
            below, upto = (r["below"], r["upto"]) if r is not None else (0, 0)
            down, up = reach[k, j]
            reach[k, j] = (down + 2 * max(below - lo, 0) / n + 1 / accuracy,
                           up + 2 * max(hi + 1 - upto, 0) / n + 1 / accuracy)
    return result


def approx_quantiles(df: DataFrame, column: str, probs, accuracy: int = DEFAULT_ACCURACY):
    """Approximate quantiles from one sketch aggregate: each result's rank is within
    ``n / accuracy`` of the exact rank. Returns ``(n, [q for each prob])``.

    The sketch gives the values at both ranks around the wanted one, and the result lies
    between them as an exact quantile does.
    """
    vals = _long_values(df, [column])
    n = vals.agg(F.count("v")).first()[0]
    if n == 0:
        return 0, [None] * len(probs)
    wanted = [_ranks(n, p) for p in probs]
    at = [(rank + 0.5) / n for _, lo, hi in wanted for rank in (lo, hi)]
    found = vals.agg(F.percentile_approx("v", at, accuracy)).first()[0]
    return n, [float(lo + (r - below) * (hi - lo))
               for (r, below, _), lo, hi in zip(wanted, found[::2], found[1::2])]
