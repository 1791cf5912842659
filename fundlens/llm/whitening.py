"""Whitened principal components of embeddings, from exactly summed squares.

Embeddings are put on an integer grid. With n distinct vectors and their sums S, the centred
value n*x - S of every entry is an integer. Its square is summed for each dimension and, for
each pair of dimensions, so is the square of both values' sum. The covariance of a pair is
half of what the pair's sum of squares exceeds those of its two dimensions by. All sums are
exact, so the result depends neither on the order of rows nor on how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import stored, table

GRID = 256          # steps per unit
COMPONENTS = 4
NEGLIGIBLE = 1e-12  # share of the total variance below which a direction has none
ROWS_AT_ONCE = 4096
LIMB_BITS = 32      # partial sums are exchanged in limbs, which Spark adds as longs
LIMBS = 8


def on_grid(vector: Column, grid: int = GRID) -> Column:
    """Entries as long grid steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(grid)) * c.cast("double")).cast("long"))


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries."""
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    return rows.where(F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, finite))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of equally long lists as an integer matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - S``, in Python integers where 64 bits might not hold them or their squares."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    kind = np.int64 if largest < 1 << 48 else object
    return x.astype(kind) * n - np.array(sums, kind)


def sum_of_squares(values: np.ndarray) -> list[int]:
    """Per column, the exact sum of squares, in Python integers."""
    if values.dtype == object:
        return [int(v) for v in (values * values).sum(axis=0)]
    # High and low parts are below 2**26, so that 4096 of their products fit in 64 bits.
    high, low = values >> 25, values & ((1 << 25) - 1)
    parts = [np.einsum("ij,ij->j", a, b) for a, b in ((high, high), (high, low), (low, low))]
    return [(int(a) << 50) + (int(b) << 26) + int(c) for a, b, c in zip(*parts)]


def squared_sums(vectors: DataFrame, n: int, sums: list[int]) -> dict[tuple[int, int], int]:
    """For every pair i <= j of dimensions, the sum over the column ``x`` of the square of
    the centred value i (if i = j) or of both centred values' sum."""
    dims = len(sums)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [[0] * (dims - i) for i in range(dims)]
        for batch in batches:
            every = matrix(batch.column("x"), dims)
            for at in range(0, len(every), ROWS_AT_ONCE):
                values = centred(every[at:at + ROWS_AT_ONCE], n, sums)
                for i in range(dims):
                    pairs = values[:, i:] + values[:, i:i + 1]
                    pairs[:, 0] = values[:, i]
                    totals[i] = [a + b for a, b in zip(totals[i], sum_of_squares(pairs))]
        flat = [(i, i + k, total) for i in range(dims) for k, total in enumerate(totals[i])]
        limbs = [[t >> LIMB_BITS * k & (1 << LIMB_BITS) - 1 for _, _, t in flat] for k in range(LIMBS)]
        yield pa.record_batch([pa.array([f[0] for f in flat], pa.int32()),
                               pa.array([f[1] for f in flat], pa.int32()),
                               *[pa.array(limb, pa.int64()) for limb in limbs]],
                              ["i", "j", *[f"limb{k}" for k in range(LIMBS)]])

    names = [f"limb{k}" for k in range(LIMBS)]
    added = vectors.select("x").mapInArrow(
        partial, "i int, j int, " + ", ".join(f"{name} long" for name in names)).groupBy("i", "j").agg(
        *[F.sum(name).alias(name) for name in names])
    return {(r["i"], r["j"]): sum(r[name] << LIMB_BITS * k for k, name in enumerate(names))
            for r in added.collect()}


def covariance(squares: dict[tuple[int, int], int], n: int, dims: int) -> np.ndarray:
    """The covariance matrix, every entry rounded once from its exact value."""
    out = np.zeros((dims, dims))
    for (i, j), total in squares.items():
        exact = total if i == j else Fraction(total - squares[i, i] - squares[j, j], 2)
        out[i, j] = out[j, i] = float(Fraction(exact) / n ** 3)
    return out


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS,
           grid: int = GRID) -> DataFrame:
    """The first principal components of every row's vector, each scaled to unit variance.

    Returns one row per usable vector and component: ``key``, ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors, each counted once in all statistics),
    ``deviation`` (the squared distance from the mean, times n squared, exact), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the covariance of
    the whitened values is from the identity at most).

    Rows with a null, empty or non-finite vector are left out, and so are vectors whose
    length isn't the commonest one (the larger of two equally common). Directions without
    variance give no component, so equal vectors or a single one give no rows at all.
    Repeated rows and null keys are kept. Only sums per pair of dimensions reach the driver.
    """
    usable = usable_vectors(rows, vector)
    sizes = usable.groupBy(F.size(vector).alias("dims")).count().collect()
    schema = (f"`{key}` {rows.schema[key].dataType.simpleString()}, component int, n long, "
              "deviation decimal(38,0), whitened double, explained double, identity_error double")
    spark = rows.sparkSession
    if not sizes:
        return spark.createDataFrame([], schema)
    dims = max(sizes, key=lambda r: (r["count"], r["dims"]))["dims"]
    vectors = usable.where(F.size(vector) == dims).select(F.col(key).alias("key"), on_grid(F.col(vector), grid).alias("x"))
    distinct = stored(vectors.select("x").distinct())
    n, *sums = distinct.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(dims)]).first()
    variances = covariance(squared_sums(distinct, n, sums), n, dims)
    values, directions = np.linalg.eigh(variances)
    total = float(np.trace(variances))
    chosen = [k for k in np.argsort(-values)[:components] if values[k] > NEGLIGIBLE * total]
    if not chosen:
        return spark.createDataFrame([], schema)
    scaled = directions[:, chosen] / np.sqrt(values[chosen])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = centred(matrix(batch.column("x"), dims), n, sums)
                small = x.dtype != object and dims * int(np.abs(x).max()) ** 2 < 1 << 63
                squares = (x if small else x.astype(object)) ** 2
                whitened = (x.astype(float) / n) @ scaled
                lists = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * len(chosen), whitened.ravel())
                # Python integers become decimals as they are, so nothing is rounded.
                exact = pa.array([int(v) for v in squares.sum(axis=1)], pa.decimal128(38, 0))
                yield pa.record_batch([batch.column("key"), exact, lists], ["key", "deviation", "values"])

    def projected(df: DataFrame) -> DataFrame:
        kind = df.schema["key"].dataType.simpleString()
        return df.mapInArrow(project, f"key {kind}, deviation decimal(38,0), values array<double>")

    fitted = projected(distinct.select(F.lit(0).alias("key"), "x"))
    pairs = [(i, j) for i in range(len(chosen)) for j in range(i, len(chosen))]
    found = fitted.agg(*[F.covar_pop(F.get("values", F.lit(i)), F.get("values", F.lit(j)))
                         for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    explained = F.array(*[F.lit(float(values[k]) / total) for k in chosen])
    return projected(vectors).select("key", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every embedding."""
    out = whiten(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return out.withColumn("deviation", F.col("deviation").cast("long"))
