"""Readers for the study inputs.

Every reader selects the declared columns, casts them to the declared types and turns
floating-point NaN into NULL, so that later steps treat NaN as missing. Selecting the
columns up front keeps the Parquet scan pruned to what the plan uses; casts to an equal
type are removed by the optimizer, so filters on those columns still reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.expressions import nan_to_null
from fundlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds one of an incompatible type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of one input: ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    if "://" in data_dir:
        return f"{data_dir.rstrip('/')}/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def _castable(source: T.DataType, target: T.DataType) -> bool:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType)
    if source == target:
        return True
    if isinstance(target, (T.DoubleType, T.LongType, T.DecimalType)):
        return isinstance(source, numeric + (T.StringType,))
    if isinstance(target, T.DateType):
        return isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType,
                                   T.StringType))
    if isinstance(target, T.StringType):
        return isinstance(source, numeric + (T.StringType, T.DateType))
    return False


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Select, cast and clean ``df`` to ``schema``; raise on a missing or bad column."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        source = present[field.name]
        if not _castable(source, field.dataType):
            raise SchemaMismatch(
                f"{name}: column {field.name!r} of type {source.simpleString()} cannot "
                f"be read as {field.dataType.simpleString()}")
        col = F.col(field.name)
        if source != field.dataType:
            col = col.cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = nan_to_null(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the seven study inputs with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown input table {name!r}")
    raw = spark.read.parquet(table_path(data_dir, name))
    return conform(raw, SCHEMAS[name], name)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several inputs at once, keyed by table name."""
    return {n: read_table(spark, data_dir, n) for n in (names or SCHEMAS)}


def input_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing values per declared column of every input.

    One aggregate per table counts rows and NULLs (NaN already read as NULL); the
    per-table results are unpivoted into ``table_name, column_name, rows, nulls``.
    """
    parts = []
    for name, schema in SCHEMAS.items():
        df = read_table(spark, data_dir, name)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f.name) for f in schema.fields]
        counts = df.agg(*aggs)
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("rows"),
            F.explode(F.array(*[
                F.struct(F.lit(f.name).alias("column_name"),
                         F.col(f.name).cast("bigint").alias("nulls"))
                for f in schema.fields])).alias("c"))
        parts.append(stacked.select("table_name", "c.column_name",
                                    F.col("rows").cast("bigint").alias("rows"), "c.nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scan_sql_part(name: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        missing = (f'"{f.name}" IS NULL OR isnan("{f.name}")'
                   if isinstance(f.dataType, T.DoubleType) else f'"{f.name}" IS NULL')
        parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                     f"count(*) AS rows, count(*) FILTER (WHERE {missing}) AS nulls FROM {name}")
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB) for the input scan: rows and missing values per declared column.
INPUT_SCAN_SQL = "\nUNION ALL ".join(_scan_sql_part(n, s) for n, s in SCHEMAS.items())
