"""Reading a study input straight from a relational database over JDBC.

The study's inputs originally live in a database. ``scan_jdbc`` reads the result of a
query as a DataFrame, split into parallel range reads on a numeric or date column so
that no single task pulls the whole result, and conforms it to a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundlens.sources.tables import conform


def scan_jdbc(spark: SparkSession, url: str, query: str, *,
              schema: T.StructType | None = None,
              partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int = 64,
              fetch_size: int = 10_000, options: dict | None = None) -> DataFrame:
    """Read ``query`` over JDBC; connection details and credentials come from the caller.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries
    in parallel. With ``schema``, the result is checked and cast like a Parquet input.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({query}) AS q")
              .option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return conform(df, schema, "jdbc query") if schema is not None else df
