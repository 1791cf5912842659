"""Position values computed with Structured Streaming as holdings filings arrive.

Filings arrive as Parquet files. The stream applies the same position-value operator
as the batch job (no event-time window, so late filings are simply processed when they
arrive) and writes to a Parquet file sink. The sink and the query checkpoint together
give exactly-once output: a restart from the checkpoint resumes after the last committed
batch and never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators.holdings import position_values
from fundlens.sources.schemas import HOLDINGS
from fundlens.sources.tables import conform, table_path


def holdings_stream(spark: SparkSession, data_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The holdings input as a stream of files, conformed to the declared schema. Without
    ``max_files_per_trigger`` a batch takes every file that has arrived."""
    path = table_path(data_dir, "holdings")
    file_schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(file_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        stream = reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path))
    else:
        stream = reader.parquet(path)
    return conform(stream, HOLDINGS, "holdings")


def run_position_stream(spark: SparkSession, data_dir: str, out_dir: str,
                        timeout_s: float | None = None) -> DataFrame:
    """Process every available filing into ``out_dir/data`` and return the stored rows.

    Uses an available-now trigger: the query processes what has arrived and stops. The
    checkpoint lives in ``out_dir/_checkpoint``.
    """
    data_path = f"{out_dir.rstrip('/')}/data"
    checkpoint = f"{out_dir.rstrip('/')}/_checkpoint"
    query = (position_values(holdings_stream(spark, data_dir))
             .writeStream.format("parquet").outputMode("append")
             .option("path", data_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError("position stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(
        "rdate date, fundno bigint, cusip string, assets double, amt double, chg_amt double"
    ).parquet(data_path)


def holdings_stream_positions(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Position values from the holdings stream, written to a folder and read back.

    ``out_dir`` goes on from what it holds, so only new files are processed. Without it the
    folder is named for the version of the input files: rewritten files start anew."""
    from fundlens.plans.storage import default_output, input_version
    out = out_dir or "/".join([default_output(spark, "holdings_stream_positions", data_dir),
                               input_version(spark, data_dir, "holdings")])
    return run_position_stream(spark, data_dir, out)
