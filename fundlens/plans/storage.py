"""Jobs that store their results as tables: the raw panel snapshot, the resumable
quarter-by-quarter panel build and the whole study with its intermediate tables.

Output folders are arguments; when omitted, they are placed under the session's shared
checkpoint folder, keyed by the input folder so that different inputs never mix.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from fundlens.functions.expressions import STUDY_END, STUDY_START
from fundlens.operators import cleaning as clean_ops
from fundlens.operators import estimates as est_ops
from fundlens.operators import exposures as exp_ops
from fundlens.operators import fixed_effects as fe
from fundlens.operators import fx as fx_ops
from fundlens.operators import holdings as hold_ops
from fundlens.operators import ols
from fundlens.operators import returns as ret_ops
from fundlens.plans import exposures as exp_plans
from fundlens.plans import response as resp_plans
from fundlens.reuse import materialize
from fundlens.session import work_path
from fundlens.sources.tables import read_table, table_path

PANEL_SCHEMA = T.StructType([
    T.StructField("fundno", T.LongType()), T.StructField("rdate", T.DateType()),
    T.StructField("market", T.StringType()), T.StructField("eps_diff", T.DoubleType()),
    T.StructField("amt", T.DoubleType()), T.StructField("chg_amt", T.DoubleType()),
    T.StructField("asset", T.DoubleType())])


def default_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """A per-job, per-input folder under the shared checkpoint folder."""
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, job, digest)


def _path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A digest of the files behind the named inputs: their paths, sizes and times of
    change. It differs once files are added, removed or rewritten; no rows are read."""
    version = hashlib.sha1()
    for name in names:
        files = spark.read.parquet(table_path(data_dir, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        row = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
        version.update(f"{name} {row[0]} {row[1]};".encode())
    return version.hexdigest()[:12]


def files_per_date(spark: SparkSession) -> int:
    """Files that a table stored by report date has per date. With some 40 dates in the
    study window, the table has about as many files as the session has shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 40)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever the folder held (a rerun after a
    stop never appends to a partial earlier output). With ``partition_by``, rows are first
    brought together by that column and by fund, which bounds the number of files."""
    if partition_by:
        bucket = F.pmod(F.xxhash64("fundno"), F.lit(files_per_date(df.sparkSession)))
        df = df.repartition(partition_by, bucket)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored panel back with its declared column order and types."""
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_SCHEMA.fieldNames())


def panel_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the raw panel partitioned by report date and return it as read back."""
    from fundlens.plans.panel import holdings_panel
    out = out_dir or default_output(spark, "panel_snapshot", data_dir)
    write_table(holdings_panel(spark, data_dir), out, "rdate")
    return read_panel(spark, out)


def _read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _done_quarters(spark: SparkSession, progress: str) -> set:
    done = _read_if_present(spark, progress, "rdate date")
    return set() if done is None else {r["rdate"] for r in done.collect()}


def holdings_panel_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               start: dt.date = STUDY_START, end: dt.date = STUDY_END,
                               stop_after: int | None = None) -> DataFrame:
    """Build the raw panel one report quarter at a time into a stored table.

    Each quarter's rows are written as one unit by dynamic partition overwrite, then the
    quarter is recorded in a progress table beside the data (a hidden ``_progress``
    folder that readers of the data ignore). A rerun skips recorded quarters and redoes
    any quarter that was interrupted, replacing its partial partition, so the final
    table equals the uninterrupted result. Positions are first staged partitioned by
    report date so that each quarter reads only its own partition. Quarters are those with a
    dollar rate; no other has panel rows.

    Table and progress lie in a folder named for the version of the input files, so a
    rerun after the input changed builds the panel anew.

    ``stop_after`` ends the run after that many quarters (to simulate a stop).
    """
    out = _path(out_dir or default_output(spark, "holdings_panel_incremental", data_dir),
                input_version(spark, data_dir, "estimates", "fx_rates", "holdings"))
    data_path = _path(out, "panel")
    progress = _path(out, "_progress")
    staged = _path(out, "_positions")
    done = _done_quarters(spark, progress)
    rates = materialize(fx_ops.usd_cross_rates(read_table(spark, data_dir, "fx_rates"),
                                               start=start, end=end))
    quarters = sorted(r["datadate"] for r in rates.select("datadate").distinct().collect())
    pending = [q for q in quarters if q not in done]
    if pending:
        positions = hold_ops.position_values(read_table(spark, data_dir, "holdings"), start, end)
        write_table(positions.where(F.col("rdate").isin(pending)), staged, "rdate")
        changes = materialize(est_ops.eps_forecast_change(
            read_table(spark, data_dir, "estimates"), start, end))
        staged_positions = spark.read.parquet(staged)
        for i, q in enumerate(pending):
            if stop_after is not None and i >= stop_after:
                break
            quarter = staged_positions.where(F.col("rdate") == F.lit(q)).select(
                "rdate", "fundno", "cusip", "assets", "amt", "chg_amt")
            panel = hold_ops.holdings_panel(quarter, changes.where(F.col("fpedats") == F.lit(q)),
                                            rates)
            (panel.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("rdate").parquet(data_path))
            (spark.createDataFrame([(q,)], "rdate date").write.mode("append")
             .parquet(progress))
    stored = _read_if_present(spark, data_path, PANEL_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], PANEL_SCHEMA)
    return stored.select(*PANEL_SCHEMA.fieldNames())


def study_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study from the seven raw inputs to both coefficient tables.

    Writes the raw panel (partitioned by report date), the clean panel, the factor
    loadings and the fund exposures, each replacing any earlier output, and fits both
    models from the stored tables, so later jobs can reuse them and each model starts
    from a short lineage.
    """
    out = out_dir or default_output(spark, "study_results", data_dir)
    raw_path, clean_path = _path(out, "raw_panel"), _path(out, "clean_panel")
    load_path, expo_path = _path(out, "factor_loadings"), _path(out, "fund_exposures")
    estimates = read_table(spark, data_dir, "estimates")
    fx_rates = read_table(spark, data_dir, "fx_rates")
    holdings = read_table(spark, data_dir, "holdings")
    write_table(hold_ops.build_holdings_panel(estimates, fx_rates, holdings), raw_path, "rdate")
    raw = read_panel(spark, raw_path)
    write_table(clean_ops.clean_panel(raw), clean_path)
    clean = spark.read.parquet(clean_path)
    excess = ret_ops.excess_returns(ret_ops.monthly_factor_match(
        ret_ops.returns_bridge(read_table(spark, data_dir, "class_links"),
                               read_table(spark, data_dir, "fund_links"),
                               read_table(spark, data_dir, "fund_returns")),
        read_table(spark, data_dir, "factors")))
    write_table(ret_ops.factor_loadings(ret_ops.factor_fits(excess)), load_path)
    write_table(exp_ops.fund_exposures(clean), expo_path)
    loadings = spark.read.parquet(load_path)
    exposures = spark.read.parquet(expo_path)

    sample = materialize(fe.response_sample(clean))
    resid, info = resp_plans.absorb_effects(sample, resp_plans.COLUMNS)
    fit = fe.fit_absorbed(resid, sample, resp_plans.OUTCOME, fe.RESPONSE_TERMS,
                          info, cluster=None)
    h1 = resp_plans._term_table(spark, fit, "se", fit["df_resid"])
    profile = materialize(exp_ops.fund_profile(exposures, loadings))
    h2 = ols.coefficient_table(exp_plans.attribution_fit(profile), [],
                               exp_plans.ATTRIBUTION_TERMS)
    return (h1.select(F.lit("holdings_response").alias("model"), "*")
            .unionByName(h2.select(F.lit("alpha_attribution").alias("model"), "*")))
