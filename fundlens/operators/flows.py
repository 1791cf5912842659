"""Money that investors put into funds or took out, from fund sizes and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fund_sizes(final: DataFrame) -> DataFrame:
    """``fundno, rdate, assets``: a fund's mean reported size, where it is above 0."""
    return final.groupBy("fundno", "rdate").agg(F.avg("assets").alias("assets")).where("assets > 0")


def fund_flows(sizes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per fund and report with an earlier one: both sizes, the return between them and the
    flow, which is the growth in size that the return doesn't explain.

    The return compounds the fund's mean monthly returns over the months after the earlier
    report's up to this one's. It is null, and so is the flow, if a month has none; two
    reports in one month have a return of 0.
    """
    month = lambda date: F.year(date) * 12 + F.month(date)
    monthly = bridge.groupBy("fundno", month("caldt").alias("month")).agg((1 + F.avg("mret")).alias("growth"))
    fund = Window.partitionBy("fundno").orderBy("rdate")
    spans = sizes.withColumns({"prev_rdate": F.lag("rdate").over(fund), "prev_assets": F.lag("assets").over(fund)}) \
        .where("prev_rdate IS NOT NULL").withColumn("months", month("rdate") - month("prev_rdate"))
    after = F.when(F.col("months") > 0, F.sequence(month("prev_rdate") + 1, month("rdate")))
    report = ["fundno", "rdate", "prev_rdate", "assets", "prev_assets", "months"]
    grown = spans.select(*report, F.explode_outer(after).alias("month")).join(
        monthly, ["fundno", "month"], "left").groupBy(*report).agg(
        F.product("growth").alias("growth"), F.count("growth").alias("known"))
    ret = F.when(F.col("months") == 0, 0.0).when(F.col("known") == F.col("months"), F.col("growth") - 1)
    flow = F.col("assets") - F.col("prev_assets") * (1 + F.col("ret"))
    return grown.withColumn("ret", ret).select(
        "fundno", "rdate", "prev_rdate", "assets", "prev_assets", "ret", flow.alias("flow"),
        (flow / F.col("prev_assets")).alias("flow_rate"))
