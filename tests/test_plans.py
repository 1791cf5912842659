"""Physical plans have the shape the jobs are designed for."""

import re

import pytest

from fundlens.plans import cleaning, panel, portfolios, positions, returns


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_panel_filters_reach_the_scan(spark, sf001, capsys):
    text = plan_text(panel.holdings_panel(spark, sf001), capsys)
    assert "EqualTo(country,UNITED STATES)" in text
    assert "GreaterThanOrEqual(fdate,2015-01-01)" in text
    assert "EqualTo(measure,EPS)" in text and "In(fpi, [6,7])" in text


def test_panel_stays_in_the_jvm(spark, sf001, capsys):
    text = plan_text(panel.holdings_panel(spark, sf001), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_snapshot_pick_is_partial_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(panel.eps_forecast_change(spark, sf001), capsys)
    partial = text.index("Partial")
    assert "WindowGroupLimit" in text and partial > 0


def test_holdings_scan_is_pruned(spark, sf001, capsys):
    text = plan_text(panel.position_values(spark, sf001).select("fundno", "amt"), capsys)
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "fdate" in read_schema and "country" in read_schema
    assert "change" not in read_schema


def test_factor_table_is_broadcast(spark, sf001, capsys):
    text = plan_text(returns.monthly_factor_match(spark, sf001), capsys)
    assert "BroadcastExchange" in text


@pytest.mark.parametrize("job", [cleaning.market_summary, cleaning.yearly_eps_corr])
def test_summaries_aggregate_partially(spark, sf001, capsys, job):
    text = plan_text(job(spark, sf001), capsys)
    assert text.count("HashAggregate") >= 2


def test_broadcast_only_after_the_size_check(spark, capsys):
    from pyspark.sql import functions as F
    from fundlens.reuse import broadcast_if_small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("v", F.col("id") * 2)
        lookup = spark.range(10).withColumn("w", F.col("id") + 1)
        small_join = big.join(broadcast_if_small(lookup, max_rows=10), "id")
        assert "BroadcastExchange" in plan_text(small_join, capsys)
        over_join = big.join(broadcast_if_small(lookup, max_rows=9), "id")
        assert "BroadcastExchange" not in plan_text(over_join, capsys)
        assert over_join.count() == small_join.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def exchange_keys(df):
    """The keys of each exchange in a plan whose joins are not turned into broadcasts by size."""
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(
        r"hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())]


@pytest.fixture()
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_positions_do_not_meet_by_currency_and_day(spark, sf0001, no_auto_broadcast):
    keys = exchange_keys(portfolios.value_change_sources(spark, sf0001))
    assert {"cusip"} in keys and {"rdate", "market"} not in keys
    # The sums of a fund's report are formed where its positions were compared.
    assert sum({"fundno", "market"} <= k for k in keys) == 1


def test_positions_are_exchanged_once_to_follow_them_over_time(spark, sf0001, no_auto_broadcast):
    keys = exchange_keys(positions.revision_response(spark, sf0001))
    assert [k for k in keys if {"fundno", "cusip"} <= k] == [{"fundno", "cusip"}]
    assert sum({"cusip", "fpedats"} <= k and "market" not in k for k in keys) == 1
