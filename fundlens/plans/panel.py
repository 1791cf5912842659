"""Jobs that build the raw fund-quarter-market panel and its intermediate tables.

Each job takes a Spark session and the folder holding the inputs and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
inputs; the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import estimates as est_ops
from fundlens.operators import fx as fx_ops
from fundlens.operators import holdings as hold_ops
from fundlens.plans.reference_sql import EST, PANEL, with_ctes
from fundlens.reuse import broadcast_if_small
from fundlens.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "estimates"), read_table(spark, data_dir, "fx_rates"),
            read_table(spark, data_dir, "holdings"))


def eps_filtered_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly primary EPS rows at the one- and two-quarter horizons, taken before the
    fiscal period ends, for periods inside the study window; all ten columns."""
    return est_ops.filter_eps_estimates(read_table(spark, data_dir, "estimates"))


EPS_FILTERED_ESTIMATES_SQL = with_ctes(*EST, select="SELECT * FROM quarterly_eps")


def eps_consensus_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, security and fiscal period, the latest snapshot before period end."""
    filtered = est_ops.filter_eps_estimates(read_table(spark, data_dir, "estimates"))
    return est_ops.nearest_snapshot(filtered)


EPS_CONSENSUS_SNAPSHOT_SQL = with_ctes(*EST, select="SELECT * FROM last_forecasts")


def eps_forecast_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security, the forecast of each fiscal period minus the previous period's."""
    return est_ops.eps_forecast_change(read_table(spark, data_dir, "estimates"))


EPS_FORECAST_CHANGE_SQL = with_ctes(*EST, select="SELECT * FROM forecast_changes")


def usd_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each currency per US dollar on calendar quarter-end days."""
    return fx_ops.usd_cross_rates(read_table(spark, data_dir, "fx_rates"))


USD_CROSS_RATES_SQL = with_ctes(*PANEL, select="SELECT * FROM usd_rates")


def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money value and value change of each US fund position filed in the window."""
    return hold_ops.position_values(read_table(spark, data_dir, "holdings"))


POSITION_VALUES_SQL = with_ctes(*PANEL, select="SELECT * FROM pos")


def foreign_fund_quarters(spark: SparkSession, data_dir: str,
                          home_code: str = hold_ops.HOME_MARKET_CODE) -> DataFrame:
    """Fund-quarters holding a matched security whose market is not ``home_code``."""
    estimates, _, holdings = _inputs(spark, data_dir)
    return hold_ops.foreign_fund_quarters(hold_ops.position_values(holdings),
                                          est_ops.eps_forecast_change(estimates), home_code)


FOREIGN_FUND_QUARTERS_SQL = with_ctes(*PANEL, select="SELECT * FROM foreign_quarters")


def foreign_fund_quarters_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-quarters holding a matched security whose market is not USD."""
    return foreign_fund_quarters(spark, data_dir, home_code="USD")


FOREIGN_FUND_QUARTERS_USD_SQL = with_ctes(
    *PANEL, select="SELECT DISTINCT rdate, fundno FROM matches WHERE market <> 'USD'")


def matched_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of foreign fund-quarters with forecast change and dollar rate."""
    estimates, fx_rates, holdings = _inputs(spark, data_dir)
    return hold_ops.matched_positions(hold_ops.position_values(holdings),
                                      est_ops.eps_forecast_change(estimates),
                                      broadcast_if_small(fx_ops.usd_cross_rates(fx_rates)))


MATCHED_POSITIONS_SQL = with_ctes(*PANEL, select="""
SELECT m.fundno, m.rdate, m.cusip, m.market, m.eps_diff, r.usd_to_currency_rate,
       m.amt, m.chg_amt, m.assets, m.eps_diff / r.usd_to_currency_rate AS usd_eps_diff,
       m.amt / r.usd_to_currency_rate AS usd_amt,
       m.chg_amt / r.usd_to_currency_rate AS usd_chg_amt
FROM matches m SEMI JOIN foreign_quarters q ON q.rdate = m.rdate AND q.fundno = m.fundno
JOIN usd_rates r ON r.tocurd = m.curcode AND r.datadate = m.rdate""")


def holdings_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw panel: per fund, report quarter and market, mean dollar change in
    consensus EPS forecasts and mean dollar position values and fund size."""
    return hold_ops.build_holdings_panel(*_inputs(spark, data_dir))


HOLDINGS_PANEL_SQL = with_ctes(*PANEL, select="SELECT * FROM raw_panel")

_PANEL_SPARK_SQL_FILE = os.path.join(os.path.dirname(__file__), "holdings_panel.sql")


def holdings_panel_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw panel from one Spark SQL statement over the three registered inputs, which
    scans the positions once."""
    estimates, fx_rates, holdings = _inputs(spark, data_dir)
    with open(_PANEL_SPARK_SQL_FILE, encoding="utf-8") as fh:
        return spark.sql(fh.read(), estimates=estimates, fx_rates=fx_rates, holdings=holdings)


def panel_preview(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` panel rows by fund, report date and market: a top-k report,
    planned as a per-partition top-k followed by a single merge of ``n`` rows each."""
    return holdings_panel(spark, data_dir).orderBy("fundno", "rdate", "market").limit(n)


PANEL_PREVIEW_SQL = with_ctes(
    *PANEL, select="SELECT * FROM raw_panel ORDER BY fundno, rdate, market LIMIT 6")


__all__ = ["eps_filtered_estimates", "eps_consensus_snapshot", "eps_forecast_change",
           "usd_cross_rates", "position_values", "foreign_fund_quarters",
           "foreign_fund_quarters_usd", "matched_positions", "holdings_panel",
           "holdings_panel_sql", "panel_preview"]
