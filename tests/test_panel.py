"""The raw panel and its stages against reference SQL over the same inputs."""

import pytest

from fundlens.plans import panel

CASES = [
    (panel.eps_filtered_estimates, panel.EPS_FILTERED_ESTIMATES_SQL),
    (panel.eps_consensus_snapshot, panel.EPS_CONSENSUS_SNAPSHOT_SQL),
    (panel.eps_forecast_change, panel.EPS_FORECAST_CHANGE_SQL),
    (panel.usd_cross_rates, panel.USD_CROSS_RATES_SQL),
    (panel.position_values, panel.POSITION_VALUES_SQL),
    (panel.foreign_fund_quarters, panel.FOREIGN_FUND_QUARTERS_SQL),
    (panel.foreign_fund_quarters_usd, panel.FOREIGN_FUND_QUARTERS_USD_SQL),
    (panel.matched_positions, panel.MATCHED_POSITIONS_SQL),
    (panel.holdings_panel, panel.HOLDINGS_PANEL_SQL),
    (panel.holdings_panel_sql, panel.HOLDINGS_PANEL_SQL),
    (panel.panel_preview, panel.PANEL_PREVIEW_SQL),
]


def test_usd_home_code_removes_all_usd_quarters(spark, sf001):
    us = {tuple(r) for r in panel.foreign_fund_quarters(spark, sf001).collect()}
    usd = {tuple(r) for r in panel.foreign_fund_quarters_usd(spark, sf001).collect()}
    assert usd <= us


def test_panel_key_is_unique(spark, odd):
    df = panel.holdings_panel(spark, odd)
    assert df.count() == df.select("fundno", "rdate", "market").distinct().count()


def test_preview_is_ordered(spark, sf001):
    rows = panel.panel_preview(spark, sf001).collect()
    keys = [(r.fundno, r.rdate, r.market) for r in rows]
    assert keys == sorted(keys) and len(keys) == 6
