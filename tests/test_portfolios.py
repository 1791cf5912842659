"""Investor flows, sources of value changes and active share."""

import datetime as dt

import pytest

from fundlens.operators import flows, valuation
from fundlens.plans import portfolios
from oracle import assert_same

# The effects are differences of large dollar values, so they agree to a part of a cent.
JOBS = [(portfolios.fund_flows, portfolios.FUND_FLOWS_SQL, 1e-9),
        (portfolios.value_change_sources, portfolios.VALUE_CHANGE_SOURCES_SQL, 1e-3),
        (portfolios.active_share, portfolios.ACTIVE_SHARE_SQL, 2e-9)]
MAR, JUN, DEC = dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 12, 31)


@pytest.mark.parametrize("job,sql,tolerance", JOBS, ids=[j.__name__ for j, *_ in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql, tolerance):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), sql, data_dir, abs_=tolerance) > 0


def test_flows_are_the_growth_that_returns_do_not_explain(spark):
    sizes = spark.createDataFrame(
        [(1, MAR, 100.0), (1, JUN, 150.0), (1, dt.date(2020, 6, 15), 120.0), (1, DEC, 90.0), (2, MAR, 5.0)],
        "fundno long, rdate date, assets double")
    returns = spark.createDataFrame(
        [(1, dt.date(2020, 4, 30), 0.1), (1, dt.date(2020, 5, 29), 0.0), (1, dt.date(2020, 5, 29), 0.2),
         (1, dt.date(2020, 6, 30), -0.5), (1, dt.date(2020, 7, 31), None)], "fundno long, caldt date, mret double")
    got = {r["rdate"]: r for r in flows.fund_flows(sizes, returns).collect()}
    assert set(got) == {dt.date(2020, 6, 15), JUN, DEC}
    first = got[dt.date(2020, 6, 15)]
    assert first["ret"] == pytest.approx(1.1 * 1.1 * 0.5 - 1)
    assert first["flow"] == pytest.approx(120 - 60.5) and first["flow_rate"] == pytest.approx(0.595)
    assert (got[JUN]["ret"], got[JUN]["flow"]) == (0, 30)
    assert (got[DEC]["prev_assets"], got[DEC]["ret"], got[DEC]["flow"], got[DEC]["flow_rate"]) == (150, None, None, None)


def test_value_changes_split_into_trade_price_and_currency(spark):
    priced = spark.createDataFrame(
        [(1, MAR, "A", "EUR", 10.0, 2.0, 1.0), (1, JUN, "A", "EUR", 15.0, 3.0, 1.5),
         (1, MAR, "B", "EUR", 4.0, 1.0, 1.0),    # sold
         (1, JUN, "C", "EUR", 2.0, 5.0, 1.5),    # bought
         (1, MAR, "D", "EUR", 9.0, 9.0, 1.0), (1, JUN, "D", "EUR", 9.0, None, 1.5)],  # no later price
        "fundno long, rdate date, cusip string, market string, shares double, prc double, dollars double")
    row, = valuation.value_change_sources(priced, valuation.successive_reports(priced)).collect()
    assert tuple(row) == (1, JUN, "EUR", MAR, 3, 24.0, 82.5, 5 * 3 * 1.5 - 4 + 15, 10.0, 10 * 3 * 0.5)
    assert row["start_value"] + sum(row[e] for e in valuation.EFFECTS) == row["end_value"]


def test_active_share_ignores_size_and_unknown_values(spark):
    priced = spark.createDataFrame(
        [(1, MAR, "A", 10.0, 1.0, 1.0), (1, MAR, "B", 10.0, 1.0, 1.0), (1, MAR, "C", 5.0, None, 1.0),
         (2, MAR, "A", 1.0, 1.0, 1.0), (2, MAR, "B", 1.0, 1.0, 1.0), (2, MAR, "C", -5.0, 1.0, 1.0),
         (3, MAR, "D", 22.0, 1.0, 1.0), (3, JUN, "D", 3.0, 1.0, 1.0), (3, JUN, "A", 0.1, 1.0, 1.0)],
        "fundno long, rdate date, cusip string, shares double, prc double, dollars double")
    got = {(r["fundno"], r["rdate"]): tuple(r)[2:] for r in valuation.active_share(priced).collect()}
    assert got == {(1, MAR): (0.5, 2, 20.0), (2, MAR): (0.5, 2, 2.0), (3, MAR): (0.5, 1, 22.0),
                   (3, JUN): (0.0, 2, pytest.approx(3.1))}


def test_rates_hold_until_the_next_quote(spark):
    d = dt.date
    quotes = spark.createDataFrame(
        [(d(2020, 1, 2), "GBP", "USD", 1.5), (d(2020, 1, 2), "GBP", "EUR", 1.2), (d(2020, 1, 2), "GBP", "EUR", 1.0),
         (d(2020, 1, 4), "GBP", "EUR", 9.0), (d(2020, 1, 5), "GBP", "USD", 2.0), (d(2020, 1, 5), "GBP", "EUR", 1.0),
         (d(2020, 1, 6), "GBP", "EUR", 0.0), (d(2020, 1, 6), "GBP", "USD", 3.0)],
        "datadate date, fromcurd string, tocurd string, exratd double")
    reports = spark.createDataFrame([(d(2020, 1, 7),), (d(2019, 1, 1),)], "rdate date")
    rows = valuation.daily_dollars(quotes, reports).collect()
    assert {r["rdate"].day: r["dollars"] for r in rows} == {2: 1.5, 3: 1.5, 4: 1.5, 5: 2.0, 6: 2.0, 7: 2.0}
    assert len(rows) == 6 and valuation.daily_dollars(quotes, reports.limit(0)).count() == 4
