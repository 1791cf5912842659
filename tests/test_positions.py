"""Jobs on single positions: coverage, final portfolios, revisions and panel refreshes."""

import datetime as dt
from collections import Counter

import pytest

from fundlens.operators import revisions
from fundlens.plans import panel, positions, refresh
from fundlens.sources.tables import read_table
from oracle import assert_same

JOBS = [(positions.holdings_coverage, positions.HOLDINGS_COVERAGE_SQL),
        (positions.final_positions, positions.FINAL_POSITIONS_SQL),
        (positions.revision_response, positions.REVISION_RESPONSE_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), sql, data_dir, abs_=2e-9) > 0


def test_coverage_adds_up_to_the_table(spark, odd):
    rows = positions.holdings_coverage(spark, odd).collect()
    assert sum(r["rows"] for r in rows) == read_table(spark, odd, "holdings").count()
    assert {r["outcome"] for r in rows} >= {"used", "no_price", "other_country", "no_forecast_change"}
    shares = Counter()
    for r in rows:
        shares[r["rdate"]] += r["share"]
    assert all(abs(s - 1) < 1e-12 for s in shares.values())


def test_a_revision_meets_the_reports_around_it(spark):
    d = dt.date
    final = spark.createDataFrame(
        [(1, d(2020, 3, 31), "A", 10.0), (1, d(2020, 6, 30), "A", 30.0), (1, d(2020, 12, 31), "B", 5.0),
         (2, d(2020, 3, 31), "B", 1.0), (2, d(2020, 6, 30), "A", -4.0), (3, d(2020, 3, 31), "A", 7.0)],
        "fundno long, rdate date, cusip string, shares double")
    made = spark.createDataFrame(
        [("A", d(2020, 9, 30), d(2020, 6, 30), "USD", "up"),   # on a report date: between March and June
         ("A", d(2020, 9, 30), d(2020, 7, 16), "USD", "up"),   # fund 1 sells it by December
         ("A", d(2020, 9, 30), d(2020, 3, 31), "USD", "down"),  # no report before it
         ("B", d(2020, 9, 30), d(2020, 4, 16), "EUR", "down")],
        "cusip string, fpedats date, statpers date, market string, direction string")
    got = {(r["market"], r["direction"]): r.asDict() for r in revisions.revision_response(
        made, revisions.position_changes(final)).collect()}
    assert set(got) == {("USD", "up"), ("EUR", "down")}
    up = got["USD", "up"]
    assert (up["revisions"], up["positions"], up["increased"], up["closed"]) == (2, 2, 1, 1)
    assert up["mean_change"] == pytest.approx((20 / 40 - 1) / 2)
    assert (got["EUR", "down"]["closed"], got["EUR", "down"]["positions"]) == (1, 1)


def panel_rows(df):
    return {(r["fundno"], r["rdate"], r["market"]): (r["eps_diff"], r["amt"], r["chg_amt"], r["asset"])
            for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_reports_what_later_filings_change(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    changes = refresh.holdings_panel_refresh(spark, data_dir, scratch)
    names = ("estimates", "fx_rates", "holdings")
    tables = [read_table(spark, data_dir, n) for n in names]
    early = tables[2].where("fdate <= DATE '2023-12-31'")
    before = panel_rows(panel.hold_ops.build_holdings_panel(tables[0], tables[1], early))
    after = panel_rows(panel.holdings_panel(spark, data_dir))
    assert panel_rows(refresh.stored_panel(spark, scratch)) == after
    rows = changes.collect()
    got = {(r["fundno"], r["rdate"], r["market"]): r for r in rows}
    assert len(got) == len(rows) > 0
    assert set(got) == {k for k in after if after[k] != before.get(k)}
    for key, r in got.items():
        assert r["status"] == ("changed" if key in before else "added")
        assert tuple(r)[4:8] == after[key] and tuple(r)[8:] == before.get(key, (None,) * 4)
    # Without new filings a refresh neither reports nor writes anything.
    version = refresh.current_version(spark, scratch)
    assert refresh.refresh_panel(*tables, scratch).count() == 0
    assert refresh.current_version(spark, scratch) == version


def test_a_refresh_that_stops_early_leaves_the_old_panel(spark, sf0001, scratch):
    tables = [read_table(spark, sf0001, n) for n in ("estimates", "fx_rates", "holdings")]
    assert refresh.stored_panel(spark, scratch).count() == 0
    refresh.refresh_panel(*tables, scratch, dt.date(2022, 12, 31))
    old = panel_rows(refresh.stored_panel(spark, scratch))
    # The new version is written, but the job ends before the switch.
    refresh.write_version(panel.holdings_panel(spark, sf0001), scratch)
    assert panel_rows(refresh.stored_panel(spark, scratch)) == old
    refresh.refresh_panel(*tables, scratch)
    assert panel_rows(refresh.stored_panel(spark, scratch)) == panel_rows(panel.holdings_panel(spark, sf0001))
