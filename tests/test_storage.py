"""Stored outputs: overwrite on rerun, resume after a stop, stream restarts."""

from collections import Counter

import pytest

from fundlens.plans import exposures, panel, response, storage
from fundlens.streaming import positions
from oracle import assert_same


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_rerun_overwrites(spark, sf0001, scratch):
    first = storage.panel_snapshot(spark, sf0001, scratch).count()
    again = storage.panel_snapshot(spark, sf0001, scratch)
    assert again.count() == first
    assert assert_same(again, panel.HOLDINGS_PANEL_SQL, sf0001) == first


def test_incremental_resumes_without_duplicates(spark, sf001, scratch):
    partial = storage.holdings_panel_incremental(spark, sf001, scratch, stop_after=5)
    assert 0 < partial.count()
    full = storage.holdings_panel_incremental(spark, sf001, scratch)
    assert assert_same(full, panel.HOLDINGS_PANEL_SQL, sf001) > partial.count()
    rerun = storage.holdings_panel_incremental(spark, sf001, scratch)
    assert _rows(rerun) == _rows(full)


def test_stream_restart_does_not_duplicate(spark, sf0001, scratch):
    first = positions.holdings_stream_positions(spark, sf0001, scratch)
    n = first.count()
    again = positions.holdings_stream_positions(spark, sf0001, scratch)
    assert again.count() == n
    assert assert_same(again, panel.POSITION_VALUES_SQL, sf0001) == n


def test_stored_results_follow_changed_input(spark, sf0001, scratch):
    """Rewriting the positions gives the current rows, once each."""
    names = ("estimates", "fx_rates", "holdings")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in names}
    data_dir = scratch + "/inputs"
    jobs = (storage.holdings_panel_incremental, positions.holdings_stream_positions)
    plain = (panel.holdings_panel, panel.position_values)
    for kept in ("fundno % 2 = 0", "true"):
        for name in names if kept != "true" else ["holdings"]:
            rows = tables[name].where(kept) if name == "holdings" else tables[name]
            rows.write.mode("overwrite").parquet(f"{data_dir}/{name}.parquet")
        for job, expected in zip(jobs, plain):
            assert Counter(job(spark, data_dir).collect()) == Counter(
                expected(spark, data_dir).select(*job(spark, data_dir).columns).collect())


def test_files_per_date_are_bounded(spark, sf0001, scratch):
    stored = storage.panel_snapshot(spark, sf0001, scratch)
    files = Counter(f.split("/")[-2] for f in stored.inputFiles())
    assert max(files.values()) <= storage.files_per_date(spark)


def test_study_results(spark, sf001, scratch):
    out = storage.study_results(spark, sf001, scratch).collect()
    assert {(r.model, r.term) for r in out} == {
        ("holdings_response", t) for t in ["eps_diff", "is_us", "asset", "eps_diff:is_us"]} | {
        ("alpha_attribution", t) for t in ["(Intercept)", "eps_diff_sen_us",
                                           "eps_diff_sen_non_us", "intl_share"]}
    # The stored tables lead to the same models as the single jobs.
    for model, job in (("holdings_response", response.holdings_response),
                       ("alpha_attribution", exposures.alpha_attribution)):
        alone = {r["term"]: tuple(r)[1:] for r in job(spark, sf001).collect()}
        assert {r["term"]: pytest.approx(tuple(r)[2:], rel=1e-7) for r in out if r["model"] == model} == alone
    written = spark.read.parquet(scratch + "/raw_panel")
    assert "rdate" in written.columns and written.count() > 0
