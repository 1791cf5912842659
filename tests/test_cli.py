"""The command line runs a job and stores its result."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from fundlens.cli import JOBS


def test_every_job_is_listed():
    assert "holdings_panel" in JOBS and "study_results" in JOBS and len(JOBS) >= 45


def test_cli_writes_result(sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="fundlens-cli-"), "panel")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run([sys.executable, "-m", "fundlens", "holdings_panel", sf0001,
                           "--out", out, "--master", "local[2]"],
                          capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.num_rows > 0 and table.column_names[:3] == ["fundno", "rdate", "market"]


def test_sql_settings_apply_to_a_running_session(spark):
    from fundlens.session import apply_sql_settings
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        apply_sql_settings(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
