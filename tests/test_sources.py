"""Input readers: declared schemas, NaN as missing, failures on bad inputs."""

import os

import pytest
from pyspark.sql import functions as F

from fundlens.sources import SchemaMismatch, conform, read_table
from fundlens.sources.schemas import FUND_RETURNS, SCHEMAS


@pytest.mark.parametrize("name", list(SCHEMAS))
def test_declared_schema(spark, sf0001, name):
    assert read_table(spark, sf0001, name).schema == SCHEMAS[name]


def test_nan_read_as_null(spark, sf001):
    df = read_table(spark, sf001, "estimates")
    assert df.where(F.isnan("meanest")).count() == 0


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, None)], "crsp_fundno bigint, caldt date")
    with pytest.raises(SchemaMismatch, match="mret"):
        conform(df, FUND_RETURNS)


def test_uncastable_column_fails(spark):
    df = spark.createDataFrame([(1, True, 0.1)], "crsp_fundno bigint, caldt boolean, mret double")
    with pytest.raises(SchemaMismatch, match="caldt"):
        conform(df, FUND_RETURNS)


def test_bad_text_date_fails_at_run(spark):
    df = spark.createDataFrame([(1, "not a date", 0.1)], "crsp_fundno bigint, caldt string, mret double")
    with pytest.raises(Exception):
        conform(df, FUND_RETURNS).collect()


def test_files_exist(sf0001):
    assert all(os.path.exists(os.path.join(sf0001, f"{n}.parquet")) for n in SCHEMAS)
