"""Declared schemas of the seven study inputs.

Identifiers that carry leading zeros (``cusip``, ``ticker``) stay text; forecast horizons
(``fpi``) are text codes; exchange rates keep their exact decimal type.
"""

from pyspark.sql import types as T

ESTIMATES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("fpedats", T.DateType()),
    T.StructField("statpers", T.DateType()),
    T.StructField("measure", T.StringType()),
    T.StructField("estflag", T.StringType()),
    T.StructField("fiscalp", T.StringType()),
    T.StructField("fpi", T.StringType()),
    T.StructField("curcode", T.StringType()),
    T.StructField("meanest", T.DoubleType()),
])

FX_RATES = T.StructType([
    T.StructField("datadate", T.DateType()),
    T.StructField("fromcurd", T.StringType()),
    T.StructField("tocurd", T.StringType()),
    T.StructField("exratd", T.DecimalType(18, 8)),
])

HOLDINGS = T.StructType([
    T.StructField("rdate", T.DateType()),
    T.StructField("fdate", T.DateType()),
    T.StructField("fundno", T.LongType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("assets", T.DoubleType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("prc", T.DoubleType()),
    T.StructField("change", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

FACTORS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dateff", T.DateType()),
    T.StructField("mktrf", T.DoubleType()),
    T.StructField("smb", T.DoubleType()),
    T.StructField("hml", T.DoubleType()),
    T.StructField("rf", T.DoubleType()),
    T.StructField("umd", T.DoubleType()),
])

CLASS_LINKS = T.StructType([
    T.StructField("crsp_fundno", T.LongType()),
    T.StructField("wficn", T.LongType()),
])

FUND_LINKS = T.StructType([
    T.StructField("wficn", T.LongType()),
    T.StructField("fundno", T.LongType()),
    T.StructField("rdate", T.DateType()),
])

FUND_RETURNS = T.StructType([
    T.StructField("crsp_fundno", T.LongType()),
    T.StructField("caldt", T.DateType()),
    T.StructField("mret", T.DoubleType()),
])

# Input table name -> declared schema, in the order the study introduces them.
SCHEMAS = {
    "estimates": ESTIMATES,
    "fx_rates": FX_RATES,
    "holdings": HOLDINGS,
    "factors": FACTORS,
    "class_links": CLASS_LINKS,
    "fund_links": FUND_LINKS,
    "fund_returns": FUND_RETURNS,
}
