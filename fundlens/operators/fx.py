"""Exchange-rate operators.

Quotes are sterling based: ``exratd`` is units of ``tocurd`` per pound. Dividing a
quote by the same day's pound-to-dollar quote gives units of that currency per dollar.
Only calendar quarter-end days inside the study window are kept, so the result has at
most four days a year per currency pair: a table whose size is fixed by the calendar and
the currency list, never by the holdings. The same-day anchor join is left to the
planner, which broadcasts the anchor quotes when the rate table's measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import STUDY_END, STUDY_START, in_window, is_quarter_end

VIA_CURRENCY = "GBP"
BASE_CURRENCY = "USD"


def quarter_end_quotes(fx_rates: DataFrame, via: str = VIA_CURRENCY,
                       start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Quotes from ``via`` on the four calendar quarter-end days inside the window."""
    return fx_rates.where((F.col("fromcurd") == via) & in_window("datadate", start, end)
                          & is_quarter_end("datadate"))


def usd_cross_rates(fx_rates: DataFrame, via: str = VIA_CURRENCY, base: str = BASE_CURRENCY,
                    start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Units of each currency per unit of ``base`` on quarter-end days.

    Each quote pairs with every same-day ``via``-to-``base`` quote (the anchor);
    repeated rows on either side repeat the output. The rate is exactly 1 for ``base``
    and otherwise ``round(quote / anchor, 6)`` computed in exact decimal arithmetic with
    ties away from zero. Days without an anchor give no rows.
    """
    quotes = quarter_end_quotes(fx_rates, via, start, end)
    anchor = (quotes.where(F.col("tocurd") == base)
              .select("datadate", F.col("exratd").alias("__anchor")))
    rate = (F.when(F.col("tocurd") == base, F.lit(1.0))
            .otherwise(F.round(F.col("exratd") / F.col("__anchor"), 6).cast("double")))
    return (quotes.join(anchor, "datadate")
            .select("datadate", "tocurd", rate.alias("usd_to_currency_rate")))


def dollars_per_unit(rates: DataFrame) -> DataFrame:
    """Per ``rdate`` and ``market`` (a currency), the mean of ``1 / rate`` as ``dollars``.

    A mean of ``x / rate`` over every pair of a value and a rate is the mean of ``x`` times
    this, so repeated rates count as often as they occur. Where all are equal, ``one_rate``
    holds that rate: dividing by it rounds once. ``zero_rate`` marks currencies
    with a rate of zero, which only matter to those who hold them.
    """
    rate = F.col("usd_to_currency_rate")
    return rates.groupBy(F.col("datadate").alias("rdate"), F.col("tocurd").alias("market")).agg(
        F.avg(F.when(rate != 0, 1 / rate)).alias("dollars"),
        F.when(F.min(rate) == F.max(rate), F.min(rate)).alias("one_rate"),
        F.bool_or(rate == 0).alias("zero_rate"))
