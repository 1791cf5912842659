"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# The study window: fiscal periods, filings, links, returns and factor months from the
# first day of 2015 to the last day of 2024, both ends included.
STUDY_START = dt.date(2015, 1, 1)
STUDY_END = dt.date(2024, 12, 31)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_window(c, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> Column:
    """Inclusive date range test; pushes down to Parquet as two comparisons."""
    return col_of(c).between(F.lit(start), F.lit(end))


def round_half_away(c, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, ties away from zero, returning a double.

    The value goes through ``decimal(38,9)`` first: rounding the binary double directly
    makes ties depend on representation error, while the decimal path rounds the value
    as written and never yields negative zero.
    """
    return F.round(col_of(c).cast("decimal(38,9)"), places).cast("double")


def round_half_even(c, places: int = 0) -> Column:
    """Like :func:`round_half_away` but ties go to the even neighbour."""
    return F.bround(col_of(c).cast("decimal(38,9)"), places).cast("double")


def position_value(quantity, price, rounding=round_half_away) -> Column:
    """Money value ``quantity * price`` to whole units; a missing product gives 0."""
    return F.coalesce(rounding(col_of(quantity) * col_of(price), 0), F.lit(0.0))


def is_quarter_end(d) -> Column:
    """True on 31 March, 30 June, 30 September and 31 December."""
    return F.date_format(col_of(d), "MM-dd").isin("03-31", "06-30", "09-30", "12-31")


def is_finite(c) -> Column:
    """Not NULL, not NaN and not infinite (NaN compares above infinity in Spark)."""
    c = col_of(c)
    return c.isNotNull() & (F.abs(c) < F.lit(INF))


def finite_nonzero(c) -> Column:
    """Finite and different from zero; negative values pass."""
    return is_finite(c) & (col_of(c) != 0)


def r_ratio(num, den) -> Column:
    """``num / den`` with the missing-value rules of the study's statistics:
    a non-zero number over zero is a signed infinity, zero over zero is missing (so an
    average skips it), and a missing operand is missing."""
    num, den = col_of(num), col_of(den)
    return (F.when(den != 0, num / den)
            .when((den == 0) & (num != 0), F.signum(num) * F.lit(INF)))


def signed_log10(x, gate) -> Column:
    """``sign(x) * log10(|x| + 1)``, or 0 where ``gate`` is 0; missing when ``gate`` is."""
    x, gate = col_of(x), col_of(gate)
    return (F.when(gate == 0, F.lit(0.0))
            .when(gate != 0, F.signum(x) * F.log10(F.abs(x) + 1)))


def log_size(x) -> Column:
    """Natural log of a positive size; missing for zero or negative values."""
    x = col_of(x)
    return F.when(x > 0, F.ln(x))


def r_ifelse(cond: Column, yes, no) -> Column:
    """Two-way choice that stays missing when the test is missing."""
    return F.when(cond, yes).when(~cond, no)


def day_distance(a, b) -> Column:
    """Absolute gap between two dates in days."""
    return F.abs(F.datediff(col_of(a), col_of(b)))


def nan_to_null(c) -> Column:
    """NULL where the value is NaN, otherwise the value."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)
