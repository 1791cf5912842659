"""Tail probabilities of the t and F distributions as Spark columns.

Both reduce to the regularized incomplete beta function, evaluated in the JVM by the
Apache Commons Math library that ships with Spark, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    x, a, b = (F.col(v) if isinstance(v, str) else v for v in (x, a, b))
    value = F.java_method(F.lit(_BETA_CLASS), F.lit("regularizedBeta"),
                          x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value.cast("double"))


def t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of Student's t statistic ``t`` on ``df`` degrees of freedom."""
    t = F.col(t) if isinstance(t, str) else t
    df = F.col(df) if isinstance(df, str) else df
    x = df / (df + t * t)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    return F.when(ok, regularized_beta(x, df / 2.0, F.lit(0.5)))


def f_upper_p(f, df1, df2) -> Column:
    """Upper-tail probability of an F statistic with ``df1`` and ``df2`` degrees."""
    f = F.col(f) if isinstance(f, str) else f
    df1 = F.col(df1) if isinstance(df1, str) else df1
    df2 = F.col(df2) if isinstance(df2, str) else df2
    ok = f.isNotNull() & (df1 > 0) & (df2 > 0) & (f >= 0) & ~F.isnan(f)
    x = df2 / (df2 + df1 * f)
    return F.when(ok, regularized_beta(x, df2 / 2.0, df1 / 2.0))
