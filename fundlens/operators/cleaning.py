"""Cleaning the raw panel into the clean panel used by both hypotheses.

Steps, in the order the study fixes: keep rows with a usable fund size; trim rows whose
EPS change lies outside the 1% and 99% quantiles of all remaining rows (bounds come
from every market, before any market restriction); keep the studied markets; take
logs. Bounds are two scalars computed by a distributed job and applied as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.expressions import finite_nonzero, is_finite, log_size, signed_log10
from fundlens.operators.quantiles import approx_quantiles, exact_quantiles

# The markets (forecast currencies) the study keeps, in the order it lists them.
STUDY_MARKETS = ("USD", "EUR", "CNY", "JPY", "KRW", "CAD", "DKK")
HOME_MARKET = "USD"
TRIM_PROBS = (0.01, 0.99)


def filter_valid_assets(panel: DataFrame, column: str = "asset") -> DataFrame:
    """Rows whose fund size is present, finite and non-zero; negative sizes stay."""
    return panel.where(finite_nonzero(column))


def trim_bounds(panel: DataFrame, column: str = "eps_diff", probs=TRIM_PROBS):
    """Exact lower and upper quantiles of ``column``: ``(q_low, q_high, n)``."""
    n, (lo, hi) = exact_quantiles(panel, column, probs)[column]
    return lo, hi, n


def trim_bounds_approx(panel: DataFrame, column: str = "eps_diff", probs=TRIM_PROBS,
                       accuracy: int = 10_000):
    """Sketch-based bounds whose ranks are within ``n / accuracy`` of the exact ones."""
    n, (lo, hi) = approx_quantiles(panel, column, probs, accuracy)
    return lo, hi, n


def trim_to_bounds(panel: DataFrame, lo, hi, column: str = "eps_diff") -> DataFrame:
    """Rows with ``lo <= column <= hi``; rows are deleted, never clamped, and missing
    values drop. With no bounds (no values), nothing survives."""
    if lo is None or hi is None:
        return panel.where(F.lit(False))
    return panel.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def restrict_markets(panel: DataFrame, markets=STUDY_MARKETS) -> DataFrame:
    """Rows of the listed markets (exact, case-sensitive)."""
    return panel.where(F.col("market").isin(*markets))


def log_scale(panel: DataFrame, home: str = HOME_MARKET) -> DataFrame:
    """Logged amounts and size, calendar year and the home-market indicator.

    Both amounts are gated on the raw ``chg_amt``: they are 0 where it is 0. All
    expressions read the raw columns of the same row, so one projection suffices.
    """
    return panel.select(
        "fundno", "rdate", "market", "eps_diff",
        signed_log10("amt", "chg_amt").alias("amt"),
        signed_log10("chg_amt", "chg_amt").alias("chg_amt"),
        log_size("asset").alias("asset"),
        F.year("rdate").alias("year"),
        F.when(F.col("market") == home, 1).otherwise(0).alias("is_us"))


def clean_panel(raw: DataFrame, markets=STUDY_MARKETS, bounds_from_market: str | None = None,
                bounds=None) -> DataFrame:
    """Validated, trimmed, market-restricted and log-scaled panel.

    With ``bounds_from_market``, the asset-filtered rows are first restricted to that
    market and the bounds and trim are computed on them. ``bounds`` may pass
    precomputed ``(q_low, q_high)``.
    """
    valid = filter_valid_assets(raw)
    if bounds_from_market is not None:
        valid = valid.where(F.col("market") == bounds_from_market)
    lo, hi = bounds if bounds is not None else trim_bounds(valid)[:2]
    return log_scale(restrict_markets(trim_to_bounds(valid, lo, hi), markets))


def complete_rows(clean: DataFrame, columns=("chg_amt", "eps_diff", "asset")) -> DataFrame:
    """Rows where every listed column is present and finite."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(c)
    return clean.where(cond)


def stage_counts(raw: DataFrame, lo, hi, markets=STUDY_MARKETS) -> DataFrame:
    """Rows, funds and dates at each cleaning stage, in one pass over the raw panel.

    Each raw row is tagged with the stages it survives and exploded into one row per
    stage; a single grouped aggregate then counts rows and distinct funds and dates.
    """
    asset_ok = finite_nonzero("asset")
    trim_ok = asset_ok & (F.col("eps_diff").between(F.lit(lo), F.lit(hi))
                          if lo is not None and hi is not None else F.lit(False))
    market_ok = trim_ok & F.col("market").isin(*markets)
    logged_asset = log_size("asset")
    logged_chg = signed_log10("chg_amt", "chg_amt")
    complete_ok = (market_ok & is_finite(logged_chg) & is_finite("eps_diff")
                   & is_finite(logged_asset))
    stages = [("raw", F.lit(True)), ("asset_filter", asset_ok), ("trim", trim_ok),
              ("markets", market_ok), ("complete", complete_ok)]
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in stages]),
                    lambda x: x.isNotNull())
    tagged = raw.select("fundno", "rdate", F.explode(tags).alias("stage"))
    counts = tagged.groupBy("stage").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fundno").alias("funds"),
        F.count_distinct("rdate").alias("dates"))
    order = F.array_position(F.array(*[F.lit(n) for n, _ in stages]), F.col("stage"))
    empty = raw.sparkSession.createDataFrame([(n,) for n, _ in stages], "stage string")
    return (empty.join(counts, "stage", "left")
            .select("stage", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("funds", F.lit(0)).cast("bigint").alias("funds"),
                    F.coalesce("dates", F.lit(0)).cast("bigint").alias("dates"))
            .orderBy(order))
