"""Final portfolios per report date, and how they change around single forecast revisions.

A revision falls between two reports of a fund: the last one before it and the next. Most
funds report on the same days, so position changes are first summed per security and pair of
report dates, whoever holds it. Only these sums meet the revisions, by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import STUDY_END, STUDY_START, in_window, is_finite, round_half_away
from fundlens.operators.holdings import HOME_COUNTRY
from fundlens.operators.valuation import successive_reports

MONEY = ["shares", "prc", "change", "assets"]
KINDS = ["opened", "increased", "unchanged", "reduced", "closed"]


def filed_positions(holdings: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END,
                    country: str = HOME_COUNTRY) -> DataFrame:
    """The rows of every filing by funds of ``country`` in the window, amended or not."""
    return holdings.where(in_window("fdate", start, end) & (F.col("country") == country))


def final_positions(holdings: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END,
                    country: str = HOME_COUNTRY, values=tuple(MONEY)) -> DataFrame:
    """One row per fund, report date and security: the one filed last.

    Ties go to the most shares, then price, change and fund size, missing values last. All
    values come from that row. ``filings`` counts the position's distinct file dates.
    ``values`` may leave out the last of these: they only decide between rows that are equal
    in the ones before.
    """
    finite = {c: F.when(is_finite(c), F.col(c)) for c in values}
    # A null is the least value within a struct, so the largest struct has it last.
    return filed_positions(holdings, start, end, country).withColumns(finite).groupBy("fundno", "rdate", "cusip").agg(
        F.max(F.struct("fdate", *values)).alias("last"), F.count_distinct("fdate").alias("filings")).select(
        "fundno", "rdate", "cusip", "last.fdate", "filings",
        *[f"last.{c}" for c in ("assets", "shares", "prc", "change") if c in values])


def dated_positions(holdings: DataFrame, values) -> DataFrame:
    """``fundno, rdate, cusip`` and ``values`` of the final positions, with the dates of the
    fund's reports before and after (``previous``, ``following``).

    Each report's rows are brought together once, which serves both the pick of the final
    rows and the dates.
    """
    final = final_positions(holdings.repartition("fundno", "rdate"), values=values)
    return final.select("fundno", "rdate", "cusip", *values).join(
        successive_reports(filed_positions(holdings)), ["fundno", "rdate"])


def forecast_revisions(filtered: DataFrame) -> DataFrame:
    """``cusip, fpedats, statpers, market, direction`` of every forecast that follows another
    for the same security and period in the same currency.

    Of several rows per snapshot, the first by ticker, horizon, currency and value counts.
    """
    snapshot = ["cusip", "fpedats", "statpers"]
    order = [F.col(c).asc_nulls_last() for c in ("ticker", "fpi", "curcode", "meanest")]
    # Both windows lie within a security's period, so one exchange serves them.
    first = filtered.repartition("cusip", "fpedats").withColumn("place", F.row_number().over(Window.partitionBy(*snapshot).orderBy(*order))) \
        .where("place = 1")
    period = Window.partitionBy("cusip", "fpedats").orderBy("statpers")
    before = F.lag(F.struct("curcode", "meanest")).over(period)
    change = F.col("meanest") - F.col("before.meanest")
    return first.withColumn("before", before).where(
        (F.col("curcode") == F.col("before.curcode")) & change.isNotNull()).select(
        *snapshot, F.col("curcode").alias("market"),
        F.when(change > 0, "up").when(change < 0, "down").otherwise("same").alias("direction"))


def position_changes(final: DataFrame) -> DataFrame:
    """Per security and pair of successive reports of a fund (``since``, ``until``): how many
    positions were opened, increased, left, reduced and closed, and the summed relative
    change. A security that a report doesn't list, or lists without shares, counts as 0.

    The reports are those in ``final``, unless its rows carry their dates already, as
    those of :func:`dated_positions` do.
    """
    dated = final if "previous" in final.columns else final.join(successive_reports(final), ["fundno", "rdate"])
    holding = Window.partitionBy("fundno", "cusip").orderBy("rdate")
    held = dated.where("shares > 0").select("fundno", "cusip", "rdate", "previous", "following", "shares").withColumns(
        {"last": F.lag(F.struct("rdate", "shares")).over(holding), "next": F.lead("rdate").over(holding)})
    kept_on = F.col("next").eqNullSafe(F.col("following"))
    # Every holding ends one pair of reports, and begins the next if it is sold by then.
    pairs = held.select("cusip", F.inline(F.array(
        F.struct(F.col("previous").alias("since"), F.col("rdate").alias("until"),
                 F.when(F.col("last.rdate") == F.col("previous"), F.col("last.shares")).otherwise(0.0).alias("b"),
                 F.col("shares").alias("a")),
        F.struct(F.when(~kept_on, F.col("rdate")).alias("since"), F.col("following").alias("until"),
                 F.col("shares").alias("b"), F.lit(0.0).alias("a"))))).where("since IS NOT NULL AND until IS NOT NULL")
    kind = F.when(F.col("b") == 0, "opened").when(F.col("a") == 0, "closed").when(
        F.col("a") > F.col("b"), "increased").when(F.col("a") < F.col("b"), "reduced").otherwise("unchanged")
    relative = (F.col("a") - F.col("b")) / (F.col("a") + F.col("b"))
    return pairs.withColumn("kind", kind).groupBy("cusip", "since", "until").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS], F.sum(relative).alias("change"))


def revision_response(revisions: DataFrame, changes: DataFrame) -> DataFrame:
    """Per market and direction of a revision: what funds did with the position between the
    report before it and the next one."""
    month = lambda date: F.year(date) * 12 + F.month(date)
    by_month = changes.withColumn("at", F.explode(F.sequence(month("since"), month("until"))))
    met = revisions.withColumn("at", month("statpers")).join(by_month, ["cusip", "at"]).where(
        "since < statpers AND statpers <= until")
    per_revision = met.groupBy("cusip", "fpedats", "statpers", "market", "direction").agg(
        *[F.sum(c).alias(c) for c in [*KINDS, "change"]])
    positions = sum((F.sum(k) for k in KINDS), F.lit(0))
    return per_revision.groupBy("market", "direction").agg(
        F.count(F.lit(1)).alias("revisions"), positions.alias("positions"), *[F.sum(k).alias(k) for k in KINDS],
        round_half_away(F.sum("change") / positions, 9).alias("mean_change"))
