"""Final positions in dollars: what changed their value, and how far portfolios differ.

Dollar rates hold from their day until the next one, so they are laid out by day once: a
table whose size is fixed by the calendar and the currency list. Positions then meet it by
plain equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.expressions import round_half_away
from fundlens.operators.fx import BASE_CURRENCY, VIA_CURRENCY
from fundlens.reuse import materialize

EFFECTS = ["trade_effect", "price_effect", "currency_effect"]


def security_markets(estimates: DataFrame) -> DataFrame:
    """``cusip, market``: the currency most of a security's forecasts are in, the first by
    name among equals. Securities without any currency are absent."""
    counts = estimates.where("curcode IS NOT NULL").groupBy("cusip", "curcode").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("cusip").agg(F.min(F.struct(-F.col("n"), "curcode")).alias("most")).select(
        "cusip", F.col("most.curcode").alias("market"))


def daily_dollars(fx_rates: DataFrame, holdings: DataFrame, via: str = VIA_CURRENCY,
                  base: str = BASE_CURRENCY) -> DataFrame:
    """``rdate, market, dollars``: what a unit of each currency other than ``base`` is worth,
    for every day from its first quote to the last report date.

    A day counts if both the currency and ``base`` have a positive quote in ``via``; the
    lowest of repeated quotes is taken. Other days keep the value of the day before.
    """
    quotes = fx_rates.where((F.col("fromcurd") == via) & (F.col("exratd") > 0)).groupBy(
        "datadate", F.col("tocurd").alias("market")).agg(F.min("exratd").cast("double").alias("quote"))
    anchor = quotes.where(F.col("market") == base).select("datadate", F.col("quote").alias("anchor"))
    rates = quotes.where(F.col("market") != base).join(anchor, "datadate")
    following = F.lead("datadate").over(Window.partitionBy("market").orderBy("datadate"))
    last = F.greatest("datadate", holdings.agg(F.max("rdate")).scalar())
    days = F.sequence("datadate", F.coalesce(F.date_sub(following, 1), last))
    return rates.withColumn("days", days).select(
        F.explode("days").alias("rdate"), "market", (F.col("anchor") / F.col("quote")).alias("dollars"))


def priced_positions(final: DataFrame, markets: DataFrame, daily: DataFrame,
                     base: str = BASE_CURRENCY, keep=()) -> DataFrame:
    """``fundno, rdate, cusip, market, shares, prc, dollars`` of the positions whose security
    has a market, and the columns ``keep``. ``dollars`` is the worth of a unit of its
    currency, null if unknown.

    The daily rates go to every task: most positions share a few currencies and report dates,
    and would meet in a few tasks otherwise.
    """
    dollars = F.when(F.col("market") == base, F.lit(1.0)).otherwise(F.col("dollars"))
    return final.select("fundno", "rdate", "cusip", "shares", "prc", *keep).join(markets, "cusip").join(
        F.broadcast(daily), ["rdate", "market"], "left").select(
        "fundno", "rdate", "cusip", "market", "shares", "prc", dollars.alias("dollars"), *keep)


def successive_reports(final: DataFrame) -> DataFrame:
    """Every report of each fund with the dates of the one before it and the one after."""
    fund = Window.partitionBy("fundno").orderBy("rdate")
    return final.select("fundno", "rdate").distinct().withColumns(
        {"previous": F.lag("rdate").over(fund), "following": F.lead("rdate").over(fund)})


def value_change_sources(priced: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """Per fund, report and market: the dollar value at the previous report and at this one,
    and how much of the change comes from trading, prices and exchange rates.

    The price effect holds the earlier shares and rate, the currency effect the earlier shares
    and the later price; what was bought or sold counts at the later price and rate. Positions
    that only one report lists are all trade. A position that lacks its shares, price or rate
    in a report that lists it is left out of both.

    ``reports`` are those of :func:`successive_reports`; without them, the positions carry
    these dates themselves.
    """
    dated = priced if reports is None else priced.join(reports, ["fundno", "rdate"])
    held = dated.withColumn("terms", F.when(
        F.col("shares").isNotNull() & F.col("prc").isNotNull() & F.col("dollars").isNotNull(),
        F.struct(F.col("shares").alias("s"), F.col("prc").alias("p"), F.col("dollars").alias("x"))))
    # Every position is the later side of one pair of reports and the earlier side of the next.
    side = lambda since, until, later: F.struct(
        F.col(since).alias("prev_rdate"), F.col(until).alias("rdate"), F.lit(later).alias("later"))
    sides = held.select(
        "fundno", "cusip", "market", "terms",
        F.inline(F.array(side("previous", "rdate", True), side("rdate", "following", False)))
    ).where("prev_rdate IS NOT NULL AND rdate IS NOT NULL")
    # A row of the result is made of one task's rows: no partial sums are exchanged.
    pairs = sides.repartition("fundno", "rdate", "market").groupBy("fundno", "cusip", "market", "prev_rdate", "rdate").agg(
        F.max(F.when(~F.col("later"), F.col("terms"))).alias("a"), F.max(F.when(F.col("later"), F.col("terms"))).alias("b"),
        F.bool_and(F.col("terms").isNotNull()).alias("complete")).where("complete")
    value = lambda end: F.coalesce(F.col(f"{end}.s") * F.col(f"{end}.p") * F.col(f"{end}.x"), F.lit(0.0))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    effects = pairs.select(
        "fundno", "rdate", "market", "prev_rdate", value("a").alias("start_value"), value("b").alias("end_value"),
        F.when(both, F.expr("(b.s - a.s) * b.p * b.x")).otherwise(value("b") - value("a")).alias("trade_effect"),
        F.when(both, F.expr("a.s * (b.p - a.p) * a.x")).otherwise(0.0).alias("price_effect"),
        F.when(both, F.expr("a.s * b.p * (b.x - a.x)")).otherwise(0.0).alias("currency_effect"))
    return effects.groupBy("fundno", "rdate", "market", "prev_rdate").agg(
        F.count(F.lit(1)).alias("positions"), *[F.sum(c).alias(c) for c in ["start_value", "end_value", *EFFECTS]]).select(
        "fundno", "rdate", "market", "prev_rdate", "positions", "start_value", "end_value", *EFFECTS)


def active_share(priced: DataFrame) -> DataFrame:
    """Per fund and report date: half the summed distance between the fund's weights and those
    of all funds' positions together, with the fund's positions and dollar value.

    Positions of unknown, zero or negative value are left out. Both sets of weights sum to 1,
    so the result is 1 less the weight they share, and securities that the fund lacks need no
    rows. The positions and both sums are stored when this is called: joined to stored sums,
    a widely held security or a large fund can be split over tasks.
    """
    held = materialize(priced.withColumn("value", F.col("shares") * F.col("prc") * F.col("dollars"))
                       .where("value > 0").select("fundno", "rdate", "cusip", "value"))
    securities = held.groupBy("rdate", "cusip").agg(F.sum("value").alias("held"))
    dates = securities.groupBy("rdate").agg(F.sum("held").alias("all_held"))
    common = materialize(securities.join(dates, "rdate").select(
        "rdate", "cusip", (F.col("held") / F.col("all_held")).alias("common")))
    funds = materialize(held.groupBy("fundno", "rdate").agg(F.sum("value").alias("total")))
    shared = F.least(F.col("value") / F.col("total"), F.col("common"))
    return held.join(common, ["rdate", "cusip"]).join(funds, ["fundno", "rdate"]).groupBy("fundno", "rdate").agg(
        round_half_away(1 - F.sum(shared), 9).alias("active_share"), F.count(F.lit(1)).alias("positions"),
        F.max("total").alias("value"))
