"""Jobs on funds' final portfolios: investor flows, the sources of value changes and active
share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import flows, revisions, valuation
from fundlens.plans.positions import FINAL, final_positions
from fundlens.plans.reference_sql import EST, RETURNS, with_ctes
from fundlens.plans.returns import returns_bridge
from fundlens.sources.tables import read_table


def fund_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The money investors put into or took out of each fund between two reports, to tell
    forced trades from chosen ones."""
    return flows.fund_flows(flows.fund_sizes(final_positions(spark, data_dir)), returns_bridge(spark, data_dir))


FUND_FLOWS_SQL = with_ctes(*RETURNS, FINAL, """
sized AS (SELECT fundno, rdate, avg(assets) AS assets FROM final GROUP BY ALL HAVING avg(assets) > 0),
spans AS (
  SELECT fundno, rdate, lag(rdate) OVER fund AS prev_rdate, assets, lag(assets) OVER fund AS prev_assets
  FROM sized WINDOW fund AS (PARTITION BY fundno ORDER BY rdate) QUALIFY lag(rdate) OVER fund IS NOT NULL
),
monthly AS (SELECT fundno, date_trunc('month', caldt) AS month, avg(mret) AS ret FROM bridge GROUP BY ALL),
compounded AS (
  SELECT s.*, CASE WHEN date_trunc('month', rdate) = date_trunc('month', prev_rdate) THEN 0
                   WHEN date_diff('month', prev_rdate, rdate) = (
                     SELECT count(m.ret) FROM monthly m WHERE m.fundno = s.fundno AND m.month > s.prev_rdate AND m.month <= s.rdate)
                   THEN (SELECT product(1 + m.ret) FROM monthly m
                         WHERE m.fundno = s.fundno AND m.month > s.prev_rdate AND m.month <= s.rdate) - 1 END AS ret
  FROM spans s
)""", select="""
SELECT fundno, rdate, prev_rdate, assets, prev_assets, ret, assets - prev_assets * (1 + ret) AS flow,
       assets / prev_assets - 1 - ret AS flow_rate
FROM compounded""")


def _priced(spark: SparkSession, data_dir: str, final: DataFrame, keep=()) -> DataFrame:
    daily = valuation.daily_dollars(read_table(spark, data_dir, "fx_rates"), read_table(spark, data_dir, "holdings"))
    return valuation.priced_positions(
        final, valuation.security_markets(read_table(spark, data_dir, "estimates")), daily, keep=keep)


def value_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the change in dollar value of each fund's holdings in a market comes from
    trading, price moves and exchange rates."""
    final = revisions.dated_positions(read_table(spark, data_dir, "holdings"), ["shares", "prc"])
    return valuation.value_change_sources(_priced(spark, data_dir, final, keep=["previous", "following"]))


_PRICED = """
markets AS (
  SELECT DISTINCT ON (cusip) cusip, curcode AS market
  FROM (SELECT cusip, curcode, count(*) AS n FROM est WHERE curcode IS NOT NULL GROUP BY ALL)
  ORDER BY cusip, n DESC, curcode
),
pounds AS (SELECT datadate AS day, tocurd, CAST(min(exratd) AS DOUBLE) AS quote FROM fx_rates
           WHERE fromcurd = 'GBP' AND exratd > 0 GROUP BY ALL),
worth AS (SELECT q.day, q.tocurd AS market, usd.quote / q.quote AS x
          FROM pounds q JOIN pounds usd ON usd.day = q.day AND usd.tocurd = 'USD'),
priced AS (
  SELECT f.fundno, f.rdate, f.cusip, m.market, f.shares AS s, f.prc AS p, if(m.market = 'USD', 1, w.x) AS x
  FROM final f JOIN markets m ON m.cusip = f.cusip
  ASOF LEFT JOIN worth w ON w.market = m.market AND w.day <= f.rdate
)"""

VALUE_CHANGE_SOURCES_SQL = with_ctes(*EST, FINAL, _PRICED, """
reports AS (SELECT fundno, rdate, lag(rdate) OVER (PARTITION BY fundno ORDER BY rdate) AS prev_rdate
            FROM (SELECT DISTINCT fundno, rdate FROM final)),
earlier AS (SELECT r.rdate AS report, r.prev_rdate, p.* FROM reports r JOIN priced p ON p.fundno = r.fundno AND p.rdate = r.prev_rdate),
later AS (SELECT r.rdate AS report, r.prev_rdate, p.* FROM reports r JOIN priced p ON p.fundno = r.fundno AND p.rdate = r.rdate
          WHERE r.prev_rdate IS NOT NULL),
compared AS (
  SELECT fundno, report AS rdate, cusip, coalesce(b.market, a.market) AS market, coalesce(b.prev_rdate, a.prev_rdate) AS prev_rdate,
         a.cusip IS NOT NULL AS was, b.cusip IS NOT NULL AS is_now, a.s AS s0, a.p AS p0, a.x AS x0, b.s AS s1, b.p AS p1, b.x AS x1
  FROM earlier a FULL JOIN later b USING (fundno, report, cusip)
  WHERE (a.cusip IS NULL OR a.s * a.p * a.x IS NOT NULL) AND (b.cusip IS NULL OR b.s * b.p * b.x IS NOT NULL)
)""", select="""
SELECT fundno, rdate, market, prev_rdate, count(*) AS positions,
       sum(if(was, s0 * p0 * x0, 0)) AS start_value, sum(if(is_now, s1 * p1 * x1, 0)) AS end_value,
       sum(CASE WHEN was AND is_now THEN (s1 - s0) * p1 * x1 WHEN is_now THEN s1 * p1 * x1 ELSE -s0 * p0 * x0 END) AS trade_effect,
       sum(if(was AND is_now, s0 * (p1 - p0) * x0, 0)) AS price_effect,
       sum(if(was AND is_now, s0 * p1 * (x1 - x0), 0)) AS currency_effect
FROM compared GROUP BY fundno, rdate, market, prev_rdate""")


def active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each fund's portfolio departs from what all funds hold together, to tell
    actively managed funds from index-like ones."""
    return valuation.active_share(_priced(spark, data_dir, final_positions(spark, data_dir)))


ACTIVE_SHARE_SQL = with_ctes(*EST, FINAL, _PRICED, """
valued AS (SELECT fundno, rdate, cusip, s * p * x AS value FROM priced WHERE s * p * x > 0),
common AS (SELECT rdate, cusip, sum(value) / sum(sum(value)) OVER (PARTITION BY rdate) AS weight FROM valued GROUP BY rdate, cusip),
totals AS (SELECT fundno, rdate, sum(value) AS value, count(*) AS positions FROM valued GROUP BY ALL)""", select="""
SELECT t.fundno, t.rdate, round(sum(abs(coalesce(v.value / t.value, 0) - c.weight)) / 2, 9) AS active_share,
       any_value(t.positions) AS positions, any_value(t.value) AS value
FROM totals t JOIN common c ON c.rdate = t.rdate
LEFT JOIN valued v ON v.fundno = t.fundno AND v.rdate = t.rdate AND v.cusip = c.cusip
GROUP BY t.fundno, t.rdate""")
