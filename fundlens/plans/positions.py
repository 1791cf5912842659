"""Jobs on single reported positions: their coverage by the panel, the final portfolio per
report date, and position changes around forecast revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import coverage, revisions
from fundlens.operators.estimates import eps_forecast_change, filter_eps_estimates
from fundlens.operators.fx import usd_cross_rates
from fundlens.plans.reference_sql import EST, PANEL, with_ctes
from fundlens.sources.tables import read_table


def holdings_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date, how many reported positions reach the raw panel and why others don't."""
    return coverage.position_outcomes(
        read_table(spark, data_dir, "holdings"), eps_forecast_change(read_table(spark, data_dir, "estimates")),
        usd_cross_rates(read_table(spark, data_dir, "fx_rates")))


HOLDINGS_COVERAGE_SQL = with_ctes(*PANEL, select="""
SELECT rdate, outcome, count(*) AS rows, count(DISTINCT fundno) AS funds,
       count(*) / sum(count(*)) OVER (PARTITION BY rdate) AS share
FROM (SELECT rdate, fundno, CASE
        WHEN prc IS NULL THEN 'no_price'
        WHEN fdate NOT BETWEEN DATE '2015-01-01' AND DATE '2024-12-31' THEN 'outside_window'
        WHEN country IS DISTINCT FROM 'UNITED STATES' THEN 'other_country'
        WHEN (cusip, rdate) NOT IN (SELECT (cusip, fpedats) FROM forecast_changes) THEN 'no_forecast_change'
        WHEN (cusip, rdate) NOT IN (SELECT (c.cusip, c.fpedats) FROM forecast_changes c
                                    JOIN usd_rates ON datadate = fpedats AND tocurd = curcode) THEN 'no_rate'
        ELSE 'used' END AS outcome
      FROM hold)
GROUP BY rdate, outcome""")


def final_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio each fund finally reported per date, with amendments applied."""
    return revisions.final_positions(read_table(spark, data_dir, "holdings"))


FINAL = """
finite AS (
  SELECT fundno, rdate, cusip, fdate, if(isfinite(assets), assets, NULL) AS assets, if(isfinite(shares), shares, NULL) AS shares,
         if(isfinite(prc), prc, NULL) AS prc, if(isfinite(chg), chg, NULL) AS chg
  FROM hold WHERE country = 'UNITED STATES' AND fdate BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
),
final AS (
  SELECT DISTINCT ON (fundno, rdate, cusip) fundno, rdate, cusip, fdate,
         len(list(fdate) OVER (PARTITION BY fundno, rdate, cusip).list_distinct()) AS filings, assets, shares, prc, chg AS change
  FROM finite
  ORDER BY fundno, rdate, cusip, fdate DESC, shares DESC NULLS LAST, prc DESC NULLS LAST, chg DESC NULLS LAST, assets DESC NULLS LAST
)"""
FINAL_POSITIONS_SQL = with_ctes(*EST, FINAL, select="SELECT * FROM final")


def revision_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How funds change a position around each single forecast revision, by market and
    direction of the revision."""
    final = revisions.dated_positions(read_table(spark, data_dir, "holdings"), ["shares"])
    forecasts = filter_eps_estimates(read_table(spark, data_dir, "estimates"))
    return revisions.revision_response(revisions.forecast_revisions(forecasts), revisions.position_changes(final))


REVISION_RESPONSE_SQL = with_ctes(*EST, FINAL, """
snapshots AS (
  SELECT DISTINCT ON (cusip, fpedats, statpers) cusip, fpedats, statpers, curcode, meanest FROM quarterly_eps
  ORDER BY cusip, fpedats, statpers, ticker NULLS LAST, fpi NULLS LAST, curcode NULLS LAST, meanest NULLS LAST
),
revised AS (
  SELECT cusip, fpedats, statpers, curcode AS market, meanest - lag(meanest) OVER period AS step FROM snapshots
  WINDOW period AS (PARTITION BY cusip, fpedats ORDER BY statpers)
  QUALIFY curcode = lag(curcode) OVER period AND step IS NOT NULL
),
reports AS (SELECT fundno, rdate, lead(rdate) OVER (PARTITION BY fundno ORDER BY rdate) AS next
            FROM (SELECT DISTINCT fundno, rdate FROM final)),
pairs AS (
  SELECT r.*, p.fundno, coalesce(greatest(b.shares, 0), 0) AS b, coalesce(greatest(a.shares, 0), 0) AS a
  FROM revised r JOIN reports p ON p.rdate < r.statpers AND r.statpers <= p.next
  LEFT JOIN final b ON b.fundno = p.fundno AND b.rdate = p.rdate AND b.cusip = r.cusip
  LEFT JOIN final a ON a.fundno = p.fundno AND a.rdate = p.next AND a.cusip = r.cusip
)""", select="""
SELECT market, if(step > 0, 'up', if(step < 0, 'down', 'same')) AS direction,
       count(DISTINCT (cusip, fpedats, statpers)) AS revisions, count(*) AS positions,
       count(*) FILTER (b = 0) AS opened, count(*) FILTER (a > b AND b > 0) AS increased,
       count(*) FILTER (a = b) AS unchanged, count(*) FILTER (a < b AND a > 0) AS reduced,
       count(*) FILTER (a = 0) AS closed, round(avg((a - b) / (a + b)), 9) AS mean_change
FROM pairs WHERE a + b > 0 GROUP BY ALL""")
