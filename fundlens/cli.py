"""Command line: run one named job on a data folder and store or show its result.

    python -m fundlens holdings_panel /data/study --out /shared/out/panel
    python -m fundlens holdings_response /data/study --show 10

With ``--out`` the result is written as Parquet (replacing the folder's contents);
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse

from fundlens.plans import cleaning, exposures, panel, portfolios, refresh, response, returns, storage
from fundlens.plans import positions as reported
from fundlens.sources import tables
from fundlens.streaming import positions

# Job name -> function of (spark, data_dir).
JOBS = {
    "input_scan": tables.input_scan,
    "eps_filtered_estimates": panel.eps_filtered_estimates,
    "eps_consensus_snapshot": panel.eps_consensus_snapshot,
    "eps_forecast_change": panel.eps_forecast_change,
    "usd_cross_rates": panel.usd_cross_rates,
    "position_values": panel.position_values,
    "foreign_fund_quarters": panel.foreign_fund_quarters,
    "foreign_fund_quarters_usd": panel.foreign_fund_quarters_usd,
    "matched_positions": panel.matched_positions,
    "holdings_panel": panel.holdings_panel,
    "holdings_panel_sql": panel.holdings_panel_sql,
    "panel_preview": panel.panel_preview,
    "asset_filtered_panel": cleaning.asset_filtered_panel,
    "trim_bounds": cleaning.trim_bounds,
    "trim_bounds_approx": cleaning.trim_bounds_approx,
    "trimmed_panel": cleaning.trimmed_panel,
    "market_counts": cleaning.market_counts,
    "clean_panel": cleaning.clean_panel,
    "clean_panel_usd_trim": cleaning.clean_panel_usd_trim,
    "cleaning_stage_counts": cleaning.cleaning_stage_counts,
    "eps_change_density": cleaning.eps_change_density,
    "yearly_eps_corr": cleaning.yearly_eps_corr,
    "market_summary": cleaning.market_summary,
    "returns_bridge": returns.returns_bridge,
    "monthly_factor_match": returns.monthly_factor_match,
    "excess_returns": returns.excess_returns,
    "excess_return_summary": returns.excess_return_summary,
    "factor_loadings": returns.factor_loadings,
    "fund_regression_terms": returns.fund_regression_terms,
    "fund_loadings_fit": returns.fund_loadings_fit,
    "rolling_fund_alpha": returns.rolling_fund_alpha,
    "factor_preview": returns.factor_preview,
    "returns_preview": returns.returns_preview,
    "fund_quarter_sums": exposures.fund_quarter_sums,
    "fund_exposures": exposures.fund_exposures,
    "intl_share_trend": exposures.intl_share_trend,
    "fund_profile": exposures.fund_profile,
    "alpha_attribution": exposures.alpha_attribution,
    "alpha_attribution_fit": exposures.alpha_attribution_fit,
    "alpha_attribution_by_market": exposures.alpha_attribution_by_market,
    "response_portfolios": exposures.response_portfolios,
    "alpha_attribution_weighted": exposures.alpha_attribution_weighted,
    "fund_exposures_market_weights": exposures.fund_exposures_market_weights,
    "holdings_response": response.holdings_response,
    "holdings_response_clustered": response.holdings_response_clustered,
    "holdings_response_fit": response.holdings_response_fit,
    "stock_response": response.stock_response,
    "fixed_effects_absorb": response.fixed_effects_absorb,
    "holdings_response_alternating": response.holdings_response_alternating,
    "holdings_response_by_market": response.holdings_response_by_market,
    "holdings_response_by_year": response.holdings_response_by_year,
    "panel_snapshot": storage.panel_snapshot,
    "holdings_panel_incremental": storage.holdings_panel_incremental,
    "holdings_panel_refresh": refresh.holdings_panel_refresh,
    "holdings_coverage": reported.holdings_coverage,
    "final_positions": reported.final_positions,
    "revision_response": reported.revision_response,
    "fund_flows": portfolios.fund_flows,
    "value_change_sources": portfolios.value_change_sources,
    "active_share": portfolios.active_share,
    "study_results": storage.study_results,
    "holdings_stream_positions": positions.holdings_stream_positions,
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fundlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the seven <name>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from fundlens.session import apply_sql_settings, build_session, ensure_checkpoint_dir
    if args.master:
        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.appName(f"fundlens-{args.job}").getOrCreate()
        apply_sql_settings(spark)
        ensure_checkpoint_dir(spark)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"{args.job}: wrote {spark.read.parquet(args.out).count()} rows to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0
