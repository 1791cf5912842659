"""Fund-holdings panel analytics on Spark.

The package turns quarterly fund holdings, consensus earnings forecasts, daily exchange
rates and monthly fund and factor returns into fund-by-quarter panels, cleans and
summarizes them, and fits the study's models (per-fund four-factor regressions, a two-way
fixed-effects panel regression and a cross-fund regression) as distributed Spark jobs.

Layout:

- ``sources``: declared input schemas, table readers and a JDBC reader.
- ``functions``: column expressions (rounding, logs, ratios) and distribution functions.
- ``operators``: DataFrame-to-DataFrame building blocks (forecast changes, cross rates,
  position values, cleaning, quantiles, least squares, fixed effects, exposures).
- ``plans``: named jobs that read a data folder and return a DataFrame.
- ``streaming``: a Structured Streaming job for position values.
"""

__version__ = "0.1.0"
