"""panelcast: panel time-series forecasting and drift monitoring on Spark.

The library works on any ``(entity, period, value)`` panel held as Spark
DataFrames: it cleans regional statistical releases into quarterly panels,
derives lag, growth, seasonal and policy-break features, fits and backtests
per-series forecasters in parallel, trains a recurrent network data-parallel,
scores requests in batch or as a stream, and watches a prediction log for
feature and residual drift.

Sub-packages:

- ``sources``: readers and writers for release rows, workbook cells, the
  prediction log and the run-tracking table.
- ``functions``: column expressions (periods, codes, list errors, metrics).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: whole jobs of ``(spark, data_dir)`` that read the input tables
  and return the result DataFrame.
- ``streaming``: Structured Streaming versions of the online jobs.
"""

__version__ = "0.3.0"
