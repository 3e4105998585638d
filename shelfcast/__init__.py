"""shelfcast: Spark-native feature engineering, cross-validation and ensembling
for item-by-outlet price regression.

Layout:

- ``sources``: raw landing tables, current-version selection, validation,
  curated tables, quarantine, merges and the submission sink.
- ``functions``: column expressions (scalar features, ordinal codes, folds).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, grouped
  features, encoders, metrics, ensembling, diagnostics, models).
- ``plans``: the jobs a data team runs, each a function of
  ``(spark, data_dir)`` that returns a DataFrame.
- ``streaming``: Structured Streaming versions of ingest and running metrics.
"""

__version__ = "0.1.0"
