"""Relational feature engineering and model validation for consumer-credit data on Spark.

The package turns a loan application table and six history tables into one wide
row per applicant, then cross-validates, tunes and scores binary classifiers
with Spark MLlib. Everything is expressed with DataFrame operations so that
Catalyst plans the scans, shuffles and joins; only schemas, small category
vocabularies, metrics and fitted models ever reach the Spark driver.

Sub-packages:

* ``sources``   -- declared schemas, readers, ingestion with quarantine, sinks
* ``functions`` -- ``Column`` builders (safe ratios, gaps, row statistics, names)
* ``operators`` -- generic DataFrame operators (rollups, encoders, profiles,
  folds, ROC AUC)
* ``plans``     -- the credit feature builders, reports and model jobs
* ``streaming`` -- Structured Streaming jobs that keep features current
"""

__version__ = "0.1.0"
