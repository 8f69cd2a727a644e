"""Attack detection on water-network sensor readings, built on Spark.

Sub-packages:

* ``sources``   -- tables, CSV files, message topics, saved models and scalers
* ``functions`` -- column-level building blocks: JSON codec, feature preparation,
  thresholds, routing and log arithmetic
* ``operators`` -- DataFrame-level operators: splits, scaling, evaluation, model
  training and scoring, log and message analyses
* ``streaming`` -- Structured Streaming jobs: routed detection, landing, windowed
  counts and de-duplication
* ``plans``     -- the named jobs, each a function of ``(spark, root)`` where
  ``root`` is a folder of Parquet tables
"""

from sluice.schema import FEATURES, LABEL, READING_FIELDS

__all__ = ["FEATURES", "LABEL", "READING_FIELDS"]
