"""tablekit: clean, profile and analyse business tables with Spark.

The library is two layers of plain functions:

* ``tablekit.sources``, ``tablekit.functions``, ``tablekit.operators`` and
  ``tablekit.streaming`` hold reusable pieces: readers and writers, column
  expressions, DataFrame-to-DataFrame operators and incremental loads.
* ``tablekit.plans`` holds the analyses built from them, one module per subject
  (support tickets, chat, purchases, telemetry, billing and so on). Each analysis
  is a function of input DataFrames, plus a job function ``name(spark, root)``
  that reads the raw Parquet tables under ``root`` and returns the result.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
