"""storelens: retail-sales and survey-review analytics on Apache Spark.

The package is organised by role:

* ``sources``   -- reading the sales and review tables, parsing staged NDJSON
  lines and exported review documents, writing tables and JSON exports.
* ``functions`` -- Column-level rules (text normalisation, number parsing,
  calendar helpers) shared by batch and streaming jobs.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks: cleaning,
  dashboard panels, analytic views, trend matrices, forecasting, features and
  the sales model, review record handling, staged-file validation.
* ``plans``     -- whole jobs over a folder of tables, each a function of
  ``(spark, data_dir)`` that returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
