"""shelfcast: retail demand forecasting and inventory risk on Apache Spark.

The package turns point-of-sale lines into weekly demand per product,
forecasts the next weeks, compares the forecast with stock on hand and
ranks what to reorder or mark down by the money at stake.

Every operator is a plain ``DataFrame -> DataFrame`` function built on
Spark SQL expressions and MLlib, so operators compose with
``DataFrame.transform`` and Catalyst plans the whole chain at once.

Sub-packages:

* ``sources``   – reading the input tables, writing stage outputs.
* ``functions`` – reusable column expressions (parsing, weeks, errors).
* ``operators`` – cleaning, rollups, quality checks, exploration,
  features, forecasting, backtesting, risk and planning views.
* ``plans``     – the four stage jobs, the end-to-end refresh and the
  ``(spark, tables_dir)`` query runners.
* ``streaming`` – incremental ingest: streaming clean sales, streaming
  weekly demand and the daily weekly-demand upsert.
"""

__version__ = "0.1.0"
