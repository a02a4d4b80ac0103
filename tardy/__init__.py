"""Delivery analytics for marketplace order data, written as Spark DataFrame jobs.

The package turns raw marketplace exports (orders, order lines, reviews,
payments, shoppers, products, sellers, geolocation) into cleaned tables,
fact tables and analysis tables that answer a few business questions:
do late deliveries get worse reviews or less revenue, is lateness
concentrated in a few sellers, and which products and categories sell
well but review badly.

Layout:

* ``tardy.functions`` - column expressions (timestamp parsing, whole-day
  durations, right-closed binning, exact money sums).
* ``tardy.sources`` - table loading with required-column checks, CSV and
  Parquet readers and writers.
* ``tardy.operators`` - DataFrame-to-DataFrame operators: cleaning,
  facts, delay, sellers, products, quality checks and report tables.
* ``tardy.plans`` - stage builds that write their tables, the end-to-end
  run, and one ``(spark, data_dir)`` job per query.
* ``tardy.streaming`` - Structured Streaming versions of the fact table,
  the delay summary, the seller scorecard and the null profile.
"""

__version__ = "0.1.0"
