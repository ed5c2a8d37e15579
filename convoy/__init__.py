"""convoy: fleet analytics on Spark.

Reports on revenue, cost, downtime and driver activity; integrity checks
against the fleet rules; site placement and reconciliation of split tables;
batched maintenance changes with their derived totals, audit rows and
spending limits; hierarchy and fact closures; and streaming status feeds.

Every job is a plain ``DataFrame -> DataFrame`` function over the fleet
tables, plus a ``*_job(spark, base)`` wrapper that reads the tables from a
folder of Parquet files.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
