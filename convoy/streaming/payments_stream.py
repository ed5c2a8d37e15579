"""Daily payment totals per method, from payments arriving as a stream.

Payments arrive in any order and some are sent twice. Each one is kept once,
however late it comes, and the totals are those of all payments kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.streaming.runner import keep_new_rows, read_stream, run_until_caught_up


def daily_payment_totals(payments: DataFrame) -> DataFrame:
    """Count and amount per payment day and method of payments without copies."""
    return (payments.groupBy(F.to_date("payment_date").alias("day"), N.payment_method_or_trimmed("method").alias("method"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("amount")))


def stream_daily_payment_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Take in what has arrived and return the totals of all payments so far."""
    stream = read_stream(spark, "payments", source, files_per_batch)
    run_until_caught_up(keep_new_rows(stream, out, checkpoint, "payment_id", "payment_date"))
    return daily_payment_totals(spark.read.schema(stream.schema).parquet(out))
