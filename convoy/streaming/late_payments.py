"""Delivered trips that nobody paid for in time, from two streams.

Status reports and payments arrive separately and in any order. All that
matters of either is the earliest one of a trip, so the state of a trip is two
times, which copies and late rows can only correct. Each change of them is
appended to a table; the earliest of all is what counts, so a micro-batch that
is tried again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.functions.scalars import date_offset, ntz_literal
from convoy.streaming.runner import read_stream, run_until_caught_up, upsert_by_epoch

DAYS_TO_PAY = 14
AS_OF = dt.datetime(2026, 1, 1)


def _earliest(trips: DataFrame) -> DataFrame:
    return trips.groupBy("shipment_id").agg(F.min("delivered_at").alias("delivered_at"),
                                            F.min("first_paid_at").alias("first_paid_at"))


def late_payments(trips: DataFrame, as_of: dt.datetime = AS_OF, days: int = DAYS_TO_PAY) -> DataFrame:
    """Trips due before ``as_of`` that had no payment ``days`` days after delivery."""
    due = date_offset(F.col("delivered_at"), days)
    unpaid = F.coalesce(F.col("first_paid_at") > due, F.lit(True))
    return _earliest(trips).where((due < ntz_literal(as_of)) & unpaid)


def stream_late_payment_alerts(spark: SparkSession, log: str, payments: str, out: str, checkpoint: str,
                               as_of: dt.datetime = AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """Take in the reports and payments that have arrived and return the alerts as they now stand."""
    none = F.lit(None).cast("timestamp_ntz")
    delivered = (read_stream(spark, "shipment_status_log", log, files_per_batch)
                 .where(N.shipment_status("status") == "Delivered")
                 .select("shipment_id", F.col("changed_at").alias("delivered_at"), none.alias("first_paid_at")))
    paid = (read_stream(spark, "payments", payments, files_per_batch)
            .select("shipment_id", none.alias("delivered_at"), F.col("payment_date").alias("first_paid_at")))
    run_until_caught_up(upsert_by_epoch(_earliest(delivered.unionByName(paid)), out, checkpoint))
    return late_payments(spark.read.schema(delivered.schema).parquet(out), as_of)
