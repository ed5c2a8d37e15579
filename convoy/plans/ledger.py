"""Posting payments to a lasting ledger, a driver's month at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.functions.scalars import format_label
from convoy.operators.integrity import broken_rules
from convoy.plans.sql_fragments import DISTINCT_FACTS, method_case
from convoy.session import work_path
from convoy.sources.commits import commit, read_committed
from convoy.sources.tables import SCHEMAS, FleetTables

LEDGER = "payment_id long, shipment_id long, amount decimal(10,2), method string, payment_date timestamp_ntz, " \
         "driver_id long, month date"


def post_payment_batches(spark: SparkSession, payments: DataFrame, shipments: DataFrame, root: str) -> DataFrame:
    """Post every batch whose payments are all valid to the ledger under ``root``; returns one row a batch.

    A batch is all payments of one month for one driver's trips. A payment
    fails if it is negative, paid by no listed method, or not the first for its
    trip. One that fails holds its whole batch. Tables ``ledger`` (posted
    payments), ``held`` (those of held batches, failing ones with the rules they
    broke) and ``unmatched`` (those without a trip) change together. Posting the same payments again adds nothing, and a trip
    that the ledger has a payment for never gets a second one.
    """
    posted = read_committed(spark, root, "ledger", LEDGER).select("shipment_id", F.col("payment_id").alias("in_ledger"))
    first = payments.groupBy("shipment_id").agg(F.min("payment_id").alias("first_payment"))
    later = ((F.col("payment_id") != F.col("first_payment"))
             | F.coalesce(F.col("payment_id") != F.col("in_ledger"), F.lit(False)))
    unlisted = ~F.coalesce(N.payment_method("method").isin(*N.PAYMENT_METHODS), F.lit(False))
    rows = (payments.join(shipments.select("shipment_id", "driver_id", F.lit(True).alias("has_trip")), "shipment_id", "left")
            .join(first, "shipment_id", "left").join(posted, "shipment_id", "left")
            .withColumn("month", F.trunc("payment_date", "month"))
            .withColumn("broken", broken_rules([("negative amount", F.coalesce(F.col("amount") < 0, F.lit(False))),
                                                ("unlisted method", unlisted), ("trip already paid", later)]))
            .checkpoint(eager=True))
    matched = rows.where("has_trip")
    batches = (matched.groupBy("driver_id", "month")
               .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("amount"),
                    F.count(F.when(F.size("broken") > 0, 1)).alias("failed"))
               .withColumn("posted", F.col("failed") == 0).checkpoint(eager=True))
    judged = matched.join(batches.select("driver_id", "month", "posted"), ["driver_id", "month"])
    columns = SCHEMAS["payments"].names
    label = format_label("driver %d, %s", F.col("driver_id"), F.date_format("month", "yyyy-MM"))
    commit(spark, root,
           append={"ledger": judged.where("posted and in_ledger is null")
                   .select(*columns, "driver_id", "month").withColumn("method", N.payment_method("method"))},
           replace={"held": judged.where("not posted").select(*columns, label.alias("batch"), "broken"),
                    "unmatched": rows.where("has_trip is null").select(*columns)})
    return batches


def post_payment_batches_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return post_payment_batches(spark, t.payments, t.shipments, work_path(spark, "ledger"))


POST_PAYMENT_BATCHES_SQL = f"""
WITH {DISTINCT_FACTS},
p AS (SELECT p.*, s.driver_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
        (amount < 0 OR {method_case('method')} NOT IN ('Cash', 'Bank', 'Mobile Money') OR
         EXISTS (SELECT 1 FROM payments_d q WHERE q.shipment_id = p.shipment_id AND q.payment_id < p.payment_id)) AS bad
      FROM payments_d p JOIN shipments_d s USING (shipment_id))
SELECT driver_id, month, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS amount,
  COUNT(*) FILTER (WHERE bad) AS failed, COUNT(*) FILTER (WHERE bad) = 0 AS posted
FROM p GROUP BY driver_id, month
"""
