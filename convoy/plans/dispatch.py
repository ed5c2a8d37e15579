"""Dispatching: dispatch requests become a shipment and a linked payment each.

An accepted request (vehicle, driver and route all exist) becomes a
two-day 'In Transit' shipment and a 10,000.00 'Mobile Money' payment. They are
appended to two lasting tables in one commit, so both land or neither does.
Keys continue those of the stored and the appended rows in request order
(range offsets, no single-task numbering), and are checkpointed before
anything is written.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convoy.operators.keys import dense_number
from convoy.session import work_path
from convoy.sources.commits import commit, read_committed
from convoy.sources.tables import SCHEMAS, FleetTables

DISPATCH_AMOUNT = Decimal("10000.00")
DISPATCH_METHOD = "Mobile Money"
DISPATCH_STATUS = "In Transit"
TRIP_DAYS = 2
APPENDED_TABLES = ("shipments", "payments")
OUTPUT_COLUMNS = ["request_id", "shipment_id", "payment_id", "vehicle_id", "driver_id", "route_id",
                  "start_date", "end_date", "status", "amount", "method"]


def accept_requests(requests: DataFrame, vehicles: DataFrame, drivers: DataFrame,
                    routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted requests name an existing vehicle,
    driver and route; rejected ones carry the first missing reference."""
    flags = requests
    for col, parent in (("vehicle_id", vehicles), ("driver_id", drivers), ("route_id", routes)):
        keys = parent.select(col).distinct().withColumn(f"_has_{col}", F.lit(True))
        flags = flags.join(keys, col, "left")
    ok = (F.col("_has_vehicle_id").isNotNull() & F.col("_has_driver_id").isNotNull()
          & F.col("_has_route_id").isNotNull())
    reason = (F.when(F.col("_has_vehicle_id").isNull(), F.lit("unknown vehicle"))
              .when(F.col("_has_driver_id").isNull(), F.lit("unknown driver"))
              .otherwise(F.lit("unknown route")))
    base_cols = requests.columns
    return (flags.where(ok).select(*base_cols),
            flags.where(~ok).select(*base_cols, reason.alias("reason")))


def dispatch_with_payment(requests: DataFrame, shipments: DataFrame, payments: DataFrame,
                          vehicles: DataFrame, drivers: DataFrame, routes: DataFrame,
                          path: str) -> DataFrame:
    """Accept requests naming known vehicles, drivers and routes; append each
    as a two-day shipment with a linked 10,000.00 Mobile Money payment to the
    tables under ``path``, both in one commit; list the rejected requests.
    Returns the pairs added. ``appended`` gives all rows that the tables hold."""
    spark = requests.sparkSession
    accepted, rejected = accept_requests(requests, vehicles, drivers, routes)
    ranked = dense_number(accepted, ["request_id"], out="rank")  # checkpointed keys

    def last_key(stored: DataFrame, table: str, key: str) -> Column:
        return stored.select(key).union(appended(spark, path, table).select(key)).agg(
            F.coalesce(F.max(key), F.lit(0))).scalar()

    ship_base = last_key(shipments, "shipments", "shipment_id")
    pay_base = last_key(payments, "payments", "payment_id")
    start = F.date_trunc("day", F.col("requested_at")).cast("timestamp_ntz")
    dispatched = ranked.select(
        "request_id",
        (ship_base + F.col("rank")).alias("shipment_id"),
        (pay_base + F.col("rank")).alias("payment_id"),
        "vehicle_id", "driver_id", "route_id",
        start.alias("start_date"),
        (start + F.make_dt_interval(F.lit(TRIP_DAYS))).alias("end_date"),
        F.lit(DISPATCH_STATUS).alias("status"),
        F.lit(DISPATCH_AMOUNT).cast("decimal(10,2)").alias("amount"),
        F.lit(DISPATCH_METHOD).alias("method"),
        start.alias("payment_date"))
    new = {table: dispatched.select("request_id", *SCHEMAS[table].names) for table in APPENDED_TABLES}
    written = commit(spark, path, append={**new, "rejected_requests": rejected})
    return (written["shipments"].join(written["payments"].drop("shipment_id"), "request_id").select(*OUTPUT_COLUMNS))


def appended(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows that dispatching has added to ``table`` (shipments or payments),
    and the request each is for."""
    return read_committed(spark, path, table, T.StructType([T.StructField("request_id", T.LongType()),
                                                            *SCHEMAS[table].fields]))


def dispatch_with_payment_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return dispatch_with_payment(t.dispatch_requests, t.raw("shipments"), t.raw("payments"),
                                 t.vehicles, t.drivers, t.routes, work_path(spark, "dispatch"))


DISPATCH_WITH_PAYMENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM dispatch_requests),
a AS (SELECT * FROM r WHERE EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)
        AND EXISTS (SELECT 1 FROM drivers d WHERE d.driver_id = r.driver_id)
        AND EXISTS (SELECT 1 FROM routes t WHERE t.route_id = r.route_id)),
k AS (SELECT *, row_number() OVER (ORDER BY request_id) AS rk FROM a)
SELECT request_id, (SELECT COALESCE(MAX(shipment_id), 0) FROM shipments) + rk AS shipment_id,
  (SELECT COALESCE(MAX(payment_id), 0) FROM payments) + rk AS payment_id,
  vehicle_id, driver_id, route_id, date_trunc('day', requested_at) AS start_date,
  date_trunc('day', requested_at) + INTERVAL 2 DAY AS end_date, 'In Transit' AS status,
  CAST(10000.00 AS DECIMAL(10,2)) AS amount, 'Mobile Money' AS method
FROM k
"""
