"""Keeping the lasting trip tables current and small: merging reports, and archiving closed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.operators.changes import delete_where, update_from
from convoy.plans.sql_fragments import DISTINCT_FACTS, route_type_case, status_case
from convoy.plans.status_log import normalized_log
from convoy.functions import normalize as N
from convoy.session import work_path
from convoy.sources.commits import commit
from convoy.sources.tables import SCHEMAS, FleetTables

CUTOFF = "2025-01-01 00:00:00"
TRIP_TABLES = ("shipments", "payments", "shipment_status_log")


# --- refresh_shipments_from_log ------------------------------------------------

def last_reports(log: DataFrame) -> DataFrame:
    """(shipment_id, reported, reported_at): the latest report with a listed status, of either site."""
    latest = F.max(F.struct("changed_at", "log_id", "status")).alias("last")
    return (normalized_log(log).where("status is not null").groupBy("shipment_id").agg(latest)
            .select("shipment_id", F.col("last.status").alias("reported"), F.col("last.changed_at").alias("reported_at")))


def refresh_shipments_from_log(spark: SparkSession, shipments: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Bring the trips stored under ``root`` up to date with the log; returns the whole table.

    ``root/shipments`` is laid out by month of start, and is made from
    ``shipments`` if there is none. A trip takes the status last reported, and a
    missing end date the time it was reported delivered. Only months with a
    changed trip are written anew, so another run on the same log writes
    nothing. Reports without a trip are listed in ``root/unmatched_reports``.
    """
    path = f"{root}/shipments"
    month = F.coalesce(F.date_format("start_date", "yyyy-MM"), F.lit("none"))
    laid_out = shipments.select(*SCHEMAS["shipments"].names, month.alias("start_month"))
    (laid_out.repartition("start_month", F.pmod("shipment_id", F.lit(8)))
     .write.partitionBy("start_month").mode("ignore").parquet(path))
    read = lambda: spark.read.schema(laid_out.schema).parquet(path)
    reports = last_reports(log).checkpoint(eager=True)
    now = read()
    delivered = F.when(F.col("reported") == "Delivered", F.col("reported_at"))
    fresh = update_from(now, reports, "shipment_id", {"end_date": F.coalesce("end_date", delivered),
                                                      "status": F.col("reported")})
    differs = ~F.struct("status", "end_date").eqNullSafe(F.struct("old_status", "old_end"))
    changed = (now.select("shipment_id", F.col("status").alias("old_status"), F.col("end_date").alias("old_end"))
               .join(fresh, "shipment_id").where(differs).select("start_month").distinct())
    # Saved first, as the months are read and written in one folder.
    rewritten = fresh.join(changed, "start_month", "left_semi").select(*laid_out.columns).checkpoint(eager=True)
    if not rewritten.isEmpty():
        (rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("start_month")
         .parquet(path))
    reports.join(read(), "shipment_id", "left_anti").write.mode("overwrite").parquet(f"{root}/unmatched_reports")
    return read().select(*SCHEMAS["shipments"].names)


def refresh_shipments_from_log_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return refresh_shipments_from_log(spark, t.shipments, t.shipment_status_log, work_path(spark, "refresh"))


REFRESH_SHIPMENTS_FROM_LOG_SQL = f"""
WITH {DISTINCT_FACTS},
l AS (SELECT DISTINCT shipment_id, log_id, changed_at, {status_case('status')} AS st FROM shipment_status_log),
r AS (SELECT * FROM l WHERE st IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at DESC, log_id DESC) = 1)
SELECT s.shipment_id, s.vehicle_id, s.driver_id, s.route_id, s.start_date,
  COALESCE(s.end_date, CASE WHEN r.st = 'Delivered' THEN r.changed_at END) AS end_date,
  COALESCE(r.st, s.status) AS status
FROM shipments_d s LEFT JOIN r USING (shipment_id)
"""


# --- archive_closed_trips --------------------------------------------------------

def archive_closed_trips(spark: SparkSession, tables: dict[str, DataFrame], root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Move trips closed before ``cutoff``, with their payments and reports, from the live tables to the archive.

    ``tables`` holds shipments, payments and shipment_status_log. Under ``root``
    each gets a live table of its name and one named ``..._archive``, laid out
    by the year in which the trip ended. All six change at once, so no live row
    ever names an archived trip. Returns the number of rows by table and year,
    null for live ones.
    """
    closed = N.shipment_status("status").isin("Delivered", "Cancelled")
    trips = (tables["shipments"].where(closed & (F.col("end_date") < F.lit(cutoff).cast("timestamp_ntz")))
             .select("shipment_id", F.year("end_date").alias("archive_year")).checkpoint(eager=True))
    live, archive = {}, {}
    for name in TRIP_TABLES:
        placed = tables[name].join(trips, "shipment_id", "left").select(*SCHEMAS[name].names, "archive_year")
        live[name] = delete_where(placed, F.col("archive_year").isNotNull()).drop("archive_year")
        archive[f"{name}_archive"] = placed.where("archive_year is not null")
    written = commit(spark, root, append=archive, replace=live, partition_by={name: ["archive_year"] for name in archive})
    counts = None
    for name in TRIP_TABLES:
        rows = (written[name].select(F.lit(None).cast("int").alias("archive_year"))
                .unionByName(written[f"{name}_archive"].select("archive_year"))
                .groupBy("archive_year").agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), "archive_year", "row_count"))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def archive_closed_trips_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return archive_closed_trips(spark, {name: t.distinct(name) for name in TRIP_TABLES}, work_path(spark, "archive"))


ARCHIVE_CLOSED_TRIPS_SQL = f"""
WITH {DISTINCT_FACTS},
a AS (SELECT shipment_id, CAST(year(end_date) AS INT) AS y FROM shipments_d
      WHERE {status_case('status')} IN ('Delivered', 'Cancelled') AND end_date < TIMESTAMP '{CUTOFF}'),
l AS (SELECT DISTINCT * FROM shipment_status_log)
SELECT 'shipments' AS table_name, y AS archive_year, COUNT(*) AS row_count
FROM shipments_d LEFT JOIN a USING (shipment_id) GROUP BY y
UNION ALL SELECT 'payments', y, COUNT(*) FROM payments_d LEFT JOIN a USING (shipment_id) GROUP BY y
UNION ALL SELECT 'shipment_status_log', y, COUNT(*) FROM l LEFT JOIN a USING (shipment_id) GROUP BY y
"""


# --- build_trip_mart ---------------------------------------------------------------

def build_trip_mart(spark: SparkSession, shipments: DataFrame, vehicles: DataFrame, drivers: DataFrame, routes: DataFrame,
                    payments: DataFrame, path: str) -> DataFrame:
    """Write one row a trip with its vehicle, driver, route and payments to ``path``, by month of start; read it back.

    Trips without a start date are kept in a part of their own.
    """
    paid = payments.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount"))
    name = F.trim(F.regexp_replace("full_name", r"(?U)\s+", " "))
    mart = (shipments.join(vehicles.select("vehicle_id", N.vehicle_type("type").alias("vehicle_type")), "vehicle_id", "left")
            .join(drivers.select("driver_id", name.alias("driver_name")), "driver_id", "left")
            .join(routes.select("route_id", N.route_type_or_trimmed("type").alias("route_type"), "distance_km"), "route_id", "left")
            .join(paid, "shipment_id", "left")
            .select("shipment_id", N.shipment_status_or_trimmed("status").alias("status"), "start_date", "end_date",
                    "vehicle_id", "vehicle_type", "driver_id", "driver_name", "route_id", "route_type", "distance_km",
                    F.coalesce("payments", F.lit(0)).alias("payments"),
                    F.coalesce("paid_amount", F.lit(0)).cast("decimal(20,2)").alias("paid_amount")))
    (mart.withColumn("start_month", F.date_format("start_date", "yyyy-MM"))
     .write.partitionBy("start_month").parquet(path))
    return spark.read.schema(mart.schema).parquet(path).select(*mart.columns)


def build_trip_mart_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return build_trip_mart(spark, t.shipments, t.vehicles, t.drivers, t.routes, t.payments, work_path(spark, "trip_mart"))


BUILD_TRIP_MART_SQL = f"""
WITH {DISTINCT_FACTS},
p AS (SELECT shipment_id, COUNT(*) AS payments, SUM(amount) AS paid FROM payments_d GROUP BY shipment_id)
SELECT s.shipment_id, COALESCE({status_case('s.status')}, trim(s.status)) AS status, start_date, end_date, s.vehicle_id,
  lower(trim(v.type)) AS vehicle_type, s.driver_id, trim(regexp_replace(d.full_name, '\\s+', ' ', 'g')) AS driver_name,
  s.route_id, {route_type_case('r.type')} AS route_type, r.distance_km, COALESCE(payments, 0) AS payments,
  CAST(COALESCE(paid, 0) AS DECIMAL(20,2)) AS paid_amount
FROM shipments_d s LEFT JOIN vehicles v USING (vehicle_id) LEFT JOIN drivers d USING (driver_id)
LEFT JOIN routes r USING (route_id) LEFT JOIN p USING (shipment_id)
"""
