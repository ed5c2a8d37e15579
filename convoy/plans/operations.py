"""Operational reports: services, trips, drivers, routes and status history.

As in the finance reports, facts are pre-aggregated per dimension key with
map-side partial aggregation before any dimension join, so a hot vehicle or
route never concentrates raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.functions.scalars import calendar_day, micros_between, money_zero, month_start, ntz_literal
from convoy.operators.sequence import ranked_within, with_previous
from convoy.operators.topk import top_k
from convoy.plans.sql_fragments import (DISTINCT_FACTS, route_type_case, status_case,
                                        vehicle_status_case)
from convoy.sources.tables import FleetTables

DELIVERED = "Delivered"


def _delivered(shipments: DataFrame) -> DataFrame:
    return shipments.where(N.shipment_status("status") == DELIVERED)


# --- top_avg_maintenance_cost ------------------------------------------------

def top_avg_maintenance_cost(maintenance: DataFrame, k: int = 10) -> DataFrame:
    """Vehicles (null included as its own group) with the highest mean cost."""
    per = (maintenance.groupBy("vehicle_id")
           .agg((F.sum("cost").cast("double") / F.count(F.lit(1))).alias("avg_cost")))
    return top_k(per, [F.col("avg_cost").desc(), F.col("vehicle_id").asc_nulls_last()], k)


def top_avg_maintenance_cost_job(spark: SparkSession, base: str) -> DataFrame:
    return top_avg_maintenance_cost(FleetTables(spark, base).maintenance)


TOP_AVG_MAINTENANCE_COST_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT vehicle_id, CAST(SUM(cost) AS DOUBLE) / COUNT(*) AS avg_cost
FROM maintenance_d GROUP BY vehicle_id
ORDER BY avg_cost DESC, vehicle_id ASC NULLS LAST LIMIT 10
"""


# --- maintenance_count_by_plate / most_maintained_vehicle ---------------------

def maintenance_count_by_plate(vehicles: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Services per plate over services joined to vehicles, most serviced first."""
    per_vehicle = (maintenance.where(F.col("vehicle_id").isNotNull())
                   .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n")))
    per_plate = (per_vehicle.join(vehicles.select("vehicle_id", "plate_no"), "vehicle_id")
                 .groupBy("plate_no").agg(F.sum("n").cast("bigint").alias("maintenance_count")))
    return per_plate.orderBy(F.col("maintenance_count").desc(), F.col("plate_no").asc())


def maintenance_count_by_plate_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return maintenance_count_by_plate(t.vehicles, t.maintenance)


MAINTENANCE_COUNT_BY_PLATE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT v.plate_no, COUNT(*) AS maintenance_count
FROM maintenance_d m JOIN vehicles v ON v.vehicle_id = m.vehicle_id
GROUP BY v.plate_no ORDER BY maintenance_count DESC, plate_no ASC
"""


def most_maintained_vehicle(vehicles: DataFrame, maintenance: DataFrame, k: int = 1) -> DataFrame:
    """The k plates with the most services, ties to the smaller plate."""
    per_plate = maintenance_count_by_plate(vehicles, maintenance)
    return top_k(per_plate, [F.col("maintenance_count").desc(), F.col("plate_no").asc()], k)


def most_maintained_vehicle_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return most_maintained_vehicle(t.vehicles, t.maintenance)


MOST_MAINTAINED_VEHICLE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT v.plate_no, COUNT(*) AS maintenance_count
FROM maintenance_d m JOIN vehicles v ON v.vehicle_id = m.vehicle_id
GROUP BY v.plate_no ORDER BY maintenance_count DESC, plate_no ASC LIMIT 1
"""


# --- vehicle_downtime ------------------------------------------------------------

def vehicle_downtime(maintenance: DataFrame) -> DataFrame:
    """Distinct calendar days with a service, per vehicle_id value."""
    return (maintenance.groupBy("vehicle_id")
            .agg(F.count_distinct(calendar_day("maintenance_date")).alias("downtime_count")))


def vehicle_downtime_job(spark: SparkSession, base: str) -> DataFrame:
    return vehicle_downtime(FleetTables(spark, base).maintenance)


VEHICLE_DOWNTIME_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT vehicle_id, COUNT(DISTINCT CAST(maintenance_date AS DATE)) AS downtime_count
FROM maintenance_d GROUP BY vehicle_id
"""


# --- shipments_by_route ------------------------------------------------------------

def shipments_by_route(shipments: DataFrame) -> DataFrame:
    """Shipments per route id, any status."""
    return shipments.groupBy("route_id").agg(F.count(F.lit(1)).alias("total_shipments"))


def shipments_by_route_job(spark: SparkSession, base: str) -> DataFrame:
    return shipments_by_route(FleetTables(spark, base).shipments)


SHIPMENTS_BY_ROUTE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT route_id, COUNT(*) AS total_shipments FROM shipments_d GROUP BY route_id
"""


# --- top_driver -----------------------------------------------------------------------

def top_driver(drivers: DataFrame, shipments: DataFrame, k: int = 1) -> DataFrame:
    """The k drivers with the most delivered shipments, ties to the smaller id."""
    per_driver = (_delivered(shipments).groupBy("driver_id")
                  .agg(F.count(F.lit(1)).alias("total_completed_shipments")))
    named = per_driver.join(drivers.select("driver_id", "full_name"), "driver_id")
    ranked = top_k(named, [F.col("total_completed_shipments").desc(), F.col("driver_id").asc()], k)
    return ranked.select("driver_id", "full_name", "total_completed_shipments")


def top_driver_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return top_driver(t.drivers, t.shipments)


TOP_DRIVER_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT d.driver_id, d.full_name, COUNT(*) AS total_completed_shipments
FROM shipments_d s JOIN drivers d ON d.driver_id = s.driver_id
WHERE {status_case('s.status')} = 'Delivered'
GROUP BY d.driver_id, d.full_name
ORDER BY total_completed_shipments DESC, driver_id ASC LIMIT 1
"""


# --- driver_delivery_stats ---------------------------------------------------------

def driver_delivery_stats(drivers: DataFrame, shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Per driver: delivered trips, delivered kilometres and distinct vehicles."""
    delivered = (_delivered(shipments).groupBy("driver_id", "route_id")
                 .agg(F.count(F.lit(1)).alias("trips")))
    km = (delivered.join(routes.select("route_id", "distance_km"), "route_id", "left")
          .groupBy("driver_id")
          .agg(F.sum("trips").alias("delivered"),
               F.sum(F.col("trips") * F.col("distance_km")).alias("delivered_km")))
    vehicles = shipments.groupBy("driver_id").agg(F.count_distinct("vehicle_id").alias("vehicles"))
    out = (drivers.select("driver_id").join(km, "driver_id", "left")
           .join(vehicles, "driver_id", "left"))
    return out.select("driver_id",
                      F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
                      money_zero("delivered_km").alias("delivered_km"),
                      F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"))


def driver_delivery_stats_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return driver_delivery_stats(t.drivers, t.shipments, t.routes)


DRIVER_DELIVERY_STATS_SQL = f"""
WITH {DISTINCT_FACTS},
dl AS (SELECT s.driver_id, COUNT(*) AS delivered, SUM(r.distance_km) AS km
       FROM shipments_d s LEFT JOIN routes r ON r.route_id = s.route_id
       WHERE {status_case('s.status')} = 'Delivered' GROUP BY 1),
vh AS (SELECT driver_id, COUNT(DISTINCT vehicle_id) AS vehicles FROM shipments_d GROUP BY 1)
SELECT d.driver_id, COALESCE(dl.delivered, 0) AS delivered,
  CAST(COALESCE(dl.km, 0) AS DECIMAL(20,2)) AS delivered_km, COALESCE(vh.vehicles, 0) AS vehicles
FROM drivers d LEFT JOIN dl ON dl.driver_id = d.driver_id LEFT JOIN vh ON vh.driver_id = d.driver_id
"""


# --- route_utilisation ----------------------------------------------------------------

def route_utilisation(routes: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per route: trips, delivered trips, distinct vehicles and delivered kilometres."""
    per = (shipments.groupBy("route_id")
           .agg(F.count(F.lit(1)).alias("shipments"),
                F.count(F.when(N.shipment_status("status") == DELIVERED, F.lit(1))).alias("delivered"),
                F.count_distinct("vehicle_id").alias("vehicles")))
    out = routes.select("route_id", "distance_km").join(per, "route_id", "left")
    delivered = F.coalesce("delivered", F.lit(0))
    return out.select(
        "route_id",
        F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"),
        delivered.cast("bigint").alias("delivered"),
        F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
        money_zero(delivered * F.col("distance_km")).alias("delivered_km"))


def route_utilisation_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return route_utilisation(t.routes, t.shipments)


ROUTE_UTILISATION_SQL = f"""
WITH {DISTINCT_FACTS},
per AS (SELECT route_id, COUNT(*) AS shipments,
          COUNT(*) FILTER (WHERE {status_case('status')} = 'Delivered') AS delivered,
          COUNT(DISTINCT vehicle_id) AS vehicles FROM shipments_d GROUP BY 1)
SELECT r.route_id, COALESCE(per.shipments, 0) AS shipments, COALESCE(per.delivered, 0) AS delivered,
  COALESCE(per.vehicles, 0) AS vehicles,
  CAST(COALESCE(per.delivered, 0) * r.distance_km AS DECIMAL(20,2)) AS delivered_km
FROM routes r LEFT JOIN per ON per.route_id = r.route_id
"""


# --- unpaid_delivered_shipments --------------------------------------------------------

def unpaid_delivered_shipments(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered shipments that no payment names."""
    return (_delivered(shipments).join(payments.select("shipment_id"), "shipment_id", "left_anti")
            .select("shipment_id", "vehicle_id", "driver_id", "end_date"))


def unpaid_delivered_shipments_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return unpaid_delivered_shipments(t.shipments, t.payments)


UNPAID_DELIVERED_SHIPMENTS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT shipment_id, vehicle_id, driver_id, end_date FROM shipments_d s
WHERE {status_case('s.status')} = 'Delivered'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.shipment_id = s.shipment_id)
"""


# --- delivery_duration_by_route_type -----------------------------------------------

def delivery_duration_by_route_type(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Count, mean and longest duration in hours of delivered trips per route type."""
    micros = micros_between("end_date", "start_date")
    trips = (_delivered(shipments)
             .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                    & (F.col("end_date") >= F.col("start_date")))
             .select("route_id", micros.alias("us"))
             .groupBy("route_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("us").alias("us"), F.max("us").alias("max_us")))
    typed = trips.join(routes.select("route_id", N.route_type_or_trimmed("type").alias("route_type")),
                       "route_id")
    per = typed.groupBy("route_type").agg(F.sum("trips").cast("bigint").alias("trips"),
                                          F.sum("us").alias("us"), F.max("max_us").alias("max_us"))
    return per.select("route_type", "trips",
                      (F.col("us").cast("double") / F.col("trips") / F.lit(3_600_000_000.0)).alias("avg_hours"),
                      (F.col("max_us").cast("double") / F.lit(3_600_000_000.0)).alias("max_hours"))


def delivery_duration_by_route_type_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return delivery_duration_by_route_type(t.shipments, t.routes)


DELIVERY_DURATION_BY_ROUTE_TYPE_SQL = f"""
WITH {DISTINCT_FACTS},
d AS (SELECT {route_type_case('r.type')} AS route_type,
        epoch_us(s.end_date) - epoch_us(s.start_date) AS us
      FROM shipments_d s JOIN routes r ON r.route_id = s.route_id
      WHERE {status_case('s.status')} = 'Delivered' AND s.start_date IS NOT NULL
        AND s.end_date IS NOT NULL AND s.end_date >= s.start_date)
SELECT route_type, COUNT(*) AS trips,
  CAST(SUM(us) AS DOUBLE) / COUNT(*) / 3600000000.0 AS avg_hours,
  CAST(MAX(us) AS DOUBLE) / 3600000000.0 AS max_hours
FROM d GROUP BY route_type
"""


# --- overdue_in_transit -------------------------------------------------------------------

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


def overdue_in_transit(shipments: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       days: int = 7) -> DataFrame:
    """In-transit shipments started more than ``days`` before ``as_of``; copies count once."""
    as_of_col = ntz_literal(as_of)
    cutoff = as_of_col - F.make_dt_interval(F.lit(days))
    micros = micros_between(as_of_col, "start_date")
    return (shipments.where((N.shipment_status("status") == "In Transit")
                            & F.col("start_date").isNotNull() & (F.col("start_date") < cutoff))
            .select("shipment_id", "vehicle_id", "start_date",
                    F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("days_in_transit"))
            .distinct())


def overdue_in_transit_job(spark: SparkSession, base: str) -> DataFrame:
    return overdue_in_transit(FleetTables(spark, base).raw("shipments"))


OVERDUE_IN_TRANSIT_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT shipment_id, vehicle_id, start_date,
  CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(start_date)) / 86400000000) AS BIGINT)
    AS days_in_transit
FROM shipments_d
WHERE {status_case('status')} = 'In Transit' AND start_date IS NOT NULL
  AND start_date < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
"""


# --- maintenance_cost_by_month --------------------------------------------------------

def maintenance_cost_by_month(maintenance: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Services and cost per calendar month and vehicle type."""
    per = (maintenance.where(F.col("vehicle_id").isNotNull())
           .groupBy("vehicle_id", month_start("maintenance_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("services"), F.sum("cost").alias("cost")))
    typed = per.join(vehicles.select("vehicle_id", N.vehicle_type("type").alias("vehicle_type")),
                     "vehicle_id")
    return (typed.groupBy("month", "vehicle_type")
            .agg(F.sum("services").cast("bigint").alias("services"),
                 F.sum("cost").cast("decimal(20,2)").alias("cost")))


def maintenance_cost_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return maintenance_cost_by_month(t.maintenance, t.vehicles)


MAINTENANCE_COST_BY_MONTH_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT CAST(date_trunc('month', m.maintenance_date) AS DATE) AS month,
  lower(trim(v.type)) AS vehicle_type, COUNT(*) AS services, CAST(SUM(m.cost) AS DECIMAL(20,2)) AS cost
FROM maintenance_d m JOIN vehicles v ON v.vehicle_id = m.vehicle_id
GROUP BY 1, 2
"""


# --- service_intervals ---------------------------------------------------------------

def service_intervals(maintenance: DataFrame) -> DataFrame:
    """Calendar days since the same vehicle's previous service."""
    services = (maintenance.where(F.col("vehicle_id").isNotNull())
                .select("maintenance_id", "vehicle_id", "maintenance_date"))
    with_prev = with_previous(services, "vehicle_id", ["maintenance_date", "maintenance_id"],
                              "maintenance_date", "prev_date")
    return with_prev.select(
        "maintenance_id", "vehicle_id", "maintenance_date",
        F.datediff(F.to_date("maintenance_date"), F.to_date("prev_date")).cast("int")
        .alias("days_since_previous"))


def service_intervals_job(spark: SparkSession, base: str) -> DataFrame:
    return service_intervals(FleetTables(spark, base).maintenance)


SERVICE_INTERVALS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT maintenance_id, vehicle_id, maintenance_date,
  CAST(date_diff('day', CAST(lag(maintenance_date) OVER w AS DATE), CAST(maintenance_date AS DATE)) AS INTEGER)
    AS days_since_previous
FROM maintenance_d WHERE vehicle_id IS NOT NULL
WINDOW w AS (PARTITION BY vehicle_id ORDER BY maintenance_date, maintenance_id)
"""


# --- fleet_status_counts -----------------------------------------------------------

def fleet_status_counts(vehicles: DataFrame) -> DataFrame:
    """Vehicles per vehicle type and status."""
    return (vehicles.groupBy(N.vehicle_type("type").alias("vehicle_type"),
                             N.vehicle_status_or_trimmed("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("vehicles")))


def fleet_status_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return fleet_status_counts(FleetTables(spark, base).vehicles)


FLEET_STATUS_COUNTS_SQL = f"""
SELECT lower(trim(type)) AS vehicle_type, {vehicle_status_case('status')} AS status, COUNT(*) AS vehicles
FROM vehicles GROUP BY 1, 2
"""


# --- vehicle_cost_rank_in_type ------------------------------------------------------

def vehicle_cost_rank_in_type(vehicles: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Each serviced vehicle's total cost and its rank within its type."""
    totals = (maintenance.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
              .agg(F.sum("cost").cast("decimal(20,2)").alias("total_cost")))
    typed = totals.join(vehicles.select("vehicle_id", N.vehicle_type("type").alias("vehicle_type")),
                        "vehicle_id")
    ranked = ranked_within(typed, "vehicle_type", "total_cost", "cost_rank")
    return ranked.select("vehicle_id", "vehicle_type", "total_cost", "cost_rank")


def vehicle_cost_rank_in_type_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return vehicle_cost_rank_in_type(t.vehicles, t.maintenance)


VEHICLE_COST_RANK_IN_TYPE_SQL = f"""
WITH {DISTINCT_FACTS},
t AS (SELECT v.vehicle_id, lower(trim(v.type)) AS vehicle_type, CAST(SUM(m.cost) AS DECIMAL(20,2)) AS total_cost
      FROM maintenance_d m JOIN vehicles v ON v.vehicle_id = m.vehicle_id GROUP BY 1, 2)
SELECT vehicle_id, vehicle_type, total_cost,
  CAST(rank() OVER (PARTITION BY vehicle_type ORDER BY total_cost DESC) AS INTEGER) AS cost_rank
FROM t
"""


# --- duplicate_plates ------------------------------------------------------------------

def duplicate_plates(vehicles: DataFrame) -> DataFrame:
    """Plates (trimmed, upper-cased) held by two or more vehicles."""
    keyed = vehicles.select(N.plate_key("plate_no").alias("plate_key"), "vehicle_id").distinct()
    per = keyed.groupBy("plate_key").agg(F.count("vehicle_id").alias("vehicles"),
                                         F.sort_array(F.collect_list("vehicle_id")).alias("vehicle_ids"))
    return per.where(F.col("vehicles") >= 2)


def duplicate_plates_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_plates(FleetTables(spark, base).vehicles)


DUPLICATE_PLATES_SQL = """
WITH k AS (SELECT DISTINCT upper(trim(plate_no)) AS plate_key, vehicle_id FROM vehicles
           WHERE vehicle_id IS NOT NULL)
SELECT plate_key, COUNT(*) AS vehicles, list_sort(list(vehicle_id)) AS vehicle_ids
FROM k GROUP BY plate_key HAVING COUNT(*) >= 2
"""


# --- driver_vehicle_pairs -----------------------------------------------------------

def driver_vehicle_pairs(shipments: DataFrame) -> DataFrame:
    """Trips and first/last start per driver and vehicle pair."""
    return (shipments.groupBy("driver_id", "vehicle_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.min("start_date").alias("first_start"),
                 F.max("start_date").alias("last_start")))


def driver_vehicle_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    return driver_vehicle_pairs(FleetTables(spark, base).shipments)


DRIVER_VEHICLE_PAIRS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT driver_id, vehicle_id, COUNT(*) AS trips, MIN(start_date) AS first_start, MAX(start_date) AS last_start
FROM shipments_d GROUP BY 1, 2
"""


# --- driver_first_last_trip -----------------------------------------------------------

def driver_first_last_trip(drivers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Trips, first and last start and active days per known driver."""
    per = (shipments.groupBy("driver_id")
           .agg(F.count(F.lit(1)).alias("trips"), F.min("start_date").alias("first_start"),
                F.max("start_date").alias("last_start"),
                F.count_distinct(calendar_day("start_date")).alias("active_days")))
    return per.join(drivers.select("driver_id"), "driver_id", "left_semi")


def driver_first_last_trip_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return driver_first_last_trip(t.drivers, t.shipments)


DRIVER_FIRST_LAST_TRIP_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT s.driver_id, COUNT(*) AS trips, MIN(s.start_date) AS first_start, MAX(s.start_date) AS last_start,
  COUNT(DISTINCT CAST(s.start_date AS DATE)) AS active_days
FROM shipments_d s WHERE s.driver_id IN (SELECT driver_id FROM drivers)
GROUP BY s.driver_id
"""


# --- shipment_date_anomalies --------------------------------------------------------

def shipment_date_anomalies(shipments: DataFrame) -> DataFrame:
    """Shipments whose dates contradict their status or each other, one row per problem."""
    status = N.shipment_status("status")
    start, end = F.col("start_date"), F.col("end_date")
    problems = F.array_compact(F.array(
        F.when(start.isNotNull() & end.isNotNull() & (end < start), F.lit("end_before_start")),
        F.when((status == DELIVERED) & (start.isNull() | end.isNull()), F.lit("delivered_without_dates")),
        F.when(status.isin("Pending", "In Transit") & end.isNotNull(), F.lit("open_with_end"))))
    return shipments.select("shipment_id", F.explode(problems).alias("problem"))


def shipment_date_anomalies_job(spark: SparkSession, base: str) -> DataFrame:
    return shipment_date_anomalies(FleetTables(spark, base).shipments)


SHIPMENT_DATE_ANOMALIES_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT shipment_id, 'end_before_start' AS problem FROM shipments_d
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date < start_date
UNION ALL
SELECT shipment_id, 'delivered_without_dates' FROM shipments_d
  WHERE {status_case('status')} = 'Delivered' AND (start_date IS NULL OR end_date IS NULL)
UNION ALL
SELECT shipment_id, 'open_with_end' FROM shipments_d
  WHERE {status_case('status')} IN ('Pending', 'In Transit') AND end_date IS NOT NULL
"""


# --- vehicle_utilisation_by_week ----------------------------------------------------

def vehicle_utilisation_by_week(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Per vehicle and week (weeks start on Monday): trips started, delivered
    kilometres, days with a trip start, and the week's remaining idle days."""
    dated = (shipments.where(F.col("start_date").isNotNull())
             .withColumn("week_start", F.to_date(F.date_trunc("week", "start_date")))
             .withColumn("delivered", (N.shipment_status("status") == DELIVERED).cast("int")))
    per_route = (dated.groupBy("vehicle_id", "week_start", "route_id")
                 .agg(F.count(F.lit(1)).alias("trips"), F.sum("delivered").alias("delivered")))
    km = (per_route.join(routes.select("route_id", "distance_km"), "route_id", "left")
          .groupBy("vehicle_id", "week_start")
          .agg(F.sum("trips").cast("bigint").alias("trips"),
               money_zero(F.sum(F.col("delivered") * F.col("distance_km"))).alias("delivered_km")))
    days = (dated.groupBy("vehicle_id", "week_start")
            .agg(F.count_distinct(calendar_day("start_date")).alias("active_days")))
    return (km.join(days, ["vehicle_id", "week_start"])
            .withColumn("idle_days", (F.lit(7) - F.col("active_days")).cast("bigint")))


def vehicle_utilisation_by_week_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return vehicle_utilisation_by_week(t.shipments, t.routes)


VEHICLE_UTILISATION_BY_WEEK_SQL = f"""
WITH {DISTINCT_FACTS},
d AS (SELECT s.vehicle_id, CAST(date_trunc('week', s.start_date) AS DATE) AS week_start, s.start_date,
        CASE WHEN {status_case('s.status')} = 'Delivered' THEN r.distance_km END AS km
      FROM shipments_d s LEFT JOIN routes r ON r.route_id = s.route_id WHERE s.start_date IS NOT NULL)
SELECT vehicle_id, week_start, COUNT(*) AS trips, CAST(COALESCE(SUM(km), 0) AS DECIMAL(20,2)) AS delivered_km,
  COUNT(DISTINCT CAST(start_date AS DATE)) AS active_days, 7 - COUNT(DISTINCT CAST(start_date AS DATE)) AS idle_days
FROM d GROUP BY 1, 2
"""


# --- route_on_time_rate -------------------------------------------------------------

ON_TIME_HOURS = 48


def route_on_time_rate(routes: DataFrame, shipments: DataFrame, hours: int = ON_TIME_HOURS) -> DataFrame:
    """Per route: delivered trips with both dates (end not before start), how
    many finished within ``hours`` of their start, and that share."""
    micros = micros_between("end_date", "start_date")
    done = (_delivered(shipments)
            .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                   & (F.col("end_date") >= F.col("start_date")))
            .groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count(F.when(micros <= F.lit(hours * 3_600_000_000), F.lit(1))).alias("on_time")))
    out = routes.select("route_id").join(done, "route_id", "left").fillna(0, ["delivered", "on_time"])
    return out.select("route_id", F.col("delivered").cast("bigint").alias("delivered"),
                      F.col("on_time").cast("bigint").alias("on_time"),
                      F.when(F.col("delivered") > 0, F.col("on_time").cast("double") / F.col("delivered"))
                      .alias("on_time_rate"))


def route_on_time_rate_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return route_on_time_rate(t.routes, t.shipments)


ROUTE_ON_TIME_RATE_SQL = f"""
WITH {DISTINCT_FACTS},
d AS (SELECT route_id, COUNT(*) AS delivered,
        COUNT(*) FILTER (WHERE epoch_us(end_date) - epoch_us(start_date) <= 172800000000) AS on_time
      FROM shipments_d WHERE {status_case('status')} = 'Delivered' AND start_date IS NOT NULL
        AND end_date IS NOT NULL AND end_date >= start_date GROUP BY 1)
SELECT r.route_id, COALESCE(d.delivered, 0) AS delivered, COALESCE(d.on_time, 0) AS on_time,
  CASE WHEN COALESCE(d.delivered, 0) > 0 THEN CAST(d.on_time AS DOUBLE) / d.delivered END AS on_time_rate
FROM routes r LEFT JOIN d ON d.route_id = r.route_id
"""
