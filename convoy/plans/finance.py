"""Revenue, cost and balance reports per vehicle, type, route and day.

Plan shape shared by these jobs: fact tables (payments, shipments, services)
are reduced to one row per dimension key with partial (map-side)
aggregation *before* they meet a dimension table. A vehicle that carries a
third of all trips therefore contributes one pre-summed row per task to the
shuffle instead of a third of the data to one join task, and the dimension
join runs on already-small inputs (AQE picks broadcast when they are small
enough at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.functions.scalars import calendar_day, money_zero, month_start
from convoy.operators.limits import active_threshold, over_limit
from convoy.operators.topk import top_k
from convoy.plans.sql_fragments import (ACTIVE_THRESHOLD, DISTINCT_FACTS, method_case,
                                        route_type_case, status_case)
from convoy.sources.tables import FleetTables


def paid_shipments(payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Payments joined to their shipment (inner): one row per payment."""
    trips = shipments.select("shipment_id", "vehicle_id", "route_id")
    return payments.select("shipment_id", "amount", "payment_date").join(trips, "shipment_id")


def income_by_vehicle(payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """(vehicle_id, income): payments of each vehicle's shipments."""
    return (paid_shipments(payments, shipments)
            .groupBy("vehicle_id").agg(F.sum("amount").alias("income")))


def cost_by_vehicle(maintenance: DataFrame) -> DataFrame:
    """(vehicle_id, cost, services): service totals per vehicle."""
    return (maintenance.where(F.col("vehicle_id").isNotNull())
            .groupBy("vehicle_id")
            .agg(F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("services")))


# --- revenue_by_vehicle_type -------------------------------------------------

def revenue_by_vehicle_type(payments: DataFrame, shipments: DataFrame,
                            vehicles: DataFrame) -> DataFrame:
    """Payment revenue per vehicle type (trimmed, lower-cased), type descending."""
    per_vehicle = income_by_vehicle(payments, shipments)
    typed = per_vehicle.join(vehicles.select("vehicle_id", N.vehicle_type("type").alias("vehicle_type")),
                             "vehicle_id")
    return (typed.groupBy("vehicle_type")
            .agg(F.sum("income").cast("decimal(20,2)").alias("total_revenue"))
            .orderBy(F.col("vehicle_type").desc()))


def revenue_by_vehicle_type_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return revenue_by_vehicle_type(t.payments, t.shipments, t.vehicles)


REVENUE_BY_VEHICLE_TYPE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT lower(trim(v.type)) AS vehicle_type, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS total_revenue
FROM payments_d p JOIN shipments_d s ON p.shipment_id = s.shipment_id
JOIN vehicles v ON v.vehicle_id = s.vehicle_id
GROUP BY 1 ORDER BY 1 DESC
"""


# --- vehicle_financial_summary ----------------------------------------------

def vehicle_financial_summary(vehicles: DataFrame, shipments: DataFrame,
                              payments: DataFrame, maintenance: DataFrame) -> DataFrame:
    """The per-vehicle view as the fleet defined it: a left-join chain of
    vehicles to shipments to payments and, independently, to services.

    The chain multiplies rows: with P (shipment, payment) pairs and M services
    a vehicle has P x M joined rows, so summed cost is P x S and summed income
    is M x A, and the net subtracts the sum of *distinct* cost values. The
    same numbers are produced here from per-vehicle aggregates, never
    materialising the P x M fan-out.
    """
    per_trip = (shipments.select("shipment_id", "vehicle_id")
                .join(payments.groupBy("shipment_id")
                      .agg(F.count(F.lit(1)).alias("n_pay"), F.sum("amount").alias("paid")),
                      "shipment_id", "left"))
    trips = (per_trip.groupBy("vehicle_id")
             .agg(F.sum(F.greatest(F.coalesce("n_pay", F.lit(0)), F.lit(1))).alias("pairs"),
                  F.sum("paid").alias("paid")))
    services = (maintenance.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
                .agg(F.count(F.lit(1)).alias("n_svc"), F.sum("cost").alias("cost"),
                     F.sum_distinct("cost").alias("cost_distinct")))
    out = (vehicles.select("vehicle_id", "model", "type")
           .join(trips, "vehicle_id", "left").join(services, "vehicle_id", "left"))
    p = F.coalesce("pairs", F.lit(1))
    m = F.coalesce("n_svc", F.lit(1))
    a = F.coalesce("paid", F.lit(0))
    s = F.coalesce("cost", F.lit(0))
    d = F.coalesce("cost_distinct", F.lit(0))
    return out.select(
        "vehicle_id", "model", "type",
        (p * s).cast("decimal(38,2)").alias("total_maintenance_cost"),
        (m * a).cast("decimal(38,2)").alias("total_income"),
        (m * a - d).cast("decimal(38,2)").alias("net_balance"))


def vehicle_financial_summary_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return vehicle_financial_summary(t.vehicles, t.shipments, t.payments, t.maintenance)


# --- vehicle_balance -----------------------------------------------------------

def vehicle_totals(vehicles: DataFrame, shipments: DataFrame, payments: DataFrame,
                   maintenance: DataFrame) -> DataFrame:
    """(vehicle_id, model, type, income, cost) for every vehicle, zeros when none."""
    return (vehicles.select("vehicle_id", "model", "type")
            .join(income_by_vehicle(payments, shipments), "vehicle_id", "left")
            .join(cost_by_vehicle(maintenance).select("vehicle_id", "cost"), "vehicle_id", "left")
            .withColumn("income", money_zero("income"))
            .withColumn("cost", money_zero("cost")))


def vehicle_balance(vehicles: DataFrame, shipments: DataFrame, payments: DataFrame,
                    maintenance: DataFrame) -> DataFrame:
    """Per vehicle, each payment and service counted once."""
    t = vehicle_totals(vehicles, shipments, payments, maintenance)
    return t.select("vehicle_id", "model", "type",
                    F.col("cost").alias("total_maintenance_cost"),
                    F.col("income").alias("total_income"),
                    (F.col("income") - F.col("cost")).cast("decimal(21,2)").alias("net_balance"))


def vehicle_balance_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return vehicle_balance(t.vehicles, t.shipments, t.payments, t.maintenance)


VEHICLE_BALANCE_SQL = f"""
WITH {DISTINCT_FACTS},
inc AS (SELECT s.vehicle_id, SUM(p.amount) AS income FROM payments_d p
        JOIN shipments_d s ON p.shipment_id = s.shipment_id GROUP BY 1),
cst AS (SELECT vehicle_id, SUM(cost) AS cost FROM maintenance_d GROUP BY 1)
SELECT v.vehicle_id, v.model, v.type,
  CAST(COALESCE(cst.cost, 0) AS DECIMAL(20,2)) AS total_maintenance_cost,
  CAST(COALESCE(inc.income, 0) AS DECIMAL(20,2)) AS total_income,
  CAST(COALESCE(inc.income, 0) - COALESCE(cst.cost, 0) AS DECIMAL(21,2)) AS net_balance
FROM vehicles v LEFT JOIN inc ON inc.vehicle_id = v.vehicle_id
LEFT JOIN cst ON cst.vehicle_id = v.vehicle_id
"""


# --- should_alert -----------------------------------------------------------------

def should_alert(vehicles: DataFrame, maintenance: DataFrame, limits: DataFrame) -> DataFrame:
    """1 when a vehicle's total service cost is strictly over the active threshold."""
    threshold = active_threshold(limits)
    totals = (vehicles.select("vehicle_id")
              .join(cost_by_vehicle(maintenance).select("vehicle_id", "cost"), "vehicle_id", "left")
              .select("vehicle_id", money_zero("cost").alias("total_cost")))
    return totals.withColumn("alert", over_limit("total_cost", threshold).cast("int"))


def should_alert_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return should_alert(t.vehicles, t.maintenance, t.business_limits)


SHOULD_ALERT_SQL = f"""
WITH {DISTINCT_FACTS},
cst AS (SELECT vehicle_id, SUM(cost) AS cost FROM maintenance_d GROUP BY 1)
SELECT v.vehicle_id, CAST(COALESCE(cst.cost, 0) AS DECIMAL(20,2)) AS total_cost,
  CAST(COALESCE(COALESCE(cst.cost, 0) > {ACTIVE_THRESHOLD}, false) AS INTEGER) AS alert
FROM vehicles v LEFT JOIN cst ON cst.vehicle_id = v.vehicle_id
"""


# --- vehicle_profitability_alerts ----------------------------------------------

def vehicle_profitability_alerts(vehicles: DataFrame, shipments: DataFrame, payments: DataFrame,
                                 maintenance: DataFrame, limits: DataFrame) -> DataFrame:
    """Vehicles losing money or over the spending limit."""
    t = vehicle_totals(vehicles, shipments, payments, maintenance)
    out = t.select(
        "vehicle_id", "income", "cost",
        (F.col("income") - F.col("cost")).cast("decimal(21,2)").alias("net"),
        over_limit("cost", active_threshold(limits)).cast("int").alias("alert"))
    return out.where((F.col("net") < 0) | (F.col("alert") == 1))


def vehicle_profitability_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return vehicle_profitability_alerts(t.vehicles, t.shipments, t.payments, t.maintenance,
                                        t.business_limits)


VEHICLE_PROFITABILITY_ALERTS_SQL = f"""
WITH {DISTINCT_FACTS},
inc AS (SELECT s.vehicle_id, SUM(p.amount) AS income FROM payments_d p
        JOIN shipments_d s ON p.shipment_id = s.shipment_id GROUP BY 1),
cst AS (SELECT vehicle_id, SUM(cost) AS cost FROM maintenance_d GROUP BY 1),
t AS (SELECT v.vehicle_id, CAST(COALESCE(inc.income, 0) AS DECIMAL(20,2)) AS income,
        CAST(COALESCE(cst.cost, 0) AS DECIMAL(20,2)) AS cost
      FROM vehicles v LEFT JOIN inc ON inc.vehicle_id = v.vehicle_id
      LEFT JOIN cst ON cst.vehicle_id = v.vehicle_id)
SELECT vehicle_id, income, cost, CAST(income - cost AS DECIMAL(21,2)) AS net,
  CAST(COALESCE(cost > {ACTIVE_THRESHOLD}, false) AS INTEGER) AS alert
FROM t WHERE income - cost < 0 OR COALESCE(cost > {ACTIVE_THRESHOLD}, false)
"""


# --- top_routes_by_revenue ------------------------------------------------------

def top_routes_by_revenue(payments: DataFrame, shipments: DataFrame, k: int = 10) -> DataFrame:
    """The k routes earning the most payment revenue, ties to the smaller route id."""
    per_route = (paid_shipments(payments, shipments).groupBy("route_id")
                 .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue")))
    return top_k(per_route, [F.col("revenue").desc(), F.col("route_id").asc()], k)


def top_routes_by_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return top_routes_by_revenue(t.payments, t.shipments)


TOP_ROUTES_BY_REVENUE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT s.route_id, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS revenue
FROM payments_d p JOIN shipments_d s ON p.shipment_id = s.shipment_id
GROUP BY 1 ORDER BY revenue DESC, route_id ASC LIMIT 10
"""


# --- monthly_revenue_by_route_type --------------------------------------------

def monthly_revenue_by_route_type(payments: DataFrame, shipments: DataFrame,
                                  routes: DataFrame) -> DataFrame:
    """Payment revenue and count per calendar month and route type."""
    per_route_month = (paid_shipments(payments, shipments)
                       .groupBy("route_id", month_start("payment_date").alias("month"))
                       .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    typed = per_route_month.join(
        routes.select("route_id", N.route_type_or_trimmed("type").alias("route_type")), "route_id")
    return (typed.groupBy("month", "route_type")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("payments").cast("bigint").alias("payments")))


def monthly_revenue_by_route_type_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return monthly_revenue_by_route_type(t.payments, t.shipments, t.routes)


MONTHLY_REVENUE_BY_ROUTE_TYPE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
  {route_type_case('r.type')} AS route_type,
  CAST(SUM(p.amount) AS DECIMAL(20,2)) AS revenue, COUNT(*) AS payments
FROM payments_d p JOIN shipments_d s ON p.shipment_id = s.shipment_id
JOIN routes r ON r.route_id = s.route_id
GROUP BY 1, 2
"""


# --- payment_method_mix --------------------------------------------------------------

def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments, amount and share of the year's amount per year and method."""
    per = (payments.groupBy(F.year("payment_date").alias("year"),
                            N.payment_method_or_trimmed("method").alias("method"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum("amount").cast("decimal(20,2)").alias("amount")))
    # Year totals come from a second tiny aggregate of the per-(year, method)
    # rows; joining it back avoids a window that would gather a year in one task.
    years = per.groupBy("year").agg(F.sum("amount").alias("year_total"))
    return (per.join(years, "year")
            .withColumn("share", F.when(F.col("year_total") != 0,
                                        F.col("amount").cast("double")
                                        / F.col("year_total").cast("double")))
            .drop("year_total"))


def payment_method_mix_job(spark: SparkSession, base: str) -> DataFrame:
    return payment_method_mix(FleetTables(spark, base).payments)


PAYMENT_METHOD_MIX_SQL = f"""
WITH {DISTINCT_FACTS},
per AS (SELECT CAST(year(payment_date) AS INTEGER) AS year, {method_case('method')} AS method,
          COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS amount
        FROM payments_d GROUP BY 1, 2)
SELECT year, method, payments, amount,
  CASE WHEN SUM(amount) OVER (PARTITION BY year) <> 0
       THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM per
"""


# --- cost_per_km_by_vehicle_type ----------------------------------------------------

def delivered_km_by_vehicle(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """(vehicle_id, km): route distance summed over Delivered shipments."""
    per_route = (shipments.where(N.shipment_status("status") == "Delivered")
                 .groupBy("vehicle_id", "route_id").agg(F.count(F.lit(1)).alias("trips")))
    return (per_route.join(routes.select("route_id", "distance_km"), "route_id")
            .groupBy("vehicle_id").agg(F.sum(F.col("trips") * F.col("distance_km")).alias("km")))


def cost_per_km_by_vehicle_type(vehicles: DataFrame, maintenance: DataFrame,
                                shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Service cost per delivered kilometre for each vehicle type."""
    per_vehicle = (vehicles.select("vehicle_id", N.vehicle_type("type").alias("vehicle_type"))
                   .join(cost_by_vehicle(maintenance).select("vehicle_id", "cost"), "vehicle_id", "left")
                   .join(delivered_km_by_vehicle(shipments, routes), "vehicle_id", "left"))
    out = (per_vehicle.groupBy("vehicle_type")
           .agg(money_zero(F.sum("cost")).alias("cost"), money_zero(F.sum("km")).alias("km")))
    return out.withColumn("cost_per_km", F.when(F.col("km") != 0,
                                                F.col("cost").cast("double") / F.col("km").cast("double")))


def cost_per_km_by_vehicle_type_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return cost_per_km_by_vehicle_type(t.vehicles, t.maintenance, t.shipments, t.routes)


COST_PER_KM_BY_VEHICLE_TYPE_SQL = f"""
WITH {DISTINCT_FACTS},
cst AS (SELECT vehicle_id, SUM(cost) AS cost FROM maintenance_d GROUP BY 1),
km AS (SELECT s.vehicle_id, SUM(r.distance_km) AS km FROM shipments_d s
       JOIN routes r ON r.route_id = s.route_id
       WHERE {status_case('s.status')} = 'Delivered' GROUP BY 1),
t AS (SELECT lower(trim(v.type)) AS vehicle_type,
        CAST(COALESCE(SUM(cst.cost), 0) AS DECIMAL(20,2)) AS cost,
        CAST(COALESCE(SUM(km.km), 0) AS DECIMAL(20,2)) AS km
      FROM vehicles v LEFT JOIN cst ON cst.vehicle_id = v.vehicle_id
      LEFT JOIN km ON km.vehicle_id = v.vehicle_id GROUP BY 1)
SELECT vehicle_type, cost, km,
  CASE WHEN km <> 0 THEN CAST(cost AS DOUBLE) / CAST(km AS DOUBLE) END AS cost_per_km
FROM t
"""


# --- daily_fleet_kpis -----------------------------------------------------------------

def daily_fleet_kpis(shipments: DataFrame, payments: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Trips started, vehicles used, revenue and service cost per calendar day."""
    trips = (shipments.where(F.col("start_date").isNotNull())
             .groupBy(calendar_day("start_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("shipments_started"),
                  F.count_distinct("vehicle_id").alias("vehicles_used")))
    revenue = (payments.where(F.col("payment_date").isNotNull())
               .groupBy(calendar_day("payment_date").alias("day"))
               .agg(F.sum("amount").alias("revenue")))
    cost = (maintenance.where(F.col("maintenance_date").isNotNull())
            .groupBy(calendar_day("maintenance_date").alias("day"))
            .agg(F.sum("cost").alias("maintenance_cost")))
    days = trips.join(revenue, "day", "full").join(cost, "day", "full")
    return days.select(
        "day",
        F.coalesce("shipments_started", F.lit(0)).cast("bigint").alias("shipments_started"),
        F.coalesce("vehicles_used", F.lit(0)).cast("bigint").alias("vehicles_used"),
        money_zero("revenue").alias("revenue"),
        money_zero("maintenance_cost").alias("maintenance_cost"))


def daily_fleet_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return daily_fleet_kpis(t.shipments, t.payments, t.maintenance)


DAILY_FLEET_KPIS_SQL = f"""
WITH {DISTINCT_FACTS},
tr AS (SELECT CAST(start_date AS DATE) AS day, COUNT(*) AS n, COUNT(DISTINCT vehicle_id) AS v
       FROM shipments_d WHERE start_date IS NOT NULL GROUP BY 1),
rv AS (SELECT CAST(payment_date AS DATE) AS day, SUM(amount) AS r FROM payments_d
       WHERE payment_date IS NOT NULL GROUP BY 1),
mc AS (SELECT CAST(maintenance_date AS DATE) AS day, SUM(cost) AS c FROM maintenance_d
       WHERE maintenance_date IS NOT NULL GROUP BY 1),
days AS (SELECT day FROM tr UNION SELECT day FROM rv UNION SELECT day FROM mc)
SELECT d.day, COALESCE(tr.n, 0) AS shipments_started, COALESCE(tr.v, 0) AS vehicles_used,
  CAST(COALESCE(rv.r, 0) AS DECIMAL(20,2)) AS revenue,
  CAST(COALESCE(mc.c, 0) AS DECIMAL(20,2)) AS maintenance_cost
FROM days d LEFT JOIN tr ON tr.day = d.day LEFT JOIN rv ON rv.day = d.day LEFT JOIN mc ON mc.day = d.day
"""
