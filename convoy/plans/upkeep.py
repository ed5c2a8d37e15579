"""Planning upkeep: what waits for parts, what did not hold, and who has driven far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.functions.scalars import ntz_literal
from convoy.operators.sequence import carried_before
from convoy.plans.sql_fragments import DISTINCT_FACTS, status_case
from convoy.sources.tables import FleetTables

AS_OF = dt.datetime(2026, 1, 1)
REPEAT_DAYS = 30
AWAITING_PARTS = r"(?i)(?<![\p{L}\p{N}_])(?:awaiting\s+parts|parts\s+awaiting)(?![\p{L}\p{N}_])"


# --- maintenance_backlog ---------------------------------------------------------

def maintenance_backlog(maintenance: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per vehicle, the services whose description says that parts are awaited, and the days since the first."""
    waiting = maintenance.where(F.col("description").rlike(AWAITING_PARTS) & F.col("vehicle_id").isNotNull()
                                & (F.col("maintenance_date") <= ntz_literal(as_of)))
    return (waiting.groupBy("vehicle_id")
            .agg(F.count_distinct("maintenance_id").alias("waiting_services"), F.min("maintenance_date").alias("waiting_since"))
            .withColumn("days_waiting", F.date_diff(ntz_literal(as_of).cast("date"), F.to_date("waiting_since"))))


def maintenance_backlog_job(spark: SparkSession, base: str) -> DataFrame:
    # Copies of a service count once without being removed first, so the filter reaches the files.
    return maintenance_backlog(FleetTables(spark, base).raw("maintenance"))


MAINTENANCE_BACKLOG_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT vehicle_id, COUNT(*) AS waiting_services, MIN(maintenance_date) AS waiting_since,
  CAST(date_diff('day', CAST(MIN(maintenance_date) AS DATE), DATE '2026-01-01') AS INT) AS days_waiting
FROM maintenance_d
WHERE regexp_matches(description, '(^|[^\\pL\\pN_])(awaiting\\s+parts|parts\\s+awaiting)($|[^\\pL\\pN_])', 'i')
  AND maintenance_date <= TIMESTAMP '2026-01-01' AND vehicle_id IS NOT NULL
GROUP BY vehicle_id
"""


# --- repeat_repairs --------------------------------------------------------------

def repeat_repairs(maintenance: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Services that repeat the last job of their kind on the same vehicle within ``days`` days.

    The job is what a description says before its first colon. The service
    before is carried from month to month, so no task sorts all services of a
    vehicle.
    """
    job = F.lower(F.trim(F.substring_index("description", ":", 1)))
    this = F.struct("maintenance_date", "maintenance_id")
    rows = (maintenance.select("maintenance_id", "vehicle_id", job.alias("job"), "cost", this.alias("this"))
            .where("vehicle_id is not null and job <> ''"))
    gap = F.date_diff(F.to_date("this.maintenance_date"), F.to_date("before.maintenance_date"))
    return (carried_before(rows, ["vehicle_id", "job"], "this", F.trunc("this.maintenance_date", "month"),
                           lasts={"before": "this"})
            .withColumn("days_between", gap).where(F.col("days_between") <= days)
            .select("maintenance_id", F.col("before.maintenance_id").alias("previous_id"), "vehicle_id", "job",
                    "days_between", "cost"))


def repeat_repairs_job(spark: SparkSession, base: str) -> DataFrame:
    return repeat_repairs(FleetTables(spark, base).maintenance)


REPEAT_REPAIRS_SQL = f"""
WITH {DISTINCT_FACTS},
j AS (SELECT *, lower(trim(split_part(description, ':', 1))) AS job FROM maintenance_d WHERE vehicle_id IS NOT NULL),
p AS (SELECT *, LAG(maintenance_id) OVER w AS previous_id,
        date_diff('day', CAST(LAG(maintenance_date) OVER w AS DATE), CAST(maintenance_date AS DATE)) AS days_between
      FROM j WHERE job <> '' WINDOW w AS (PARTITION BY vehicle_id, job ORDER BY maintenance_date, maintenance_id))
SELECT maintenance_id, previous_id, vehicle_id, job, CAST(days_between AS INT) AS days_between, cost
FROM p WHERE days_between <= 30
"""


# --- distance_since_service ------------------------------------------------------

def distance_since_service(vehicles: DataFrame, maintenance: DataFrame, shipments: DataFrame,
                           routes: DataFrame) -> DataFrame:
    """Per vehicle, delivered trips and their kilometres since its last service."""
    last = maintenance.groupBy("vehicle_id").agg(F.max("maintenance_date").alias("last_service"))
    fleet = vehicles.select("vehicle_id").join(last, "vehicle_id", "left")
    trips = (shipments.where((N.shipment_status("status") == "Delivered") & F.col("start_date").isNotNull())
             .join(last, "vehicle_id", "left")
             .where(F.coalesce(F.col("start_date") > F.col("last_service"), F.lit(True)))
             .groupBy("vehicle_id", "route_id").agg(F.count(F.lit(1)).alias("n")))
    driven = (trips.join(routes.select("route_id", "distance_km"), "route_id", "left").groupBy("vehicle_id")
              .agg(F.sum("n").alias("trips"), F.sum(F.col("n") * F.col("distance_km")).alias("km")))
    return (fleet.join(driven, "vehicle_id", "left")
            .select("vehicle_id", "last_service", F.coalesce("trips", F.lit(0)).alias("trips_since"),
                    F.coalesce("km", F.lit(0)).cast("decimal(20,2)").alias("km_since")))


def distance_since_service_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return distance_since_service(t.vehicles, t.maintenance, t.shipments, t.routes)


DISTANCE_SINCE_SERVICE_SQL = f"""
WITH {DISTINCT_FACTS},
l AS (SELECT vehicle_id, MAX(maintenance_date) AS last_service FROM maintenance_d GROUP BY vehicle_id),
t AS (SELECT s.vehicle_id, COUNT(*) AS n, SUM(r.distance_km) AS km
      FROM shipments_d s LEFT JOIN l USING (vehicle_id) LEFT JOIN routes r USING (route_id)
      WHERE {status_case('status')} = 'Delivered' AND start_date IS NOT NULL
        AND (last_service IS NULL OR start_date > last_service) GROUP BY s.vehicle_id)
SELECT v.vehicle_id, last_service, COALESCE(n, 0) AS trips_since, CAST(COALESCE(km, 0) AS DECIMAL(20,2)) AS km_since
FROM vehicles v LEFT JOIN l USING (vehicle_id) LEFT JOIN t USING (vehicle_id)
"""
