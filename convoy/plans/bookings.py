"""Who is booked when: deciding requests in order, and finding double bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.operators.sequence import carried_before
from convoy.plans.dispatch import TRIP_DAYS, accept_requests
from convoy.plans.sql_fragments import DISTINCT_FACTS, status_case
from convoy.sources.tables import FleetTables


def takes_time() -> Column:
    """Whether a stored trip keeps its vehicle and driver busy: not cancelled, and ending after it starts."""
    cancelled = F.coalesce(N.shipment_status("status") == "Cancelled", F.lit(False))
    return (F.col("start_date") < F.col("end_date")) & ~cancelled


# --- schedule_dispatch_requests ------------------------------------------------

def schedule_dispatch_requests(requests: DataFrame, shipments: DataFrame, vehicles: DataFrame, drivers: DataFrame,
                               routes: DataFrame) -> DataFrame:
    """Decide requests in order of arrival: 'booked', 'busy' or 'unknown'.

    A request wants its vehicle for two days from the midnight before it came.
    It is busy if a stored trip or an earlier booked request overlaps that time.

    Of the requests for one vehicle and day only the first can be booked, so
    days are decided, not requests. A booked day blocks the next one and no
    other. In a run of days in a row that stored trips leave free, the first,
    third, fifth day and so on are therefore booked, and no day has to wait for
    the verdict on another. Stored trips are first reduced to the latest end
    per vehicle and day of start: a vehicle with a tenth of all trips has no
    more rows than there are days.
    """
    accepted, rejected = accept_requests(requests, vehicles, drivers, routes)
    day = F.to_date("requested_at")
    wanted = (accepted.groupBy("vehicle_id", day.alias("day"))
              .agg(F.min(F.struct("requested_at", "request_id"))["request_id"].alias("first_request")))
    stored = (shipments.where(takes_time()).groupBy("vehicle_id", F.to_date("start_date").alias("at"))
              .agg(F.max("end_date").alias("until")))
    # A trip overlaps the wanted time if it starts by its last day and ends after its first midnight.
    marks = (stored.withColumn("day", F.lit(None).cast("date")).withColumn("first_request", F.lit(None).cast("long"))
             .unionByName(wanted.withColumn("at", F.date_add("day", TRIP_DAYS - 1))
                          .withColumn("until", F.lit(None).cast("timestamp_ntz"))))
    so_far = (Window.partitionBy("vehicle_id").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    free = (marks.withColumn("until", F.max("until").over(so_far)).where("day is not null")
            .where(F.coalesce(F.col("until") <= F.col("day").cast("timestamp_ntz"), F.lit(True))))
    days = Window.partitionBy("vehicle_id").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(days)) >= TRIP_DAYS, F.lit(True))
    booked = (free.withColumn("begins", begins)
              .withColumn("run", F.last(F.when(F.col("begins"), F.col("day")), ignorenulls=True).over(days))
              .where(F.date_diff("day", "run") % TRIP_DAYS == 0)
              .select(F.col("first_request").alias("request_id"), F.lit("booked").alias("outcome")))
    decided = accepted.join(booked, "request_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("busy")))
    start = F.date_trunc("day", "requested_at").cast("timestamp_ntz")
    return (decided.unionByName(rejected.drop("reason").withColumn("outcome", F.lit("unknown")))
            .select("request_id", "vehicle_id", start.alias("start_date"),
                    (start + F.make_dt_interval(F.lit(TRIP_DAYS))).alias("end_date"), "outcome"))


def schedule_dispatch_requests_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return schedule_dispatch_requests(t.dispatch_requests, t.shipments, t.vehicles, t.drivers, t.routes)


# --- double_booked_resources ---------------------------------------------------

def double_booked_resources(shipments: DataFrame) -> DataFrame:
    """Vehicles and drivers that are ever on two trips at once: how many at most, and for how many hours.

    A sweep over the moments at which trips start and end. The number of trips
    running is carried from day to day, so a task sees one day of a resource.
    """
    resources = F.explode(F.array(F.struct(F.lit("vehicle").alias("resource"), F.col("vehicle_id").alias("resource_id")),
                                  F.struct(F.lit("driver").alias("resource"), F.col("driver_id").alias("resource_id"))))
    moments = F.explode(F.array(F.struct(F.col("start_date").alias("time"), F.lit(1).alias("step")),
                                F.struct(F.col("end_date").alias("time"), F.lit(-1).alias("step"))))
    events = (shipments.where(takes_time()).select(resources.alias("r"), "start_date", "end_date")
              .select("r.*", moments.alias("m")).select("resource", "resource_id", "m.*").where("resource_id is not null")
              .groupBy("resource", "resource_id", "time")
              .agg(F.sum("step").alias("step"), F.count(F.when(F.col("step") > 0, 1)).alias("starts")))
    swept = carried_before(events, ["resource", "resource_id"], "time", F.to_date("time"), sums={"running": "step"},
                           lasts={"since": "time"})
    shared = F.when(F.col("running") >= 2, F.timestamp_diff("MICROSECOND", F.col("since"), F.col("time")))
    return (swept.groupBy("resource", "resource_id")
            .agg(F.sum("starts").alias("trips"), F.max(F.col("running") + F.col("step")).alias("max_at_once"),
                 (F.sum(shared) / F.lit(3_600_000_000.0)).alias("overlap_hours"))
            .where("max_at_once >= 2"))


def double_booked_resources_job(spark: SparkSession, base: str) -> DataFrame:
    return double_booked_resources(FleetTables(spark, base).shipments)


DOUBLE_BOOKED_RESOURCES_SQL = f"""
WITH {DISTINCT_FACTS},
s AS (SELECT * FROM shipments_d WHERE start_date < end_date
        AND COALESCE({status_case('status')}, '') <> 'Cancelled'),
r AS (SELECT 'vehicle' AS resource, vehicle_id AS resource_id, start_date, end_date FROM s
      UNION ALL SELECT 'driver', driver_id, start_date, end_date FROM s),
e AS (SELECT resource, resource_id, t, SUM(d) AS d FROM (
        SELECT resource, resource_id, start_date AS t, 1 AS d FROM r
        UNION ALL SELECT resource, resource_id, end_date, -1 FROM r) GROUP BY ALL),
w AS (SELECT *, SUM(d) OVER (PARTITION BY resource, resource_id ORDER BY t) AS n,
        LEAD(t) OVER (PARTITION BY resource, resource_id ORDER BY t) AS nxt FROM e)
SELECT w.resource, w.resource_id, (SELECT COUNT(*) FROM r WHERE r.resource = w.resource AND r.resource_id = w.resource_id) AS trips,
  CAST(MAX(n) AS BIGINT) AS max_at_once,
  CAST(SUM(CASE WHEN n >= 2 THEN date_diff('microsecond', t, nxt) END) AS DOUBLE) / 3600000000.0 AS overlap_hours
FROM w GROUP BY w.resource, w.resource_id HAVING MAX(n) >= 2
"""
