"""Approximate fleet statistics from mergeable sketches.

Sketches are built per task and merged (partial aggregation), so a hot
route or vehicle never needs its raw rows in one place:

* distinct vehicles per route: a theta sketch, exact while a route has
  fewer distinct vehicles than the sketch's nominal entries;
* cost quantiles per vehicle type: one KLL sketch per vehicle, joined to
  the vehicle's type as a single row, then merged per type;
* heavy vehicles: per-vehicle counts with map-side combining, kept when
  they carry at least a share of all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.sources.tables import FleetTables

THETA_LG_ENTRIES = 14   # 16,384 nominal entries: exact below that, ~0.8% error above
KLL_K = 2000            # ~0.1% normalized rank error


def approx_distinct_vehicles_per_route(shipments: DataFrame) -> DataFrame:
    """Theta-sketch estimate of distinct non-null vehicles per route (nulls
    are not counted; a route with only null vehicles estimates 0)."""
    sketch = F.theta_sketch_agg(F.col("vehicle_id"), THETA_LG_ENTRIES)
    return (shipments.groupBy("route_id")
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("vehicles_est")))


def approx_distinct_vehicles_per_route_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_vehicles_per_route(FleetTables(spark, base).raw("shipments"))  # copies change nothing


APPROX_DISTINCT_VEHICLES_PER_ROUTE_SQL = """
SELECT route_id, CAST(COUNT(DISTINCT vehicle_id) AS DOUBLE) AS vehicles_est
FROM (SELECT DISTINCT * FROM shipments) GROUP BY route_id
"""


def approx_cost_quantiles_by_type(maintenance: DataFrame, vehicles: DataFrame,
                                  quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile service cost per vehicle type from merged KLL sketches."""
    per_vehicle = (maintenance.where(F.col("vehicle_id").isNotNull() & F.col("cost").isNotNull())
                   .groupBy("vehicle_id")
                   .agg(F.kll_sketch_agg_double(F.col("cost").cast("double"), KLL_K).alias("sk")))
    typed = per_vehicle.join(vehicles.select("vehicle_id", N.vehicle_type("type").alias("vehicle_type")),
                             "vehicle_id")
    merged = typed.groupBy("vehicle_type").agg(F.kll_merge_agg_double("sk", KLL_K).alias("sk"))
    names = {0.5: "p50", 0.9: "p90", 0.99: "p99"}
    return merged.select("vehicle_type", *[
        F.kll_sketch_get_quantile_double("sk", F.lit(q)).alias(names.get(q, f"p{int(q * 100)}"))
        for q in quantiles])


def approx_cost_quantiles_by_type_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return approx_cost_quantiles_by_type(t.maintenance, t.vehicles)


def approx_heavy_vehicles(shipments: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles carrying at least ``share`` of all shipments, with their counts."""
    total = shipments.agg(F.count(F.lit(1))).scalar()
    per = shipments.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    return (per.where(F.col("n") >= F.lit(share) * total)
            .select("vehicle_id", F.col("n").cast("double").alias("shipments_est")))


def approx_heavy_vehicles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_heavy_vehicles(FleetTables(spark, base).shipments)


APPROX_HEAVY_VEHICLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM shipments)
SELECT vehicle_id, CAST(COUNT(*) AS DOUBLE) AS shipments_est FROM s GROUP BY vehicle_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM s)
"""
