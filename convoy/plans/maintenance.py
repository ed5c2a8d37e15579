"""Maintenance changes and their derived effects.

Covers the service table's change feed (``maintenance_changes``): serial
keys for inserted services, the spend-limit gate for inserts and updates,
the vehicle status mark on a new service, recomputed vehicle totals, cost
rises with an audit trail, and purging retired vehicles with cascading
services. Every job returns a new snapshot or a report; none edits a table
in place.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.functions.scalars import money_zero, ntz_literal, scale_money
from convoy.operators.changes import (blocked_deletes, cascade_delete, prior_running_total,
                                      update_where)
from convoy.operators.keys import dense_number
from convoy.operators.limits import active_threshold, over_limit
from convoy.plans.finance import cost_by_vehicle
from convoy.plans.sql_fragments import ACTIVE_THRESHOLD, DISTINCT_FACTS, vehicle_status_case
from convoy.session import checkpoint_root, work_path
from convoy.sources.tables import FleetTables

UNDER_MAINTENANCE = "Under Maintenance"
MAINTENANCE_COLUMNS = ["maintenance_id", "vehicle_id", "maintenance_date", "cost", "description"]
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


def changes_with_op(changes: DataFrame, op: str) -> DataFrame:
    """Change rows of one operation, whatever their case and spacing."""
    return changes.where(N.change_op("op") == F.lit(op))


# --- maintenance_cost_rise ---------------------------------------------------------

def maintenance_cost_rise(maintenance: DataFrame, vehicle_id: int = 1, factor: str = "1.1") -> DataFrame:
    """Every service of one vehicle costs ``factor`` times more, in cents."""
    raised = update_where(maintenance, F.col("vehicle_id") == F.lit(vehicle_id),
                          {"cost": scale_money("cost", factor)})
    return raised.select(*MAINTENANCE_COLUMNS)


def maintenance_cost_rise_job(spark: SparkSession, base: str) -> DataFrame:
    return maintenance_cost_rise(FleetTables(spark, base).maintenance)


MAINTENANCE_COST_RISE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT maintenance_id, vehicle_id, maintenance_date,
  CASE WHEN vehicle_id = 1 THEN CAST(ROUND(cost * 1.1, 2) AS DECIMAL(10,2)) ELSE cost END AS cost,
  description
FROM maintenance_d
"""


# --- recompute_vehicle_totals ---------------------------------------------------

def recompute_vehicle_totals(vehicles: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Each vehicle's total service cost from scratch, 0.00 when it has none."""
    totals = cost_by_vehicle(maintenance).select("vehicle_id", "cost")
    return (vehicles.select("vehicle_id").join(totals, "vehicle_id", "left")
            .select("vehicle_id", money_zero("cost").alias("total_maintenance_cost")))


def recompute_vehicle_totals_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return recompute_vehicle_totals(t.vehicles, t.maintenance)


RECOMPUTE_VEHICLE_TOTALS_SQL = f"""
WITH {DISTINCT_FACTS},
cst AS (SELECT vehicle_id, SUM(cost) AS cost FROM maintenance_d GROUP BY 1)
SELECT v.vehicle_id, CAST(COALESCE(cst.cost, 0) AS DECIMAL(20,2)) AS total_maintenance_cost
FROM vehicles v LEFT JOIN cst ON cst.vehicle_id = v.vehicle_id
"""


# --- mark_under_maintenance ------------------------------------------------------

def mark_under_maintenance(vehicles: DataFrame, inserted: DataFrame) -> DataFrame:
    """Status 'Under Maintenance' for every vehicle named by a new service,
    whatever its former status; other vehicles unchanged."""
    named = (inserted.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
             .withColumn("_serviced", F.lit(True)))
    marked = vehicles.join(named, "vehicle_id", "left")
    return marked.select(
        "vehicle_id", "model", "plate_no", "type",
        F.when(F.col("_serviced"), F.lit(UNDER_MAINTENANCE)).otherwise(F.col("status")).alias("status"),
        "capacity")


def mark_under_maintenance_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return mark_under_maintenance(t.vehicles, changes_with_op(t.maintenance_changes, "INSERT"))


MARK_UNDER_MAINTENANCE_SQL = """
WITH ins AS (SELECT DISTINCT vehicle_id FROM maintenance_changes
             WHERE upper(trim(op)) = 'INSERT' AND vehicle_id IS NOT NULL)
SELECT v.vehicle_id, v.model, v.plate_no, v.type,
  CASE WHEN ins.vehicle_id IS NOT NULL THEN 'Under Maintenance' ELSE v.status END AS status, v.capacity
FROM vehicles v LEFT JOIN ins ON ins.vehicle_id = v.vehicle_id
"""


# --- blocked_vehicle_deletes ------------------------------------------------------

def blocked_vehicle_deletes(vehicles: DataFrame, shipments: DataFrame) -> DataFrame:
    """Vehicles that shipments still reference (services cascade, so never block)."""
    blocked = blocked_deletes(vehicles, shipments, "vehicle_id", "shipment_id")
    return blocked.select("vehicle_id", F.col("blocking").alias("blocking_shipments"))


def blocked_vehicle_deletes_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return blocked_vehicle_deletes(t.vehicles, t.shipments)


BLOCKED_VEHICLE_DELETES_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT v.vehicle_id, COUNT(DISTINCT s.shipment_id) AS blocking_shipments
FROM vehicles v JOIN shipments_d s ON s.vehicle_id = v.vehicle_id GROUP BY v.vehicle_id
"""


# --- limit_gate_inserts ----------------------------------------------------------

def limit_gate_inserts(maintenance: DataFrame, changes: DataFrame, limits: DataFrame) -> DataFrame:
    """Flag inserts whose vehicle is already over the limit before the row:
    stored total plus earlier inserts of the same batch, the row excluded."""
    inserts = (changes_with_op(changes, "INSERT").where(F.col("vehicle_id").isNotNull())
               .select("change_id", "batch_id", "seq", "vehicle_id", "cost"))
    earlier = prior_running_total(
        inserts.select("batch_id", "vehicle_id", "seq", F.col("cost").alias("delta")),
        inserts.select("batch_id", "vehicle_id", "seq", F.col("change_id").alias("_probe_id")),
        ["batch_id", "vehicle_id"], "seq", out="batch_prior")
    stored = cost_by_vehicle(maintenance).select("vehicle_id", F.col("cost").alias("stored"))
    out = (inserts.join(earlier.withColumnRenamed("_probe_id", "change_id"), "change_id")
           .join(stored, "vehicle_id", "left")
           .withColumn("prior_total", (F.coalesce("stored", F.lit(0)) + F.col("batch_prior"))
                       .cast("decimal(20,2)")))
    return out.select("change_id", "batch_id", "seq", "vehicle_id", "prior_total",
                      over_limit("prior_total", active_threshold(limits)).alias("rejected"))


def limit_gate_inserts_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return limit_gate_inserts(t.maintenance, t.maintenance_changes, t.business_limits)


LIMIT_GATE_INSERTS_SQL = f"""
WITH {DISTINCT_FACTS},
c AS (SELECT DISTINCT * FROM maintenance_changes),
st AS (SELECT vehicle_id, SUM(cost) AS tot FROM maintenance_d GROUP BY 1),
i AS (SELECT * FROM c WHERE upper(trim(op)) = 'INSERT' AND vehicle_id IS NOT NULL),
p AS (SELECT i.change_id, i.batch_id, i.seq, i.vehicle_id,
        CAST(COALESCE(st.tot, 0) + COALESCE((SELECT SUM(j.cost) FROM i j WHERE j.batch_id = i.batch_id
          AND j.vehicle_id = i.vehicle_id AND j.seq < i.seq), 0) AS DECIMAL(20,2)) AS prior_total
      FROM i LEFT JOIN st ON st.vehicle_id = i.vehicle_id)
SELECT *, COALESCE(prior_total > {ACTIVE_THRESHOLD}, false) AS rejected FROM p
"""


# --- limit_gate_updates -------------------------------------------------------------

def limit_gate_updates(maintenance: DataFrame, changes: DataFrame, limits: DataFrame) -> DataFrame:
    """Flag updates whose new vehicle is over the limit just before the row.

    Within a batch, each earlier update of an existing service moves that
    service's cost from its previous vehicle to its new one. Each such move
    becomes two deltas (minus on the old vehicle, plus on the new); a probe
    per update then sums the deltas of its vehicle with a smaller seq.
    """
    updates = (changes_with_op(changes, "UPDATE").where(F.col("vehicle_id").isNotNull())
               .select("change_id", "batch_id", "seq", "maintenance_id", "vehicle_id", "cost"))
    stored = maintenance.select("maintenance_id", F.col("vehicle_id").alias("stored_vehicle"),
                                F.col("cost").alias("stored_cost"))
    moves = updates.join(stored, "maintenance_id")  # only updates of existing services move costs
    w = Window.partitionBy("batch_id", "maintenance_id").orderBy("seq")
    moves = (moves.withColumn("_has_prev", F.lag("seq").over(w).isNotNull())
             .withColumn("old_vehicle", F.when(F.col("_has_prev"), F.lag("vehicle_id").over(w))
                         .otherwise(F.col("stored_vehicle")))
             .withColumn("old_cost", F.when(F.col("_has_prev"), F.lag("cost").over(w))
                         .otherwise(F.col("stored_cost"))))
    deltas = (moves.select("batch_id", F.col("vehicle_id").alias("vehicle_id"), "seq",
                           F.col("cost").alias("delta"))
              .unionByName(moves.select("batch_id", F.col("old_vehicle").alias("vehicle_id"), "seq",
                                        (-F.col("old_cost")).alias("delta")))
              .where(F.col("vehicle_id").isNotNull()))
    earlier = prior_running_total(
        deltas, updates.select("batch_id", "vehicle_id", "seq", F.col("change_id").alias("_probe_id")),
        ["batch_id", "vehicle_id"], "seq", out="batch_prior")
    totals = cost_by_vehicle(maintenance).select("vehicle_id", F.col("cost").alias("stored"))
    out = (updates.join(earlier.withColumnRenamed("_probe_id", "change_id"), "change_id")
           .join(totals, "vehicle_id", "left")
           .withColumn("prior_total", (F.coalesce("stored", F.lit(0)) + F.col("batch_prior"))
                       .cast("decimal(20,2)")))
    return out.select("change_id", "batch_id", "seq", "vehicle_id", "prior_total",
                      over_limit("prior_total", active_threshold(limits)).alias("rejected"))


def limit_gate_updates_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return limit_gate_updates(t.maintenance, t.maintenance_changes, t.business_limits)


LIMIT_GATE_UPDATES_SQL = f"""
WITH {DISTINCT_FACTS},
c AS (SELECT DISTINCT * FROM maintenance_changes),
st AS (SELECT vehicle_id, SUM(cost) AS tot FROM maintenance_d GROUP BY 1),
u AS (SELECT * FROM c WHERE upper(trim(op)) = 'UPDATE' AND vehicle_id IS NOT NULL),
mv AS (SELECT u.batch_id, u.seq, u.vehicle_id AS new_v, u.cost AS new_c,
         CASE WHEN lag(u.seq) OVER w IS NULL THEN m.vehicle_id ELSE lag(u.vehicle_id) OVER w END AS old_v,
         CASE WHEN lag(u.seq) OVER w IS NULL THEN m.cost ELSE lag(u.cost) OVER w END AS old_c
       FROM u JOIN maintenance_d m ON m.maintenance_id = u.maintenance_id
       WINDOW w AS (PARTITION BY u.batch_id, u.maintenance_id ORDER BY u.seq)),
d AS (SELECT batch_id, seq, new_v AS v, new_c AS delta FROM mv
      UNION ALL SELECT batch_id, seq, old_v, -old_c FROM mv),
p AS (SELECT u.change_id, u.batch_id, u.seq, u.vehicle_id,
        CAST(COALESCE(st.tot, 0) + COALESCE((SELECT SUM(d.delta) FROM d WHERE d.batch_id = u.batch_id
          AND d.v = u.vehicle_id AND d.seq < u.seq), 0) AS DECIMAL(20,2)) AS prior_total
      FROM u LEFT JOIN st ON st.vehicle_id = u.vehicle_id)
SELECT *, COALESCE(prior_total > {ACTIVE_THRESHOLD}, false) AS rejected FROM p
"""


# --- assign_service_keys ----------------------------------------------------------

def assign_service_keys(maintenance: DataFrame, changes: DataFrame) -> DataFrame:
    """Next serial maintenance keys for inserts, in (batch, seq, change) order."""
    inserts = changes_with_op(changes, "INSERT").select("change_id", "batch_id", "seq")
    start = maintenance.agg(F.max("maintenance_id")).scalar()
    numbered = dense_number(inserts, ["batch_id", "seq", "change_id"], out="maintenance_id", start=start)
    return numbered.select("change_id", "maintenance_id")


def assign_service_keys_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return assign_service_keys(t.raw("maintenance"), t.maintenance_changes)


ASSIGN_SERVICE_KEYS_SQL = """
SELECT change_id, (SELECT MAX(maintenance_id) FROM maintenance)
  + row_number() OVER (ORDER BY batch_id, seq, change_id) AS maintenance_id
FROM (SELECT DISTINCT * FROM maintenance_changes) WHERE upper(trim(op)) = 'INSERT'
"""


# --- purge_retired_vehicles -------------------------------------------------------------

def purge_plan(vehicles: DataFrame, shipments: DataFrame, maintenance: DataFrame) -> DataFrame:
    """(vehicle_id, deleted, blocking_shipments, services_removed) per retired vehicle."""
    retired = vehicles.where(N.vehicle_status("status") == "Retired").select("vehicle_id")
    blocking = (shipments.groupBy("vehicle_id").agg(F.count_distinct("shipment_id").alias("b"))
                .join(retired, "vehicle_id", "left_semi"))
    services = (maintenance.groupBy("vehicle_id").agg(F.count_distinct("maintenance_id").alias("s"))
                .join(retired, "vehicle_id", "left_semi"))
    plan = retired.join(blocking, "vehicle_id", "left").join(services, "vehicle_id", "left")
    deleted = F.coalesce("b", F.lit(0)) == 0
    return plan.select("vehicle_id", deleted.alias("deleted"),
                       F.coalesce("b", F.lit(0)).cast("bigint").alias("blocking_shipments"),
                       F.when(deleted, F.coalesce("s", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
                       .alias("services_removed"))


def purge_retired_vehicles(vehicles: DataFrame, shipments: DataFrame, maintenance: DataFrame,
                           path: str) -> DataFrame:
    """Write vehicles without the deletable retired ones and services without
    theirs (cascade) under ``path``; return the per-candidate plan."""
    plan = purge_plan(vehicles, shipments, maintenance).checkpoint(eager=True)
    doomed = plan.where("deleted").select("vehicle_id")
    kept_vehicles, kept_services = cascade_delete(vehicles, maintenance, doomed, "vehicle_id")
    kept_vehicles.write.mode("errorifexists").parquet(f"{path}/vehicles")
    kept_services.write.mode("errorifexists").parquet(f"{path}/maintenance")
    return plan


def purge_retired_vehicles_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return purge_retired_vehicles(t.vehicles, t.shipments, t.maintenance, work_path(spark, "purge"))


PURGE_RETIRED_VEHICLES_SQL = f"""
WITH {DISTINCT_FACTS},
r AS (SELECT vehicle_id FROM vehicles WHERE {vehicle_status_case('status')} = 'Retired'),
b AS (SELECT vehicle_id, COUNT(DISTINCT shipment_id) AS b FROM shipments_d GROUP BY 1),
s AS (SELECT vehicle_id, COUNT(DISTINCT maintenance_id) AS s FROM maintenance_d GROUP BY 1)
SELECT r.vehicle_id, COALESCE(b.b, 0) = 0 AS deleted, COALESCE(b.b, 0) AS blocking_shipments,
  CASE WHEN COALESCE(b.b, 0) = 0 THEN COALESCE(s.s, 0) ELSE 0 END AS services_removed
FROM r LEFT JOIN b ON b.vehicle_id = r.vehicle_id LEFT JOIN s ON s.vehicle_id = r.vehicle_id
"""


# --- audit_total_rise ----------------------------------------------------------------

def audit_total_rise(vehicles: DataFrame, maintenance: DataFrame, snapshot: str, audit_table: str,
                     vehicle_ids: DataFrame | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
                     factor: str = "1.1") -> DataFrame:
    """Raise chosen vehicles' totals by ``factor``; write the raised vehicles to
    the new folder ``snapshot`` and append one audit row (before, after, when,
    which) per vehicle to ``audit_table``, which grows from run to run."""
    totals = recompute_vehicle_totals(vehicles, maintenance)
    chosen = totals if vehicle_ids is None else totals.join(
        vehicle_ids.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
    audit = chosen.select(
        F.col("total_maintenance_cost").alias("bef_total"),
        F.round(F.col("total_maintenance_cost") * F.lit(Decimal(factor)), 2).cast("decimal(20,2)")
        .alias("aft_total"),
        ntz_literal(as_of).alias("changed_at"),
        F.col("vehicle_id").cast("string").alias("key_col"),
        "vehicle_id")
    audit = audit.checkpoint(eager=True)
    raised = (vehicles.join(audit.select("vehicle_id", "aft_total"), "vehicle_id", "left")
              .join(totals, "vehicle_id", "left")
              .withColumn("total_maintenance_cost",
                          F.coalesce("aft_total", "total_maintenance_cost").cast("decimal(20,2)"))
              .drop("aft_total"))
    raised.write.mode("errorifexists").parquet(snapshot)
    audit.drop("vehicle_id").write.mode("append").parquet(audit_table)
    return audit.drop("vehicle_id")


def audit_total_rise_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return audit_total_rise(t.vehicles, t.maintenance, work_path(spark, "audit"),
                            f"{checkpoint_root(spark)}/convoy/vehicle_audit")


AUDIT_TOTAL_RISE_SQL = f"""
WITH {DISTINCT_FACTS},
cst AS (SELECT vehicle_id, SUM(cost) AS cost FROM maintenance_d GROUP BY 1),
t AS (SELECT v.vehicle_id, CAST(COALESCE(cst.cost, 0) AS DECIMAL(20,2)) AS tot
      FROM vehicles v LEFT JOIN cst ON cst.vehicle_id = v.vehicle_id)
SELECT tot AS bef_total, CAST(ROUND(tot * 1.1, 2) AS DECIMAL(20,2)) AS aft_total,
  TIMESTAMP '2026-01-01 00:00:00' AS changed_at, CAST(vehicle_id AS VARCHAR) AS key_col FROM t
"""


# --- half_written_pairs ---------------------------------------------------------------

def half_written_pairs(shipments: DataFrame, payments: DataFrame) -> DataFrame:
    """Shipments without a payment and payments without a shipment."""
    trips = shipments.select("shipment_id").distinct()
    paid = payments.select("shipment_id", "payment_id")
    unpaid = (trips.join(paid.select("shipment_id"), "shipment_id", "left_anti")
              .select("shipment_id", F.lit(None).cast("long").alias("payment_id"),
                      F.lit("shipment_only").alias("problem")))
    orphan = (paid.join(trips, "shipment_id", "left_anti")
              .select("shipment_id", "payment_id", F.lit("payment_only").alias("problem")))
    return unpaid.unionByName(orphan)


def half_written_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return half_written_pairs(t.shipments, t.payments)


HALF_WRITTEN_PAIRS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT DISTINCT s.shipment_id, CAST(NULL AS BIGINT) AS payment_id, 'shipment_only' AS problem FROM shipments_d s
WHERE NOT EXISTS (SELECT 1 FROM payments_d p WHERE p.shipment_id = s.shipment_id)
UNION ALL
SELECT p.shipment_id, p.payment_id, 'payment_only' FROM payments_d p
WHERE NOT EXISTS (SELECT 1 FROM shipments_d s WHERE s.shipment_id = p.shipment_id)
"""
