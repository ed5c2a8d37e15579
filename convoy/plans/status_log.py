"""Batch reports over the two-site shipment status log.

Both sites (ops, support) report status changes for the same trips. Sites
are trimmed and lower-cased; statuses are put into list spelling. The
reductions here are per shipment and use ``max(struct(...))``-style
aggregates, which combine partially on each task, so a shipment with a
flood of events is pre-reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.operators.sequence import carried_before
from convoy.sources.tables import FleetTables
from convoy.plans.sql_fragments import status_case


def normalized_log(log: DataFrame, keep_unlisted: bool = False) -> DataFrame:
    """The log with sites trimmed and lower-cased and statuses in list spelling."""
    status = N.shipment_status_or_trimmed("status") if keep_unlisted else N.shipment_status("status")
    return log.withColumn("site", N.site_trimmed("site")).withColumn("status", status)


# --- conflicting_site_updates --------------------------------------------------

def conflicting_site_updates(log: DataFrame) -> DataFrame:
    """Shipments changed at both sites, and the status that wins by latest
    change time (ties to the larger log id)."""
    latest = F.max(F.struct("changed_at", "log_id", "status", "site"))
    per = (normalized_log(log).groupBy("shipment_id")
           .agg(F.count(F.lit(1)).alias("update_count"), latest.alias("_last"),
                F.max(F.col("site") == "ops").alias("_ops"),
                F.max(F.col("site") == "support").alias("_support")))
    return (per.where(F.col("_ops") & F.col("_support"))
            .select("shipment_id", "update_count", F.col("_last.status").alias("final_status"),
                    F.col("_last.site").alias("final_site"),
                    F.col("_last.changed_at").alias("final_changed_at")))


def conflicting_site_updates_job(spark: SparkSession, base: str) -> DataFrame:
    return conflicting_site_updates(FleetTables(spark, base).shipment_status_log)


CONFLICTING_SITE_UPDATES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM shipment_status_log),
n AS (SELECT log_id, shipment_id, lower(trim(site)) AS site, {status_case('status')} AS status, changed_at FROM l),
r AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at DESC, log_id DESC) AS rn,
        COUNT(*) OVER (PARTITION BY shipment_id) AS cnt,
        bool_or(site = 'ops') OVER (PARTITION BY shipment_id) AS has_ops,
        bool_or(site = 'support') OVER (PARTITION BY shipment_id) AS has_sup FROM n)
SELECT shipment_id, cnt AS update_count, status AS final_status, site AS final_site,
  changed_at AS final_changed_at FROM r WHERE rn = 1 AND has_ops AND has_sup
"""


# --- status_history_per_shipment -------------------------------------------------

def status_history_per_shipment(log: DataFrame) -> DataFrame:
    """Each shipment's reported statuses in change order."""
    events = F.sort_array(F.collect_list(F.struct("changed_at", "log_id", "status")))
    per = (normalized_log(log, keep_unlisted=True).groupBy("shipment_id")
           .agg(events.alias("_events"), F.min("changed_at").alias("first_changed_at"),
                F.max("changed_at").alias("last_changed_at")))
    return per.select("shipment_id", F.transform("_events", lambda e: e["status"]).alias("statuses"),
                      "first_changed_at", "last_changed_at")


def status_history_per_shipment_job(spark: SparkSession, base: str) -> DataFrame:
    return status_history_per_shipment(FleetTables(spark, base).shipment_status_log)


STATUS_HISTORY_PER_SHIPMENT_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM shipment_status_log)
SELECT shipment_id,
  list(COALESCE({status_case('status')}, trim(status)) ORDER BY changed_at, log_id) AS statuses,
  MIN(changed_at) AS first_changed_at, MAX(changed_at) AS last_changed_at
FROM l GROUP BY shipment_id
"""


# --- shipment_status_periods -----------------------------------------------------

def shipment_status_periods(log: DataFrame) -> DataFrame:
    """Which status each shipment had from when to when, by the reports of both sites.

    Neighbouring reports of the same status are one period. The status before
    and the next period are carried from month to month, so a shipment with a
    flood of reports is not sorted in one task.
    """
    rows = (normalized_log(log).where("status is not null").groupBy("shipment_id", "changed_at")
            .agg(F.max(F.struct("log_id", "status"))["status"].alias("status")))
    month = F.trunc("changed_at", "month")
    starts = (carried_before(rows, ["shipment_id"], "changed_at", month, lasts={"before": "status"})
              .where("before is null or before <> status"))
    return (carried_before(starts, ["shipment_id"], "changed_at", month, lasts={"valid_to": "changed_at"}, descending=True)
            .select("shipment_id", F.col("changed_at").alias("valid_from"), "valid_to", "status"))


def shipment_status_periods_job(spark: SparkSession, base: str) -> DataFrame:
    return shipment_status_periods(FleetTables(spark, base).shipment_status_log)


SHIPMENT_STATUS_PERIODS_SQL = f"""
WITH l AS (SELECT DISTINCT shipment_id, log_id, changed_at, {status_case('status')} AS status FROM shipment_status_log),
u AS (SELECT * FROM l WHERE status IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY shipment_id, changed_at ORDER BY log_id DESC) = 1),
p AS (SELECT * FROM u QUALIFY status IS DISTINCT FROM LAG(status) OVER (PARTITION BY shipment_id ORDER BY changed_at))
SELECT shipment_id, changed_at AS valid_from,
  LEAD(changed_at) OVER (PARTITION BY shipment_id ORDER BY changed_at) AS valid_to, status FROM p
"""
