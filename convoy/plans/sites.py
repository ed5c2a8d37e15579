"""Tables held at two sites: status fragments, whole-table placement, reconciliation.

Shipments are split by status into fragment A (Pending, Cancelled) and
fragment B (In Transit, Delivered); B plays the remote site, which numbers
its own keys. Whole tables are also placed at an operations site and a
support site, each its own catalog namespace, with a cross-site check that
services name a vehicle held at the operations site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convoy.functions import normalize as N
from convoy.functions.scalars import key_checksum
from convoy.operators.dedupe import drop_exact_copies
from convoy.operators.fragments import (count_and_checksum, label_fragments, read_fragment,
                                        union_all, write_fragments)
from convoy.operators.keys import dense_number
from convoy.plans.sql_fragments import DISTINCT_FACTS, status_case
from convoy.session import work_path
from convoy.sources.catalog import named_view
from convoy.sources.tables import CORE_TABLES, SCHEMAS, FleetTables

LOCAL_STATUSES = ("Pending", "Cancelled")
REMOTE_STATUSES = ("In Transit", "Delivered")
FRAGMENT_RULES = {"A": LOCAL_STATUSES, "B": REMOTE_STATUSES}
FRAGMENT_UNION_VIEW = "recombined_shipments"
SHIPMENT_COLUMNS = ["shipment_id", "vehicle_id", "driver_id", "route_id", "start_date",
                    "end_date", "status"]


def _canonical(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("status", N.shipment_status("status"))


# --- shipments_by_status ------------------------------------------------------

def shipments_by_status(shipments: DataFrame) -> DataFrame:
    """Counts per status over the recombined fragments A and B."""
    labelled = label_fragments(_canonical(shipments), F.col("status"), FRAGMENT_RULES)
    recombined = labelled.where(F.col("fragment") != "rejected")
    return (recombined.groupBy("status").agg(F.count(F.lit(1)).alias("total_shipments"))
            .orderBy("status"))


def shipments_by_status_job(spark: SparkSession, base: str) -> DataFrame:
    return shipments_by_status(FleetTables(spark, base).shipments)


SHIPMENTS_BY_STATUS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT {status_case('status')} AS status, COUNT(*) AS total_shipments FROM shipments_d
WHERE {status_case('status')} IS NOT NULL GROUP BY 1 ORDER BY 1
"""


# --- remote_shipments_by_status -------------------------------------------------

def remote_shipments_by_status(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """In Transit and Delivered shipments whose vehicle is known locally, per status."""
    remote = _canonical(shipments).where(F.col("status").isin(*REMOTE_STATUSES))
    # Pre-count per (vehicle, status) so a hot vehicle is one row per task
    # before the semi join against the local vehicles.
    per = remote.groupBy("vehicle_id", "status").agg(F.count(F.lit(1)).alias("n"))
    known = per.join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")
    return known.groupBy("status").agg(F.sum("n").cast("bigint").alias("shipment_count"))


def remote_shipments_by_status_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return remote_shipments_by_status(t.shipments, t.vehicles)


REMOTE_SHIPMENTS_BY_STATUS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT {status_case('s.status')} AS status, COUNT(*) AS shipment_count
FROM shipments_d s WHERE {status_case('s.status')} IN ('In Transit', 'Delivered')
  AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = s.vehicle_id)
GROUP BY 1
"""


# --- fragment_shipments_by_status ---------------------------------------------------

def fragment_shipments_by_status(spark: SparkSession, shipments: DataFrame, path: str) -> DataFrame:
    """Write fragments A and B (and the rejected rows aside) under ``path``,
    recombine A and B with a keep-all union that later queries read as the
    view ``FRAGMENT_UNION_VIEW``, and report counts and checksums for A, B,
    rejected and the union. Exact copies of a row count once.
    """
    labelled = label_fragments(_canonical(drop_exact_copies(shipments)), F.col("status"), FRAGMENT_RULES)
    write_fragments(labelled.select(*SHIPMENT_COLUMNS, "fragment"), path)
    frag_a = read_fragment(spark, path, "A")
    frag_b = read_fragment(spark, path, "B")
    rejected = read_fragment(spark, path, "rejected")
    recombined = named_view(union_all(frag_a, frag_b), FRAGMENT_UNION_VIEW)
    stats = union_all(
        count_and_checksum(frag_a, "shipment_id").withColumn("fragment", F.lit("A")),
        count_and_checksum(frag_b, "shipment_id").withColumn("fragment", F.lit("B")),
        count_and_checksum(rejected, "shipment_id").withColumn("fragment", F.lit("rejected")),
        count_and_checksum(recombined, "shipment_id").withColumn("fragment", F.lit("union")))
    return stats.select("fragment", "row_count", "checksum")


def fragment_shipments_by_status_job(spark: SparkSession, base: str) -> DataFrame:
    return fragment_shipments_by_status(spark, FleetTables(spark, base).raw("shipments"),
                                        work_path(spark, "shipment_fragments"))


FRAGMENT_SHIPMENTS_BY_STATUS_SQL = f"""
WITH {DISTINCT_FACTS},
l AS (SELECT shipment_id, CASE WHEN st IN ('Pending', 'Cancelled') THEN 'A'
        WHEN st IN ('In Transit', 'Delivered') THEN 'B' ELSE 'rejected' END AS fragment
      FROM (SELECT shipment_id, {status_case('status')} AS st FROM shipments_d)),
f AS (SELECT * FROM (VALUES ('A'), ('B'), ('rejected')) t(fragment))
SELECT f.fragment, COUNT(l.shipment_id) AS row_count, CAST(SUM(l.shipment_id % 97) AS BIGINT) AS checksum
FROM f LEFT JOIN l ON l.fragment = f.fragment GROUP BY f.fragment
UNION ALL
SELECT 'union', COUNT(*), CAST(SUM(shipment_id % 97) AS BIGINT) FROM l WHERE fragment IN ('A', 'B')
"""


# --- remote_fragment_union -----------------------------------------------------------

REMOTE_FRAGMENT_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.LongType(), False),
    T.StructField("vehicle_id", T.LongType(), True),
    T.StructField("driver_id", T.LongType(), True),
    T.StructField("route_id", T.LongType(), True),
    T.StructField("start_date", T.TimestampNTZType(), True),
    T.StructField("end_date", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
])


def publish_remote_fragment(shipments: DataFrame, path: str) -> None:
    """The remote site's fragment as it stores it: its own keys 1, 2, ...
    in shipment order (a serial key), written where the local site reads it."""
    remote = _canonical(shipments).where(F.col("status").isin(*REMOTE_STATUSES))
    renumbered = dense_number(remote, ["shipment_id"], out="_new_id")
    (renumbered.withColumn("shipment_id", F.col("_new_id")).select(*SHIPMENT_COLUMNS)
     .write.mode("errorifexists").parquet(path))


def remote_fragment_union(spark: SparkSession, shipments: DataFrame, remote_path: str) -> DataFrame:
    """Local fragment plus the remote fragment read with a declared schema."""
    local = (_canonical(shipments).where(F.col("status").isin(*LOCAL_STATUSES))
             .select(*SHIPMENT_COLUMNS).withColumn("fragment", F.lit("local")))
    remote = (spark.read.schema(REMOTE_FRAGMENT_SCHEMA).parquet(remote_path)
              .withColumn("fragment", F.lit("remote")))
    return union_all(local, remote).select("fragment", *SHIPMENT_COLUMNS)


def remote_fragment_union_job(spark: SparkSession, base: str) -> DataFrame:
    shipments = FleetTables(spark, base).shipments
    path = work_path(spark, "remote_fragment")
    publish_remote_fragment(shipments, path)
    return remote_fragment_union(spark, shipments, path)


REMOTE_FRAGMENT_UNION_SQL = f"""
WITH {DISTINCT_FACTS},
n AS (SELECT *, {status_case('status')} AS st FROM shipments_d)
SELECT 'local' AS fragment, shipment_id, vehicle_id, driver_id, route_id, start_date, end_date, st AS status
FROM n WHERE st IN ('Pending', 'Cancelled')
UNION ALL
SELECT 'remote', row_number() OVER (ORDER BY shipment_id), vehicle_id, driver_id, route_id,
  start_date, end_date, st FROM n WHERE st IN ('In Transit', 'Delivered')
"""


# --- place_tables_by_site ---------------------------------------------------------------

SITE_TABLES = {
    "operations": ("vehicles", "drivers", "routes", "shipments"),
    "support": ("maintenance", "payments"),
}


def _create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def place_tables_by_site(spark: SparkSession, tables: dict[str, DataFrame],
                         namespaces: dict[str, str], root: str) -> DataFrame:
    """Write each core table whole into its site's namespace. Services whose
    vehicle is null or not held at the operations site are rejected into
    ``maintenance_rejected`` at the support site.

    ``namespaces`` maps site -> catalog namespace; ``root`` is the folder the
    namespaces live in. Returns (site, table_name, rows_written) read back
    from the written tables.
    """
    for site, names in SITE_TABLES.items():
        _create_namespace(spark, namespaces[site], f"{root}/{site}")
    ops_ns, sup_ns = namespaces["operations"], namespaces["support"]
    for name in SITE_TABLES["operations"]:
        drop_exact_copies(tables[name]).write.mode("errorifexists").saveAsTable(f"`{ops_ns}`.{name}")
    drop_exact_copies(tables["payments"]).write.mode("errorifexists").saveAsTable(f"`{sup_ns}`.payments")
    # Cross-site rule: a service must name a vehicle held at the other site.
    placed_vehicles = spark.table(f"`{ops_ns}`.vehicles").select("vehicle_id")
    services = drop_exact_copies(tables["maintenance"])
    accepted = services.join(placed_vehicles, "vehicle_id", "left_semi")
    rejected = services.join(placed_vehicles, "vehicle_id", "left_anti")
    accepted.select(*tables["maintenance"].columns).write.mode("errorifexists") \
        .saveAsTable(f"`{sup_ns}`.maintenance")
    rejected.select(*tables["maintenance"].columns).write.mode("errorifexists") \
        .saveAsTable(f"`{sup_ns}`.maintenance_rejected")
    counts = []
    for site, names in SITE_TABLES.items():
        extra = ("maintenance_rejected",) if site == "support" else ()
        for name in names + extra:
            counts.append(spark.table(f"`{namespaces[site]}`.{name}")
                          .agg(F.count(F.lit(1)).alias("rows_written"))
                          .select(F.lit(site).alias("site"), F.lit(name).alias("table_name"),
                                  "rows_written"))
    return union_all(*counts)


def _run_namespaces(path: str) -> dict[str, str]:
    run = path.rsplit("/", 1)[-1][:12]
    return {site: f"{site}_{run}" for site in SITE_TABLES}


def place_tables_by_site_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    root = work_path(spark, "sites")
    return place_tables_by_site(spark, {n: t.raw(n) for n in CORE_TABLES}, _run_namespaces(root), root)


PLACE_TABLES_BY_SITE_SQL = """
WITH m AS (SELECT DISTINCT * FROM maintenance)
SELECT 'operations' AS site, 'vehicles' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM vehicles)) AS rows_written
UNION ALL SELECT 'operations', 'drivers', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM drivers))
UNION ALL SELECT 'operations', 'routes', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM routes))
UNION ALL SELECT 'operations', 'shipments', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shipments))
UNION ALL SELECT 'support', 'payments', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments))
UNION ALL SELECT 'support', 'maintenance',
  (SELECT COUNT(*) FROM m WHERE EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = m.vehicle_id))
UNION ALL SELECT 'support', 'maintenance_rejected',
  (SELECT COUNT(*) FROM m WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = m.vehicle_id))
"""


# --- reconcile_site_tables -----------------------------------------------------------

def reconcile_site_tables(spark: SparkSession, sources: dict[str, DataFrame],
                          namespaces: dict[str, str]) -> DataFrame:
    """Compare each placed table with its source by row count and checksum."""
    rows = []
    for site, names in SITE_TABLES.items():
        for name in names:
            key = SCHEMAS[name].fieldNames()[0]
            src = drop_exact_copies(sources[name]).groupBy(F.lit(name).alias("table_name")).agg(
                F.count(F.lit(1)).alias("source_rows"), key_checksum(key).alias("source_checksum"))
            placed = spark.table(f"`{namespaces[site]}`.{name}").agg(
                F.count(F.lit(1)).alias("placed_rows"), key_checksum(key).alias("placed_checksum"))
            placed = placed.withColumn("table_name", F.lit(name))
            # Both sides are one row; an empty source still yields its row.
            rows.append(placed.join(src, "table_name", "left")
                        .select("table_name", F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                                "placed_rows", "source_checksum", "placed_checksum"))
    out = union_all(*rows)
    same = ((F.col("source_rows") == F.col("placed_rows"))
            & F.col("source_checksum").eqNullSafe(F.col("placed_checksum")))
    return out.withColumn("matches", same)


def reconcile_site_tables_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    root = work_path(spark, "sites")
    sources = {n: t.raw(n) for n in CORE_TABLES}
    namespaces = _run_namespaces(root)
    place_tables_by_site(spark, sources, namespaces, root)
    return reconcile_site_tables(spark, sources, namespaces)


def _reconcile_sql() -> str:
    parts = []
    for name in CORE_TABLES:
        key = SCHEMAS[name].fieldNames()[0]
        placed = (f"(SELECT * FROM {name}_d WHERE EXISTS (SELECT 1 FROM vehicles v "
                  f"WHERE v.vehicle_id = {name}_d.vehicle_id))" if name == "maintenance" else f"{name}_d")
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}_d) AS source_rows, "
            f"(SELECT COUNT(*) FROM {placed}) AS placed_rows, "
            f"(SELECT CAST(SUM({key} % 97) AS BIGINT) FROM {name}_d) AS source_checksum, "
            f"(SELECT CAST(SUM({key} % 97) AS BIGINT) FROM {placed}) AS placed_checksum")
    ctes = ", ".join(f"{n}_d AS (SELECT DISTINCT * FROM {n})" for n in CORE_TABLES)
    body = " UNION ALL ".join(parts)
    return (f"WITH {ctes}, r AS ({body}) SELECT *, (source_rows = placed_rows AND "
            f"source_checksum IS NOT DISTINCT FROM placed_checksum) AS matches FROM r")


RECONCILE_SITE_TABLES_SQL = _reconcile_sql()
