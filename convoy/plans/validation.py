"""Fleet rules: finding violations, duplicate keys, orphans, and loading clean tables.

The rules are those the fleet schema declares: required columns, coded
values from fixed lists, numeric ranges, string length limits, unique keys
(primary key, plate, licence, one payment per shipment) and foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convoy.functions import normalize as N
from convoy.operators.dedupe import drop_exact_copies
from convoy.operators.fragments import union_all
from convoy.operators.integrity import (TableRules, broken_rules, duplicate_values, flag_duplicates,
                                        flag_missing_parent, orphans, row_rules)
from convoy.session import work_path
from convoy.sources.tables import CORE_TABLES, SCHEMAS, FleetTables

# Declared rules of the six core tables.
FLEET_RULES: dict[str, TableRules] = {
    "vehicles": TableRules(
        required=("vehicle_id", "model", "plate_no", "type", "status", "capacity"),
        domains={"status": N.VEHICLE_STATUSES},
        ranges={"capacity": "capacity > 0"},
        lengths={"model": 100, "plate_no": 20, "type": 50, "status": 20},
        unique=("vehicle_id", "plate_no")),
    "drivers": TableRules(
        required=("driver_id", "full_name", "license_no", "experience_years"),
        ranges={"experience_years": "experience_years >= 0"},
        lengths={"full_name": 100, "license_no": 50, "contact": 50},
        unique=("driver_id", "license_no")),
    "routes": TableRules(
        required=("route_id", "start_location", "end_location", "distance_km", "type"),
        domains={"type": N.ROUTE_TYPES},
        ranges={"distance_km": "distance_km > 0"},
        lengths={"start_location": 100, "end_location": 100, "type": 50},
        unique=("route_id",)),
    "shipments": TableRules(
        required=("shipment_id", "vehicle_id", "driver_id", "route_id", "status"),
        domains={"status": N.SHIPMENT_STATUSES},
        lengths={"status": 20},
        unique=("shipment_id",),
        references={"vehicle_id": "vehicles", "driver_id": "drivers", "route_id": "routes"}),
    "payments": TableRules(
        required=("payment_id", "shipment_id", "amount", "method", "payment_date"),
        domains={"method": N.PAYMENT_METHODS},
        ranges={"amount": "amount >= 0"},
        lengths={"method": 50},
        unique=("payment_id", "shipment_id"),
        references={"shipment_id": "shipments"}),
    "maintenance": TableRules(
        required=("maintenance_id", "vehicle_id", "maintenance_date", "cost"),
        ranges={"cost": "cost >= 0"},
        unique=("maintenance_id",),
        references={"vehicle_id": "vehicles"}),
}


def _key(name: str) -> str:
    return SCHEMAS[name].fieldNames()[0]


def _row_key(name: str):
    return F.coalesce(F.col(_key(name)).cast("string"), F.lit("null"))


# --- fleet_constraint_violations ----------------------------------------------------

def constraint_violations(name: str, df: DataFrame, rules: TableRules) -> DataFrame:
    """(table_name, row_key, rule) for one table, rules taken literally."""
    per_row = (df.select(_row_key(name).alias("row_key"),
                         F.explode(broken_rules(row_rules(rules))).alias("rule")))
    parts = [per_row]
    for col in rules.unique:
        dups = duplicate_values(df, col)
        hit = df.join(dups, col, "left_semi") if col != _key(name) else dups
        parts.append(hit.select(_row_key(name).alias("row_key"), F.lit(f"unique:{col}").alias("rule")))
    return union_all(*parts).select(F.lit(name).alias("table_name"), "row_key", "rule")


def fleet_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table, row key, rule) broken in the six core tables, rules taken literally."""
    parts = [constraint_violations(n, tables[n], FLEET_RULES[n]) for n in CORE_TABLES]
    return union_all(*parts).distinct()


def fleet_constraint_violations_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return fleet_constraint_violations({n: t.raw(n) for n in CORE_TABLES})


def _violations_sql() -> str:
    parts = []
    for name in CORE_TABLES:
        rules = FLEET_RULES[name]
        key = f"COALESCE(CAST({_key(name)} AS VARCHAR), 'null')"
        conds = [(f"not_null:{c}", f"{c} IS NULL") for c in rules.required]
        conds += [(f"domain:{c}", f"{c} NOT IN ({', '.join(repr(v) for v in vals)})")
                  for c, vals in rules.domains.items()]
        conds += [(f"range:{c}", f"NOT ({cond})") for c, cond in rules.ranges.items()]
        conds += [(f"length:{c}", f"length({c}) > {n}") for c, n in rules.lengths.items()]
        for rule, cond in conds:
            parts.append(f"SELECT '{name}' AS table_name, {key} AS row_key, '{rule}' AS rule "
                         f"FROM {name} WHERE COALESCE({cond}, false)")
        for col in rules.unique:
            parts.append(f"SELECT '{name}', {key}, 'unique:{col}' FROM {name} WHERE {col} IN "
                         f"(SELECT {col} FROM {name} WHERE {col} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)")
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL ".join(parts) + ")"


FLEET_CONSTRAINT_VIOLATIONS_SQL = _violations_sql()


# --- duplicate_keys ---------------------------------------------------------------------

DUPLICATE_KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "vehicles": ("vehicle_id", "plate_no"),
    "drivers": ("driver_id", "license_no"),
    "routes": ("route_id",),
    "shipments": ("shipment_id",),
    "payments": ("payment_id", "shipment_id"),
    "maintenance": ("maintenance_id",),
    "maintenance_changes": ("change_id",),
    "shipment_status_log": ("log_id",),
    "dispatch_requests": ("request_id",),
    "business_limits": ("rule_key",),
}


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values on more than one row, and how many distinct rows they have
    (1 means the repeats are harmless exact copies)."""
    parts = []
    for name, columns in DUPLICATE_KEY_COLUMNS.items():
        df = tables[name]
        whole_row = F.struct(*[F.col(c) for c in df.columns])
        for col in columns:
            # Whole rows are compared only for keys that repeat, which are few.
            repeated = (df.where(F.col(col).isNotNull()).groupBy(col)
                        .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))
            per = (df.select(col, whole_row.alias("whole_row")).join(repeated, col).groupBy(col, "row_count")
                   .agg(F.count_distinct("whole_row").alias("distinct_rows")))
            parts.append(per.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                                    F.col(col).cast("string").alias("key_value"), "row_count",
                                    "distinct_rows"))
    return union_all(*parts)


def duplicate_keys_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return duplicate_keys({n: t.raw(n) for n in DUPLICATE_KEY_COLUMNS})


def _duplicate_keys_sql() -> str:
    parts = []
    for name, columns in DUPLICATE_KEY_COLUMNS.items():
        for col in columns:
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, CAST(a.k AS VARCHAR) AS key_value, "
                f"a.rc AS row_count, b.dr AS distinct_rows FROM "
                f"(SELECT {col} AS k, COUNT(*) AS rc FROM {name} WHERE {col} IS NOT NULL GROUP BY 1 "
                f"HAVING COUNT(*) > 1) a JOIN (SELECT {col} AS k, COUNT(*) AS dr FROM "
                f"(SELECT DISTINCT * FROM {name}) GROUP BY 1) b ON a.k = b.k")
    return "\nUNION ALL ".join(parts)


DUPLICATE_KEYS_SQL = _duplicate_keys_sql()


# --- orphan_references --------------------------------------------------------------------

FOREIGN_KEYS = (("shipments", "vehicle_id", "vehicles"), ("shipments", "driver_id", "drivers"),
                ("shipments", "route_id", "routes"), ("payments", "shipment_id", "shipments"),
                ("maintenance", "vehicle_id", "vehicles"))


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null foreign key names no parent, for every fleet foreign key."""
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        hit = orphans(tables[child], col, tables[parent].select(_key(parent)))
        parts.append(hit.select(F.lit(child).alias("child_table"), F.col(_key(child)).alias("child_key"),
                                F.lit(col).alias("fk_column"), F.col(col).alias("fk_value")))
    return union_all(*parts).distinct()


def orphan_references_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return orphan_references({n: t.raw(n) for n in CORE_TABLES})


ORPHAN_REFERENCES_SQL = "SELECT DISTINCT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{child}' AS child_table, c.{_key(child)} AS child_key, '{col}' AS fk_column, c.{col} AS fk_value "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{_key(parent)} = c.{col})"
    for child, col, parent in FOREIGN_KEYS) + ")"


# --- load_fleet_tables ----------------------------------------------------------------------

CANONICAL_CODES = {
    ("vehicles", "status"): N.vehicle_status,
    ("routes", "type"): N.route_type,
    ("shipments", "status"): N.shipment_status,
    ("payments", "method"): N.payment_method,
}

# Typed clean layouts: the fleet rules make these columns NOT NULL.
OPTIONAL_COLUMNS = {"contact", "description", "start_date", "end_date"}


def clean_schema(name: str) -> T.StructType:
    """The typed layout of a loaded table: required columns are not nullable."""
    return T.StructType([T.StructField(f.name, f.dataType, f.name in OPTIONAL_COLUMNS)
                         for f in SCHEMAS[name].fields])


def _prepare(name: str, raw: DataFrame) -> DataFrame:
    """Trim text and put coded values into list spelling; those off the list stay
    as sent and are flagged for the domain rule."""
    out = raw
    for f in SCHEMAS[name].fields:
        if isinstance(f.dataType, T.StringType):
            out = out.withColumn(f.name, F.trim(F.col(f.name)))
    for (table, col), canon in CANONICAL_CODES.items():
        if table == name:
            out = (out.withColumn(f"_off:{col}", F.col(col).isNotNull() & canon(col).isNull())
                   .withColumn(col, F.coalesce(canon(col), F.col(col))))
    return out


def validate_table(name: str, rows: DataFrame, loaded_parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``rules``: every rule the (copy-free, trimmed) row breaks."""
    rules = FLEET_RULES[name]
    checks = row_rules(TableRules(required=rules.required, ranges=rules.ranges, lengths=rules.lengths))
    checks += [(f"domain:{c}", F.col(f"_off:{c}")) for c in rules.domains]
    flagged = rows
    for col in rules.unique:
        flagged = flag_duplicates(flagged, col, f"_dup:{col}")
        checks.append((f"unique:{col}", F.col(f"_dup:{col}")))
    for col, parent in rules.references.items():
        flagged = flag_missing_parent(flagged, col, loaded_parents[parent].select(_key(parent)),
                                      f"_fk:{col}")
        checks.append((f"fk:{col}", F.col(f"_fk:{col}")))
    out = flagged.withColumn("rules", broken_rules(checks))
    return out.select(*SCHEMAS[name].fieldNames(), "rules")


def loaded_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The accepted rows of a table that ``load_fleet_tables`` wrote to ``path``."""
    return spark.read.schema(clean_schema(name)).parquet(f"{path}/{name}/accepted=true")


def load_fleet_tables(spark: SparkSession, raw: dict[str, DataFrame], path: str) -> DataFrame:
    """Validate and load the six core tables into ``path``.

    Parents load first, so a reference is good only when its parent row was
    itself loaded. Each table is written once, as ``<table>/accepted=true``
    (read it with ``loaded_table``) and ``<table>/accepted=false`` (the row as
    sent, trimmed, with ``rules``, those it broke). Returns per-table read /
    loaded / rejected counts.
    """
    loaded: dict[str, DataFrame] = {}
    stats = []
    for name in CORE_TABLES:
        checked = validate_table(name, _prepare(name, drop_exact_copies(raw[name])), loaded)
        accepted = F.size("rules") == 0
        checked.withColumn("accepted", accepted).write.partitionBy("accepted").parquet(f"{path}/{name}")
        # Both folders exist, also where no row belongs in one of them.
        for part in ("true", "false"):
            spark.createDataFrame([], checked.schema).write.mode("append").parquet(f"{path}/{name}/accepted={part}")
        loaded[name] = loaded_table(spark, path, name)
        written = spark.read.schema(checked.schema.add("accepted", "boolean")).parquet(f"{path}/{name}")
        counts = written.agg(F.lit(name).alias("table_name"), F.count_if("accepted").alias("rows_loaded"),
                             F.count_if(~F.col("accepted")).alias("rows_rejected"))
        read = raw[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
        stats.append(read.join(counts, "table_name")
                     .select("table_name", "rows_read", "rows_loaded", "rows_rejected"))
    return union_all(*stats)


def load_fleet_tables_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return load_fleet_tables(spark, {n: t.raw(n) for n in CORE_TABLES}, work_path(spark, "load"))


_CANON_SQL = {
    ("vehicles", "status"): "vehicle_status", ("routes", "type"): "route_type",
    ("shipments", "status"): "shipment_status", ("payments", "method"): "payment_method",
}
_LISTS_SQL = {
    "vehicle_status": {v.lower(): v for v in N.VEHICLE_STATUSES},
    "route_type": {v.lower(): v for v in N.ROUTE_TYPES},
    "shipment_status": {**{v.lower(): v for v in N.SHIPMENT_STATUSES}, **N.SPELLING_ALIASES},
    "payment_method": {v.lower(): v for v in N.PAYMENT_METHODS},
}


def _load_sql() -> str:
    ctes, results = [], []
    for name in CORE_TABLES:
        rules = FLEET_RULES[name]
        cols = []
        for f in SCHEMAS[name].fields:
            expr = f"trim({f.name})" if isinstance(f.dataType, T.StringType) else f.name
            if (name, f.name) in _CANON_SQL:
                cases = " ".join(f"WHEN '{low}' THEN '{canon}'"
                                 for low, canon in _LISTS_SQL[_CANON_SQL[(name, f.name)]].items())
                cols.append(f"CASE lower(trim({f.name})) {cases} END AS {f.name}")
                cols.append(f"(trim({f.name}) IS NOT NULL AND CASE lower(trim({f.name})) {cases} END IS NULL)"
                            f" AS off_{f.name}")
            else:
                cols.append(f"{expr} AS {f.name}")
        ctes.append(f"{name}_p AS (SELECT {', '.join(cols)} FROM (SELECT DISTINCT * FROM {name}))")
        conds = [f"{c} IS NULL" for c in rules.required]
        conds += [f"off_{c}" for c in rules.domains]
        conds += [f"NOT ({cond})" for cond in rules.ranges.values()]
        conds += [f"length({c}) > {n}" for c, n in rules.lengths.items()]
        conds += [f"{c} IN (SELECT {c} FROM {name}_p WHERE {c} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)"
                  for c in rules.unique]
        conds += [f"({c} IS NOT NULL AND {c} NOT IN (SELECT {_key(parent)} FROM {parent}_ok))"
                  for c, parent in rules.references.items()]
        bad = " OR ".join(f"COALESCE({c}, false)" for c in conds)
        ctes.append(f"{name}_c AS (SELECT *, ({bad}) AS bad FROM {name}_p)")
        ctes.append(f"{name}_ok AS (SELECT * FROM {name}_c WHERE NOT bad)")
        results.append(
            f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows_read, "
            f"(SELECT COUNT(*) FROM {name}_ok) AS rows_loaded, "
            f"(SELECT COUNT(*) FROM {name}_c WHERE bad) AS rows_rejected")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL ".join(results)


LOAD_FLEET_TABLES_SQL = _load_sql()
