import pytest

from convoy.plans import validation as v
from convoy.sources.tables import CORE_TABLES, SCHEMAS, FleetTables
from tests.conftest import assert_same_rows, data_dir, normalized_rows

CASES = [
    (v.fleet_constraint_violations_job, v.FLEET_CONSTRAINT_VIOLATIONS_SQL),
    (v.duplicate_keys_job, v.DUPLICATE_KEYS_SQL),
    (v.orphan_references_job, v.ORPHAN_REFERENCES_SQL),
    (v.load_fleet_tables_job, v.LOAD_FLEET_TABLES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_each_bad_row_is_caught_by_its_rule(spark):
    from convoy.operators.integrity import broken_rules, row_rules
    vehicles = spark.createDataFrame(
        [(1, "M", "P1", "Truck", "Broken", 10), (2, "M", "P2", "Truck", "Active", -500),
         (3, "M", None, "Van", "Active", 5)],
        "vehicle_id long, model string, plate_no string, type string, status string, capacity int")
    got = {r.vehicle_id: r.rules for r in vehicles.select(
        "vehicle_id", broken_rules(row_rules(v.FLEET_RULES["vehicles"])).alias("rules")).collect()}
    assert got == {1: ["domain:status"], 2: ["range:capacity"], 3: ["not_null:plate_no"]}


def test_loaded_tables_hold_every_row_once(spark, tmp_path):
    raw = {n: FleetTables(spark, data_dir("odd")).raw(n) for n in CORE_TABLES}
    raw["routes"] = raw["routes"].where("false")
    v.load_fleet_tables(spark, raw, str(tmp_path))
    loaded = {n: v.loaded_table(spark, str(tmp_path), n) for n in CORE_TABLES}
    for name in CORE_TABLES:
        key = SCHEMAS[name].fieldNames()[0]
        rejected = spark.read.parquet(f"{tmp_path}/{name}/accepted=false")
        assert rejected.where("size(rules) = 0").isEmpty()
        keys = loaded[name].select(key).union(rejected.select(key))
        assert normalized_rows(keys.collect()) == normalized_rows(raw[name].distinct().select(key).collect())
        assert loaded[name].select(key).distinct().count() == loaded[name].count()
    assert loaded["vehicles"].count() > 0 and loaded["routes"].isEmpty()
    assert loaded["shipments"].isEmpty()  # none has a route left
    assert loaded["maintenance"].join(loaded["vehicles"], "vehicle_id", "left_anti").isEmpty()
