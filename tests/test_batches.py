import datetime as dt
from decimal import Decimal

import pytest

from convoy.plans import batches
from convoy.sources.tables import FleetTables
from tests.conftest import data_dir, normalized_rows

MAINTENANCE = ("maintenance_id long, vehicle_id long, maintenance_date timestamp_ntz, cost decimal(10,2), "
               "description string")
CHANGES = ("change_id long, batch_id long, seq int, op string, maintenance_id long, vehicle_id long, "
           "maintenance_date timestamp_ntz, cost decimal(10,2), description string, changed_at timestamp_ntz")


def brute_force_replay(con):
    """(final services, accepted batch ids, first failing change of the others) from a plain in-order replay."""
    services = {r[0]: list(r[1:]) for r in con.execute(
        "SELECT DISTINCT maintenance_id, vehicle_id, maintenance_date, cost, description FROM maintenance").fetchall()}
    vehicles = {r[0] for r in con.execute("SELECT vehicle_id FROM vehicles").fetchall()}
    limit = con.execute("SELECT arg_min(threshold, rule_key) FROM business_limits WHERE active = 'Y'").fetchone()[0]
    changes = con.execute(
        "SELECT DISTINCT change_id, batch_id, seq, upper(trim(op)), maintenance_id, vehicle_id, maintenance_date, "
        "cost, description FROM maintenance_changes ORDER BY batch_id, seq, change_id").fetchall()
    next_id = max(services) + 1
    accepted, failed = set(), {}
    by_batch = {}
    for c in changes:
        by_batch.setdefault(c[1], []).append(c)
    for b in sorted(by_batch):
        trial = {k: list(v) for k, v in services.items()}
        trial_next = next_id
        ok = True
        for change, _, _, op, mid, vid, date, cost, desc in by_batch[b]:
            if op in ("INSERT", "UPDATE"):
                if vid is None or date is None or cost is None or cost < 0 or vid not in vehicles:
                    ok = False
                    break
            if op in ("UPDATE", "DELETE") and mid not in trial:
                ok = False
                break
            if op in ("INSERT", "UPDATE") and limit is not None:
                total = sum((s[2] for s in trial.values() if s[0] == vid), Decimal(0))
                if total > limit:
                    ok = False
                    break
            if op == "INSERT":
                trial[trial_next] = [vid, date, cost, desc]
                trial_next += 1
            elif op == "UPDATE":
                trial[mid] = [vid, date, cost, desc]
            elif op == "DELETE":
                del trial[mid]
            else:
                ok = False
                break
        if ok:
            services, next_id = trial, trial_next
            accepted.add(b)
        else:
            failed[b] = change
    return [(k, *v) for k, v in services.items()], accepted, failed


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_snapshot_and_log_match_a_replay_in_order(spark, duck, sf, tmp_path):
    t = FleetTables(spark, data_dir(sf))
    out = batches.apply_maintenance_batches(spark, t.maintenance, t.maintenance_changes, t.vehicles, t.business_limits,
                                            str(tmp_path))
    services, _, failed = brute_force_replay(duck(data_dir(sf)))
    assert normalized_rows(tuple(r) for r in out.collect()) == normalized_rows(services)
    log = spark.read.parquet(f"{tmp_path}/rejected_batches").collect()
    assert {r.batch_id: r.change_id for r in log} == failed and len(log) == len(failed)


def test_failing_row_discards_its_batch_and_new_keys_follow_order(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    schema_m = "maintenance_id long, vehicle_id long, maintenance_date timestamp_ntz, cost decimal(10,2), description string"
    maint = spark.createDataFrame([(1, 1, day, Decimal("100.00"), None)], schema_m)
    vehicles = spark.createDataFrame([(1, "M", "P1", "Truck", "Active", 10), (2, "M", "P2", "Van", "Retired", 5)],
                                     "vehicle_id long, model string, plate_no string, type string, "
                                     "status string, capacity int")
    limits = spark.createDataFrame([("R1", Decimal("150.00"), "Y")], "rule_key string, threshold decimal(20,2), active string")
    schema_c = ("change_id long, batch_id long, seq int, op string, maintenance_id long, vehicle_id long, "
                "maintenance_date timestamp_ntz, cost decimal(10,2), description string, changed_at timestamp_ntz")
    changes = spark.createDataFrame([
        (1, 1, 1, "INSERT", None, 1, day, Decimal("60.00"), "a", day),     # total 100 -> passes
        (2, 1, 2, "insert ", None, 2, day, Decimal("5.00"), "b", day),
        (3, 2, 1, "INSERT", None, 2, day, Decimal("7.00"), "c", day),       # batch 2 fails on row 2
        (4, 2, 2, "INSERT", None, 1, day, Decimal("1.00"), "d", day),       # vehicle 1 at 160 > 150
        (5, 3, 1, "UPDATE", 3, 2, day, Decimal("9.00"), "e", day),          # names key 3 from batch 1
        (6, 4, 1, "DELETE", 99, None, None, None, None, day),              # absent service
    ], schema_c)
    out = batches.apply_maintenance_batches(spark, maint, changes, vehicles, limits, str(tmp_path / "b"))
    got = {r.maintenance_id: (r.vehicle_id, r.cost, r.description) for r in out.collect()}
    assert got == {1: (1, Decimal("100.00"), None), 2: (1, Decimal("60.00"), "a"), 3: (2, Decimal("9.00"), "e")}
    rejected = spark.read.parquet(str(tmp_path / "b" / "rejected_batches")).collect()
    assert {(r.batch_id, r.reason) for r in rejected} == {(2, "over spending limit"), (4, "absent service")}


def test_verdicts_that_depend_on_each_other(spark):
    """Each batch decides the next one: the first is rejected, so the second passes, so the third is rejected."""
    day = dt.datetime(2024, 1, 1)
    maint = spark.createDataFrame([(1, 1, day, Decimal(100), None), (2, 9, day, Decimal(999), None)], MAINTENANCE)
    vehicles = spark.createDataFrame([(v,) for v in range(1, 10)], "vehicle_id long")
    limits = spark.createDataFrame([("R1", Decimal(150), "Y")], "rule_key string, threshold decimal(20,2), active string")
    rows = [(1, 1, 1, "INSERT", None, 1, Decimal(200)), (2, 1, 2, "INSERT", None, 9, Decimal(1))]
    for batch in range(2, 5):
        rows += [(2 * batch, batch, 2 ** 20 + 1, "INSERT", None, batch - 1, Decimal(0)),
                 (2 * batch + 1, batch, 2 ** 20 + 2, "INSERT", None, batch, Decimal(200))]
    changes = spark.createDataFrame([(*r[:6], day, r[6], "", day) for r in rows], CHANGES)
    got = batches.replay_outcomes(maint, changes, vehicles, limits).collect()
    assert {r.batch_id for r in got if r.accepted} == {2, 4}
    assert sorted(r.new_id for r in got if r.accepted) == list(range(3, 7))
    assert {r.change_id for r in got if r.reason} == {2, 6}
