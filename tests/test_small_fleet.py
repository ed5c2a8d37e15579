"""Hand-worked cases on a small made-up fleet, one vehicle for each case.

11 has several trips and services, two of them alike; 12 has an unpaid trip and
no service; 13 has cost exactly the spending limit and never drove; 14 had its
only trip cancelled; 15 did nothing at all; 16 is two cents over the limit.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from convoy.functions.scalars import key_checksum
from convoy.operators.changes import delete_where
from convoy.operators.fragments import union_all
from convoy.operators.topk import preview
from convoy.plans import finance, maintenance, operations, sites, validation
from convoy.sources.tables import SCHEMAS

LIMIT = D("900")


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture(scope="module")
def fleet(spark):
    kinds = {11: "Trailer", 12: "Van", 13: "Pickup", 14: " VAN", 15: "Truck", 16: "Truck"}
    trips = [(101, 11, 21, 31, "Delivered"), (102, 11, 22, 31, "delivered"), (103, 11, 22, 32, "Delivered"),
             (104, 12, 21, 32, "Delivered"), (105, 12, 21, 31, "In Transit"), (106, 14, 23, 32, "Canceled")]
    paid = {101: "50.50", 102: "20", 103: "9.50", 105: "40", 106: "7.25"}
    services = [(11, at(2, 1, 9), "100"), (11, at(2, 1, 15), "100"), (11, at(3, 9), "31"), (13, at(2, 2), LIMIT),
                (16, at(5, 1), "600.01"), (16, at(5, 3), "300.01")]
    tables = {
        "vehicles": [(v, "M", f"N-{v}", kind, "Active", 5) for v, kind in kinds.items()],
        "drivers": [(d, f"Driver {d}", f"D{d}", None, 1) for d in (21, 22, 23)],
        "routes": [(31, "North", "South", D(12), "Urban"), (32, "South", "North", D(13), "Rural")],
        "shipments": [(s, v, d, r, at(1, 4), at(1, 6), status) for s, v, d, r, status in trips],
        "payments": [(s + 100, s, D(amount), "Bank", at(1, 9)) for s, amount in paid.items()],
        "maintenance": [(301 + i, v, when, D(cost), None) for i, (v, when, cost) in enumerate(services)],
        "business_limits": [("spend", LIMIT, "Y"), ("unused", D(1), "y")],
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def inserts(spark, *values):
    """Service inserts of (vehicle, cost), in this order."""
    return spark.createDataFrame([(i, 1, i, "INSERT", None, v, at(6, 1), D(cost), None, at(6, 1))
                                  for i, (v, cost) in enumerate(values, 1)], SCHEMAS["maintenance_changes"])


def test_revenue_counts_trips_of_any_status(fleet):
    out = finance.revenue_by_vehicle_type(fleet["payments"], fleet["shipments"], fleet["vehicles"]).collect()
    assert [(r.vehicle_type, r.total_revenue) for r in out] == [("van", D("47.25")), ("trailer", D("80.00"))]


def test_view_multiplies_trips_by_services_and_balance_does_not(fleet):
    args = [fleet[t] for t in ("vehicles", "shipments", "payments", "maintenance")]
    columns = ("vehicle_id", "total_maintenance_cost", "total_income", "net_balance")
    # Vehicle 11: each cost three times, each payment three times, and equal costs deducted once.
    assert rows(finance.vehicle_financial_summary(*args), *columns) == [
        (11, 693, 240, 109), (12, 0, 40, 40), (13, 900, 0, -900), (14, 0, D("7.25"), D("7.25")), (15, 0, 0, 0),
        (16, D("900.02"), 0, D("-900.02"))]
    balance = rows(finance.vehicle_balance(*args), *columns)
    assert balance[0] == (11, 231, 80, -151) and balance[2] == (13, 900, 0, -900)
    spread = [df.repartition(7) for df in args]
    assert rows(finance.vehicle_balance(*spread), *columns) == balance


def test_counts_and_leaders(fleet):
    services, vehicles = fleet["maintenance"], fleet["vehicles"]
    assert rows(operations.maintenance_count_by_plate(vehicles, services), "plate_no", "maintenance_count") == [
        ("N-11", 3), ("N-13", 1), ("N-16", 2)]
    # Two services of one day are one day of downtime.
    assert rows(operations.vehicle_downtime(services), "vehicle_id", "downtime_count") == [(11, 2), (13, 1), (16, 2)]
    assert rows(operations.most_maintained_vehicle(vehicles, services), "plate_no") == [("N-11",)]
    assert [(r.vehicle_id, float(r.avg_cost)) for r in operations.top_avg_maintenance_cost(services).collect()] == [
        (13, 900.0), (16, 450.01), (11, 77.0)]
    assert rows(operations.shipments_by_route(fleet["shipments"]), "route_id", "total_shipments") == [(31, 3), (32, 3)]


def test_drivers_with_equal_counts_go_by_id(fleet):
    top = operations.top_driver(fleet["drivers"], fleet["shipments"]).collect()
    assert [(r.driver_id, r.total_completed_shipments) for r in top] == [(21, 2)]


def test_totals_alerts_and_blocked_deletes(fleet):
    vehicles, services = fleet["vehicles"], fleet["maintenance"]
    assert rows(maintenance.blocked_vehicle_deletes(vehicles, fleet["shipments"]), "vehicle_id") == [(11,), (12,), (14,)]
    assert rows(maintenance.recompute_vehicle_totals(vehicles, services), "vehicle_id", "total_maintenance_cost") == [
        (11, 231), (12, 0), (13, 900), (14, 0), (15, 0), (16, D("900.02"))]
    alerts = lambda limits: {v for v, alert in rows(finance.should_alert(vehicles, services, limits), "vehicle_id", "alert") if alert}
    limits = fleet["business_limits"]
    assert alerts(limits) == {16}
    assert alerts(limits.where("active <> 'Y'")) == set()
    earlier = limits.sparkSession.createDataFrame([("a first rule", D(200), "Y")], limits.schema)
    assert alerts(limits.union(earlier)) == {11, 13, 16}


def test_gate_looks_at_what_is_stored_and_came_before(spark, fleet):
    wanted = inserts(spark, (11, "5000"), (11, "1"), (13, "1"), (13, "1"), (16, "0"), (15, "9999"))
    gate = maintenance.limit_gate_inserts(fleet["maintenance"], wanted, fleet["business_limits"])
    assert rows(gate, "seq", "rejected") == [(1, False), (2, True), (3, False), (4, True), (5, True), (6, False)]


def test_raised_totals_are_logged_each_time(spark, fleet, tmp_path):
    chosen = spark.createDataFrame([(11,), (13,)], "vehicle_id long")
    for run in ("first", "second"):
        audit = maintenance.audit_total_rise(fleet["vehicles"], fleet["maintenance"], str(tmp_path / run),
                                             str(tmp_path / "audit"), chosen)
        assert rows(audit, "key_col", "bef_total", "aft_total") == [("11", D(231), D("254.10")), ("13", D(900), D(990))]
    assert dict(rows(spark.read.parquet(str(tmp_path / "first")), "vehicle_id", "total_maintenance_cost"))[13] == 990
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 4


def test_raised_costs_round_halves_up(spark, fleet):
    odd = spark.createDataFrame([(1, 15, at(1, 1), D("12.34"), None), (2, 15, at(1, 1), D("0.15"), None)],
                                SCHEMAS["maintenance"])
    raised = maintenance.maintenance_cost_rise(fleet["maintenance"].union(odd), vehicle_id=15)
    assert rows(raised, "maintenance_id", "cost")[:3] == [(1, D("13.57")), (2, D("0.17")), (301, D("100.00"))]


def test_fragments_may_share_keys(spark, fleet):
    fragment = lambda first, *statuses: spark.createDataFrame(
        [(first + i, v, 21, 31, None, None, s) for i, (v, s) in enumerate(statuses)], SCHEMAS["shipments"])
    here = fragment(95, (11, "Pending"), (12, "Canceled"), (12, "Pending"))
    there = fragment(97, (11, "Delivered"), (99, "Delivered"), (15, "In Transit"))
    both = union_all(here, there)
    assert rows(sites.shipments_by_status(both), "status", "total_shipments") == [
        ("Cancelled", 1), ("Delivered", 2), ("In Transit", 1), ("Pending", 2)]
    # Keys 97 and up count from 0 again.
    assert [df.agg(key_checksum("shipment_id")).first()[0] for df in (here, there, both)] == [191, 3, 194]
    assert rows(sites.remote_shipments_by_status(there, fleet["vehicles"]), "status", "shipment_count") == [
        ("Delivered", 1), ("In Transit", 1)]


def test_each_fault_is_named(spark, fleet):
    more = {"vehicles": [(17, "M", "N-17", "Van", "Sold", 5), (18, "M", "N-11", "Van", "Active", 0)],
            "maintenance": [(401, 15, at(1, 1), D("-0.01"), None), (402, None, at(1, 1), D(1), None),
                            (403, 77, at(1, 1), D(1), None)]}
    tables = {name: df.union(spark.createDataFrame(more[name], df.schema)) if name in more else df
              for name, df in fleet.items() if name != "business_limits"}
    found = set(rows(validation.fleet_constraint_violations(tables), "table_name", "row_key", "rule"))
    assert {("vehicles", "17", "domain:status"), ("vehicles", "18", "range:capacity"), ("maintenance", "401", "range:cost"),
            ("maintenance", "402", "not_null:vehicle_id")} <= found
    assert rows(validation.orphan_references(tables), "child_table", "child_key", "fk_value") == [("maintenance", 403, 77)]


def test_deleting_by_an_unknown_condition_keeps_the_row(fleet):
    trips = fleet["shipments"].selectExpr("shipment_id", "nullif(vehicle_id, 12) as vehicle_id")
    left = delete_where(trips, trips["vehicle_id"] == 11)
    assert [r.shipment_id for r in preview(left, "shipment_id", 2).collect()] == [104, 105] and left.count() == 3
