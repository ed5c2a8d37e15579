from collections import defaultdict

import pytest

from convoy.plans import finance
from convoy.sources.tables import FleetTables
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (finance.revenue_by_vehicle_type_job, finance.REVENUE_BY_VEHICLE_TYPE_SQL, True),
    (finance.vehicle_balance_job, finance.VEHICLE_BALANCE_SQL, False),
    (finance.should_alert_job, finance.SHOULD_ALERT_SQL, False),
    (finance.vehicle_profitability_alerts_job, finance.VEHICLE_PROFITABILITY_ALERTS_SQL, False),
    (finance.top_routes_by_revenue_job, finance.TOP_ROUTES_BY_REVENUE_SQL, True),
    (finance.monthly_revenue_by_route_type_job, finance.MONTHLY_REVENUE_BY_ROUTE_TYPE_SQL, False),
    (finance.payment_method_mix_job, finance.PAYMENT_METHOD_MIX_SQL, False),
    (finance.cost_per_km_by_vehicle_type_job, finance.COST_PER_KM_BY_VEHICLE_TYPE_SQL, False),
    (finance.daily_fleet_kpis_job, finance.DAILY_FLEET_KPIS_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql, ordered):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql, ordered=ordered)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_financial_summary_follows_from_each_vehicles_figures(spark, sf):
    t = FleetTables(spark, data_dir(sf))
    paid, services, trips = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in t.payments.collect():
        paid[r["shipment_id"]].append(r["amount"] or 0)
    for r in t.shipments.collect():
        trips[r["vehicle_id"]].append(r["shipment_id"])
    for r in t.maintenance.collect():
        services[r["vehicle_id"]].append(r["cost"] or 0)
    for r in finance.vehicle_financial_summary(t.vehicles, t.shipments, t.payments, t.maintenance).collect():
        own, costs = trips[r["vehicle_id"]], services[r["vehicle_id"]]
        payment_rows = sum(max(len(paid[s]), 1) for s in own) or 1
        income = max(len(costs), 1) * sum(sum(paid[s]) for s in own)
        assert r["total_maintenance_cost"] == payment_rows * sum(costs)
        assert (r["total_income"], r["net_balance"]) == (income, income - sum(set(costs)))
