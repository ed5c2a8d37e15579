import pytest

from convoy.plans import maintenance as m
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (m.maintenance_cost_rise_job, m.MAINTENANCE_COST_RISE_SQL),
    (m.recompute_vehicle_totals_job, m.RECOMPUTE_VEHICLE_TOTALS_SQL),
    (m.mark_under_maintenance_job, m.MARK_UNDER_MAINTENANCE_SQL),
    (m.blocked_vehicle_deletes_job, m.BLOCKED_VEHICLE_DELETES_SQL),
    (m.limit_gate_inserts_job, m.LIMIT_GATE_INSERTS_SQL),
    (m.limit_gate_updates_job, m.LIMIT_GATE_UPDATES_SQL),
    (m.assign_service_keys_job, m.ASSIGN_SERVICE_KEYS_SQL),
    (m.purge_retired_vehicles_job, m.PURGE_RETIRED_VEHICLES_SQL),
    (m.audit_total_rise_job, m.AUDIT_TOTAL_RISE_SQL),
    (m.half_written_pairs_job, m.HALF_WRITTEN_PAIRS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql)
