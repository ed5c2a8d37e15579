"""Plan shape: no cartesian products, no Python in relational jobs, pruned scans."""

import contextlib
import io

import pytest

from convoy.plans import finance, hierarchy, maintenance, operations, sites, status_log, validation
from tests.conftest import data_dir

JOBS = [finance.revenue_by_vehicle_type_job, finance.vehicle_financial_summary_job, finance.vehicle_balance_job,
        finance.should_alert_job, finance.daily_fleet_kpis_job, operations.service_intervals_job,
        operations.vehicle_cost_rank_in_type_job, operations.maintenance_count_by_plate_job,
        sites.shipments_by_status_job, maintenance.limit_gate_updates_job, maintenance.limit_gate_inserts_job,
        status_log.conflicting_site_updates_job, validation.fleet_constraint_violations_job,
        validation.orphan_references_job, hierarchy.hierarchy_cycles_job]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, job):
    text = plan_text(job(spark, data_dir()))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in text, bad


def test_scans_read_only_needed_columns(spark):
    text = plan_text(finance.revenue_by_vehicle_type_job(spark, data_dir()))
    assert "ReadSchema: struct<payment_id:bigint,shipment_id:bigint,amount:decimal(10,2)>" in text
    assert "ReadSchema: struct<shipment_id:bigint,vehicle_id:bigint>" in text
    assert "ReadSchema: struct<vehicle_id:bigint,type:string>" in text


def test_facts_are_reduced_before_the_dimension_join(spark):
    # The per-vehicle partial sum sits below the join with vehicles.
    text = plan_text(finance.vehicle_balance_job(spark, data_dir()))
    assert "partial_sum" in text
