import pytest

from convoy.plans import dispatch, status_log
from convoy.sources.commits import read_committed
from convoy.sources.tables import SCHEMAS, FleetTables
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (status_log.conflicting_site_updates_job, status_log.CONFLICTING_SITE_UPDATES_SQL),
    (status_log.shipment_status_periods_job, status_log.SHIPMENT_STATUS_PERIODS_SQL),
    (status_log.status_history_per_shipment_job, status_log.STATUS_HISTORY_PER_SHIPMENT_SQL),
    (dispatch.dispatch_with_payment_job, dispatch.DISPATCH_WITH_PAYMENT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql)


def dispatched(spark, requests, path):
    t = FleetTables(spark, data_dir())
    return dispatch.dispatch_with_payment(requests, t.raw("shipments"), t.raw("payments"), t.vehicles, t.drivers,
                                          t.routes, path)


def test_dispatch_adds_a_linked_row_to_both_tables(spark, tmp_path):
    requests = FleetTables(spark, data_dir()).dispatch_requests
    path = str(tmp_path / "dispatch")
    out = dispatched(spark, requests, path)
    ships, pays = (dispatch.appended(spark, path, table) for table in ("shipments", "payments"))
    assert ships.columns[1:] == SCHEMAS["shipments"].names and pays.columns[1:] == SCHEMAS["payments"].names
    assert ships.count() == pays.count() == out.count() > 0
    assert ships.join(pays, ["request_id", "shipment_id"]).where("payment_date = start_date").count() == out.count()
    rejected = read_committed(spark, path, "rejected_requests", "request_id long, reason string")
    assert rejected.count() + out.count() == requests.count()

    # The tables last: another run adds rows under keys of their own.
    again = dispatched(spark, requests, path)
    ships, pays = (dispatch.appended(spark, path, table) for table in ("shipments", "payments"))
    assert again.count() == out.count() and ships.count() == pays.count() == 2 * out.count()
    assert ships.select("shipment_id").distinct().count() == pays.select("payment_id").distinct().count() == ships.count()
    assert ships.join(pays, "shipment_id", "left_anti").isEmpty()


def test_dispatch_of_no_requests_adds_nothing(spark, tmp_path):
    none = FleetTables(spark, data_dir()).dispatch_requests.where("false")
    assert dispatched(spark, none, str(tmp_path / "dispatch")).count() == 0
