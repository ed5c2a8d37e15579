import pytest

from convoy.plans import sites
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (sites.shipments_by_status_job, sites.SHIPMENTS_BY_STATUS_SQL, True),
    (sites.remote_shipments_by_status_job, sites.REMOTE_SHIPMENTS_BY_STATUS_SQL, False),
    (sites.fragment_shipments_by_status_job, sites.FRAGMENT_SHIPMENTS_BY_STATUS_SQL, False),
    (sites.remote_fragment_union_job, sites.REMOTE_FRAGMENT_UNION_SQL, False),
    (sites.place_tables_by_site_job, sites.PLACE_TABLES_BY_SITE_SQL, False),
    (sites.reconcile_site_tables_job, sites.RECONCILE_SITE_TABLES_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql, ordered):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql, ordered=ordered)


def test_fragment_laws(spark):
    rows = {r.fragment: r for r in sites.fragment_shipments_by_status_job(spark, data_dir()).collect()}
    assert rows["union"].row_count == rows["A"].row_count + rows["B"].row_count
    assert rows["union"].checksum == rows["A"].checksum + rows["B"].checksum
    view = spark.sql(f"SELECT fragment, count(*) AS n FROM {sites.FRAGMENT_UNION_VIEW} GROUP BY fragment")
    assert {r.fragment: r.n for r in view.collect()} == {f: rows[f].row_count for f in ("A", "B")}


def test_empty_fragment_has_null_checksum(spark, tmp_path):
    df = spark.createDataFrame([(5, 1, 1, 1, None, None, "Pending")],
                               "shipment_id long, vehicle_id long, driver_id long, route_id long, "
                               "start_date timestamp_ntz, end_date timestamp_ntz, status string")
    out = {r.fragment: r for r in
           sites.fragment_shipments_by_status(spark, df, str(tmp_path / "frag")).collect()}
    assert out["B"].row_count == 0 and out["B"].checksum is None
    assert out["A"].checksum == 5 and out["union"].row_count == 1
