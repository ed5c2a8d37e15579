import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from convoy.operators.integrity import not_null, validated_append
from convoy.plans import ledger, trip_tables
from convoy.sources.commits import commit, read_committed
from convoy.sources.tables import SCHEMAS, FleetTables
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (ledger.post_payment_batches_job, ledger.POST_PAYMENT_BATCHES_SQL),
    (trip_tables.refresh_shipments_from_log_job, trip_tables.REFRESH_SHIPMENTS_FROM_LOG_SQL),
    (trip_tables.archive_closed_trips_job, trip_tables.ARCHIVE_CLOSED_TRIPS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_tables_change_together_or_not_at_all(spark, tmp_path):
    root = str(tmp_path)
    ids = lambda *v: spark.createDataFrame([(i,) for i in v], "id long")
    seen = lambda name: sorted(r.id for r in read_committed(spark, root, name, "id long").collect())
    commit(spark, root, append={"a": ids(1), "b": ids(10)})
    commit(spark, root, append={"a": ids(2)}, replace={"b": ids(20)})
    assert (seen("a"), seen("b"), seen("c")) == ([1, 2], [20], [])
    broken = ids(30).select(F.raise_error(F.lit("made to fail for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        commit(spark, root, append={"a": ids(3), "b": broken})
    assert (seen("a"), seen("b")) == ([1, 2], [20])


def test_a_batch_with_a_faulty_row_is_not_appended(spark, tmp_path):
    rows = lambda *v: spark.createDataFrame([(i, x) for i, x in enumerate(v)], "id long, x string")
    checks = [("not_null:x", not_null("x"))]
    assert validated_append(spark, str(tmp_path), "t", rows("a", "b"), checks).count() == 0
    assert [r.broken for r in validated_append(spark, str(tmp_path), "t", rows("c", None), checks).collect()] == [["not_null:x"]]
    assert sorted(r.x for r in read_committed(spark, str(tmp_path), "t", "id long, x string").collect()) == ["a", "b"]


def test_ledger_takes_each_payment_once_and_holds_whole_batches(spark, tmp_path):
    at = dt.datetime(2024, 3, 5)
    shipments = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 8)], "shipment_id long, driver_id long")
    payments = lambda rows: spark.createDataFrame([(*r, at) for r in rows], SCHEMAS["payments"])
    first = [(10, 1, Decimal(5), "cash "), (11, 2, Decimal(6), "Bank"), (12, 3, Decimal(-1), "Card"), (13, 4, Decimal(2), "Cash"),
             (14, 99, Decimal(3), "Cash")]
    root = str(tmp_path)
    table = lambda name: read_committed(spark, root, name, ledger.LEDGER + ", batch string, broken array<string>").collect()
    for _ in range(2):
        out = {r.driver_id: r for r in ledger.post_payment_batches(spark, payments(first), shipments, root).collect()}
        assert out[7].posted and not out[8].posted and out[8].failed == 1
        assert sorted((r.payment_id, r.method) for r in table("ledger")) == [(10, "Cash"), (11, "Bank")]
        assert {r.payment_id: (r.batch, r.broken) for r in table("held")} == {
            12: ("driver 8, 2024-03", ["negative amount", "unlisted method"]), 13: ("driver 8, 2024-03", [])}
        assert [r.payment_id for r in table("unmatched")] == [14]
    # An earlier payment that turns up later can't pay a trip in the ledger again.
    ledger.post_payment_batches(spark, payments([(9, 1, Decimal(5), "Cash")]), shipments, root)
    assert sorted(r.payment_id for r in table("ledger")) == [10, 11]


def test_refreshing_again_changes_no_file(spark, tmp_path):
    t = FleetTables(spark, data_dir())
    refresh = lambda: trip_tables.refresh_shipments_from_log(spark, t.shipments, t.shipment_status_log, str(tmp_path)).collect()
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "shipments").rglob("*.parquet")}
    rows, before = refresh(), files()
    assert sorted(refresh(), key=lambda r: r.shipment_id) == sorted(rows, key=lambda r: r.shipment_id)
    assert files() == before
    unmatched = spark.read.parquet(f"{tmp_path}/unmatched_reports")
    assert unmatched.join(t.shipments, "shipment_id", "left_semi").isEmpty()


def test_no_live_row_names_an_archived_trip(spark, tmp_path):
    root, t = str(tmp_path), FleetTables(spark, data_dir())
    live = lambda name: read_committed(spark, root, name, SCHEMAS[name])
    trip_tables.archive_closed_trips(spark, {n: t.distinct(n) for n in trip_tables.TRIP_TABLES}, root, "2024-01-01 00:00:00")
    # The next run starts from the live tables and adds to the archive.
    trip_tables.archive_closed_trips(spark, {n: live(n) for n in trip_tables.TRIP_TABLES}, root)
    archived = read_committed(spark, root, "shipments_archive", SCHEMAS["shipments"])
    assert archived.count() + live("shipments").count() == t.shipments.count() and archived.count() > 0
    for name in ("payments", "shipment_status_log"):
        assert live(name).join(archived, "shipment_id", "left_semi").isEmpty()
