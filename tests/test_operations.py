import pytest

from convoy.plans import operations as ops
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (ops.top_avg_maintenance_cost_job, ops.TOP_AVG_MAINTENANCE_COST_SQL, True),
    (ops.maintenance_count_by_plate_job, ops.MAINTENANCE_COUNT_BY_PLATE_SQL, True),
    (ops.most_maintained_vehicle_job, ops.MOST_MAINTAINED_VEHICLE_SQL, True),
    (ops.vehicle_downtime_job, ops.VEHICLE_DOWNTIME_SQL, False),
    (ops.shipments_by_route_job, ops.SHIPMENTS_BY_ROUTE_SQL, False),
    (ops.top_driver_job, ops.TOP_DRIVER_SQL, True),
    (ops.driver_delivery_stats_job, ops.DRIVER_DELIVERY_STATS_SQL, False),
    (ops.route_utilisation_job, ops.ROUTE_UTILISATION_SQL, False),
    (ops.unpaid_delivered_shipments_job, ops.UNPAID_DELIVERED_SHIPMENTS_SQL, False),
    (ops.delivery_duration_by_route_type_job, ops.DELIVERY_DURATION_BY_ROUTE_TYPE_SQL, False),
    (ops.overdue_in_transit_job, ops.OVERDUE_IN_TRANSIT_SQL, False),
    (ops.maintenance_cost_by_month_job, ops.MAINTENANCE_COST_BY_MONTH_SQL, False),
    (ops.service_intervals_job, ops.SERVICE_INTERVALS_SQL, False),
    (ops.fleet_status_counts_job, ops.FLEET_STATUS_COUNTS_SQL, False),
    (ops.vehicle_cost_rank_in_type_job, ops.VEHICLE_COST_RANK_IN_TYPE_SQL, False),
    (ops.duplicate_plates_job, ops.DUPLICATE_PLATES_SQL, False),
    (ops.driver_vehicle_pairs_job, ops.DRIVER_VEHICLE_PAIRS_SQL, False),
    (ops.driver_first_last_trip_job, ops.DRIVER_FIRST_LAST_TRIP_SQL, False),
    (ops.shipment_date_anomalies_job, ops.SHIPMENT_DATE_ANOMALIES_SQL, False),
    (ops.vehicle_utilisation_by_week_job, ops.VEHICLE_UTILISATION_BY_WEEK_SQL, False),
    (ops.route_on_time_rate_job, ops.ROUTE_ON_TIME_RATE_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql, ordered):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql, ordered=ordered)


def test_service_intervals_hot_vehicle(spark):
    """Many services of one vehicle spanning bucket edges match a plain lag."""
    import datetime as dt
    rows = [(i, 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=3 * i), None) for i in range(1, 80)]
    rows += [(1000, 2, dt.datetime(2024, 5, 5), None), (1001, 2, dt.datetime(2024, 5, 5), None)]
    df = spark.createDataFrame(rows, "maintenance_id long, vehicle_id long, maintenance_date timestamp_ntz, "
                                     "description string").withColumn("cost", __import__(
                                         "pyspark.sql.functions", fromlist=["lit"]).lit(1))
    got = {r.maintenance_id: r.days_since_previous for r in ops.service_intervals(df).collect()}
    assert got[1] is None and got[1000] is None and got[1001] == 0
    assert all(got[i] == 3 for i in range(2, 80))


def test_rank_ties_share_rank(spark):
    from decimal import Decimal
    vehicles = spark.createDataFrame([(i, "Truck" if i < 6 else " van") for i in range(1, 9)],
                                     "vehicle_id long, type string")
    costs = [Decimal("10.00"), Decimal("30.00"), Decimal("30.00"), Decimal("5.00"), Decimal("30.00"),
             Decimal("1.00"), Decimal("1.00"), Decimal("2.00")]
    maint = spark.createDataFrame([(100 + i, i + 1, c) for i, c in enumerate(costs)],
                                  "maintenance_id long, vehicle_id long, cost decimal(10,2)")
    got = {r.vehicle_id: r.cost_rank for r in ops.vehicle_cost_rank_in_type(vehicles, maint).collect()}
    assert got == {2: 1, 3: 1, 5: 1, 1: 4, 4: 5, 8: 1, 6: 2, 7: 2}
