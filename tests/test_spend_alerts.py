from datetime import datetime, timedelta
from decimal import Decimal

from convoy.sources.tables import SCHEMAS
from convoy.streaming import spend_alerts

DAY = datetime(2025, 3, 1)


def test_totals_run_on_over_days_and_restarts(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    limits = spark.createDataFrame([("A", Decimal(100), "Y")], SCHEMAS["business_limits"])
    stored = [(1, 1, DAY, Decimal(90), None), (2, 2, DAY, Decimal(101), None), (3, 3, DAY, Decimal(80), None)]
    # change, vehicle, cost, days after the first: vehicle 4 has no stored services, 3 crosses twice.
    runs = [[(10, 4, 60, 0), (11, 4, 40, 1), (12, 2, 5, 1), (13, 3, 15, 1)],
            [(14, 1, 20, 2), (15, 4, 1, 2), (15, 4, 1, 2), (16, 3, 10, 3), (17, 3, -50, 4), (18, 3, 60, 5)],
            [(19, 4, 500, 6), (20, 1, 500, 6)]]
    for run in runs:
        (spark.createDataFrame([(c, 1, 1, " insert", None, v, DAY, Decimal(cost), None, DAY + timedelta(days=d))
                                for c, v, cost, d in run], SCHEMAS["maintenance_changes"])
         .write.mode("append").parquet(source))
        maintenance = spark.createDataFrame(stored, SCHEMAS["maintenance"])
        alerts = spend_alerts.stream_vehicle_spend_alerts(spark, maintenance, limits, source, out, checkpoint)
        # By the next run the inserts are stored services too, and must not count twice.
        stored += [(100 + c, v, DAY, Decimal(cost), None) for c, v, cost, _ in dict.fromkeys(run)]
    assert {r["vehicle_id"]: (r["change_id"], r["crossed_at"], r["total_after"]) for r in alerts.collect()} == {
        1: (14, DAY + timedelta(days=2), Decimal(110)), 2: (None, None, Decimal(101)),
        3: (16, DAY + timedelta(days=3), Decimal(105)), 4: (15, DAY + timedelta(days=2), Decimal(101))}
    assert alerts.count() == 4
