from datetime import datetime, timedelta

from convoy.sources.tables import SCHEMAS
from convoy.streaming import status_stream


def test_a_change_dated_in_the_future_costs_no_other_row(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    day, hour = datetime(2025, 3, 1), timedelta(hours=1)
    empty = spark.createDataFrame([], SCHEMAS["shipment_status_log"])
    status = "Delivered"
    batches = [[(1, day, day + hour), (2, datetime(2090, 1, 1), day + hour)], [(3, day, day + 2 * hour)],
               [(4, day, day + 3 * hour), (1, day, day + hour)]]
    for rows in batches:
        log = spark.createDataFrame([(i, 7, "ops", status, changed, received) for i, changed, received in rows],
                                    "log_id long, shipment_id long, site string, status string, "
                                    "changed_at timestamp_ntz, received_at timestamp_ntz")
        empty.unionByName(log, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(source)
        counts = status_stream.stream_hourly_status_counts(spark, source, out, checkpoint)
    assert {r["window_start"]: r["changes"] for r in counts.collect()} == {day: 3, datetime(2090, 1, 1): 1}
