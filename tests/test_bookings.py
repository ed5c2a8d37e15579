import datetime as dt
import heapq
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from convoy.operators.closure import shortest_distances
from convoy.operators.sequence import carried_before
from convoy.plans import bookings, places
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_double_bookings_match_duckdb_sql(spark, duck, sf):
    base = data_dir(sf)
    assert_same_rows(bookings.double_booked_resources_job(spark, base), duck(base), bookings.DOUBLE_BOOKED_RESOURCES_SQL)


def decided_in_order(con):
    """Plain replay: each request in turn against all trips and bookings of its vehicle."""
    taken = defaultdict(list)
    for vehicle, start, end in con.execute(
            "SELECT vehicle_id, start_date, end_date FROM (SELECT DISTINCT * FROM shipments) WHERE start_date < end_date "
            "AND lower(trim(status)) NOT IN ('cancelled', 'canceled')").fetchall():
        taken[vehicle].append((start, end))
    ids = [{r[0] for r in con.execute(f"SELECT {t}_id FROM {t}s").fetchall()} for t in ("vehicle", "driver", "route")]
    out = []
    for request, at, *wanted in con.execute("SELECT DISTINCT request_id, requested_at, vehicle_id, driver_id, route_id "
                                            "FROM dispatch_requests ORDER BY requested_at, request_id").fetchall():
        start = dt.datetime.combine(at.date(), dt.time())
        end = start + dt.timedelta(days=2)
        if not all(w in known for w, known in zip(wanted, ids)):
            outcome = "unknown"
        elif any(a < end and b > start for a, b in taken[wanted[0]]):
            outcome = "busy"
        else:
            outcome = "booked"
            taken[wanted[0]].append((start, end))
        out.append((request, wanted[0], start, end, outcome))
    return sorted(out)


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_requests_are_decided_as_in_order(spark, duck, sf):
    got = sorted(tuple(r) for r in bookings.schedule_dispatch_requests_job(spark, data_dir(sf)).collect())
    assert got == decided_in_order(duck(data_dir(sf)))


def test_booked_days_of_a_busy_vehicle(spark):
    day = dt.datetime(2024, 5, 1, 15)
    days = [0, 0, 1, 2, 3, 5, 6, 7, 9]
    requests = spark.createDataFrame([(i, 1, 1, 1, day + dt.timedelta(days=d, minutes=i)) for i, d in enumerate(days)],
                                     "request_id long, vehicle_id long, driver_id long, route_id long, requested_at timestamp_ntz")
    trip = (1, 1, 1, 1, dt.datetime(2024, 5, 4), dt.datetime(2024, 5, 4, 8), "delivered")
    shipments = spark.createDataFrame([trip], "shipment_id long, vehicle_id long, driver_id long, route_id long, "
                                              "start_date timestamp_ntz, end_date timestamp_ntz, status string")
    one = spark.range(1, 2)
    got = bookings.schedule_dispatch_requests(requests, shipments, *[one.toDF(f"{t}_id") for t in ("vehicle", "driver", "route")])
    # The trip of 4 May blocks the requests of the 3rd and 4th.
    assert {r.request_id for r in got.collect() if r.outcome == "booked"} == {0, 5, 7, 8}


def plain_distances(edges):
    ways = defaultdict(list)
    for a, b, n in edges:
        ways[a].append((b, n))
    found = []
    for start in list(ways):
        best, queue = {}, [(Decimal(0), 0, start)]
        while queue:
            distance, legs, at = heapq.heappop(queue)
            if at not in best:
                best[at] = (distance, legs)
                for to, n in ways[at]:
                    heapq.heappush(queue, (distance + n, legs + 1, to))
        found += [(start, b, *v) for b, v in best.items() if b != start]
    return sorted(found)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_place_distances_match_plain_search(spark, duck, sf):
    rows = duck(data_dir(sf)).execute("SELECT lower(trim(start_location)), lower(trim(end_location)), distance_km FROM routes "
                                      "WHERE distance_km > 0").fetchall()
    got = sorted(tuple(r) for r in places.shortest_place_distances_job(spark, data_dir(sf)).collect())
    assert got == plain_distances(rows) and got


def test_equal_distances_take_the_fewest_legs(spark):
    edges = [("a", "b", 1), ("b", "c", 1), ("c", "d", 1), ("a", "d", 3), ("d", "a", 9), ("a", "a", 1), ("b", "d", 5)]
    rows = shortest_distances(spark.createDataFrame(edges, "a string, b string, n int"), "a", "b", "n").collect()
    assert sorted(tuple(r) for r in rows) == plain_distances(edges)
    assert ("a", "d", 3, 1) in [tuple(r) for r in rows]


@pytest.mark.parametrize("descending", [False, True])
def test_values_are_carried_over_slices(spark, descending):
    rows = [(g, i, None if i % 3 else i, i % 5) for g in "ab" for i in range(40)]
    df = spark.createDataFrame(rows, "g string, i int, v int, n int")
    got = carried_before(df, ["g"], "i", F.floor(F.col("i") / 7), {"total": "n"}, {"last": "v"}, descending).collect()
    for r in got:
        before = [x for x in sorted(rows, key=lambda x: x[1], reverse=descending)
                  if x[0] == r.g and (x[1] > r.i if descending else x[1] < r.i)]
        assert r.total == sum(x[3] for x in before)
        assert r.last == next((x[2] for x in reversed(before) if x[2] is not None), None)
