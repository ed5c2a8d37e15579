import duckdb
import pytest

from convoy.plans import sketches as sk
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (sk.approx_distinct_vehicles_per_route_job, sk.APPROX_DISTINCT_VEHICLES_PER_ROUTE_SQL),
    (sk.approx_heavy_vehicles_job, sk.APPROX_HEAVY_VEHICLES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_exact_where_small(spark, duck, sf, job, sql):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_are_costs_within_rank_tolerance(spark, duck, sf):
    """Brute force: each reported value is a cost of its type whose rank
    range among the sorted costs comes within 0.01 n of q n."""
    base = data_dir(sf)
    got = {r.vehicle_type: r for r in sk.approx_cost_quantiles_by_type_job(spark, base).collect()}
    con = duck(base)
    costs = {}
    for vtype, cost in con.execute(
            "SELECT lower(trim(v.type)), CAST(m.cost AS DOUBLE) FROM (SELECT DISTINCT * FROM maintenance) m "
            "JOIN vehicles v ON v.vehicle_id = m.vehicle_id WHERE m.cost IS NOT NULL").fetchall():
        costs.setdefault(vtype, []).append(cost)
    assert set(got) == set(costs)
    for vtype, values in costs.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[vtype][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert hi >= lo, (vtype, q, v)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n, (vtype, q, v, lo, hi, n)


def test_theta_exact_for_small_routes(spark):
    rows = [(i, 1 + i % 7, 10) for i in range(300)] + [(1000 + i, i, 20) for i in range(5000)]
    df = spark.createDataFrame(rows, "shipment_id long, vehicle_id long, route_id long")
    got = {r.route_id: r.vehicles_est for r in sk.approx_distinct_vehicles_per_route(df).collect()}
    assert got[10] == 7.0 and abs(got[20] - 5000) <= 0.05 * 5000
