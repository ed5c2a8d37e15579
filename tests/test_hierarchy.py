import pytest

from convoy.plans import hierarchy as h
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (h.hierarchy_closure_job, h.HIERARCHY_CLOSURE_SQL, False),
    (h.isa_inference_job, h.ISA_INFERENCE_SQL, False),
    (h.first_inferences_job, h.FIRST_INFERENCES_SQL, True),
    (h.hierarchy_cycles_job, h.HIERARCHY_CYCLES_SQL, False),
    (h.hierarchy_roots_and_depth_job, h.HIERARCHY_ROOTS_AND_DEPTH_SQL, False),
    (h.depot_subtree_sizes_job, h.DEPOT_SUBTREE_SIZES_SQL, False),
    (h.isa_class_membership_job, h.ISA_CLASS_MEMBERSHIP_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf, job, sql, ordered):
    base = data_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql, ordered=ordered)


def _links(spark, pairs):
    return spark.createDataFrame(pairs, "parent_id long, child_id long")


def test_small_hierarchy_closure(spark):
    links = _links(spark, [(10, 11), (11, 12), (11, 13), (20, 21), (20, 21), (13, 14)])
    rows = sorted(tuple(r) for r in h.hierarchy_closure(links).collect())
    assert rows == [(11, 10, 1), (12, 10, 2), (12, 11, 1), (13, 10, 2), (13, 11, 1), (14, 10, 3), (14, 11, 2),
                    (14, 13, 1), (21, 20, 1)]


def test_diamond_keeps_each_path_and_cycle_terminates(spark):
    # 1 -> 2 -> 4, 1 -> 3 -> 4 (diamond), 4 -> 5 -> 4 (cycle), 6 -> 6 (self-edge)
    links = _links(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 4), (6, 6)])
    rows = [tuple(r) for r in h.hierarchy_closure(links).collect()]
    assert rows.count((4, 1, 2)) == 2
    assert (4, 4, 2) not in rows and all(r[0] != r[1] for r in rows)
    cycles = {r.depot_id: (r.group_min, r.group_size) for r in h.hierarchy_cycles(links).collect()}
    assert cycles == {4: (4, 2), 5: (4, 2), 6: (6, 1)}
    sizes = {r.depot_id: r.descendants for r in h.depot_subtree_sizes(links).collect()}
    assert sizes[1] == 4 and sizes[4] == 1 and sizes[6] == 0
    roots = {r.depot_id: (r.min_depth, r.top_count) for r in h.hierarchy_roots_and_depth(links).collect()}
    assert roots[1] == (0, 1) and roots[4] == (2, 1) and roots[5] == (3, 1) and roots[6] == (None, 0)


def test_isa_facts_through_three_levels(spark):
    facts = spark.createDataFrame(
        [("Dinghy", "isA", "Boat"), ("Boat", "isA", "Vessel"), ("Ferry", "isA", "Vessel"), ("Vessel", "isA", "Craft"),
         ("Ferry", "isa", "Bus")], "s string, p string, o string")
    inferred = h.isa_inference(facts)
    assert sorted(r.depth for r in inferred.collect()) == [1, 1, 1, 1, 2, 2, 2, 3]
    assert [tuple(r) for r in h.first_inferences(facts).collect()][:2] == [("Boat", "Vessel", 1), ("Boat", "Craft", 2)]
