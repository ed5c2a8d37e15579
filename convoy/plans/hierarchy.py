"""Depot hierarchy and isA fact closures.

The depot hierarchy (``depot_links``: parent -> child) may have depots with
two parents, cycles and self-edges; the fact store holds (s, p, o) triples
whose isA chains form a class hierarchy. Repeated edges and facts count
once. Facts are used exactly as stored (only p = 'isA' counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.operators.closure import edges_near_cycles, reachable_pairs, simple_paths
from convoy.operators.topk import top_k
from convoy.sources.tables import FleetTables

ISA = "isA"


def isa_edges(facts: DataFrame, predicate: str = ISA) -> DataFrame:
    """The subject-object pairs of one predicate, matched exactly."""
    return facts.where(F.col("p") == F.lit(predicate)).select("s", "o")


# --- hierarchy_closure ---------------------------------------------------------

def hierarchy_closure(links: DataFrame) -> DataFrame:
    """(child_id, root_id, depth): one row per ancestor path."""
    paths = simple_paths(links, "parent_id", "child_id")
    return paths.select(F.col("end").alias("child_id"), F.col("start").alias("root_id"), "depth")


def hierarchy_closure_job(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy_closure(FleetTables(spark, base).depot_links)


HIERARCHY_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_id, child_id FROM depot_links),
p(root_id, child_id, depth, visited) AS (
  SELECT parent_id, child_id, 1, [parent_id, child_id] FROM e WHERE parent_id <> child_id
  UNION ALL
  SELECT p.root_id, e.child_id, p.depth + 1, list_append(p.visited, e.child_id)
  FROM p JOIN e ON e.parent_id = p.child_id WHERE NOT list_contains(p.visited, e.child_id))
SELECT child_id, root_id, CAST(depth AS INTEGER) AS depth FROM p
"""


# --- isa_inference / first_inferences ---------------------------------------------

def isa_inference(facts: DataFrame, predicate: str = ISA, subjects: DataFrame | None = None) -> DataFrame:
    """(subject, inferred_object, depth): one row per isA chain, of all subjects or those given."""
    paths = simple_paths(isa_edges(facts, predicate), "s", "o", seeds=subjects)
    return paths.select(F.col("start").alias("subject"), F.col("end").alias("inferred_object"), "depth")


def isa_inference_job(spark: SparkSession, base: str) -> DataFrame:
    return isa_inference(FleetTables(spark, base).facts)


ISA_CHAINS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT s, o FROM facts WHERE p = 'isA'),
c(subject, inferred_object, depth, visited) AS (
  SELECT s, o, 1, [s, o] FROM e WHERE s <> o
  UNION ALL
  SELECT c.subject, e.o, c.depth + 1, list_append(c.visited, e.o)
  FROM c JOIN e ON e.s = c.inferred_object WHERE NOT list_contains(c.visited, e.o))
"""

ISA_INFERENCE_SQL = ISA_CHAINS_SQL + """
SELECT subject, inferred_object, CAST(depth AS INTEGER) AS depth FROM c
"""


def first_inferences(facts: DataFrame, k: int = 10) -> DataFrame:
    """The first k inferences by subject, depth, then inferred object.

    Every subject of an edge has an inference, so only the first k are followed.
    """
    subjects = top_k(isa_edges(facts).where("s <> o").select("s").distinct(), [F.col("s")], k)
    return top_k(isa_inference(facts, subjects=subjects), [F.col("subject"), F.col("depth"), F.col("inferred_object")], k)


def first_inferences_job(spark: SparkSession, base: str) -> DataFrame:
    return first_inferences(FleetTables(spark, base).facts)


FIRST_INFERENCES_SQL = ISA_CHAINS_SQL + """
SELECT subject, inferred_object, CAST(depth AS INTEGER) AS depth FROM c
ORDER BY subject, depth, inferred_object LIMIT 10
"""


# --- hierarchy_cycles -------------------------------------------------------------

def hierarchy_cycles(links: DataFrame) -> DataFrame:
    """Depots on a cycle, grouped by strongly connected component."""
    near = edges_near_cycles(links, "parent_id", "child_id")
    reach = reachable_pairs(near, "parent_id", "child_id").select("source", "target")
    back = reach.select(F.col("target").alias("source"), F.col("source").alias("target"))
    mutual = reach.join(back, ["source", "target"])  # u reaches v and v reaches u
    return (mutual.groupBy(F.col("source").alias("depot_id"))
            .agg(F.min("target").alias("group_min"), F.count_distinct("target").alias("group_size")))


def hierarchy_cycles_job(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy_cycles(FleetTables(spark, base).depot_links)


REACH_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_id AS a, child_id AS b FROM depot_links),
r(src, dst) AS (SELECT a, b FROM e UNION SELECT r.src, e.b FROM r JOIN e ON e.a = r.dst)
"""

HIERARCHY_CYCLES_SQL = REACH_SQL + """,
m AS (SELECT r1.src AS v, r1.dst AS u FROM r r1 JOIN r r2 ON r1.src = r2.dst AND r1.dst = r2.src)
SELECT v AS depot_id, MIN(u) AS group_min, COUNT(DISTINCT u) AS group_size FROM m GROUP BY v
"""


# --- hierarchy_roots_and_depth --------------------------------------------------------

def hierarchy_roots_and_depth(links: DataFrame) -> DataFrame:
    """Shortest distance from a top depot and the number of top depots above."""
    parents = links.select(F.col("parent_id").alias("depot_id"))
    children = links.select(F.col("child_id").alias("depot_id"))
    depots = parents.unionByName(children).distinct()
    tops = parents.distinct().join(children, "depot_id", "left_anti")
    reach = reachable_pairs(links, "parent_id", "child_id", seeds=tops)
    below = (reach.groupBy(F.col("target").alias("depot_id"))
             .agg(F.min("depth").alias("min_depth"), F.count_distinct("source").alias("top_count")))
    top_rows = tops.select("depot_id", F.lit(0).alias("min_depth"), F.lit(1).cast("bigint").alias("top_count"))
    known = below.unionByName(top_rows)
    return (depots.join(known, "depot_id", "left")
            .select("depot_id", F.col("min_depth").cast("int").alias("min_depth"),
                    F.coalesce("top_count", F.lit(0)).cast("bigint").alias("top_count")))


def hierarchy_roots_and_depth_job(spark: SparkSession, base: str) -> DataFrame:
    return hierarchy_roots_and_depth(FleetTables(spark, base).depot_links)


HIERARCHY_ROOTS_AND_DEPTH_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_id, child_id FROM depot_links),
nodes AS (SELECT parent_id AS depot_id FROM e UNION SELECT child_id FROM e),
tops AS (SELECT DISTINCT parent_id AS depot_id FROM e WHERE parent_id NOT IN (SELECT child_id FROM e)),
p(top, node, depth, visited) AS (
  SELECT e.parent_id, e.child_id, 1, [e.parent_id, e.child_id] FROM e JOIN tops t ON t.depot_id = e.parent_id
  UNION ALL
  SELECT p.top, e.child_id, p.depth + 1, list_append(p.visited, e.child_id)
  FROM p JOIN e ON e.parent_id = p.node WHERE NOT list_contains(p.visited, e.child_id)),
below AS (SELECT node AS depot_id, MIN(depth) AS min_depth, COUNT(DISTINCT top) AS top_count FROM p GROUP BY 1),
known AS (SELECT * FROM below UNION ALL SELECT depot_id, 0, 1 FROM tops)
SELECT n.depot_id, CAST(k.min_depth AS INTEGER) AS min_depth, CAST(COALESCE(k.top_count, 0) AS BIGINT) AS top_count
FROM nodes n LEFT JOIN known k ON k.depot_id = n.depot_id
"""


# --- depot_subtree_sizes ---------------------------------------------------------------

def depot_subtree_sizes(links: DataFrame) -> DataFrame:
    """Distinct depots reachable below each parent depot."""
    reach = reachable_pairs(links, "parent_id", "child_id")
    return (reach.groupBy(F.col("source").alias("depot_id"))
            .agg(F.count_distinct(F.when(F.col("target") != F.col("source"), F.col("target")))
                 .alias("descendants")))


def depot_subtree_sizes_job(spark: SparkSession, base: str) -> DataFrame:
    return depot_subtree_sizes(FleetTables(spark, base).depot_links)


DEPOT_SUBTREE_SIZES_SQL = REACH_SQL + """
SELECT src AS depot_id, COUNT(DISTINCT dst) FILTER (WHERE dst <> src) AS descendants FROM r GROUP BY 1
"""


# --- isa_class_membership --------------------------------------------------------------

def isa_class_membership(facts: DataFrame, predicate: str = ISA) -> DataFrame:
    """Distinct terms that reach each class through one or more isA steps."""
    reach = reachable_pairs(isa_edges(facts, predicate), "s", "o")
    members = reach.where(F.col("source") != F.col("target"))
    return (members.groupBy(F.col("target").alias("class"))
            .agg(F.count_distinct("source").alias("member_count")))


def isa_class_membership_job(spark: SparkSession, base: str) -> DataFrame:
    return isa_class_membership(FleetTables(spark, base).facts)


ISA_CLASS_MEMBERSHIP_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT s AS a, o AS b FROM facts WHERE p = 'isA'),
r(src, dst) AS (SELECT a, b FROM e UNION SELECT r.src, e.b FROM r JOIN e ON e.a = r.dst)
SELECT dst AS class, COUNT(DISTINCT src) AS member_count FROM r WHERE src <> dst GROUP BY 1
"""
