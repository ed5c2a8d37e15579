"""Transitive closures over edge tables, level by level.

Two closures are offered:

* ``simple_paths``: one row per path of one or more edges that never visits a
  node twice (so cycles and self-edges terminate). Paths with equal ends
  and length are separate rows, which keeps path multiplicity.
* ``reachable_pairs``: one row per distinct (source, target) pair with the
  length of the shortest path (breadth-first, semi-naive: each level only
  extends pairs first found in the level before).

Each level is a distributed join of the frontier with the edges, shuffled on
the joining node; AQE splits a hot node's partition. Every level is
checkpointed to the session's reliable checkpoint folder, which truncates
lineage (a lost executor recomputes one level, not the whole recursion) and
keeps plans small. The driver only decides whether another level exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ClosureDepthExceeded(RuntimeError):
    """Raised when a closure needs more levels than the caller allowed."""


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("_a"), F.col(dst).alias("_b")).distinct()


def simple_paths(edges: DataFrame, src: str, dst: str, seeds: DataFrame | None = None,
                 max_depth: int | None = None) -> DataFrame:
    """(start, end, depth) for every simple path; repeated edges count once.
    ``seeds`` (one column) limits the starts."""
    e = _edges(edges, src, dst).where(F.col("_a") != F.col("_b")).checkpoint(eager=True)
    start = e if seeds is None else e.join(seeds.toDF("_a").distinct(), "_a", "left_semi")
    frontier = (start.select(F.col("_a").alias("start"), F.col("_b").alias("end"),
                         F.lit(1).alias("depth"), F.array("_a", "_b").alias("visited")))
    levels = [frontier.select("start", "end", "depth")]
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        if max_depth is not None and depth > max_depth:
            raise ClosureDepthExceeded(f"paths longer than {max_depth} edges exist")
        step = (frontier.join(e, frontier["end"] == e["_a"])
                .where(~F.array_contains(F.col("visited"), F.col("_b")))
                .select("start", F.col("_b").alias("end"), F.lit(depth).alias("depth"),
                        F.array_append("visited", F.col("_b")).alias("visited")))
        frontier = step.checkpoint(eager=True)
        levels.append(frontier.select("start", "end", "depth"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.withColumn("depth", F.col("depth").cast("int"))


def edges_near_cycles(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Edges left after dropping, again and again, those that start at a node
    no edge leads to or end at a node none leaves; no cycle loses an edge."""
    left = _edges(edges, src, dst).checkpoint(eager=True)
    before, now = None, left.count()
    while now != before:
        left = (left.join(left.select(F.col("_b").alias("_a")).distinct(), "_a", "left_semi")
                .join(left.select(F.col("_a").alias("_b")).distinct(), "_b", "left_semi").checkpoint(eager=True))
        before, now = now, left.count()
    return left.select(F.col("_a").alias(src), F.col("_b").alias(dst))


def reachable_pairs(edges: DataFrame, src: str, dst: str, seeds: DataFrame | None = None,
                    max_depth: int | None = None) -> DataFrame:
    """(source, target, depth): every target reachable from a source by one or
    more edges, with the shortest path length. ``seeds`` (one column) limits
    the sources. A node on a cycle reaches itself.
    """
    e = _edges(edges, src, dst).checkpoint(eager=True)
    start = e
    if seeds is not None:
        seed_col = seeds.columns[0]
        start = e.join(seeds.select(F.col(seed_col).alias("_a")).distinct(), "_a", "left_semi")
    frontier = (start.select(F.col("_a").alias("source"), F.col("_b").alias("target"),
                             F.lit(1).alias("depth"))
                .checkpoint(eager=True))
    known = frontier
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        if max_depth is not None and depth > max_depth:
            raise ClosureDepthExceeded(f"shortest paths longer than {max_depth} edges exist")
        step = (frontier.join(e, frontier["target"] == e["_a"])
                .select("source", F.col("_b").alias("target")).distinct())
        fresh = (step.join(known.select("source", "target"), ["source", "target"], "left_anti")
                 .withColumn("depth", F.lit(depth)))
        frontier = fresh.checkpoint(eager=True)
        known = known.unionByName(frontier)
    return known.withColumn("depth", F.col("depth").cast("int"))


def shortest_distances(edges: DataFrame, src: str, dst: str, length: str) -> DataFrame:
    """(source, target, distance, legs): the shortest way between every two different nodes that any joins.

    ``length`` must be above 0; ``legs`` is the least number of edges among the
    ways of that length. Each level extends only the pairs for which the level
    before found a shorter way, so work ends when no way gets shorter.
    """
    e = (edges.where(F.col(src) != F.col(dst)).groupBy(F.col(src).alias("_a"), F.col(dst).alias("_b"))
         .agg(F.min(F.col(length).cast("decimal(20,2)")).alias("_l")).checkpoint(eager=True))
    way = lambda distance, legs: F.struct(distance.cast("decimal(20,2)").alias("distance"), legs.alias("legs"))
    better = e.select(F.col("_a").alias("source"), F.col("_b").alias("target"), way(F.col("_l"), F.lit(1)).alias("way"))
    known = better
    while not better.isEmpty():
        longer = (better.join(e, better["target"] == e["_a"]).where(F.col("source") != F.col("_b"))
                  .groupBy("source", F.col("_b").alias("target"))
                  .agg(F.min(way(F.col("way.distance") + F.col("_l"), F.col("way.legs") + 1)).alias("new")))
        both = known.join(longer, ["source", "target"], "full").withColumn(
            "better", F.col("new").isNotNull() & (F.col("way").isNull() | (F.col("new") < F.col("way"))))
        both = both.select("source", "target", F.when(F.col("better"), F.col("new")).otherwise(F.col("way")).alias("way"),
                           "better").checkpoint(eager=True)
        known, better = both.drop("better"), both.where("better").drop("better")
    return known.select("source", "target", "way.distance", "way.legs")
