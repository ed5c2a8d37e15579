"""Set-based data changes: each takes a snapshot and returns the next one.

Parquet tables are immutable, so an UPDATE is a projection with
``when().otherwise()``, a DELETE a filter, and a cascade an anti join. Row
triggers become joins against the changed keys. Callers write the returned
snapshot to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE df SET col = expr WHERE cond; NULL conditions leave rows alone."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, expr).otherwise(F.col(c)) for c, expr in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """DELETE FROM df WHERE cond; a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_from(target: DataFrame, source: DataFrame, on: str,
                assignments: dict[str, Column]) -> DataFrame:
    """UPDATE target FROM source: ``source`` must be unique on ``on``; its
    columns are visible to the assignment expressions."""
    joined = target.join(source.withColumn("_matched", F.lit(True)), on, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    out = joined.withColumns({c: F.when(hit, expr).otherwise(F.col(c)) for c, expr in assignments.items()})
    return out.select(*target.columns)


def cascade_delete(parent: DataFrame, child: DataFrame, doomed_keys: DataFrame, key: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Delete parents whose key is in ``doomed_keys`` and every child row
    naming them (ON DELETE CASCADE)."""
    keys = doomed_keys.select(key).distinct()
    return parent.join(keys, key, "left_anti"), child.join(keys, key, "left_anti")


def blocked_deletes(keys: DataFrame, referrers: DataFrame, key: str, ref_id: str) -> DataFrame:
    """(key, blocking) for keys that a non-cascading reference still names."""
    refs = (referrers.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_distinct(ref_id).alias("blocking")))
    return refs.join(keys.select(key).distinct(), key, "left_semi")


def prior_running_total(events: DataFrame, probes: DataFrame, group: list[str], order: str,
                        delta: str = "delta", out: str = "prior") -> DataFrame:
    """For each probe row, the sum of ``delta`` over events of the same group
    with a strictly smaller ``order`` value (0 when none).

    Probes and events are stacked and one running-sum window with the range
    (-inf, order - 1] answers every probe; no pairwise join is formed.
    """
    ev = events.select(*group, order, F.col(delta).alias("_d"), F.lit(None).cast("long").alias("_probe"))
    pr = probes.select(*group, order, F.lit(None).cast(events.schema[delta].dataType).alias("_d"),
                       F.col("_probe_id").alias("_probe"))
    w = (Window.partitionBy(*group).orderBy(F.col(order))
         .rangeBetween(Window.unboundedPreceding, -1))
    stacked = ev.unionByName(pr).withColumn(out, F.coalesce(F.sum("_d").over(w), F.lit(0)))
    return stacked.where(F.col("_probe").isNotNull()).select(F.col("_probe").alias("_probe_id"), out)
