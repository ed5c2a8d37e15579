"""Running totals within groups of any size.

A window over a whole group would sort that group in one task. Here every
group is cut into as many slices of its order as the session has shuffle
partitions; slice totals (a table of groups times slices) give each slice its
start, and only rows of one slice meet in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shuffled_share(*columns: Column | str, seed: int) -> Column:
    """A repeatable number in [0, 1) for each row, independent of row order."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def with_running_total(df: DataFrame, groups: list[str], share: str, ties: list[str],
                       value: Column, before: str, total: str) -> DataFrame:
    """Add, per group, the sum of ``value`` over earlier rows and over all rows.

    Rows are ordered by ``share``, a column in [0, 1) over which they spread
    evenly, then by ``ties``. Null is a group value like any other.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.withColumn("_group", F.to_json(F.struct(F.lit(0), *groups)))
            .withColumn("_slice", F.floor(F.col(share) * slices).cast("int"))
            .withColumn("_value", value.cast("long")))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_group", "_slice").agg(F.sum("_value").alias("_sum"))
              .select("_group", "_slice",
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
                      F.sum("_sum").over(Window.partitionBy("_group")).alias(total)))
    inside = (Window.partitionBy("_group", "_slice").orderBy(share, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(starts, ["_group", "_slice"])
            .withColumn(before, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_group", "_slice", "_value", "_start"))
