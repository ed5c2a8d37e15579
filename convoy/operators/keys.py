"""Dense serial keys in a total order, without a single-partition window.

A global ``row_number()`` pulls every row through one task. Instead rows are
range-partitioned on the order, sorted within each partition, and numbered
by (rows in earlier partitions) + (position in own partition). Only the
per-partition counts - one row per partition, a bound fixed by the plan, not
by the data - are combined in one place and broadcast back.

The numbered rows are checkpointed before use, so the keys stay the same if
a later stage is recomputed after an executor loss, and two tables written
from them (a shipment and its payment) agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_number(df: DataFrame, order_by: list[str], out: str = "rank",
                 start: Column | int = 0, materialize: bool = True) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... following ``order_by``.

    ``order_by`` must be a total order (unique over the rows); ``start`` may be
    a scalar column such as ``max(existing_key)``.
    """
    spread = (df.repartitionByRange(*order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)))
    if materialize:
        spread = spread.checkpoint(eager=True)
    counts = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over them is tiny.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    start_col = F.lit(start) if isinstance(start, int) else start
    numbered = (spread.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                .withColumn(out, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("long")))
    return numbered.drop("_part", "_pos", "_offset")
