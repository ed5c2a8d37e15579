"""One alert per vehicle when streamed service inserts push its running
maintenance total over the spending threshold.

What each micro-batch adds to a vehicle's total is appended to a table, along
with the insert that first took the total over the threshold. The next
micro-batch starts from the sums of that table. Its first rows are the totals
of the stored services; vehicles over the threshold on these alone are
reported with no insert and never alert again in the stream.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.operators.sequence import carried_before
from convoy.plans.finance import cost_by_vehicle
from convoy.streaming.runner import event_time, read_stream, run_until_caught_up

ALERT_SCHEMA = "vehicle_id long, change_id long, crossed_at timestamp_ntz, total_after decimal(20,2)"
SPENDING_SCHEMA = f"{ALERT_SCHEMA}, spent decimal(20,2), epoch long"
# The epoch of the stored totals; a stream's own begin at 0.
STORED = -1


def threshold_value(limits: DataFrame) -> Decimal | None:
    """The active threshold as a value: one scalar from a fixed-size rule table."""
    row = (limits.where(F.col("active") == F.lit("Y"))
           .agg(F.min_by("threshold", "rule_key").alias("threshold")).first())
    return None if row is None else row["threshold"]


def stored_spending(maintenance: DataFrame, threshold: Decimal) -> DataFrame:
    """Each vehicle's total of stored services, which is an alert if it is over the threshold."""
    total = F.coalesce("cost", F.lit(0)).cast("decimal(20,2)")
    return cost_by_vehicle(maintenance).select(
        "vehicle_id", F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("crossed_at"),
        F.when(total > F.lit(threshold), total).alias("total_after"), total.alias("spent"))


def new_spending(inserts: DataFrame, earlier: DataFrame, threshold: Decimal) -> DataFrame:
    """What ``inserts`` add to each vehicle's total, and the first of them that takes it over the threshold.

    ``earlier`` has the spending up to here; a vehicle with an alert there gets no other.
    """
    totals = earlier.groupBy("vehicle_id").agg(F.sum("spent").alias("total"),
                                               (F.count("total_after") > 0).alias("alerted"))
    placed = inserts.withColumn("place", F.struct("changed_at", "change_id"))
    running = (carried_before(placed, ["vehicle_id"], "place", F.to_date("changed_at"), sums={"before": "cost"})
               .join(totals, "vehicle_id", "left"))
    after = (F.coalesce("total", F.lit(0)) + F.col("before") + F.col("cost")).cast("decimal(20,2)")
    crosses = (after > F.lit(threshold)) & ~F.coalesce("alerted", F.lit(False))
    return (running.groupBy("vehicle_id")
            .agg(F.min(F.when(crosses, F.struct("place", after.alias("total_after")))).alias("first"),
                 F.sum("cost").cast("decimal(20,2)").alias("spent"))
            .select("vehicle_id", "first.place.change_id", F.col("first.place.changed_at").alias("crossed_at"),
                    "first.total_after", "spent"))


def stream_vehicle_spend_alerts(spark: SparkSession, maintenance: DataFrame, limits: DataFrame,
                                source: str, out: str, checkpoint: str, files_per_batch: int | None = None,
                                dedupe_delay: str = "1 day") -> DataFrame:
    """Take in the changes that have arrived and return all alerts so far.

    Stored services count as they were when the stream first ran.
    """
    threshold = threshold_value(limits)
    if threshold is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    spark.createDataFrame([], SPENDING_SCHEMA).write.mode("append").parquet(out)

    def spending() -> DataFrame:
        # An epoch that was tried again has written the same rows twice.
        return spark.read.schema(SPENDING_SCHEMA).parquet(out).dropDuplicates(["vehicle_id", "epoch"])

    def add(rows: DataFrame, epoch: int) -> None:
        rows.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(out)

    def add_batch(batch: DataFrame, epoch: int) -> None:
        # Kept, as the state that tells copies must be asked only once.
        add(new_spending(batch.checkpoint(eager=True), spending().where(F.col("epoch") < epoch), threshold), epoch)

    if spending().where(F.col("epoch") == STORED).isEmpty():
        add(stored_spending(maintenance, threshold), STORED)
    inserts = (event_time(read_stream(spark, "maintenance_changes", source, files_per_batch), "changed_at", dedupe_delay)
               .dropDuplicatesWithinWatermark(["change_id"])
               .where((N.change_op("op") == "INSERT") & F.col("vehicle_id").isNotNull() & F.col("cost").isNotNull())
               .select("change_id", "vehicle_id", "changed_at", "cost"))
    run_until_caught_up(inserts.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
                        .trigger(availableNow=True).start())
    return spending().where("total_after IS NOT NULL").select("vehicle_id", "change_id", "crossed_at", "total_after")
