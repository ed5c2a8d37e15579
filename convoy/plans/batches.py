"""Applying batched maintenance changes all-or-nothing per batch.

Batches apply in batch_id order and rows by seq. A batch is rejected whole
when any row fails: missing vehicle, date or cost on an insert or update, a
negative cost, a vehicle not in the vehicle table, an update or delete of
an absent service, or a (new) vehicle whose current total - earlier rows of
the batch included, the row itself excluded - is already over the active
spending threshold. Accepted inserts take the next serial keys in
application order, and later changes may name those keys.

Whether a batch is accepted depends on the batches accepted before it. All
batches are therefore judged at once, in rounds: each against the history
that the last round's verdicts imply. A round settles at least the first batch
whose verdict was still wrong, as everything before that one is right, so the
rounds end, and they end with the verdicts of a replay in order. In practice a
few rounds do, because few batches meet on a vehicle that is near its limit.

A round is joins and running sums over the change rows alone. The service
table is read once before, for the services and vehicles that changes name, and
once after, for the new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.operators.keys import dense_number
from convoy.operators.limits import active_threshold, over_limit
from convoy.operators.sequence import carried_before
from convoy.plans.finance import cost_by_vehicle
from convoy.plans.maintenance import MAINTENANCE_COLUMNS, mark_under_maintenance, recompute_vehicle_totals
from convoy.session import work_path
from convoy.sources.tables import FleetTables

SLICE_ROWS = 100_000  # changes of one vehicle or service that a task may hold in order


def writes() -> Column:
    """Whether a change brings new values."""
    return F.col("op").isin("INSERT", "UPDATE")


def names_service() -> Column:
    return F.col("op").isin("UPDATE", "DELETE")


def own_failure() -> Column:
    """Why a change fails whatever came before it, or null."""
    missing = F.col("vehicle_id").isNull() | F.col("maintenance_date").isNull() | F.col("cost").isNull()
    return (F.when(~F.col("op").isin("INSERT", "UPDATE", "DELETE"), "unknown operation")
            .when(writes() & missing, "missing vehicle, date or cost")
            .when(writes() & (F.col("cost") < 0), "negative cost")
            .when(writes() & ~F.col("vehicle_known"), "unknown vehicle")
            .when(names_service() & F.col("maintenance_id").isNull(), "absent service"))


def prepared_changes(maintenance: DataFrame, changes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The changes in order of application, with the stored state they refer to."""
    known = vehicles.select("vehicle_id", F.lit(True).alias("vehicle_known")).distinct()
    stored = maintenance.select("maintenance_id", F.struct(F.col("vehicle_id").alias("vehicle"), "cost",
                                                           F.lit(True).alias("exists")).alias("stored"))
    rows = (changes.withColumn("op", N.change_op("op"))
            .join(known, "vehicle_id", "left").withColumn("vehicle_known", F.coalesce("vehicle_known", F.lit(False)))
            .withColumn("own_failure", own_failure())
            .select("change_id", "batch_id", "seq", "op", "maintenance_id", "vehicle_id", "cost", "own_failure")
            .join(stored, "maintenance_id", "left"))
    return dense_number(rows, ["batch_id", "seq", "change_id"], out="place")


def judged(rows: DataFrame, accepted: DataFrame, totals: DataFrame, max_id: Column, threshold: Column) -> DataFrame:
    """Each change with ``failure``, the reason it fails after the ``accepted`` batches before it.

    A change also sees the earlier ones of its own batch, accepted or not.
    """
    grain = F.floor(F.col("place") / SLICE_ROWS)
    batch = Window.partitionBy("batch_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    is_new = (F.col("op") == "INSERT").cast("long")
    x = (rows.join(accepted, "batch_id").withColumn("counted", F.when(F.col("accepted"), is_new))
         .withColumn("all", F.lit(0)))
    x = carried_before(x, ["all"], "place", grain, sums={"earlier": "counted"})
    # A rejected batch counts its own inserts on from those accepted before it.
    own = F.when(~F.col("accepted"), F.coalesce(F.sum(is_new).over(batch), F.lit(0))).otherwise(0)
    x = (x.withColumn("new_id", F.when(F.col("op") == "INSERT", max_id + F.col("earlier") + own + 1))
         .withColumn("service", F.coalesce("new_id", "maintenance_id", -F.col("place"))))

    # The service as the change finds it: as left by its batch, else by accepted ones, else as stored.
    left = F.struct(F.when(writes(), F.col("vehicle_id")).alias("vehicle"), F.when(writes(), F.col("cost")).alias("cost"),
                    writes().alias("exists"))
    x = x.withColumn("left", left).withColumn("left_accepted", F.when(F.col("accepted"), F.col("left")))
    x = carried_before(x, ["service"], "place", grain, lasts={"found": "left_accepted"})
    x = (x.withColumn("found", F.coalesce(F.lag("left").over(Window.partitionBy("service", "batch_id").orderBy("place")),
                                          "found", "stored"))
         .withColumn("absent", names_service() & ~F.coalesce("found.exists", F.lit(False))))

    # What it adds to its vehicle's total and takes from that of the vehicle the service was on.
    taken = F.when(names_service() & F.col("found.exists"), -F.col("found.cost"))
    added = F.when(writes(), F.col("cost"))
    same = F.col("vehicle_id").eqNullSafe(F.col("found.vehicle"))
    money = "decimal(20,2)"
    moves = F.array(
        F.struct(F.when(writes(), F.col("vehicle_id")).alias("vehicle_id"), writes().alias("asks"),
                 (F.coalesce(added, F.lit(0)) + F.when(same, F.coalesce(taken, F.lit(0))).otherwise(0)).cast(money)
                 .alias("delta")),
        F.struct(F.when(~same | ~writes(), F.col("found.vehicle")).alias("vehicle_id"), F.lit(False).alias("asks"),
                 taken.cast(money).alias("delta")))
    events = (x.select("place", "batch_id", "accepted", F.explode(moves).alias("m"))
              .select("place", "batch_id", "accepted", "m.*").where("vehicle_id is not null and (asks or delta is not null)")
              .withColumn("delta_accepted", F.when(F.col("accepted"), F.col("delta"))))
    events = carried_before(events, ["vehicle_id"], "place", grain, sums={"prior": "delta_accepted"})
    in_batch = (Window.partitionBy("vehicle_id", "batch_id").orderBy("place")
                .rowsBetween(Window.unboundedPreceding, -1))
    own = F.when(~F.col("accepted"), F.coalesce(F.sum("delta").over(in_batch), F.lit(0))).otherwise(0)
    over = (events.withColumn("prior", F.col("prior") + own).where("asks").join(totals, "vehicle_id", "left")
            .where(over_limit(F.coalesce("total", F.lit(0)) + F.col("prior"), threshold))
            .select("place", F.lit(True).alias("over")))
    failure = F.coalesce("own_failure", F.when(F.col("absent"), "absent service"),
                         F.when(F.col("over"), "over spending limit"))
    return x.join(over, "place", "left").withColumn("failure", failure)


def replay_outcomes(maintenance: DataFrame, changes: DataFrame, vehicles: DataFrame,
                    limits: DataFrame) -> DataFrame:
    """(change_id, batch_id, seq, op, accepted, reason, new_id) per change.

    ``reason`` stands at the first change of a rejected batch that fails.
    """
    rows = prepared_changes(maintenance, changes, vehicles).checkpoint(eager=True)
    touched = rows.select("vehicle_id").union(rows.select("stored.vehicle")).distinct()
    totals = (cost_by_vehicle(maintenance).join(touched, "vehicle_id", "left_semi")
              .select("vehicle_id", F.col("cost").alias("total")).checkpoint(eager=True))
    max_id = F.coalesce(maintenance.agg(F.max("maintenance_id")).scalar(), F.lit(0))
    accepted = rows.groupBy("batch_id").agg((F.count("own_failure") == 0).alias("accepted"))
    while True:
        verdicts = judged(rows, accepted, totals, max_id, active_threshold(limits)).checkpoint(eager=True)
        batches = (verdicts.groupBy("batch_id", "accepted")
                   .agg(F.min(F.when(F.col("failure").isNotNull(), F.col("place"))).alias("first"))
                   .withColumn("passes", F.col("first").isNull()))
        if batches.where("accepted != passes").isEmpty():
            return (verdicts.join(batches.select("batch_id", "first"), "batch_id")
                    .select("change_id", "batch_id", "seq", "op", "accepted",
                            F.when(F.col("place") == F.col("first"), F.col("failure")).alias("reason"),
                            F.when(F.col("accepted"), F.col("new_id")).alias("new_id")))
        accepted = batches.select("batch_id", F.col("passes").alias("accepted"))


def apply_outcomes(maintenance: DataFrame, changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The snapshot after the accepted changes (distributed, keyed by service id)."""
    acc = (changes.withColumn("op", N.change_op("op")).drop("batch_id", "seq")
           .join(outcomes.where("accepted").select("change_id", "batch_id", "seq", "new_id"), "change_id"))
    acc = acc.withColumn("target_id", F.coalesce("new_id", "maintenance_id"))
    last = (acc.groupBy("target_id")
            .agg(F.max_by(F.struct("op", "vehicle_id", "maintenance_date", "cost", "description"),
                          F.struct("batch_id", "seq", "change_id")).alias("a")))
    kept = maintenance.join(last.select(F.col("target_id").alias("maintenance_id")), "maintenance_id", "left_anti")
    changed = (last.where(F.col("a.op") != "DELETE")
               .select(F.col("target_id").alias("maintenance_id"), F.col("a.vehicle_id").alias("vehicle_id"),
                       F.col("a.maintenance_date").alias("maintenance_date"),
                       F.col("a.cost").cast("decimal(10,2)").alias("cost"),
                       F.col("a.description").alias("description")))
    return kept.select(*MAINTENANCE_COLUMNS).unionByName(changed)


def apply_maintenance_batches(spark: SparkSession, maintenance: DataFrame, changes: DataFrame,
                              vehicles: DataFrame, limits: DataFrame, path: str) -> DataFrame:
    """Replay the batches and write the new service snapshot, the vehicles
    with new services marked, the recomputed totals and the rejected batches
    under ``path``; return the snapshot."""
    outcomes = replay_outcomes(maintenance, changes, vehicles, limits).checkpoint(eager=True)
    snapshot = apply_outcomes(maintenance, changes, outcomes)
    snapshot.write.mode("errorifexists").parquet(f"{path}/maintenance")
    snapshot = spark.read.parquet(f"{path}/maintenance")
    inserted = changes.join(outcomes.where("accepted AND op = 'INSERT'").select("change_id"), "change_id")
    mark_under_maintenance(vehicles, inserted).write.mode("errorifexists").parquet(f"{path}/vehicles")
    recompute_vehicle_totals(vehicles, snapshot).write.mode("errorifexists").parquet(f"{path}/vehicle_totals")
    (outcomes.where(F.col("reason").isNotNull()).select("batch_id", "change_id", "reason")
     .write.mode("errorifexists").parquet(f"{path}/rejected_batches"))
    return snapshot


def apply_maintenance_batches_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return apply_maintenance_batches(spark, t.maintenance, t.maintenance_changes, t.vehicles,
                                     t.business_limits, work_path(spark, "batches"))
