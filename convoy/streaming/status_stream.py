"""Streams over the two-site shipment status log.

The log arrives in received_at order; a row can describe a change made up
to weeks earlier (changed_at). Repeated log_ids are exact copies and carry
the same received_at, so a row is looked for only among those of its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.functions.scalars import micros_between
from convoy.sources.tables import SCHEMAS
from convoy.streaming.runner import (current_values, instant_of, keep_new_rows, read_stream,
                                     run_until_caught_up, upsert_by_epoch, wall_clock_of)

LOG_COLUMNS = ["log_id", "shipment_id", "site", "status", "changed_at", "received_at"]


def normalize_log(log: DataFrame) -> DataFrame:
    """Sites trimmed and lower-cased; statuses in list spelling (NULL when off-list)."""
    return (log.withColumn("site", N.site_trimmed("site"))
            .withColumn("status", N.shipment_status("status")))


# --- ingest_status_log_resumable -------------------------------------------------

def ingest_status_log(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Ingest whatever has arrived under ``source`` into ``out`` and stop.

    Every log row is kept once, as sent, in any order of arrival. Progress
    lives in ``checkpoint``; calling again resumes.
    """
    raw = read_stream(spark, "shipment_status_log", source, files_per_batch)
    run_until_caught_up(keep_new_rows(raw, out, checkpoint, "log_id", "received_at"))


def ingested_log(spark: SparkSession, out: str, kind: str = "clean") -> DataFrame:
    """The ingested rows of one kind: clean, with normalised site and status, or
    quarantine, those with an unknown site or status as they were sent."""
    rows = spark.read.schema(SCHEMAS["shipment_status_log"]).parquet(out)
    site, status = N.site_trimmed("site"), N.shipment_status("status")
    good = F.coalesce(status.isNotNull() & site.isin(*N.SITES), F.lit(False))
    kept = normalize_log(rows.where(good)) if kind == "clean" else rows.where(~good)
    return kept.select(*LOG_COLUMNS)


# --- stream_latest_shipment_status ---------------------------------------------------

def latest_status_stream(log: DataFrame) -> DataFrame:
    """Per shipment, the row with the latest change (ties: larger log id).

    ``max(struct(changed_at, log_id, ...))`` is order-insensitive, so a late
    row with an older change can never override a newer one, and copies of a
    row change nothing.
    """
    norm = normalize_log(log).where(F.col("status").isNotNull())
    latest = F.max(F.struct("changed_at", "log_id", "status", "site")).alias("_latest")
    return norm.groupBy("shipment_id").agg(latest)


def stream_latest_shipment_status(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Run the latest-status stream over what has arrived and return each shipment's current status."""
    stream = latest_status_stream(read_stream(spark, "shipment_status_log", source, files_per_batch))
    run_until_caught_up(upsert_by_epoch(stream, out, checkpoint))
    state = current_values(spark, out, ["shipment_id"])
    return state.select("shipment_id", F.col("_latest.status").alias("status"),
                        F.col("_latest.site").alias("site"), F.col("_latest.changed_at").alias("changed_at"))


# --- stream_hourly_status_counts --------------------------------------------------------

def hourly_status_counts(log: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Changes per hour and status in a log without copies, counting rows that
    arrive at most ``max_delay_days`` after the change."""
    accepted = log.where(F.col("received_at") - F.col("changed_at")
                         <= F.make_dt_interval(F.lit(max_delay_days)))
    norm = normalize_log(accepted).where(F.col("status").isNotNull())
    return (norm.groupBy(F.window(instant_of("changed_at"), "1 hour").alias("w"), "status")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select(wall_clock_of(F.col("w.start")).alias("window_start"), "status", "changes"))


def stream_hourly_status_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Take in what has arrived and return the counts of all rows so far.

    Each log row is kept once, so a wrong time in one row costs no other row.
    """
    raw = read_stream(spark, "shipment_status_log", source, files_per_batch)
    run_until_caught_up(keep_new_rows(raw, out, checkpoint, "log_id", "received_at"))
    return hourly_status_counts(spark.read.schema(raw.schema).parquet(out))


# --- stream_site_conflicts --------------------------------------------------------------

CONFLICT_WINDOW_MINUTES = 10
PAIR_SCHEMA = ("shipment_id long, ops_log_id long, support_log_id long, ops_status string, "
               "support_status string, _epoch long")


def _pairs(ops: DataFrame, support: DataFrame, minutes: int) -> DataFrame:
    o, s = ops.alias("o"), support.alias("s")
    gap = F.abs(micros_between(F.col("o.changed_at"), F.col("s.changed_at")))
    cond = ((F.col("o.shipment_id") == F.col("s.shipment_id"))
            & (gap <= F.lit(minutes * 60_000_000)) & (F.col("o.status") != F.col("s.status")))
    return o.join(s, cond).select(
        F.col("o.shipment_id").alias("shipment_id"), F.col("o.log_id").alias("ops_log_id"),
        F.col("s.log_id").alias("support_log_id"), F.col("o.status").alias("ops_status"),
        F.col("s.status").alias("support_status"))


def _month(c) -> F.Column:
    return F.trunc(F.to_date(c), "month")


def site_conflicts_batch(batch: DataFrame, history: DataFrame, minutes: int = CONFLICT_WINDOW_MINUTES
                         ) -> tuple[DataFrame, DataFrame]:
    """(new rows, new conflict pairs) for one micro-batch against the rows
    already seen. Each pair is found when its second row arrives, however
    late: the seen rows are kept in a table partitioned by change month, and
    only the months within the window of the batch's rows are read.
    """
    rows = (normalize_log(batch).where(F.col("status").isNotNull() & F.col("site").isin(*N.SITES))
            .dropDuplicates(["log_id"]).withColumn("month", _month("changed_at")))
    window = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    near_months = rows.select(F.explode(F.array(_month(F.col("changed_at") - window),
                                                _month(F.col("changed_at") + window))).alias("month")).distinct()
    seen = history.join(near_months, "month", "left_semi")  # month is the partition column: pruned at run time
    fresh = rows.join(seen.select("log_id"), "log_id", "left_anti")
    fresh_ops, fresh_sup = fresh.where("site = 'ops'"), fresh.where("site = 'support'")
    seen_ops, seen_sup = seen.where("site = 'ops'"), seen.where("site = 'support'")
    pairs = (_pairs(fresh_ops, fresh_sup, minutes)
             .unionByName(_pairs(fresh_ops, seen_sup, minutes))
             .unionByName(_pairs(seen_ops, fresh_sup, minutes)))
    return fresh, pairs


def stream_site_conflicts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Pairs of disagreeing ops/support reports within ten minutes of each other."""
    history_path, pairs_path = f"{out}/seen", f"{out}/pairs"
    log = read_stream(spark, "shipment_status_log", source, files_per_batch)
    empty = spark.createDataFrame([], log.schema).withColumn("month", _month("changed_at"))
    empty.write.mode("ignore").partitionBy("month").parquet(history_path)
    spark.createDataFrame([], PAIR_SCHEMA).write.mode("ignore").parquet(pairs_path)

    def process(batch: DataFrame, epoch: int) -> None:
        history = spark.read.schema(empty.schema).parquet(history_path)
        fresh, pairs = site_conflicts_batch(batch, history)
        fresh = fresh.checkpoint(eager=True)
        # Pairs first, then the seen rows: a retried epoch recomputes the same
        # pairs, and readers collapse repeats by the pair key.
        pairs.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(pairs_path)
        fresh.select(*empty.columns).write.mode("append").partitionBy("month").parquet(history_path)

    query = (log.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return (spark.read.schema(PAIR_SCHEMA).parquet(pairs_path)
            .dropDuplicates(["ops_log_id", "support_log_id"]).drop("_epoch"))
