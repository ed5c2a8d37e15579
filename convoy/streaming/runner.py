"""Running fleet streams and reading back their results.

Streams read Parquet files as they arrive in a folder (or a glob of
folders), with the table's declared schema. Every run uses a checkpoint
folder, so a stopped stream resumes where it left off.

Two sink styles are used:

* update-mode aggregates go through ``foreachBatch`` into an epoch-tagged
  append-only table; the current value of a key is its row from the latest
  epoch. A retried epoch rewrites identical rows, so reading is idempotent;
* rows that must each count once go to a table by month, against which every
  micro-batch is matched first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from convoy.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, name: str, source: str, files_per_batch: int | None = None
                ) -> DataFrame:
    """A fleet table arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def instant_of(c: str | Column) -> Column:
    """A zone-less wall-clock time as the instant it names in UTC, whatever
    the session's time zone (windows and watermarks need instants)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), col))


def wall_clock_of(c: str | Column) -> Column:
    """The inverse of ``instant_of``: back to a zone-less timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch())


def event_time(df: DataFrame, col: str, delay: str, alias: str | None = None) -> DataFrame:
    """Watermark ``df`` on a zone-less timestamp column, through a helper
    instant column (``_ev_<col>``)."""
    name = alias or f"_ev_{col}"
    return df.withColumn(name, instant_of(col)).withWatermark(name, delay)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to drain what has arrived, then stop."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def keep_new_rows(stream: DataFrame, path: str, checkpoint: str, key: str, time: str) -> StreamingQuery:
    """Start a stream that keeps each ``key`` once in ``path``, however late a row arrives.

    Copies of a row have the same ``time``, so a micro-batch is matched only
    against the rows kept for its own months. A batch that is tried again finds
    what it has kept already, and adds only the rest.
    """
    kept = stream.withColumn("_month", F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none")))
    spark, schema = stream.sparkSession, kept.schema
    spark.createDataFrame([], schema).write.mode("append").partitionBy("_month").parquet(path)

    def add(batch: DataFrame, epoch: int) -> None:
        months = [r["_month"] for r in batch.select("_month").distinct().collect()]
        seen = spark.read.schema(schema).parquet(path).where(F.col("_month").isin(months)).select(key)
        (batch.dropDuplicates([key]).join(seen, key, "left_anti").select(*kept.columns)
         .write.mode("append").partitionBy("_month").parquet(path))

    return (kept.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def upsert_by_epoch(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start an update-mode stream whose changed rows are appended per epoch."""
    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch)).write.mode("append").parquet(path)

    return (stream.writeStream.outputMode("update").foreachBatch(write_epoch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row per key from an epoch-tagged update table."""
    updates = spark.read.parquet(path)
    values = [c for c in updates.columns if c not in keys and c != "_epoch"]
    latest = F.max_by(F.struct(*values), F.col("_epoch")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
