"""Shards that each mirror the mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. The rank
divided by the size of the source, the fractional rank, spreads every source
evenly over [0, 1), so cutting the rows sorted by it into equal runs gives
shards that hold every source in its overall share, to within a row or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.ordering import shuffled_share, with_running_total
from convoy.llm.tables import documents, saved


def stratified_shards(rows: DataFrame, shards: int, strata: list[str], key: list[str],
                      seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    Row counts of shards differ by at most one. ``key`` names the columns that
    drive the shuffle; rows equal in all of them are interchangeable, and null
    is a value like any other there and in ``strata``. An empty table gives an
    empty result. Columns named as the new ones are replaced.
    """
    rows = rows.drop("shard", "slot").withColumn("_share", shuffled_share(*key, seed=seed))
    ranked = with_running_total(rows, strata, "_share", key, F.lit(1), "_rank", "_size")
    ranked = ranked.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_size"))
    placed = with_running_total(ranked, [], "_share", [*strata, *key], F.lit(1), "_place", "_rows")
    return (placed
            .withColumn("shard", F.expr(f"int(_place * {shards} div _rows)"))
            .withColumn("slot", F.expr(f"_place - (shard * _rows + {shards - 1}) div {shards}"))
            .drop("_share", "_rank", "_size", "_place", "_rows"))


def shard_documents(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document.

    ``size`` is the UTF-8 length of the text and 16 bytes for its record.
    Shards hold equal counts of rows, so ``law`` is ``rows`` and there is no
    ``grown_shard``. Only these light columns are shuffled, never texts.
    """
    light = saved(documents(spark, base).select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")), "shards")
    placed = stratified_shards(light, shards, ["source"], ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
