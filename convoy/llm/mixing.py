"""Interleaving sources so that any stretch of the corpus meets target weights.

Each source is a stream of blocks of equal size. Block k of a source with
weight w may start at time k / w and must be placed by time (k + 1) / w, one
block being placed per time slot. Placing the released block with the earliest
deadline first keeps every source within one block of its target at all times
(Pfair scheduling). The schedule repeats: it is worked out for one period, a
short table, and the slot of any block of any source follows from it by
arithmetic. A source has a whole number of blocks in a period, but blocks of a
size of its own, so that its bytes meet its exact weight in every period.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.ordering import shuffled_share, with_running_total
from convoy.llm.tables import documents


def period_quotas(weights: dict, slots: int) -> dict:
    """Whole blocks per period for each source: at least one, ``slots`` in all."""
    whole = sum(weights.values())
    exact = {s: w / whole * (slots - len(weights)) for s, w in weights.items()}
    quotas = {s: 1 + int(x) for s, x in exact.items()}
    largest_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))
    for source in largest_rest[:slots - sum(quotas.values())]:
        quotas[source] += 1
    return quotas


def pfair_period(quotas: dict) -> dict:
    """The slots of each source's blocks in one period, earliest deadline first."""
    period = sum(quotas.values())
    slots: dict = {source: [] for source in quotas}
    names = sorted(quotas, key=str)
    waiting = [(0, i, 0) for i in range(len(names))]  # release, source, block
    ready: list = []  # deadline, source, block
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // quotas[names[i]]), i, k))
        _, i, k = heapq.heappop(ready)
        slots[names[i]].append(now)
        if k + 1 < quotas[names[i]]:
            heapq.heappush(waiting, ((k + 1) * period // quotas[names[i]], i, k + 1))
    return slots


def stream_lengths(totals: dict, wanted: dict) -> dict:
    """Bytes that each source adds to the mixture, in proportion to ``wanted``.

    The neediest source is used once, and one for which nothing is wanted too.
    """
    scale = max((n / wanted[s] for s, n in totals.items() if wanted[s]), default=0)
    return {s: max(n, round(wanted[s] * scale)) for s, n in totals.items()}


def mix_sources(docs: DataFrame, weights: dict | None = None, temper: float = 0.9,
                block_bytes: int = 1 << 16, seed: int = 23) -> DataFrame:
    """``docs`` placed in one mixed order: sort by ``mix_slot``, then ``mix_start``.

    ``weights`` gives each source's wanted share of bytes; a source it leaves
    out, or gives nothing, is spread over the mixture once. Without it, shares
    are the natural ones raised to ``temper``, which lifts small sources. The
    schedule lasts until every document has been placed, so a source that is
    short of its target starts again: its documents recur with a higher
    ``mix_pass``. No document is left out.

    Null is a source of its own. Missing and empty texts count one byte.
    Repeated rows are placed one after another. Blocks have at most
    ``block_bytes``; a document longer than its block is placed where it
    starts. An empty table gives an empty result. Columns named as the new
    ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_pass", "mix_slot", "mix_start")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    totals = {r["source"]: r["bytes"] for r in
              docs.groupBy("source").agg(F.sum(size).alias("bytes")).collect()}
    wanted = {s: (weights.get(s, 0) if weights else n ** temper) for s, n in totals.items()}
    if not any(wanted.values()):
        wanted = dict.fromkeys(totals, 1)
    lengths = stream_lengths(totals, wanted)
    quotas = period_quotas(lengths, max(1000, 10 * len(totals)))
    period = sum(quotas.values())
    periods = max((-(-n // (quotas[s] * block_bytes)) for s, n in lengths.items()), default=1)
    slots = spark.createDataFrame(
        [(s, quotas[s], lengths[s], k, slot)
         for s, own in pfair_period(quotas).items() for k, slot in enumerate(own)],
        "_source string, _quota long, _stream long, _step long, _slot long")
    streams = slots.where("_step = 0").select("_source", "_quota", "_stream")

    rows = docs.withColumn("_share", shuffled_share("doc_id", F.crc32(F.col("text").cast("binary")), seed=seed))
    rows = with_running_total(rows, ["source"], "_share", ["doc_id"], size, "_before", "_total")
    # Both tables have at most as many rows as a period has slots.
    rows = rows.join(F.broadcast(streams), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = (rows
              .withColumn("mix_pass", F.explode(F.expr("sequence(0L, (_stream - _before - 1) div _total)")))
              .withColumn("mix_start", F.expr("_before + mix_pass * _total"))
              .withColumn("_block", F.expr(
                  f"least(floor(mix_start / _stream * (_quota * {periods}L)), _quota * {periods}L - 1)"))
              .withColumn("_turn", F.expr("_block % _quota"))
              .join(F.broadcast(slots.select("_source", "_step", "_slot")),
                    F.col("source").eqNullSafe(F.col("_source")) & (F.col("_turn") == F.col("_step")))
              .withColumn("mix_slot", F.expr(f"_block div _quota * {period}L + _slot")))
    return placed.select(*docs.columns, "mix_pass", "mix_slot", "mix_start")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in the mixed order of all sources."""
    mixed = mix_sources(documents(spark, base))
    return mixed.select("doc_id", "source", "mix_pass", "mix_slot", "mix_start")
