"""Groups of texts that are copies or near copies of each other.

A text is the set of its runs of five words. Each run is a region at which
darts are thrown: their heights form a Poisson process drawn from the run's
hash, so equal runs in different texts are hit by the same darts. Every dart
belongs to one coordinate of the signature, which keeps its lowest dart. Two
texts agree in a coordinate with the probability of their Jaccard similarity,
and the number of darts needed hardly grows with the length of the text.

Texts that agree in all coordinates of a band are compared by their true
similarity. First each is compared with the one that shares most bands with
others, as an original does with its variants. That joins most groups whole,
and only texts still apart are then compared with all others of their band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.decontamination import STEP, _mixed, run_hashes, word_hashes
from convoy.llm.tables import documents, saved, text_slices

SHINGLE = 5
COORDINATES, BAND = 128, 4
SIMILAR = 0.8
# With so many darts a text leaves a coordinate empty once in 400 texts.
DARTS = COORDINATES * (np.log(COORDINATES) + 6)
# Texts of a band are compared in blocks of so many runs, each text counting as some more.
BLOCK_RUNS, TEXT_RUNS = 1 << 20, 256
# Texts are signed in parts of at most so many, and of about so many bytes.
TEXTS, PART_BYTES = 512, 1 << 20
TEXT_KEY = "xxhash64(coalesce(text, ''))"


def shingles(texts: list[str | None], weighted: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of word runs of all texts, sorted within each text, and their texts.

    A text of fewer words has one run, all of it. When ``weighted``, the second
    and later occurrences of a run count as runs of their own.
    """
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    runs = run_hashes(words, SHINGLE)
    inside = owner[:len(runs)] == owner[SHINGLE - 1:]
    runs, owners = runs[inside], owner[:len(runs)][inside]
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = [run_hashes(words[ends[i] - counts[i]:ends[i]], int(counts[i]))[0] for i in short]
    runs, owners = np.r_[runs, np.array(whole, np.uint64)], np.r_[owners, short]
    order = np.lexsort((runs, owners))
    runs, owners = runs[order], owners[order]
    again = np.r_[False, (runs[1:] == runs[:-1]) & (owners[1:] == owners[:-1])][:len(runs)]
    if weighted:
        at = np.arange(len(runs))
        repeat = at - np.maximum.accumulate(np.where(again, 0, at))
        return _mixed(runs + repeat.astype(np.uint64) * STEP), owners
    return runs[~again], owners[~again]


def signatures(runs: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the name of the lowest dart of each coordinate."""
    ceiling = (DARTS / np.maximum(np.bincount(owners, minlength=texts), 1))[owners]
    height, at, draw = np.zeros(len(runs)), np.arange(len(runs)), runs
    cells, heights, names = [], [], []
    while len(at):
        draw = _mixed(draw + STEP)
        height = height - np.log1p(-(draw >> np.uint64(11)).astype(float) / (1 << 53))
        below = height < ceiling[at]
        at, draw, height = at[below], draw[below], height[below]
        name = _mixed(draw ^ STEP)
        cells.append(owners[at] * COORDINATES + (name % np.uint64(COORDINATES)).astype(np.int64))
        heights.append(height)
        names.append(name)
    cell, names_all = np.concatenate(cells or [at]), np.concatenate(names or [draw])
    order = np.lexsort((np.concatenate(heights or [height]), cell))
    first = order[np.r_[True, np.diff(cell[order]) > 0]] if len(order) else order
    # An empty coordinate gets a name that only texts with the same runs have.
    own = np.zeros(texts, np.uint64)
    np.bitwise_xor.at(own, owners, _mixed(runs))
    out = _mixed(own[:, None] + np.arange(1, COORDINATES + 1, dtype=np.uint64)).reshape(-1)
    out[cell[first]] = names_all[first]
    return out.reshape(texts, COORDINATES)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values))


def _signed(weighted: bool):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only a few texts at a time are unpacked, as a worker keeps the memory that it once took.
        for batch in batches:
            at = 0
            for texts in (part for start in range(0, len(batch), TEXTS)
                          for part in text_slices(batch["text"].slice(start, TEXTS), PART_BYTES)):
                runs, owners = shingles(texts.to_pylist(), weighted)
                names = signatures(runs, owners, len(texts))
                keys = np.zeros((len(texts), COORDINATES // BAND), np.uint64)
                for i in range(BAND):
                    keys = keys * STEP + names[:, i::BAND]
                keys = _mixed(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)
                sets = (runs >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, len(texts)), _lists(keys.reshape(-1), np.full(len(texts), keys.shape[1])),
                     _lists(sets, np.bincount(owners, minlength=len(texts)))], ["id", "bands", "runs"])
                at += len(texts)
    return signed


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each text of a band with the band's hub, the text that meets most others in all its bands."""
    met = members.groupBy("id").agg(F.sum("texts").alias("met"))
    hubs = members.join(met, "id").groupBy("band").agg(F.max(F.struct("met", "id"))["id"].alias("hub"))
    return (members.join(hubs, "band").where("id <> hub")
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())


def _cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``id``, ``root``, ``band`` and ``cell``, such that any two texts of a band with different roots share a cell.

    Texts of a band's largest group need to meet only those outside it.
    """
    placed = (members.where("texts > 2").join(groups, "id", "left")
              .select("band", "id", "weight", F.coalesce("root", "id").alias("root")))
    parts = placed.groupBy("band", "root").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("texts"),
                                               F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"))
    largest = F.max(F.struct("weight", "root"))
    # Several bands often hold the same texts; one of them is enough.
    mixed = (parts.groupBy("band").agg(largest.alias("most"), F.sum("weight").alias("all"), F.sum("texts").alias("n"),
                                       F.sum("ids").alias("ids"), F.count(F.lit(1)).alias("roots"))
             .where("roots > 1").dropDuplicates(["n", "ids"])
             .select("band", F.col("most.root").alias("main"),
                     F.expr(f"1 + (all - most.weight) div {BLOCK_RUNS}").alias("few"),
                     F.expr(f"1 + most.weight div {BLOCK_RUNS}").alias("many")))
    return (placed.join(mixed, "band")
            .withColumn("own", F.expr("if(root = main, few + pmod(xxhash64(id), many), pmod(xxhash64(id), few))"))
            .withColumn("other", F.explode(F.expr("sequence(0L, if(root = main, few, few + many) - 1)")))
            .where("own <> other")
            .select("id", "root", "band", F.struct(F.least("own", "other"), F.greatest("own", "other")).alias("cell")))


def _joining(cell: pd.DataFrame) -> pd.DataFrame:
    """Links between similar texts of different groups, as few as join them.

    Texts are compared with all others in turn, those with the most common
    runs first, until the ones not yet compared are all in one group.
    """
    sizes = cell["runs"].map(len).to_numpy()
    starts = np.cumsum(sizes) - sizes
    _, runs = np.unique(np.concatenate(cell["runs"].to_numpy()), return_inverse=True)
    _, group = np.unique(cell["root"], return_inverse=True)
    common = np.add.reduceat(np.bincount(runs)[runs], starts) / sizes
    ids, waiting, links = cell["id"].to_numpy(), np.ones(len(cell), bool), []
    marked = np.zeros(len(runs), bool)
    turn = int(np.argmax(common))
    while True:
        own = runs[starts[turn]:starts[turn] + sizes[turn]]
        marked[own] = True
        both = np.add.reduceat(marked[runs], starts, dtype=np.int64)
        marked[own] = False
        waiting[turn] = False
        near = np.flatnonzero((both >= SIMILAR * (sizes + sizes[turn] - both)) & (group != group[turn]))
        near = near[np.unique(group[near], return_index=True)[1]]
        links += [(ids[turn], ids[i]) for i in near]
        group[np.isin(group, group[near])] = group[turn]
        counts = np.bincount(group[waiting], minlength=1)
        apart = waiting & (group != np.argmax(counts))
        if not apart.any():
            return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        turn = int(np.argmax(np.where(apart, common, -1)))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the least id of its component, for every id with a link.

    Each round links every node to the least of its neighbours, first for the
    larger, then for the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the component's size.
    """
    links = saved(links.select("a", "b"), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .where("a <> b").distinct())
        # Links now lead from larger ids to smaller ones.
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = saved(smaller.where("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now


def near_copies(docs: DataFrame, weighted: bool = False) -> DataFrame:
    """``id`` and ``root`` of every text that is a near copy of a different text.

    Ids are ``TEXT_KEY``, so exact copies share one. A group is held together by
    pairs with a Jaccard similarity of at least ``SIMILAR``. Texts without words
    are near copies of nothing. Missing texts count as empty ones.
    """
    signed = saved(docs.select(F.expr(TEXT_KEY).alias("id"), "text").mapInArrow(
        _signed(weighted), "id long, bands array<long>, runs array<int>"), "signatures")
    sets = signed.where(F.size("runs") > 0).dropDuplicates(["id"])
    rows = sets.select("id", (F.size("runs") + TEXT_RUNS).cast("long").alias("weight"), F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = saved(rows.join(shared, "band"), "bands")
    sets = sets.select("id", "runs")
    joined = (saved(_hub_pairs(members), "pairs").join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
              .withColumn("both", F.size(F.array_intersect("x", "y"))))
    groups = components(joined.where(F.col("both") >= SIMILAR * (F.size("x") + F.size("y") - F.col("both"))))
    more = saved(_cells(members, groups).join(sets, "id").groupBy("band", "cell")
                 .applyInPandas(_joining, "a long, b long"), "joining")
    return groups if more.isEmpty() else components(groups.toDF("a", "b").union(more))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of copies and near copies.

    Of rows with equal texts, missing and empty ones included, any one stays.
    An empty table gives an empty result.
    """
    groups = near_copies(docs).where("id <> root").select(F.col("id").alias("_text"))
    keyed = docs.withColumn("_text", F.expr(TEXT_KEY))
    return keyed.join(groups, "_text", "left_anti").dropDuplicates(["_text"]).select(*docs.columns)


def group_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of every document, named by the least ``doc_id`` in it."""
    docs = documents(spark, base)
    keyed = docs.select("doc_id", F.expr(TEXT_KEY).alias("id"))
    placed = saved(keyed.join(near_copies(docs), "id", "left")
                   .select("doc_id", F.coalesce("root", "id").alias("root")), "groups")
    groups = placed.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return placed.join(groups, "root").select("doc_id", "group_id", "group_size")
