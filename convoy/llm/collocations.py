"""Phrases of two and three words that stand together more often than apart.

Words are counted first. Then neighbouring words that are both frequent are
counted as pairs, and in the same way neighbouring frequent pairs, which are the
phrases of three words. Every word and pair is known by a 64-bit name.

A task counts its pairs in tiles. The most frequent words have ranks, and a tile
holds the pairs of a thousand ranks with another thousand. Where many pairs fall
into a tile, each has a cell of its own and one pass counts them; all others are
sorted and counted as runs. Spark adds up the tasks' counts.

Tasks learn which words or pairs are frequent from two tables of fixed size, so
that nothing sent to them grows with the corpus: the ranks, and a set of bits
in which every frequent name has one. Of a huge corpus some rare pairs pass the
bits as well; they are counted and then dropped for their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.llm.tables import documents, saved, text_slices

SPACES, STOPS = b"\x20\x09", b".,;:!?\x0A\x0B\x0C\x0D"
RANKS, TILE = 1 << 14, 1 << 10
BITS, BIT_PARTS = 1 << 25, 32
HELD = 2_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
KIND = np.zeros(256, np.uint8)
KIND[list(SPACES)], KIND[list(STOPS)] = 1, 2


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in lower case, and whether the next one follows in the same piece."""
    whole = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], pc.fill_null(texts, "")), "\n")
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)
    kind = KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                             [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])])
    return words, np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A name for each ordered pair of names."""
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def word_names(words: pa.Array, lang: str) -> np.ndarray:
    """A name for each word of a language."""
    known = np.array([lang.encode(), *words.to_pylist()], object)
    names = pd.util.hash_array(known, categorize=False)
    return pair_names(np.broadcast_to(names[:1], len(words)), names[1:])


class Frequent:
    """Names of frequent words or pairs: bits for all, ranks for the first ``RANKS``."""

    def __init__(self, bits: np.ndarray, names: np.ndarray):
        self.bits = bits
        order = np.argsort(names)
        self.names, self.ranks = names[order], order
        self.by_rank = names

    def knows(self, names: np.ndarray) -> np.ndarray:
        bit = names & (BITS - 1)
        return (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1

    def rank(self, names: np.ndarray) -> np.ndarray:
        """Ranks from 0, and ``RANKS`` for names without one."""
        if not len(self.names):
            return np.full(len(names), RANKS)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, self.ranks[at], RANKS)


def frequent_names(found: DataFrame) -> Frequent:
    """The frequent names among rows of ``name`` and ``n``."""
    part_bits = BITS // BIT_PARTS

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            bit = batch.column("name").to_numpy() & (BITS - 1)
            for part in np.unique(bit // part_bits).tolist():
                own = bit[bit // part_bits == part] % part_bits
                np.bitwise_or.at(parts.setdefault(part, np.zeros(part_bits // 8, np.uint8)), own >> 3,
                                 np.uint8(1) << (own & 7).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"part": list(parts), "bits": [b.tobytes() for b in parts.values()]},
                                         pa.schema([("part", pa.int32()), ("bits", pa.binary())]))

    bits = np.zeros(BITS // 8, np.uint8)
    part = F.floor(F.col("name").bitwiseAND(BITS - 1) / part_bits)
    for row in found.select("name").repartition(BIT_PARTS, part).mapInArrow(marked, "part int, bits binary").collect():
        at = row["part"] * part_bits // 8
        bits[at:at + part_bits // 8] |= np.frombuffer(row["bits"], np.uint8)
    first = found.orderBy(F.desc("n"), "name").limit(RANKS).select("name").collect()
    return Frequent(bits, np.array([r["name"] for r in first], np.int64))


def count_tiles(left: np.ndarray, right: np.ndarray, known: Frequent) -> Iterator[tuple]:
    """Distinct pairs of names and how often each occurs."""
    i, j = known.rank(left), known.rank(right)
    side = RANKS // TILE
    tile = np.where((i < RANKS) & (j < RANKS), i // TILE * side + j // TILE, side * side)
    sparse = np.ones(len(tile), bool)
    for full in np.flatnonzero(np.bincount(tile, minlength=1)[:side * side] >= TILE * TILE // 8):
        own = tile == full
        sparse &= ~own
        cells = np.bincount(i[own] % TILE * TILE + j[own] % TILE)
        held = np.flatnonzero(cells)
        a, b = full // side * TILE + held // TILE, full % side * TILE + held % TILE
        yield known.by_rank[a], known.by_rank[b], cells[held]
    left, right = left[sparse], right[sparse]
    _, first, n = np.unique(pair_names(left, right), return_index=True, return_counts=True)
    yield left[first], right[first], n


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Slices of texts of one language each."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            for texts in text_slices(batch.column("text").filter(pc.equal(langs, lang)), 4 << 20):
                yield lang, texts


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``name`` and its number ``n`` for every word."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("name", pa.int64()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}

        def sums(lang):
            found = pa.chunked_array(held.pop(lang)).value_counts()
            words = found.field("values")
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words.cast(pa.string()),
                                               pa.array(word_names(words, lang)), found.field("counts")], schema=schema)

        for lang, texts in by_language(batches):
            held.setdefault(lang, []).append(split_words(texts)[0])
            if sum(map(len, held[lang])) >= HELD:
                yield sums(lang)
        for lang in list(held):
            yield sums(lang)

    found = docs.mapInArrow(counted, "lang string, word string, name long, n long")
    return found.groupBy("lang", "word", "name").agg(F.sum("n").alias("n"))


def count_neighbours(docs: DataFrame, levels: list[Frequent]) -> DataFrame:
    """``left``, ``right`` and ``n`` for neighbouring words, or with two ``levels`` for neighbouring pairs.

    ``levels`` holds the frequent words and, if given, the frequent pairs.
    """
    schema = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("n", pa.int64())])
    known = docs.sparkSession.sparkContext.broadcast(levels)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def sums():
            left, right = (np.concatenate(side) for side in zip(*held))
            held.clear()
            for columns in count_tiles(left, right, known.value[-1]):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

        for lang, texts in by_language(batches):
            words, follows = split_words(texts)
            coded = words.dictionary_encode()
            names = word_names(coded.dictionary, lang)[coded.indices.to_numpy()]
            for level, frequent in enumerate(known.value):
                if level:
                    names = pair_names(names[:-1], names[1:])
                    follows = follows[:-1] & follows[1:]
                fits = frequent.knows(names)
                both = np.flatnonzero(follows[:-1] & fits[:-1] & fits[1:])
            held.append((names[both], names[both + 1]))
            if sum(len(left) for left, _ in held) >= HELD:
                yield from sums()
        if held:
            yield from sums()

    found = docs.mapInArrow(counted, "left long, right long, n long")
    return found.groupBy("left", "right").agg(F.sum("n").alias("n"))


def cut_score(a: Column, l: Column, r: Column) -> Column:
    """The exact floor of 1,000,000 a a / (l r)."""
    a, l, r = (c.cast("decimal(19,0)") for c in (a, l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(docs: DataFrame, least: int = 10, first: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    ``docs`` has text and lang; a missing language is ``und``, a missing text
    empty. Phrases don't reach over punctuation or line ends. ``n`` counts all
    words of the language, ``a`` the phrase, ``l`` and ``r`` the two parts it is
    cut into where it holds together least. Phrases found fewer than ``least``
    times are left out, and so are those of which at least half belong to one
    longer phrase. ``rank`` orders the first ``first`` phrases by score, then
    count, then spelling. Repeated rows count each time; other columns are
    ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = saved(count_words(docs), "words")
    known = words.where(F.col("n") >= least)
    levels = [frequent_names(known)]
    name = F.pandas_udf(lambda a, b: pd.Series(pair_names(a.to_numpy(), b.to_numpy())), "long")
    pairs = count_neighbours(docs, levels).where(F.col("n") >= least).withColumn("name", name("left", "right"))
    one, two = (known.select(F.col("name").alias(side), F.col("word").alias(f"{side}_word"), F.col("n").alias(n), *more)
                for side, n, more in (("left", "l", ["lang"]), ("right", "r", [])))
    pairs = saved(pairs.join(one, "left").join(two, "right"), "pairs")
    levels.append(frequent_names(pairs))
    triples = saved(count_neighbours(docs, levels).where(F.col("n") >= least), "triples")

    two_words = F.concat_ws(" ", "left_word", "right_word")
    longer = (triples.select(F.explode(F.array("left", "right")).alias("name"), F.col("n").alias("longer"))
              .groupBy("name").agg(F.max("longer").alias("longer")))
    short = (pairs.join(longer, "name", "left").where("longer is null or 100 * longer < 50 * n")
             .select("lang", two_words.alias("phrase"), F.col("n").alias("a"), "l", "r",
                     cut_score(F.col("n"), F.col("l"), F.col("r")).alias("score")))
    begin = pairs.select(F.col("name").alias("left"), "lang", two_words.alias("start"), F.col("l").alias("l1"),
                         F.col("n").alias("l2"))
    end = pairs.select(F.col("name").alias("right"), F.col("right_word").alias("last"), F.col("n").alias("r1"),
                       F.col("r").alias("r2"))
    cuts = [F.struct(cut_score(F.col("n"), F.col(l), F.col(r)).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"),
                     F.col(r).alias("r")) for k, l, r in ((1, "l1", "r1"), (2, "l2", "r2"))]
    long = (triples.join(begin, "left").join(end, "right").withColumn("cut", F.least(*cuts))
            .select("lang", F.concat_ws(" ", "start", "last").alias("phrase"), F.col("n").alias("a"),
                    "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The first of each part of a language, then the first of those, so that none is sorted whole.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (short.union(long).withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= first)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= first))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def rank_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language of the documents that belong together most."""
    return collocations(documents(spark, base))
