"""Benchmark passages inside documents, found by winnowing.

Of every ``SPAN - GRAM + 1`` consecutive runs of ``GRAM`` words the one with the
least hash is a fingerprint. Any span of ``SPAN`` words shared by a document and
a benchmark item then shares a fingerprint, so only documents' fingerprints are
looked up among those of the benchmark. Each hit is extended to the spans of
``SPAN`` words around it, which must match as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.tables import documents, saved, small_parts

SPAN, GRAM = 10, 6
MIXER = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0x100000001B3)

_bytes = np.arange(256)
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
IN_WORD = (_lower >= 128) | ((_lower >= 97) & (_lower <= 122)) | ((_lower >= 48) & (_lower <= 57))
CODES = (_lower.astype(np.uint64) + np.uint64(1)) * MIXER


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIXER
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text.

    Words are runs of ASCII letters and digits, in any case, and of any
    characters beyond ASCII. A missing text has none.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    # The hash is a sum of characters weighted by their place in the word.
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(int((ends - starts).max(initial=0)), STEP)], dtype=np.uint64)
    weighted = np.where(inside, CODES[data] * powers[np.minimum(place, len(powers) - 1)], np.uint64(0))
    sums = np.r_[np.uint64(0), np.cumsum(weighted, dtype=np.uint64)]
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.r_[0, np.searchsorted(starts, text_ends)])
    return _mixed(sums[ends] - sums[starts]), counts


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of ``width`` words from each place; places too near the end are left out."""
    n = max(len(words) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * STEP + words[i:i + n]
    return _mixed(out)


def fingerprints(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the least hash of each ``window`` consecutive ones."""
    n = len(grams) - window + 1
    if n < 1:
        return np.arange(0)
    least = grams[:n].copy()
    for i in range(1, window):
        np.minimum(least, grams[i:i + n], out=least)
    chosen = np.zeros(len(grams), bool)
    for i in range(window):
        chosen[i:i + n] |= grams[i:i + n] == least
    return np.flatnonzero(chosen)


def _united(starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Stretches covered by the given ones, those of different texts kept apart."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(set(zip(starts.tolist(), ends.tolist()))):
        if out and start <= out[-1][1] and owner[start] == owner[out[-1][0]]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


class SpanIndex:
    """Fingerprints and spans of benchmark items, with the items that hold each span.

    Spans of one length are sorted by hash; ``sets`` numbers the distinct sets
    of items, so a passage that many items share is not repeated for each.
    """

    def __init__(self, items: list[tuple[int, str | None]]):
        words, counts = word_hashes([text for _, text in items])
        ends = np.cumsum(counts)
        holders: dict[int, dict[int, set]] = {}
        prints = []
        for (item, _), end, n in zip(items, ends, counts):
            own = words[end - n:end]
            width = min(int(n), SPAN)
            if width:
                for h in run_hashes(own, width).tolist():
                    holders.setdefault(width, {}).setdefault(h, set()).update([] if item is None else [item])
            if width == SPAN:
                grams = run_hashes(own, GRAM)
                prints.append(grams[fingerprints(grams, SPAN - GRAM + 1)])
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64)
        numbers: dict[tuple, int] = {}
        self.spans = {}
        for width, found in holders.items():
            keys = np.array(sorted(found), np.uint64)
            self.spans[width] = keys, np.array([numbers.setdefault(tuple(sorted(found[int(k)])), len(numbers))
                                                for k in keys])
        self.sets = list(numbers)

    def search(self, texts: list[str | None]) -> pd.DataFrame:
        """For each text: its number of words, the stretches of words hit, and the items."""
        words, counts = word_hashes(texts)
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(texts)), counts)
        places, widths, sets = [np.arange(0)], [np.arange(0)], [np.arange(0)]
        for width, (keys, numbers) in self.spans.items():
            spans = run_hashes(words, width)
            near = self._candidates(words, len(spans)) if width == SPAN else np.arange(len(spans))
            at = np.minimum(np.searchsorted(keys, spans[near]), len(keys) - 1)
            hit = (keys[at] == spans[near]) & (owner[near] == owner[near + width - 1])
            places.append(near[hit])
            widths.append(np.full(hit.sum(), width))
            sets.append(numbers[at[hit]])
        starts = np.concatenate(places)
        stretches: list[list] = [[] for _ in texts]
        for start, end in _united(starts, starts + np.concatenate(widths), owner):
            text = owner[start]
            first = ends[text] - counts[text]
            stretches[text].append({"start": start - first, "end": end - first})
        items: list[set] = [set() for _ in texts]
        for text, number in set(zip(owner[starts].tolist(), np.concatenate(sets).tolist())):
            items[text].update(self.sets[number])
        return pd.DataFrame({"n_words": counts, "hits": stretches, "items": [sorted(x) for x in items]})

    def _candidates(self, words: np.ndarray, n: int) -> np.ndarray:
        """Places of spans around fingerprints that the benchmark has too."""
        grams = run_hashes(words, GRAM)
        chosen = fingerprints(grams, SPAN - GRAM + 1)
        if not len(self.prints) or not len(chosen):
            return np.arange(0)
        at = np.minimum(np.searchsorted(self.prints, grams[chosen]), len(self.prints) - 1)
        chosen = chosen[self.prints[at] == grams[chosen]]
        around = np.unique(chosen[:, None] - np.arange(SPAN - GRAM + 1))
        return around[(around >= 0) & (around < n)]


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, part_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words in shared spans) and ``items`` (item ids).

    A span is ``SPAN`` consecutive words of an item; a shorter item is one span.
    Every task holds an index of the benchmark. A benchmark beyond
    ``part_bytes`` of text is searched for in parts of about that size, with
    the rows kept in the shared folder in between, so memory stays bounded.

    Missing texts have no words and no hits, as have items without words; an
    item with a missing id counts in ``n_hit`` only. Repeated rows get equal results.
    Empty tables give empty results or no hits. Columns named as the new ones
    are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // part_bytes) or 1
    out = docs.select(*names)
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        index = SpanIndex([(r["item_id"], r["text"]) for r in rows.select("item_id", "text").collect()])
        out = out.withColumn(f"_hits{part}", _search(docs.sparkSession, index)("text"))
        if part + 1 < parts:
            out = saved(out, "hits")
    every = lambda field: F.concat(*[F.col(f"_hits{part}.{field}") for part in range(parts)])
    grown = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        (acc["n"] + F.greatest(s["end"] - F.greatest(acc["at"], s["start"]), F.lit(0))).alias("n"))
    none = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("n"))
    return out.select(*names, F.col("_hits0.n_words").alias("n_words"),
                      F.aggregate(F.array_sort(every("hits")), none, grown, lambda acc: acc["n"]).alias("n_hit"),
                      F.array_distinct(every("items")).alias("items"))


def _search(spark: SparkSession, index: SpanIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("n_words long, hits array<struct<start:long,end:long>>, items array<long>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([shared.value.search(part) for part in small_parts(texts)])

    return search


def mark_documents(spark: SparkSession, base: str) -> DataFrame:
    """The words of every document that benchmark items share, and which items do."""
    marked = with_benchmark_hits(documents(spark, base).select("doc_id", "text"),
                                 spark.read.parquet(f"{base}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
