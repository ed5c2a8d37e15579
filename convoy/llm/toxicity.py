"""Toxicity of a text, voted by the labelled examples most like it.

Examples and texts are TF-IDF vectors in which a term weighs the more, the more
it differs between toxic and other examples. The nearest examples by cosine come from an inverted index
whose blocks of examples each know the greatest weight of every term: blocks
are read in order of the greatest cosine they could hold, until none left could
change the result, so the neighbours are exact. Their votes count by closeness
and are turned into probabilities with a curve fitted on the examples, each
judged by the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.tables import documents, saved

WORD = re.compile(r"\w+")
STEM = 4
NEIGHBOURS, BLOCK = 20, 256
# Terms whose correlation with the label is below so many standard errors are left out.
LEAST_ERRORS = 1.5


def term_counts(text: str | None, wanted=None) -> dict[str, int]:
    """Words in lower case and, marked with ``*``, the beginnings of longer ones.

    With ``wanted``, only the terms in it.
    """
    terms: dict[str, int] = {}
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        if wanted is None or word in wanted:
            terms[word] = n
        if len(word) > STEM:
            stem = word[:STEM] + "*"
            if wanted is None or stem in wanted:
                terms[stem] = terms.get(stem, 0) + n
    return terms


def listed_terms(texts: pd.Series) -> pd.DataFrame:
    counted = [term_counts(t) for t in texts]
    return pd.DataFrame({"words": [list(c) for c in counted], "counts": [list(c.values()) for c in counted]})


def term_weights(examples: Iterable[tuple[int, Iterable[str]]]) -> dict[str, float]:
    """Weights of the terms of ``examples``, pairs of a label (0 or 1) and distinct terms.

    A weight is the inverse document frequency times the correlation of term and
    label. Terms that show next to none are left out: they are mostly common
    words, which would take most of the time. The most common terms come first.
    """
    held, toxic, n, n_toxic = Counter(), Counter(), 0, 0
    for label, terms in examples:
        terms = list(terms)
        held.update(terms)
        n, n_toxic = n + 1, n_toxic + label
        if label:
            toxic.update(terms)
    ordered = sorted(held, key=lambda t: (-held[t], t))
    df, a = (np.array([c[t] for t in ordered], float) for c in (held, toxic))
    # Yates's correction, without which terms seen once or twice would seem to tell.
    off = np.maximum(np.abs(a * n - df * n_toxic) - n / 2, 0)
    correlation = off / np.sqrt(np.maximum(df * (n - df) * n_toxic * (n - n_toxic), 1))
    weights = (np.log((1 + n) / (1 + df)) + 1) * correlation
    return {ordered[i]: float(weights[i]) for i in np.flatnonzero(correlation * n ** 0.5 >= LEAST_ERRORS)}


def _arrays(vector: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(vector, np.int64, len(vector)), np.fromiter(vector.values(), float, len(vector))


class ExampleIndex:
    """Labelled examples by term, in blocks that know their greatest weights.

    ``terms`` has the weight of each term, ``examples`` their ids, labels and counts of terms.
    """

    def __init__(self, terms: dict[str, float], examples: Iterable[tuple[int, int, dict[str, int]]]):
        self.place = {t: i for i, t in enumerate(terms)}
        self.weight = np.array(list(terms.values()))
        # Examples with the same leading terms, as of one language, stand together, so blocks differ.
        vectors = sorted(((i, y, *_arrays(self.vector(c))) for i, y, c in examples),
                         key=lambda v: (np.sort(v[2])[:8].tolist(), v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.toxic = np.array([v[1] for v in vectors], float)
        self.blocks = -(-len(vectors) // BLOCK)
        held = np.concatenate([np.zeros(0, np.int64), *[v[2] for v in vectors]])
        owner = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors])
        order = np.argsort(held, kind="stable")
        self.owner, self.weights = owner[order], np.concatenate([np.zeros(0), *[v[3] for v in vectors]])[order]
        # Entries of a term stand together, block after block; ``edges`` has where each block begins.
        cell = held[order] * self.blocks + self.owner // BLOCK
        starts = np.searchsorted(cell, np.arange(len(terms) * self.blocks + 1))
        self.edges = np.stack([starts[b:][:len(terms) * self.blocks:max(self.blocks, 1)]
                               for b in range(self.blocks + 1)], 1).astype(np.int32)
        self.greatest = np.zeros((len(terms), self.blocks))
        np.maximum.at(self.greatest.reshape(-1), cell, self.weights)
        empty = np.array([not len(v[2]) for v in vectors], bool)
        self.usual = (self.toxic[empty].sum() + self.toxic.mean()) / (empty.sum() + 1) if len(vectors) else 0.0
        self.curve = (1.0, 0.0)
        self.curve = self._fitted([self.vote(dict(zip(v[2].tolist(), v[3].tolist())), skip=at)[0]
                                   for at, v in enumerate(vectors)])

    def vector(self, counts: dict[str, int]) -> dict[int, float]:
        places, n = _arrays({self.place[t]: n for t, n in counts.items() if t in self.place})
        weights = (1 + np.log(n)) * self.weight[places]
        return dict(zip(places.tolist(), (weights / np.sqrt(weights @ weights)).tolist())) if len(places) else {}

    def nearest(self, vector: dict[int, float], skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of the nearest examples, ties by place; only those with a term in common."""
        terms, own = _arrays(vector)
        bounds, edges = own @ self.greatest[terms], self.edges[terms]
        best, places = np.zeros(0), np.zeros(0, np.int64)
        waiting, group = np.argsort(-bounds, kind="stable"), 4
        while len(waiting):
            # The margin covers rounding in sums that are taken in another order.
            least = best[-1] - 1e-9 if len(best) == NEIGHBOURS else 0
            waiting = waiting[(bounds[waiting] > 0) & (bounds[waiting] >= least)]
            now, waiting, group = waiting[:group], waiting[group:], 2 * group
            first, n = edges[:, now].ravel(), (edges[:, now + 1] - edges[:, now]).ravel()
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            cosines = np.bincount(self.owner[at], np.repeat(np.repeat(own, len(now)), n) * self.weights[at], len(self.ids))
            at = np.flatnonzero(cosines)
            at = at[(at != skip) & (cosines[at] >= least)]
            if len(at) > NEIGHBOURS:
                at = at[cosines[at] >= np.partition(cosines[at], -NEIGHBOURS)[-NEIGHBOURS] - 1e-9]
            best, places = np.concatenate([best, cosines[at]]), np.concatenate([places, at])
            order = np.lexsort((places, -np.round(best, 9)))[:NEIGHBOURS]
            best, places = best[order], places[order]
        return best, places

    def vote(self, vector: dict[int, float], skip: int = -1) -> tuple[float, list[int]]:
        """The weighted share of toxic neighbours, and the ids of those five nearest."""
        if not vector:
            return self.usual, []
        cosines, places = self.nearest(vector, skip)
        weights = cosines ** 2
        share = (weights @ self.toxic[places] + 0.5 * self.usual) / (weights.sum() + 0.5)
        return float(share), self.ids[places[:5]].tolist()

    def _fitted(self, votes: list[float]) -> tuple[float, float]:
        """Slope and shift of a logistic curve from votes to labels (Platt's targets)."""
        x, y = np.array(votes), self.toxic
        if not len(x) or y.min() == y.max():
            return self.curve
        target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
        design, fit = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-design @ fit))
            slope = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
            fit += np.linalg.solve(slope, design.T @ (target - p) - 1e-3 * fit)
        return float(fit[0]), float(fit[1])

    def score(self, text: str | None) -> tuple[float, list[int]]:
        share, evidence = self.vote(self.vector(term_counts(text, self.place)))
        return float(1 / (1 + np.exp(-(self.curve[0] * share + self.curve[1])))), evidence


def learned_examples(docs: DataFrame, labels: DataFrame, most: int = 4000) -> ExampleIndex:
    """An index of the texts among ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) covers.

    At most ``most`` of them are used, chosen by a hash of the id. Rows without
    a label are left out; an id with several labels counts as toxic if one says so.
    The examples are chosen by their ids alone, so only their own texts are read on.
    """
    labelled = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    chosen = saved(labelled.join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id")
                   .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "chosen")
    listed = F.pandas_udf(listed_terms, "words array<string>, counts array<int>")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (texts.select("doc_id", "toxic", listed("text").alias("terms")).dropDuplicates(["doc_id"])
            .select("doc_id", F.col("toxic").cast("int"), "terms.words", "terms.counts").toArrow())
    # Arrow keeps the terms small; they are unpacked example by example.
    each = lambda: ([row[c][0].as_py() for c in row.column_names]
                    for row in (rows.slice(i, 1) for i in range(rows.num_rows)))
    weights = term_weights((toxic, words) for _, toxic, words, _ in each())
    return ExampleIndex(weights, ((i, toxic, dict(zip(words, counts))) for i, toxic, words, counts in each()))


def with_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples.

    A text that shares no such term with an example, as an empty or missing one,
    gets the rate of toxic texts among such examples. Without examples every score is a
    half or less. Equal texts get equal scores. An empty table gives an empty
    result. Columns named as the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.score(t) for t in texts], columns=["score", "evidence"])

    return (docs.drop("score", "evidence").withColumn("_t", scored("text"))
            .select("*", "_t.score", "_t.evidence").drop("_t"))


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = documents(spark, base).select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    index = learned_examples(docs.where(~held_out), labels)
    return with_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
