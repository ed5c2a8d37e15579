import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from convoy.llm import collocations


def plain_collocations(rows, least=10, first=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        longer = defaultdict(int)
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                longer[p[:2]] = max(longer[p[:2]], a)
                longer[p[1:]] = max(longer[p[1:]], a)
        own = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (p in longer and 100 * longer[p] >= 50 * a):
                score, _, l, r = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:first], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_match_plain_counting(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    got = collocations.rank_collocations(spark, base).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(rows)


def test_full_and_sparse_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(collocations, "RANKS", 64)
    monkeypatch.setattr(collocations, "TILE", 16)
    names = rng.integers(-2 ** 62, 2 ** 62, 200)
    drawn = np.minimum(rng.zipf(1.3, (2, 5000)), 200) - 1
    left, right = names[drawn]
    known = collocations.Frequent(np.zeros(0, np.uint8), names[:64])
    parts = list(collocations.count_tiles(left, right, known))
    assert len(parts) > 2
    found = Counter()
    for a, b, n in parts:
        for key, times in zip(zip(a.tolist(), b.tolist()), n.tolist()):
            assert key not in found
            found[key] = times
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_pieces_words_and_odd_tables(spark, odd_docs, no_docs):
    rows = [("en", "Ab  cd\tef. ab cd"), (None, "x y"), ("und", "X y, x\x0by é É"), ("en", None), ("en", "")] * 5
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=5).collect())
    assert got == plain_collocations(rows, least=5) and len(got) > 2
    want = plain_collocations([(r["lang"], r["text"]) for r in odd_docs.collect()])
    assert sorted(tuple(r) for r in collocations.collocations(odd_docs).collect()) == want
    assert collocations.collocations(no_docs).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_001, 40_000_000_007, 3_000_000_019
    row = spark.range(1).select(collocations.cut_score(*(collocations.F.lit(x) for x in (a, l, r))).alias("s")).first()
    assert row["s"] == 10 ** 6 * a * a // (l * r)
