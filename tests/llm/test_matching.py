import random
import re
import textwrap

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from convoy.llm import decontamination, licences, near_duplicates, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, own in items:
        own = words_of(own)
        width = min(10, len(own))
        runs = {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i:i + width]) in runs:
                hit.update(range(i, i + width))
                found.add(item)
    return len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_benchmark_hits_equal_plain_search(spark, odd_docs, no_docs, part_bytes):
    rng = random.Random(3)
    vocabulary = ["Ab", "é", "c3", "dd", "ABC", "zz", "ßx"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 4, 0, 25])] + [(7, None), (None, text(12)), (0, "Ab é")]
    docs = [(i, text(40) + (items[i % 7][1] or "") + text(20)) for i in range(30)] + [(30, None), (31, "")]
    marked = decontamination.with_benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), part_bytes)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in marked.collect()}
    assert got == {i: plain_hits(t, items) for i, t in docs}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert decontamination.with_benchmark_hits(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.with_benchmark_hits(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.with_benchmark_hits(no_docs, benchmark).count() == 0


def test_near_copies_are_grouped_and_others_left_alone(spark, odd_docs, no_docs):
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    common = fresh(60)
    texts, wanted = [], []
    for group in range(12):
        base = fresh(150)
        for _ in range(1 + group % 4):
            copy = list(base)
            copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
            wanted.append(group)
    texts += [" ".join(common + fresh(60)) for _ in range(20)]
    wanted += range(100, 120)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    roots = {r["id"]: r["root"] for r in near_duplicates.near_copies(docs).collect()}
    ids = {r["doc_id"]: r["id"] for r in docs.selectExpr("doc_id", f"{near_duplicates.TEXT_KEY} id").collect()}
    group = {i: roots.get(ids[i], ids[i]) for i in ids}
    assert all((group[i] == group[j]) == (wanted[i] == wanted[j]) for i in ids for j in ids)
    assert near_duplicates.without_near_copies(docs).count() == len(set(wanted))
    assert near_duplicates.without_near_copies(odd_docs).count() == 7
    assert near_duplicates.without_near_copies(no_docs).count() == 0


@pytest.mark.parametrize("block_runs", [near_duplicates.BLOCK_RUNS, 100_000])
def test_thousands_of_variants_join_their_original(spark, monkeypatch, block_runs):
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", block_runs)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base)]
    for i in range(3000):  # five changed words leave a similarity of about 0.85 to the original, 0.73 to each other
        copy = list(base)
        for at in rng.sample(range(4, 296, 5), 5):
            copy[at] = f"v{i}x{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.without_near_copies(docs).count() <= 5


def test_all_texts_of_a_band_are_compared():
    rng = random.Random(7)
    sets = [rng.sample(range(40), 30) for _ in range(60)]
    alike = lambda x, y: len({*x} & {*y}) >= near_duplicates.SIMILAR * len({*x} | {*y})
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if alike(sets[i], sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    cell = pd.DataFrame({"id": range(60), "root": range(60), "runs": [np.array(s) for s in sets]})
    links = near_duplicates._joining(cell).to_numpy().tolist()
    assert all(alike(sets[a], sets[b]) for a, b in links)
    assert len(links) == 60 - len(set(group)) > 0


def test_weighted_runs_count_repeats():
    once, _ = near_duplicates.shingles(["a b c d e f"])
    thrice, _ = near_duplicates.shingles(["a b c d e a b c d e a b c d e"], weighted=True)
    assert len(once) == 2 and len(thrice) == 11 and len(set(thrice.tolist())) == 11


def toxic_examples(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"word{rng.randrange(300)}" for _ in range(80)]
        toxic = int(rng.random() < 0.2)
        if toxic:  # stand-ins for insults, made up for the test
            words[::20] = rng.sample(["blorp", "snark", "grumph", "yuckle", "drizzed"], 4)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    columns = "doc_id long, text string, toxic int"
    odd = [(None, "blorp", 1), (9999, None, 0), (9998, "snark", None), (0, "again", None)]
    examples = spark.createDataFrame(toxic_examples(400, 1) + odd, columns)
    index = toxicity.learned_examples(examples.select("doc_id", "text"), examples.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(spark.createDataFrame(toxic_examples(200, 2), columns), index).collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in scored) >= 195
    assert all(0 <= r["score"] <= 1 for r in toxicity.with_toxicity(odd_docs, index).collect())
    assert toxicity.with_toxicity(no_docs, index).count() == 0
    none = toxicity.learned_examples(no_docs, examples)
    assert toxicity.with_toxicity(odd_docs, none).where("score > 0.5").count() == 0


def test_blocks_give_the_exact_neighbours():
    rng = random.Random(8)
    terms = {f"t{i}": 1 + rng.random() for i in range(12)}
    counts = lambda: {t: rng.randrange(1, 5) for t in rng.sample(sorted(terms), rng.randrange(1, 7))}
    index = toxicity.ExampleIndex(terms, examples := [(i, i % 2, counts()) for i in range(500)])
    vectors = {i: index.vector(c) for i, _, c in examples}
    for _ in range(50):
        query = index.vector(counts())
        want = sorted((sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors.values()), reverse=True)
        got, _ = index.nearest(query)
        assert got.tolist() == pytest.approx(want[:toxicity.NEIGHBOURS])


def test_every_licence_is_recognised_at_other_widths(spark):
    known = licences.known_licences(spark)
    rows = [(r["licence"], width, "\n\n".join(textwrap.fill(p, width) for p in re.split(r"\n\s*\n", r["text"])))
            for r in known.collect() for width in (50, 60, 66, 72, 80, 100)]
    found = licences.with_licence(spark.createDataFrame(rows, "name string, width int, text string"), known)
    assert [(r["name"], r["width"]) for r in found.where("not (name <=> licence)").collect()] == []


def test_licences_in_any_layout(spark, odd_docs, no_docs):
    known = licences.known_licences(spark)
    texts = {r["licence"]: r["text"] for r in known.collect()}
    layouts = [(n, t.replace("License", "Licence").replace("<copyright holders>", "Some Body").replace("    ", "\t"))
               for n, t in texts.items()]
    rows = layouts + [(None, t + " and more") for t in texts.values()] + [(None, "Copyright 2020 me")]
    found = licences.with_licence(spark.createDataFrame(rows, "name string, text string"), known)
    assert found.where("not (name <=> licence)").count() == 0
    assert licences.with_licence(odd_docs, known).where("licence is not null").count() == 0
    assert licences.with_licence(no_docs, known).count() == 0


def test_only_a_few_texts_are_unpacked_at_a_time(monkeypatch):
    batch = pa.record_batch({"id": pa.array(range(2000)), "text": [f"text {i}" if i % 9 else None for i in range(2000)]})
    sizes, shingles = [], near_duplicates.shingles
    monkeypatch.setattr(near_duplicates, "shingles", lambda texts, weighted: sizes.append(len(texts)) or shingles(texts, weighted))
    signed = pa.Table.from_batches(near_duplicates._signed(False)(iter([batch])))
    assert max(sizes) <= 512
    assert signed["id"].to_pylist() == list(range(2000))
    assert [len(runs) for runs in signed["runs"].to_pylist()] == [int(i % 9 > 0) for i in range(2000)]
