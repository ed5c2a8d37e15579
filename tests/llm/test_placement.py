from collections import Counter

from convoy.llm import mixing, sharding


def test_earliest_deadline_first_stays_within_one_block():
    quotas = mixing.period_quotas({"a": 0.61, "b": 0.3, "c": 0.08, None: 0.01}, 1000)
    slots = mixing.pfair_period(quotas)
    assert sorted(t for own in slots.values() for t in own) == list(range(1000))
    for source, own in slots.items():
        placed = 0
        taken = set(own)
        for now in range(1000):
            placed += now in taken
            assert abs(placed - (now + 1) * quotas[source] / 1000) < 1


def test_mixture_meets_weights_and_keeps_every_document(spark):
    docs = spark.createDataFrame([(i, "x" * 999, "big" if i % 10 else "small") for i in range(2000)],
                                 "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, {"big": 0.5, "small": 0.5}, block_bytes=10_000).collect()
    assert {r["doc_id"] for r in rows} == set(range(2000))
    ordered = [r["source"] for r in sorted(rows, key=lambda r: (r["mix_slot"], r["mix_start"]))]
    for end in range(100, len(ordered), 100):
        assert abs(Counter(ordered[:end])["small"] - end / 2) <= 20


def test_small_sources_meet_their_exact_weights(spark):
    docs = spark.createDataFrame([(i, "x" * 999, "big") for i in range(20_000)] + [(-1, "y" * 999, "tiny")],
                                 "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, {"big": 20_000, "tiny": 6}, block_bytes=10_000).collect()
    ordered = [r["source"] for r in sorted(rows, key=lambda r: (r["mix_slot"], r["mix_start"]))]
    places = [i for i, source in enumerate(ordered) if source == "tiny"]
    assert len(ordered) == 20_006 and len(places) == 6
    # The schedule has three periods here, and each has its part.
    assert Counter(3 * i // len(ordered) for i in places) == {0: 2, 1: 2, 2: 2}


def test_shards_mirror_the_sources(spark):
    docs = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(1003)], "doc_id long, source string")
    rows = sharding.stratified_shards(docs, 7, ["source"], ["doc_id"]).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    parts = Counter((r["shard"], r["source"]) for r in rows)
    assert all(abs(n - sizes[s] * (1 / 3 if src == "b" else 2 / 3)) <= 2 for (s, src), n in parts.items())
    for shard in range(7):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sizes[shard]))


def test_odd_and_empty_tables(odd_docs, no_docs):
    n = odd_docs.count()
    placed = sharding.stratified_shards(odd_docs, 4, ["source"], ["doc_id"])
    assert placed.count() == n and placed.columns.count("shard") == 1
    assert mixing.mix_sources(odd_docs).where("mix_pass = 0").count() == n
    assert sharding.stratified_shards(no_docs, 4, ["source"], ["doc_id"]).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
