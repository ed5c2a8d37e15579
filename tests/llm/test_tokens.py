import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from convoy.llm import mixing, token_counts, token_files
from convoy.llm.tables import saved
from tests.conftest import data_dir


def test_token_files_round_trip(odd_docs, no_docs, tokenizer_dir):
    source = token_files.word_tokenizer(tokenizer_dir)
    plain = Tokenizer.from_str(source)
    rows = token_files.encoded_documents(odd_docs, source).orderBy("start").collect()
    want = sorted(zlib.crc32(np.array(plain.encode(r["text"] or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
                  for r in odd_docs.collect())
    assert sorted(r["ids_crc32"] for r in rows) == want
    assert [r["doc_id"] or 0 for r in rows] == sorted(r["doc_id"] or 0 for r in rows)
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    assert token_files.encoded_documents(no_docs, source).count() == 0


def test_document_lengths_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    files, want = [(None, 10), (str(tmp_path / "missing"), 0)], []
    for name, length in (("a", 1000), ("b", 7), ("c", 64)):
        ids = np.where(rng.random(length) < 0.03, 9, rng.integers(10, 60_000, length)).astype("<u2")
        ids[:2] = 9 if name == "a" else 300
        path = tmp_path / name
        path.write_bytes(ids.tobytes())
        files.append((str(path), len(ids) * 2))
        start = 0
        for end in np.flatnonzero(ids == 9).tolist():
            want.append((str(path), start, end - start, True))
            start = end + 1
        if start < length:
            want.append((str(path), start, length - start, False))
    for block in (7, 16, 5000):
        rows = token_counts.document_lengths(spark.createDataFrame(files, "path string, bytes long"), 9, block_ids=block)
        assert sorted(tuple(r) for r in rows.collect()) == sorted(want)


def test_pipeline_writes_tokens_in_mixed_order(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * 50, "a" if i < 900 else "b") for i in range(1000)],
                                 "doc_id long, text string, source string").repartition(5)
    want = [r["doc_id"] for r in mixing.mix_sources(docs).orderBy("mix_slot", "mix_start").collect()]
    mixed = saved(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    tokens = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    assert [r["doc_id"] for r in tokens] == want != sorted(want)


def test_pipeline_keeps_one_clean_copy_of_each_text(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns
        assert 0 < kept.select("text").distinct().count() <= docs.select("text").distinct().count()
    assert corpus_pipeline.run(spark, base).count() > 0
