import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from convoy.llm import packing


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_encoded_once_give_the_tokenizers_ids(tokenizer):
    texts = ["", " ", "a", "a b", " a  b ", "a   b\n\n c", "x\n y", "x \ny", "tab\t z  　 q", "end \n ",
             "<|endoftext|> is text", "nul\x00 byte", "it's 12 o'clock...  well?!", "é😀 ÀB çá   x", "a\x85 b\x1c  c"]
    import pyarrow as pa
    plain = Tokenizer.from_str(tokenizer)
    encoder = packing.ByteEncoder(tokenizer)
    for group in (texts, *[[t] for t in texts]):
        got = [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(pa.array(group, pa.string()))]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in group]


def test_any_mix_of_words_signs_and_spaces_gives_the_tokenizers_ids(tokenizer):
    import pyarrow as pa
    plain, encoder, rng = Tokenizer.from_str(tokenizer), packing.ByteEncoder(tokenizer), np.random.default_rng(7)
    signs = ["a", "It", "é", "ñ", "ж", "e\u0301", "'s", "'", "7", ".", "!!", "-", "\n", "\r", "\t", "\xa0", "\u2003", "×", "中", " ", " ", " "]
    for _ in range(20):
        texts = ["".join(rng.choice(signs, rng.integers(1, 12))) for _ in range(200)]
        got = [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(pa.array(texts))]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_known_word_is_not_encoded_again_before_another_sign(tokenizer):
    import pyarrow as pa
    encoder = packing.ByteEncoder(tokenizer)
    encoder.encode(pa.array(["some known words"]))
    plain, sent = encoder.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    encoder.encode(pa.array(["some words, known. some known! words?"]))
    assert sorted(sent) == [" some", "!", ",", ".", "?"]


def test_windows_hold_every_part_once_and_are_nearly_full():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 2000):
        lengths = rng.integers(1, 257, n).tolist()
        windows = packing.shared_windows(lengths, 1024)
        assert sorted(i for w in windows for i in w) == list(range(n))
        assert all(sum(lengths[i] for i in w) <= 1024 for w in windows)
    assert sum(lengths) > 0.97 * 1024 * len(windows)
    # One window more than the sum asks for, as no two of these fit together.
    assert len(packing.shared_windows([600] * 3, 1024)) == 3


def test_differencing_levels_the_textbook_case():
    assert [s for s, _ in packing.differenced([8, 7, 6, 5, 4], 2)] == [14, 16]


def check_pieces(rows, texts, plain, capacity):
    """Pieces rebuild every document, and sequences have no gap."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(docs) == set(texts)
    for doc, own in docs.items():
        own.sort(key=lambda r: r["start"])
        ids = plain.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
            assert r["doc_tokens"] == len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in own])
        assert [r["offset"] for r in own] == [0, *ends[:-1]] and ends[-1] <= capacity
    return sum(r["length"] for r in rows) / (capacity * len(sequences))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_packed_documents_match_plain_encoding(spark, tokenizer, tokenizer_dir, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = packing.pack_documents(spark, base, tokenizer_dir).collect()
    assert check_pieces(rows, texts, Tokenizer.from_str(tokenizer), 1024) > 0.98


def test_sequences_are_padded_unless_a_power_of_two(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string").coalesce(1)
    pieces = packing.packed_pieces(docs, tokenizer, capacity=8, part=8)
    rows = packing.token_sequences(pieces, pad_id=9, capacity=8).collect()
    ids = Tokenizer.from_str(tokenizer).encode("one two three").ids
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == [[*ids, 0, 0, 9, 9, 9]]
    four = packing.token_sequences(packing.packed_pieces(docs.where("doc_id = 1"), tokenizer, capacity=8, part=8), capacity=8)
    assert np.frombuffer(four.first()["ids"], "<u4").tolist() == [*ids, 0]


def test_odd_and_empty_tables(odd_docs, no_docs, tokenizer):
    rows = packing.packed_pieces(odd_docs, tokenizer).collect()
    assert sum(r["start"] == 0 for r in rows) == odd_docs.count()
    assert packing.packed_pieces(no_docs, tokenizer).count() == 0
