"""Documents packed into sequences of one length for training.

A document of several windows fills whole ones first. What is left of it is cut
into parts, and the parts of about a thousand documents are shared out over
windows at a time, so that all are nearly equally full: Karmarkar and Karp's
differencing joins partial partitions, the fullest window of one with the
emptiest of the other, beginning with those that are least even. When a window
comes out too full, one window more is tried.

Every task packs the documents of its own partition, so no text is moved and a
hot source needs no care. A partition wastes less than a window at its end.
"""

from __future__ import annotations

import heapq
import json
import os
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm.tables import documents, text_slices
from convoy.llm.token_files import KNOWN_WORDS, WordEncoder

CAPACITY, PART, GROUP = 1024, 256, 2048
SPACES = r"\s\x0B\x1C-\x1F\x{85}\p{Z}"
SPACE, INK = f"[{SPACES}]", f"[^{SPACES}]"
# A Latin letter and an ASCII character after it that is neither a letter nor a space.
WORD_END = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])([\n!-@\[-`{-~])"
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class ByteEncoder(WordEncoder):
    """Encodes texts with a byte-level tokenizer, each word with the space before it once.

    Such a tokenizer never joins a word to the space or the sign after it. Only in longer
    stretches of white space does the end decide; texts with those, and ones
    that spell a special token, are encoded whole.

    Words and their ids are kept in Arrow arrays. New words are encoded many at
    a time as one text, in which each begins at a token that begins with a space.
    """

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        parts = json.loads(tokenizer)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (not parts.get("normalizer") and split.get("type") == "ByteLevel"
                        and not split.get("add_prefix_space") and split.get("use_regex", True))
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.spaced = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.large_binary())

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        whole = pc.match_substring_regex(texts, f"\\x00|{SPACE} ({SPACE}|$)")
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        if not self.by_word:
            whole = pc.is_valid(texts)
        ended = pc.replace_substring_regex(texts, WORD_END, "\\1\x00\\2")
        marked = pc.if_else(whole, texts, pc.replace_substring(ended, " ", "\x00 "))
        if not pc.any(whole).as_py():
            return pc.split_pattern(marked, "\x00")
        # A text that is encoded whole may hold the mark itself.
        return pa.array([[t] if w else t.split("\x00") for t, w in zip(marked.to_pylist(), whole.to_pylist())],
                        pa.list_(pa.string()))

    def encode(self, texts: pa.Array) -> list[bytes]:
        pieces = self.pieces(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        places = pc.index_in(coded.dictionary, value_set=self.words).to_numpy(zero_copy_only=False)
        new = np.isnan(places)
        if new.any():
            places[new] = np.arange(len(self.words), len(self.words) + new.sum())
            self.learn(coded.dictionary.filter(pa.array(new)))
        flat = self.word_ids.take(pa.array(places.astype(np.int64)[coded.indices.to_numpy()]))
        ends = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1)[np.asarray(pieces.offsets)]
        data = memoryview(flat.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def learn(self, words: pa.Array) -> None:
        """Encode new words and keep them."""
        alone = pc.invert(pc.match_substring_regex(words, f"^ {INK}([^ ]*{INK})?\\z"))
        for token in self.special:
            alone = pc.or_(alone, pc.match_substring(words, token))
        if not self.by_word or any(" " in token for token in self.special):
            alone = pc.is_valid(words)
        found, order = [], []
        for single in (False, True):
            mask = pc.equal(alone, single)
            some = words.filter(mask).to_pylist()
            order.append(np.flatnonzero(mask))
            found += [self.ids_of(some[at:at + 10_000], single) for at in range(0, len(some), 10_000)]
        self.words = pa.concat_arrays([self.words, words])
        self.word_ids = pa.concat_arrays([self.word_ids, pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate(order))))])

    def ids_of(self, words: list[str], single: bool) -> pa.Array:
        """The serialised ids of each word; unless ``single``, each begins with its only space."""
        texts = words if single else ["".join(words[at:at + 500]) for at in range(0, len(words), 500)]
        coded = [np.array(c.ids, self.kind) for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(coded)
        starts = np.cumsum([0, *map(len, coded[:-1])]) if single else np.flatnonzero(self.spaced[ids])
        if len(starts) != len(words):
            return self.ids_of(words, True)
        ends = np.append(starts, len(ids)).astype(np.int64) * self.kind.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])


@lru_cache(1)
def _encoder(tokenizer: str) -> ByteEncoder:
    return ByteEncoder(tokenizer)


def differenced(lengths: list[int], count: int) -> list[tuple[int, tuple[int, ...]]]:
    """Share out ``lengths`` over at most ``count`` windows with nearly equal sums.

    Returns each window's sum and the places of its lengths.
    """
    # A partition is its windows that hold something, in order of their sums.
    heap = [(-n if count > 1 else 0, i, [(n, (i,))]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    for turn in range(len(heap), 2 * len(heap) - 1):
        a, b = sorted((heapq.heappop(heap)[2], heapq.heappop(heap)[2]), key=len, reverse=True)
        over = max(0, len(a) + len(b) - count)
        joined = [(x + y, m + n) for (x, m), (y, n) in zip(reversed(a[:over]), b)]
        del a[:over]
        moved = joined + b[over:]
        if len(moved) < 8:
            for window in moved:
                insort(a, window)
        else:
            a = sorted(a + moved)
        heapq.heappush(heap, ((a[0][0] if len(a) == count else 0) - a[-1][0], turn, a))
    return heap[0][2] if heap else []


def shared_windows(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    """The places of ``lengths``, none above ``capacity``, in windows that hold no more."""
    count = -(-sum(lengths) // capacity)
    while True:
        windows = differenced(lengths, count)
        if not windows or windows[-1][0] <= capacity:
            return [places for _, places in windows]
        count += max(1, count // 256)


def cut(n: int, capacity: int, part: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` tokens: whole windows, then equal parts of the rest."""
    whole = n // capacity * capacity
    parts = -(-(n - whole) // part)
    edges = [*range(0, whole, capacity), *(whole + (n - whole) * i // parts for i in range(parts)), n]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY,
                  part: int = PART) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a tokenizer's JSON; ``end_id`` closes every document. Each
    piece has ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian, of 32 bits), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens before it in the sequence). A larger
    ``part`` cuts fewer documents and leaves more room unused. A missing text is
    empty and has its end alone. Rows with equal or missing ids are all packed,
    each as a document of its own; other columns are left out. An empty table
    gives an empty result.
    """
    if not 0 < part <= capacity:
        raise ValueError("a part is at least one token long and fits a sequence")
    known = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(known.value)
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        rows, parts = [], []

        def place_parts():
            nonlocal next_id
            for places in shared_windows([p[2] for p in parts], capacity):
                offset = 0
                for i in sorted(places):
                    rows.append((*parts[i], next_id, offset))
                    offset += parts[i][2]
                next_id += 1
            parts.clear()

        def batch_of_rows():
            table = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
            rows.clear()
            return table

        for batch in batches:
            docs = batch.column("doc_id").to_pylist()
            encoded = (x for texts in text_slices(batch.column("text")) for x in encoder.encode(texts))
            for at in range(0, len(docs), 256):
                for doc, own in zip(docs[at:at + 256], encoded):
                    ids = np.frombuffer(own, encoder.kind).astype("<u4").tobytes() + end
                    n = len(ids) // 4
                    for start, length in cut(n, capacity, part):
                        piece = (doc, start, length, ids[4 * start:4 * (start + length)], n)
                        if length == capacity:
                            rows.append((*piece, next_id, 0))
                            next_id += 1
                        else:
                            parts.append(piece)
                    if len(parts) >= GROUP:
                        place_parts()
                    if len(rows) >= GROUP:
                        yield batch_of_rows()
        place_parts()
        if rows:
            yield batch_of_rows()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, schema)


def token_sequences(pieces: DataFrame, pad_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id``, ``ids`` and ``n_tokens`` of each sequence, padded to ``capacity``.

    One whose length is a power of two stays as it is.
    """
    held = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(held, F.lit(b""), lambda all_, piece: F.concat(all_, piece["ids"]))
    n = F.col("n_tokens").cast("int")
    padded = F.rpad("ids", 4 * capacity, F.lit(np.array([pad_id], "<u4").tobytes()))
    return (pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("n_tokens"))
            .withColumn("ids", F.when(n.bitwiseAND(n - 1) == 0, F.col("ids")).otherwise(padded)))


def pack_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every piece of the packed documents.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        pieces = packed_pieces(documents(spark, base), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
