"""Token ids in packs of small compressed documents.

A corpus of short documents compresses badly one by one, and slowly opens when
compressed together. Here each document is a zstandard frame of its own, made
with one dictionary trained on ids of sample documents, so that a single one
can be read quickly and still is small. A folder holds

* ``packs/``: frames one after another, by default in order of ``doc_id``;
* ``index/``: for each document its pack, the place and size of its frame, its
  number of ids and those before it in the pack, and the dictionary's hash;
* ``dictionary``: the shared dictionary.

Ids are little-endian, of 16 bits where the vocabulary allows it, else of 32.
Tasks write packs, and Spark commits the index. A task that is repeated writes a
new pack; the index names only packs of tasks that were committed.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.llm.files import opened
from convoy.llm.ordering import shuffled_share
from convoy.llm.tables import documents, text_slices
from convoy.session import work_path

INDEX = ("doc_id long, pack string, part int, place long, size int, n_tokens long, before long, "
         "id_bytes int, dictionary string")
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 2000, 20_000, 64 << 10
KNOWN_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never looks across it.

    Each piece between spaces is then encoded once and remembered, up to
    ``KNOWN_WORDS`` of them.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Parts of each text that are encoded on their own."""
        return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The serialised ids of each text."""
        pieces = self.pieces(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            for word, ids in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = np.array(ids.ids, self.kind).tobytes()
        flat = pa.array([self.known[w] for w in words], pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1)[np.asarray(pieces.offsets)]
        data = memoryview(flat.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@lru_cache(1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def shared_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of at most ``DICTIONARY_BYTES`` for texts like ``samples``.

    Samples too few to train one are a dictionary as they are.
    """
    if sum(map(len, samples)) < 10 * DICTIONARY_BYTES:
        return b"".join(samples)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def trained_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from about ``SAMPLE_DOCS`` documents of at most ``SAMPLE_CHARS`` characters.

    A hash decides which; at most twice as many are taken. One task trains it.
    """
    share = SAMPLE_DOCS / max(docs.count(), SAMPLE_DOCS)
    rows = (docs.where((shuffled_share("doc_id", "text", seed=5) < share) & F.length("text").between(1, SAMPLE_CHARS))
            .select("text").limit(2 * SAMPLE_DOCS))

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        samples = [ids for batch in batches for ids in encoder.encode(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"dictionary": [shared_dictionary(samples)]},
                                         pa.schema([("dictionary", pa.binary())]))

    found = rows.coalesce(1).mapInArrow(trained, "dictionary binary").first()
    return bytes(found["dictionary"]) if found else b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode ``doc_id`` and ``text`` of all rows and write the folder ``path``.

    ``tokenizer`` is the JSON of a tokenizer as ``WordEncoder`` takes it;
    ``end_id`` closes every document. Documents are written in the order of the
    columns ``order``. Rows with equal or missing ids are all written, the
    missing ones first. A missing text is empty. An empty table
    gives an index without rows.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast((tokenizer, trained_dictionary(docs, tokenizer)))
    system, folder = opened(path)
    system.create_dir(f"{folder}/packs", recursive=True)
    with system.open_output_stream(f"{folder}/dictionary") as out:
        out.write(known.value[1])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dictionary = known.value
        encoder = _encoder(tokenizer)
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        end = np.array([end_id], encoder.kind).tobytes()
        name, place, before = f"{uuid.uuid4().hex}.pack", 0, 0
        width, digest, part = encoder.kind.itemsize, hashlib.sha256(dictionary).hexdigest(), TaskContext.get().partitionId()
        system, folder = opened(path)
        with system.open_output_stream(f"{folder}/packs/{name}") as out:
            for batch in batches:
                rows = []
                ids = (x for texts in text_slices(batch.column("text")) for x in encoder.encode(texts))
                for doc, own in zip(batch.column("doc_id").to_pylist(), ids):
                    frame = press.compress(own + end)
                    out.write(frame)
                    n = len(own) // width + 1
                    rows.append((doc, name, part, place, len(frame), n, before, width, digest))
                    place, before = place + len(frame), before + n
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    def as_arrow(batches):
        for frame in packed(batches):
            yield pa.RecordBatch.from_pandas(frame, schema=ARROW_INDEX, preserve_index=False)

    keys = [f"_key{i}" for i in range(len(order))] + ["_tie"]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", *[F.col(c).alias(k) for c, k in zip(order, keys)],
                           F.xxhash64("text").alias("_tie"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys))
    ordered.select("doc_id", "text").mapInArrow(as_arrow, INDEX).write.parquet(f"{path}/index")


ARROW_INDEX = pa.schema([("doc_id", pa.int64()), ("pack", pa.string()), ("part", pa.int32()), ("place", pa.int64()),
                         ("size", pa.int32()), ("n_tokens", pa.int64()), ("before", pa.int64()),
                         ("id_bytes", pa.int32()), ("dictionary", pa.string())])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start``, the number of ids of all documents before."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    packs = index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = packs.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    return index.join(starts, "part").withColumn("start", F.col("_first") + F.col("before")).drop("_first")


def read_documents(path: str, rows: pd.DataFrame) -> Iterator[np.ndarray]:
    """The ids of the documents that rows of the index name, in their order."""
    system, folder = opened(path)
    with system.open_input_stream(f"{folder}/dictionary") as file:
        dictionary = file.read()
    unpress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    digest = hashlib.sha256(dictionary).hexdigest()
    open_packs: dict = {}
    try:
        for pack, place, size, width, own in zip(rows["pack"], rows["place"], rows["size"], rows["id_bytes"], rows["dictionary"]):
            if own != digest:
                raise ValueError(f"{path}: the dictionary is not the one that {pack} was written with")
            if pack not in open_packs:
                open_packs[pack] = system.open_input_file(f"{folder}/packs/{pack}")
            frame = open_packs[pack].read_at(int(size), int(place))
            yield np.frombuffer(unpress.decompress(frame), "<u2" if width == 2 else "<u4").astype("<u4")
    finally:
        for file in open_packs.values():
            file.close()


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int = 1,
                      order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and sum up what they hold."""
    import zlib

    path = work_path(docs.sparkSession, "llm", "tokens")
    write_token_files(docs, path, tokenizer, end_id, order)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            read = [(len(ids), zlib.crc32(ids.tobytes())) for ids in read_documents(path, rows)]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "start": rows["start"], "n_tokens": [n for n, _ in read],
                                "ids_crc32": [c for _, c in read], "pack": rows["pack"], "place": rows["place"]})

    return token_index(docs.sparkSession, path).mapInPandas(
        summed, "doc_id long, start long, n_tokens long, ids_crc32 long, pack string, place long")


def encode_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length, place and checksum of every document's ids, read back from the token files.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to ``TOKENIZER_DIR``.
    """
    return encoded_documents(documents(spark, base), word_tokenizer(tokenizer_dir))


def word_tokenizer(folder: str | None = None) -> str:
    """The JSON of the word tokenizer in ``folder`` or ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
