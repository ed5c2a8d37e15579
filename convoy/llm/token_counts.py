"""Lengths of the documents in flat token files that have no index.

Such a file is a run of token ids in which one id ends each document. Files are
cut into blocks that tasks search on their own, all ids of a block at once. A
block doesn't know where its first document began, so the last separator of
every block is carried forward over the blocks of its file, of which there is
one small row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.files import opened
from convoy.llm.tables import saved


def document_lengths(files: DataFrame, end_id: int, id_bytes: int = 2, block_ids: int = 4 << 20) -> DataFrame:
    """A row for each document: ``path``, ``start``, ``n_tokens`` and ``ended``.

    ``files`` has the ``path`` and the length in ``bytes`` of each file; ids are
    little-endian and unsigned. ``start`` counts ids from the start of the file,
    ``n_tokens`` leaves the end id out. Two end ids in a row enclose an empty
    document. Ids after the last end id form a document that isn't ``ended``.
    Empty files and files without a path have none. A file named twice counts twice.
    """
    kind = np.dtype(f"<u{id_bytes}")

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, path, size, block in batch.itertuples(index=False):
                system, name = opened(path)
                with system.open_input_file(name) as source:
                    first = block * block_ids
                    data = source.read_at(int(min(block_ids, size // id_bytes - first)) * id_bytes, int(first * id_bytes))
                found = np.flatnonzero(np.frombuffer(data, kind) == end_id) + first
                yield pd.DataFrame({"file": file, "path": path, "block": block, "end": found,
                                    "start": np.r_[-1, found[:-1] + 1][:len(found)]})

    named = saved(files.where(F.col("path").isNotNull() & (F.col("bytes") >= id_bytes))
                  .select(F.monotonically_increasing_id().alias("file"), "path", "bytes"), "files")
    blocks = named.select("*", F.explode(F.expr(f"sequence(0L, (bytes div {id_bytes} - 1) div {block_ids})")).alias("block"))
    found = saved(blocks.repartition("file", "block").mapInPandas(
        ends, "file long, path string, block long, end long, start long"), "ends")

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = found.groupBy("file", "block").agg(F.max("end").alias("last"))
    carried = last.select("file", "block", (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("carried"))
    whole = (found.join(carried, ["file", "block"])
             .withColumn("start", F.when(F.col("start") < 0, F.col("carried")).otherwise(F.col("start")))
             .select("path", "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended")))
    open_end = (named.join(last.groupBy("file").agg(F.max("last").alias("last")), "file", "left")
                .withColumn("start", F.coalesce(F.col("last") + 1, F.lit(0)).cast("long"))
                .select("path", "start", F.expr(f"bytes div {id_bytes} - start").alias("n_tokens"), F.lit(False).alias("ended"))
                .where("n_tokens > 0"))
    return whole.union(open_end)
