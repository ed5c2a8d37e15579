"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.session import work_path


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents table of the folder ``base``."""
    return spark.read.parquet(f"{base}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from the files, so they neither repeat the work nor
    depend on the executors that did it.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, a missing one being empty."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def small_parts(texts, chars: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts of a batch in order, in lists of about ``chars`` characters or one long text."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= chars:
            yield part
            part, size = [], 0
    if part or not len(texts):
        yield part


def text_slices(texts: pa.Array, size: int = 8 << 20) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``size`` bytes or one long text."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        yield texts.slice(a, b - a)
