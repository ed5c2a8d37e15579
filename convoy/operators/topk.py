"""Top-k and repeatable previews.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those k x tasks rows meet in the final merge,
so no full sort or shuffle of the input happens. A key tiebreak is always
added so the result is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` (which should end with a unique key)."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Any n rows, made repeatable by ordering on the key."""
    return df.orderBy(key).limit(n)
