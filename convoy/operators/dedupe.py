"""Collapsing repeated rows.

Extracts are re-sent, so a fact row can arrive more than once with every
column equal. Collapsing on the key alone is exact under that promise and is
cheaper than comparing whole rows. The shuffle is on the near-unique key, so
no task receives a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key value, for tables whose repeated keys are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct full row (``SELECT DISTINCT *``)."""
    return df.dropDuplicates()
