"""Splitting a table into site fragments and checking them against the whole.

Fragments are written as one Parquet table partitioned by a fragment label,
so each site's fragment is a directory that a reader prunes to; the
recombined view is a keep-all union (``UNION ALL``: equal keys from two
fragments are both kept). Reconciliation compares row counts and a key
checksum, sum(key mod 97), per fragment and overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions.scalars import key_checksum


def label_fragments(df: DataFrame, status: Column, rules: dict[str, tuple[str, ...]],
                    rejected: str = "rejected") -> DataFrame:
    """Add ``fragment``: the first rule whose status list holds the row."""
    label = None
    for name, values in rules.items():
        cond = status.isin(*values)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return df.withColumn("fragment", label.otherwise(F.lit(rejected)))


def write_fragments(labelled: DataFrame, path: str) -> None:
    """One directory per fragment label."""
    labelled.write.mode("errorifexists").partitionBy("fragment").parquet(path)


def read_fragment(spark: SparkSession, path: str, fragment: str) -> DataFrame:
    """One fragment, read through partition pruning."""
    return spark.read.parquet(path).where(F.col("fragment") == F.lit(fragment))


def union_all(*frames: DataFrame) -> DataFrame:
    """Keep-all union by column name; never deduplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_and_checksum(df: DataFrame, key: str, label: Column | None = None,
                       modulus: int = 97) -> DataFrame:
    """(fragment, row_count, checksum), grouped by ``label`` when given."""
    aggs = [F.count(F.lit(1)).alias("row_count"), key_checksum(key, modulus).alias("checksum")]
    if label is None:
        return df.agg(*aggs)
    return df.groupBy(label.alias("fragment")).agg(*aggs)
