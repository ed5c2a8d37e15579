"""Tables in one folder that change together.

A change writes its rows to folders of their own and then adds one row to the
log, which names the folders that make up every table from then on. That row is
one file, and readers follow the newest one. So a change to several tables is
seen whole or not at all, and what a failed run left behind is never read; the
run can simply be repeated. One job at a time may change the tables of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "version long, tables map<string, array<string>>"


def _log(spark: SparkSession, root: str) -> DataFrame:
    spark.createDataFrame([(0, {})], LOG).coalesce(1).write.mode("ignore").parquet(f"{root}/_log")
    return spark.read.schema(LOG).parquet(f"{root}/_log")


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    row = _log(spark, root).orderBy(F.desc("version")).first()
    return row["version"], row["tables"]


def _read(spark: SparkSession, root: str, name: str, folders: list[str], schema: T.StructType | str) -> DataFrame:
    columns = spark.createDataFrame([], schema).columns
    return (spark.read.option("basePath", f"{root}/{name}").schema(schema)
            .parquet(*[f"{root}/{name}/{folder}" for folder in folders]).select(*columns))


def read_committed(spark: SparkSession, root: str, name: str, schema: T.StructType | str) -> DataFrame:
    """The rows of table ``name`` under ``root``; none if nothing was ever committed to it."""
    folders = _newest(spark, root)[1].get(name)
    if not folders:
        return spark.createDataFrame([], schema)
    return _read(spark, root, name, folders, schema)


def commit(spark: SparkSession, root: str, append: dict[str, DataFrame] | None = None,
           replace: dict[str, DataFrame] | None = None, partition_by: dict[str, list[str]] | None = None
           ) -> dict[str, DataFrame]:
    """Append rows to some tables and replace others, all at once; returns the rows written, read back.

    ``partition_by`` names columns by which a table's rows are laid out.
    """
    version, tables = _newest(spark, root)
    written = {}
    for name, df in {**(append or {}), **(replace or {})}.items():
        folder = f"commit=c{uuid.uuid4().hex}"
        df.write.partitionBy(*(partition_by or {}).get(name, [])).parquet(f"{root}/{name}/{folder}")
        tables[name] = [folder] if name in (replace or {}) else [*tables.get(name, []), folder]
        written[name] = _read(spark, root, name, [folder], df.schema)
    spark.createDataFrame([(version + 1, tables)], LOG).coalesce(1).write.mode("append").parquet(f"{root}/_log")
    return written
