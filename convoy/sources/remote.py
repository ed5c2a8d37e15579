"""Reading and writing tables held in another site's database over JDBC.

Credentials and driver settings come from the caller in ``options`` (for
example ``{"user": ..., "password": ..., "driver": ...}``); nothing is
hard-coded. Large remote tables are read in parallel: one task per key
range of a numeric column, so the fetch is spread over executors and the
filter on each range is pushed into the remote query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def remote_query(spark: SparkSession, url: str, query: str, schema: T.StructType,
                 options: dict[str, str] | None = None) -> DataFrame:
    """The typed result of ``query`` run at the remote database.

    ``schema`` declares the result's columns and types; the columns are
    read with those types (``customSchema``) and then selected in order.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("query", query)
              .option("customSchema", _ddl(schema)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*schema.fieldNames())


@dataclass(frozen=True)
class RangeSplit:
    """Read a remote table in ``partitions`` key ranges of ``column``."""
    column: str
    lower: int
    upper: int
    partitions: int


def foreign_tables(spark: SparkSession, url: str, tables: dict[str, str],
                   options: dict[str, str] | None = None,
                   splits: dict[str, RangeSplit] | None = None,
                   schemas: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Expose remote tables under local names, as temporary views.

    ``tables`` maps local name -> remote table name. Each view is a lazy JDBC
    scan: filters and column selections on it are pushed to the remote side.
    """
    out = {}
    for local, remote in tables.items():
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", remote)
        split = (splits or {}).get(local)
        if split:
            reader = (reader.option("partitionColumn", split.column)
                      .option("lowerBound", split.lower).option("upperBound", split.upper)
                      .option("numPartitions", split.partitions))
        schema = (schemas or {}).get(local)
        if schema is not None:
            reader = reader.option("customSchema", _ddl(schema))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        df = reader.load()
        if schema is not None:
            df = df.select(*schema.fieldNames())
        df.createOrReplaceTempView(local)
        out[local] = df
    return out


def remote_append(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                  batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Insert the rows of ``df`` into a remote table.

    Each task inserts its partition in batches; ``max_connections`` caps the
    number of concurrent writers the remote database sees.
    """
    out = df.coalesce(max_connections) if max_connections else df
    writer = (out.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode("append"))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def sync_with_site(spark: SparkSession, url: str, new_shipments: DataFrame, new_payments: DataFrame,
                   options: dict[str, str] | None = None,
                   shipment_schema: T.StructType | None = None,
                   payment_schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Push new shipments, then their payments, to the other site's database
    and read that site's tables back (typed when schemas are given).

    Payments go after shipments so the remote side never holds a payment
    for a shipment it lacks; a failure between the two leaves shipments
    without payments, which ``half_written_pairs`` finds.
    """
    remote_append(new_shipments, url, "shipments", options)
    remote_append(new_payments, url, "payments", options)
    views = foreign_tables(spark, url, {"remote_shipments": "shipments", "remote_payments": "payments"},
                           options, schemas={"remote_shipments": shipment_schema,
                                             "remote_payments": payment_schema}
                           if shipment_schema is not None and payment_schema is not None else None)
    return views["remote_shipments"], views["remote_payments"]
