"""Tables that arrive as text dumps: one line a row, values separated by tabs.

Null is ``\\N``; backslash, tab, line feed and carriage return within a value are
written ``\\\\``, ``\\t``, ``\\n`` and ``\\r``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r"}


def _unescaped(value: Column) -> Column:
    def plain(part: Column) -> Column:
        for written, meant in ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(meant))
        return part

    # Escaped backslashes part the value, so that none is read as the start of another escape.
    return F.array_join(F.transform(F.split(value, r"\\\\"), plain), "\\")


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a dump, with ``line`` as it came and ``problem``.

    ``problem`` names the first column whose value is missing or doesn't fit its
    type; such values are null.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.split("value", "\t").alias("v"))
    values, faults = [], []
    for i, field in enumerate(schema):
        raw = F.get("v", F.lit(i))
        value = F.when(raw != "\\N", _unescaped(raw)).try_cast(field.dataType)
        values.append(value.alias(field.name))
        faults.append(F.when(raw.isNull() | ((raw != "\\N") & value.isNull()), F.lit(field.name)))
    return lines.select(*values, F.coalesce(*faults).alias("problem"), "line")


def load_dump(spark: SparkSession, path: str, schema: T.StructType, out: str) -> DataFrame:
    """Load a dump: rows that fit go to the typed table ``out/rows``, other lines as they came to ``out/damaged``.

    Returns all rows with ``problem``.
    """
    rows = read_dump(spark, path, schema)
    rows.where("problem is null").select(*schema.names).write.parquet(f"{out}/rows")
    rows.where("problem is not null").select("line").write.text(f"{out}/damaged")
    return rows.drop("line")
