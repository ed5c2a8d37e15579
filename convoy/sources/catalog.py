"""Creating typed tables, appending rows and filling column defaults.

Tables live in catalog namespaces (one per site when data is split across
sites) at an explicit location. Appends match columns by name; a column the
new rows omit takes its default, while an explicit NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_tables(spark: SparkSession, namespace: str, location: str,
                  tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Create ``namespace`` at ``location`` and write each table into it,
    leaving a table that already exists untouched (CREATE TABLE IF NOT EXISTS).
    Returns the tables as read back from the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    for name, df in tables.items():
        df.write.mode("ignore").saveAsTable(f"`{namespace}`.`{name}`")
    return {name: spark.table(f"`{namespace}`.`{name}`") for name in tables}


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each missing column with its default value (``ADD COLUMN ... DEFAULT``).
    Columns already present are left as they are, NULLs included."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def append_rows(target: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """``INSERT INTO target (cols) ...``: rows matched by column name, omitted
    columns filled from ``defaults`` (else NULL), cast to the target's types."""
    filled = with_defaults(rows, defaults or {})
    shaped = filled.select(*[
        (F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])
    return target.unionByName(shaped)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def named_view(df: DataFrame, name: str) -> DataFrame:
    """CREATE OR REPLACE VIEW: the query stays lazy and is planned afresh
    each time the view is read (``spark.table(name)`` or SQL)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
