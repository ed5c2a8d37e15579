"""Integrity rules as column expressions and set operations.

Each row-level rule is a boolean ``Column`` that is true when the row breaks
it; ``broken_rules`` folds them into one array of rule names per row in a
single projection (one pass, inside generated code). Rules that need other
rows - uniqueness and foreign keys - are joins: duplicate values are found by
a grouped count (partial aggregation, so a hot value is pre-counted per
task) and matched back with a semi join; references by a left join to the
parent's keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.sources.commits import commit


@dataclass(frozen=True)
class TableRules:
    """The declared rules of one table."""
    required: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: dict[str, str] = field(default_factory=dict)  # column -> SQL condition that must hold
    lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)  # column -> parent table


def not_null(c: str) -> Column:
    return F.col(c).isNull()


def off_domain(c: str, values: tuple[str, ...]) -> Column:
    """Value outside a case-sensitive list; NULL passes, as in a CHECK."""
    return F.coalesce(~F.col(c).isin(*values), F.lit(False))


def out_of_range(cond_sql: str) -> Column:
    """The condition fails (is false); NULL passes."""
    return F.coalesce(~F.expr(cond_sql), F.lit(False))


def too_long(c: str, limit: int) -> Column:
    return F.coalesce(F.length(F.col(c)) > F.lit(limit), F.lit(False))


def row_rules(rules: TableRules, columns: list[str] | None = None) -> list[tuple[str, Column]]:
    """(rule name, broken?) for every row-level rule."""
    out = [(f"not_null:{c}", not_null(c)) for c in rules.required]
    out += [(f"domain:{c}", off_domain(c, v)) for c, v in rules.domains.items()]
    out += [(f"range:{c}", out_of_range(cond)) for c, cond in rules.ranges.items()]
    out += [(f"length:{c}", too_long(c, n)) for c, n in rules.lengths.items()]
    return out


def broken_rules(checks: list[tuple[str, Column]]) -> Column:
    """array<string> of the names of the broken rules (empty when clean)."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur on more than one row."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(col))


def flag_duplicates(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: this row's ``col`` value occurs on another row."""
    dups = duplicate_values(df, col).withColumn(flag, F.lit(True))
    return (df.join(dups, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def flag_missing_parent(df: DataFrame, col: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: a non-null reference that matches no parent key."""
    keys = (parent_keys.select(F.col(parent_keys.columns[0]).alias(col)).distinct()
            .withColumn("_found", F.lit(True)))
    joined = df.join(keys, col, "left")
    return (joined.withColumn(flag, F.col(col).isNotNull() & F.col("_found").isNull())
            .drop("_found"))


def orphans(child: DataFrame, col: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-null ``col`` names no parent key.

    Distinct referenced values are checked first, so the join that finds
    missing parents sees each value once; only the (usually few) missing
    values are matched back to child rows.
    """
    refs = child.where(F.col(col).isNotNull()).select(col).distinct()
    missing = refs.join(parent_keys.select(F.col(parent_keys.columns[0]).alias(col)), col, "left_anti")
    return child.join(missing, col, "left_semi")


def validated_append(spark: SparkSession, root: str, name: str, batch: DataFrame,
                     checks: list[tuple[str, Column]]) -> DataFrame:
    """Append ``batch`` to the lasting table ``name`` under ``root`` if no row breaks a rule.

    Otherwise the table stays as it is. Returns the rows at fault, each with
    ``broken``, the names of its rules; none means that the batch was taken.
    """
    checked = batch.withColumn("broken", broken_rules(checks)).checkpoint(eager=True)
    faulty = checked.where(F.size("broken") > 0)
    if faulty.isEmpty():
        commit(spark, root, append={name: checked.drop("broken")})
    return faulty
