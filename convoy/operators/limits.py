"""The spending limit: which rule is active, and whether a total breaches it.

``business_limits`` is a fixed-size rule table, so its one chosen threshold
is attached as a scalar subquery: Spark evaluates it once and ships a
literal to every task, with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def active_threshold(limits: DataFrame) -> Column:
    """Threshold of the rule whose ``active`` is exactly 'Y' with the smallest
    ``rule_key``; NULL when no rule is active (then nothing is over the limit).
    """
    picked = (limits.where(F.col("active") == F.lit("Y"))
              .agg(F.min_by("threshold", "rule_key").cast("decimal(20,2)").alias("threshold")))
    return picked.scalar()


def over_limit(total: str | Column, threshold: Column) -> Column:
    """Strictly above the threshold; equal passes, and no rule means no breach."""
    total_col = F.col(total) if isinstance(total, str) else total
    return F.coalesce(total_col > threshold, F.lit(False))
