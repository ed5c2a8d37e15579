"""Scalar column helpers used across the fleet jobs.

Money stays decimal end to end: factors are decimal literals, and stored
amounts are rounded to cents with halves away from zero (Spark's ``round``
on decimals), matching a ``NUMERIC(10,2)`` column.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_to_zero(c: str | Column, zero: str = "0") -> Column:
    """COALESCE(x, 0), for sums over outer joins or empty groups."""
    col = _as_col(c)
    return F.coalesce(col, F.lit(Decimal(zero)) if "." in zero else F.lit(int(zero)))


def money_zero(c: str | Column, precision: int = 20) -> Column:
    """COALESCE(x, 0.00) with the given decimal type."""
    return F.coalesce(_as_col(c), F.lit(Decimal("0.00"))).cast(f"decimal({precision},2)")


def calendar_day(c: str | Column) -> Column:
    """DATE(ts)."""
    return F.to_date(_as_col(c))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_as_col(c)), "month")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, the same in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_offset(as_of: dt.datetime | Column, days: int) -> Column:
    """A timestamp shifted by whole days (``NOW() - INTERVAL 'n days'``)."""
    base = ntz_literal(as_of) if isinstance(as_of, dt.datetime) else as_of
    return base + F.make_dt_interval(F.lit(days))


def scale_money(c: str | Column, factor: str, precision: int = 10) -> Column:
    """x * factor rounded to cents, halves away from zero."""
    return F.round(_as_col(c) * F.lit(Decimal(factor)), 2).cast(f"decimal({precision},2)")


def key_mod(c: str | Column, modulus: int = 97) -> Column:
    """MOD(key, m) keeping the dividend's sign (``%``, not ``pmod``)."""
    return _as_col(c) % F.lit(modulus)


def key_checksum(c: str | Column, modulus: int = 97) -> Column:
    """SUM(MOD(key, m)) as an aggregate; NULL over no rows."""
    return F.sum(key_mod(c, modulus)).cast("bigint")


def format_label(template: str, *cols: str | Column) -> Column:
    """printf-style label from columns, for batch names and messages."""
    return F.format_string(template, *[_as_col(c) for c in cols])


def micros_between(end: str | Column, start: str | Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end))


def filtered_sum(c: str | Column, cond: Column, distinct: bool = False) -> Column:
    """SUM(x) FILTER (WHERE cond), or SUM(DISTINCT x) FILTER (WHERE cond)."""
    picked = F.when(cond, _as_col(c))
    return F.sum_distinct(picked) if distinct else F.sum(picked)


def row_count() -> Column:
    """COUNT(*) as an aggregate."""
    return F.count(F.lit(1)).alias("row_count")


def cast_values(c: str | Column, dtype: str, strict: bool = False) -> Column:
    """CAST(x AS type): text to integer, integer to text, date text to
    timestamp. Unparseable values become NULL unless ``strict``."""
    col = _as_col(c)
    return col.cast(dtype) if strict else col.try_cast(dtype)
