"""Column expressions that put free-typed fleet codes into list spelling.

Codes arrive in stray case and with surrounding spaces. Each helper trims,
folds case for the lookup, and returns the spelling of the fleet's list. The
``*_or_trimmed`` forms keep unlisted values (trimmed) instead of NULL.
All of these are built-in expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of the fleet's coded columns, in list spelling.
SHIPMENT_STATUSES = ("Pending", "In Transit", "Delivered", "Cancelled")
VEHICLE_STATUSES = ("Active", "In Transit", "Under Maintenance", "Retired")
ROUTE_TYPES = ("Urban", "Rural", "Long-Haul")
PAYMENT_METHODS = ("Cash", "Bank", "Mobile Money")
SITES = ("ops", "support")
# The one alternative spelling accepted for a listed value.
SPELLING_ALIASES = {"canceled": "Cancelled"}


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(c: str | Column, values: tuple[str, ...], aliases: dict[str, str] | None = None,
            keep_unlisted: bool = False) -> Column:
    trimmed = F.trim(_as_col(c))
    folded = F.lower(trimmed)
    mapping = {v.lower(): v for v in values}
    mapping.update(aliases or {})
    expr = None
    for low, canonical in mapping.items():
        cond = folded == F.lit(low)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(trimmed if keep_unlisted else F.lit(None).cast("string"))


def shipment_status(c: str | Column = "status") -> Column:
    """Pending / In Transit / Delivered / Cancelled, NULL for anything else."""
    return _lookup(c, SHIPMENT_STATUSES, SPELLING_ALIASES)


def shipment_status_or_trimmed(c: str | Column = "status") -> Column:
    return _lookup(c, SHIPMENT_STATUSES, SPELLING_ALIASES, keep_unlisted=True)


def vehicle_status(c: str | Column = "status") -> Column:
    return _lookup(c, VEHICLE_STATUSES)


def vehicle_status_or_trimmed(c: str | Column = "status") -> Column:
    return _lookup(c, VEHICLE_STATUSES, keep_unlisted=True)


def route_type(c: str | Column = "type") -> Column:
    return _lookup(c, ROUTE_TYPES)


def route_type_or_trimmed(c: str | Column = "type") -> Column:
    return _lookup(c, ROUTE_TYPES, keep_unlisted=True)


def payment_method(c: str | Column = "method") -> Column:
    return _lookup(c, PAYMENT_METHODS)


def payment_method_or_trimmed(c: str | Column = "method") -> Column:
    return _lookup(c, PAYMENT_METHODS, keep_unlisted=True)


def site(c: str | Column = "site") -> Column:
    """ops / support, NULL for anything else."""
    return _lookup(c, SITES)


def site_trimmed(c: str | Column = "site") -> Column:
    return F.lower(F.trim(_as_col(c)))


def vehicle_type(c: str | Column = "type") -> Column:
    """Vehicle types are free text; they group trimmed and lower-cased."""
    return F.lower(F.trim(_as_col(c)))


def change_op(c: str | Column = "op") -> Column:
    """INSERT / UPDATE / DELETE, whatever the case and spacing."""
    return F.upper(F.trim(_as_col(c)))


def plate_key(c: str | Column = "plate_no") -> Column:
    return F.upper(F.trim(_as_col(c)))
