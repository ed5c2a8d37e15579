"""Declared schemas of the fleet tables and readers for them.

Raw extracts are read with an explicit ``StructType`` (no inference), so a
column that drifts in type fails loudly at the scan. ``FleetTables`` adds the
one clean-up every report needs: rows that repeat a fact-table key are
identical copies and count once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from convoy.operators.dedupe import distinct_by_key

_ID = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_LIMIT = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw layouts of the fleet extracts; every column is nullable on read because
# the extracts arrive as sent, and rules are checked afterwards.
SCHEMAS: dict[str, T.StructType] = {
    "vehicles": _schema(("vehicle_id", _ID), ("model", T.StringType()),
                        ("plate_no", T.StringType()), ("type", T.StringType()),
                        ("status", T.StringType()), ("capacity", T.IntegerType())),
    "drivers": _schema(("driver_id", _ID), ("full_name", T.StringType()),
                       ("license_no", T.StringType()), ("contact", T.StringType()),
                       ("experience_years", T.IntegerType())),
    "routes": _schema(("route_id", _ID), ("start_location", T.StringType()),
                      ("end_location", T.StringType()), ("distance_km", _MONEY),
                      ("type", T.StringType())),
    "shipments": _schema(("shipment_id", _ID), ("vehicle_id", _ID), ("driver_id", _ID),
                         ("route_id", _ID), ("start_date", _TS), ("end_date", _TS),
                         ("status", T.StringType())),
    "payments": _schema(("payment_id", _ID), ("shipment_id", _ID), ("amount", _MONEY),
                        ("method", T.StringType()), ("payment_date", _TS)),
    "maintenance": _schema(("maintenance_id", _ID), ("vehicle_id", _ID),
                           ("maintenance_date", _TS), ("cost", _MONEY),
                           ("description", T.StringType())),
    "maintenance_changes": _schema(("change_id", _ID), ("batch_id", _ID), ("seq", T.IntegerType()),
                                   ("op", T.StringType()), ("maintenance_id", _ID),
                                   ("vehicle_id", _ID), ("maintenance_date", _TS),
                                   ("cost", _MONEY), ("description", T.StringType()),
                                   ("changed_at", _TS)),
    "shipment_status_log": _schema(("log_id", _ID), ("shipment_id", _ID),
                                   ("site", T.StringType()), ("status", T.StringType()),
                                   ("changed_at", _TS), ("received_at", _TS)),
    "dispatch_requests": _schema(("request_id", _ID), ("vehicle_id", _ID), ("driver_id", _ID),
                                 ("route_id", _ID), ("requested_at", _TS)),
    "depot_links": _schema(("parent_id", _ID), ("child_id", _ID)),
    "facts": _schema(("s", T.StringType()), ("p", T.StringType()), ("o", T.StringType())),
    "business_limits": _schema(("rule_key", T.StringType()), ("threshold", _LIMIT),
                               ("active", T.StringType())),
}

# Tables whose key column identifies a row; rows repeating it are exact copies.
COPY_KEYS: dict[str, str] = {
    "shipments": "shipment_id",
    "payments": "payment_id",
    "maintenance": "maintenance_id",
    "maintenance_changes": "change_id",
    "shipment_status_log": "log_id",
    "dispatch_requests": "request_id",
}

CORE_TABLES = ("vehicles", "drivers", "routes", "shipments", "payments", "maintenance")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one fleet extract as sent, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class FleetTables:
    """The fleet tables under one folder, read lazily.

    Attribute access gives the table with repeated-key copies collapsed
    (one shuffle on the key, which is near-unique and so never skewed);
    ``raw(name)`` gives it exactly as sent.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    def distinct(self, name: str) -> DataFrame:
        df = self.raw(name)
        key = COPY_KEYS.get(name)
        return distinct_by_key(df, key) if key else df

    vehicles = cached_property(lambda self: self.raw("vehicles"))
    drivers = cached_property(lambda self: self.raw("drivers"))
    routes = cached_property(lambda self: self.raw("routes"))
    business_limits = cached_property(lambda self: self.raw("business_limits"))
    depot_links = cached_property(lambda self: self.raw("depot_links"))
    facts = cached_property(lambda self: self.raw("facts"))
    shipments = cached_property(lambda self: self.distinct("shipments"))
    payments = cached_property(lambda self: self.distinct("payments"))
    maintenance = cached_property(lambda self: self.distinct("maintenance"))
    maintenance_changes = cached_property(lambda self: self.distinct("maintenance_changes"))
    shipment_status_log = cached_property(lambda self: self.distinct("shipment_status_log"))
    dispatch_requests = cached_property(lambda self: self.distinct("dispatch_requests"))
