"""Shared pieces of the DuckDB SQL kept beside each job.

The SQL is written for DuckDB over the raw tables registered as
views under their own names, and states independently what a job returns.
"""

# Rows that repeat a key are identical copies: SELECT DISTINCT * collapses them.
DISTINCT_FACTS = """
shipments_d AS (SELECT DISTINCT * FROM shipments),
payments_d AS (SELECT DISTINCT * FROM payments),
maintenance_d AS (SELECT DISTINCT * FROM maintenance)
"""


def status_case(col: str) -> str:
    """Shipment status in list spelling, NULL when unlisted."""
    return (f"CASE lower(trim({col})) WHEN 'pending' THEN 'Pending' "
            f"WHEN 'in transit' THEN 'In Transit' WHEN 'delivered' THEN 'Delivered' "
            f"WHEN 'cancelled' THEN 'Cancelled' WHEN 'canceled' THEN 'Cancelled' END")


def route_type_case(col: str) -> str:
    return (f"CASE lower(trim({col})) WHEN 'urban' THEN 'Urban' WHEN 'rural' THEN 'Rural' "
            f"WHEN 'long-haul' THEN 'Long-Haul' ELSE trim({col}) END")


def method_case(col: str) -> str:
    return (f"CASE lower(trim({col})) WHEN 'cash' THEN 'Cash' WHEN 'bank' THEN 'Bank' "
            f"WHEN 'mobile money' THEN 'Mobile Money' ELSE trim({col}) END")


def vehicle_status_case(col: str) -> str:
    return (f"CASE lower(trim({col})) WHEN 'active' THEN 'Active' WHEN 'in transit' THEN 'In Transit' "
            f"WHEN 'under maintenance' THEN 'Under Maintenance' WHEN 'retired' THEN 'Retired' "
            f"ELSE trim({col}) END")


ACTIVE_THRESHOLD = ("(SELECT CAST(arg_min(threshold, rule_key) AS DECIMAL(20,2)) "
                    "FROM business_limits WHERE active = 'Y')")
