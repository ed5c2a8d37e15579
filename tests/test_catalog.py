import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from convoy.sources.catalog import append_rows, create_tables, with_defaults
from convoy.sources.tables import SCHEMAS


def test_append_fills_omitted_columns_but_keeps_explicit_nulls(spark):
    audit_schema = "bef_total decimal(20,2), aft_total decimal(20,2), changed_at timestamp_ntz, key_col string"
    audit = spark.createDataFrame([], audit_schema)
    now = dt.datetime(2026, 1, 1)
    omitted = spark.createDataFrame([(Decimal("1.00"), Decimal("1.10"), "7")],
                                    "bef_total decimal(20,2), aft_total decimal(20,2), key_col string")
    explicit = spark.createDataFrame([(Decimal("2.00"), Decimal("2.20"), None, "8")],
                                     "bef_total decimal(20,2), aft_total decimal(20,2), "
                                     "changed_at timestamp_ntz, key_col string")
    defaults = {"changed_at": F.lit(now).cast("timestamp_ntz")}
    out = append_rows(append_rows(audit, omitted, defaults), explicit, defaults)
    got = {r.key_col: r.changed_at for r in out.collect()}
    assert got == {"7": now, "8": None}


def test_added_column_defaults_to_zero(spark):
    vehicles = spark.createDataFrame([(1, "M", "P", "Truck", "Active", 5)], SCHEMAS["vehicles"])
    out = with_defaults(vehicles, {"total_maintenance_cost": F.lit(Decimal("0.00")).cast("decimal(10,2)")})
    assert out.first().total_maintenance_cost == Decimal("0.00")


def test_create_tables_keeps_existing(spark, tmp_path):
    first = spark.createDataFrame([(1,)], "vehicle_id long")
    second = spark.createDataFrame([(2,), (3,)], "vehicle_id long")
    ns = f"ops_{tmp_path.name}".replace("-", "_")
    create_tables(spark, ns, str(tmp_path / "ops"), {"vehicles": first})
    again = create_tables(spark, ns, str(tmp_path / "ops"), {"vehicles": second})
    assert again["vehicles"].count() == 1


def test_named_view_and_scalar_helpers(spark):
    from decimal import Decimal as D

    from convoy.functions.scalars import cast_values, filtered_sum, row_count
    from convoy.sources.catalog import named_view
    costs = spark.createDataFrame([(1, D("500")), (1, D("500")), (1, D("750")), (2, D("9"))],
                                  "vehicle_id long, cost decimal(10,2)")
    view = named_view(costs, "costs_view")
    got = spark.sql("SELECT COUNT(*) FROM costs_view").first()[0]
    assert got == 4 and view.count() == 4
    row = costs.agg(filtered_sum("cost", F.col("vehicle_id") == 1).alias("s"),
                    filtered_sum("cost", F.col("vehicle_id") == 1, distinct=True).alias("d"), row_count()).first()
    assert (row.s, row.d, row.row_count) == (D("1750.00"), D("1250.00"), 4)
    text = spark.createDataFrame([("12",), ("x",), ("2025-10-05",)], "t string")
    out = text.select(cast_values("t", "int").alias("i"), cast_values("t", "timestamp_ntz").alias("ts")).collect()
    assert [r.i for r in out] == [12, None, None] and out[2].ts.day == 5
