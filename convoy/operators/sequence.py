"""Order-dependent per-group operators that tolerate a hot group.

A window ``partitionBy(vehicle_id)`` sends every row of one vehicle to one
task; when one vehicle holds a third of all services, that task holds a
third of the table. Both operators here split each group into sub-buckets
(time buckets for ``with_previous``, value buckets for ``ranked_within``),
run the window per (group, bucket), and repair the bucket edges from a small
per-(group, bucket) table. Results are identical to the plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order_by: list[str], value: str, out: str,
                  grain: str = "month") -> DataFrame:
    """``out`` = ``value`` of the previous row of the same ``key`` by ``order_by``.

    ``order_by[0]`` must be a timestamp; rows are bucketed by it at ``grain``,
    and ``order_by`` must be a total order within a key.
    """
    bucket = F.date_trunc(grain, F.col(order_by[0]))
    x = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order_by)
    x = (x.withColumn("_lag", F.lag(value).over(w))
         .withColumn("_first", F.row_number().over(w) == 1))
    # The last value of each bucket. When the value is the ordering column
    # itself its maximum is the last value, a hash aggregate; otherwise
    # max_by over the full ordering is needed.
    last = (F.max(value) if value == order_by[0]
            else F.max_by(value, F.struct(*[F.col(c) for c in order_by])))
    # One row per (key, bucket): the last value of each bucket, and the last
    # value of the bucket before it (a window over the small table).
    edges = (x.groupBy(key, "_bucket").agg(last.alias("_last"))
             .withColumn("_carry", F.lag("_last").over(
                 Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_first())))
             .select(key, "_bucket", "_carry"))
    # Null-bucket rows (null time) join through null-safe equality.
    joined = x.join(edges, (x[key].eqNullSafe(edges[key])) & (x["_bucket"].eqNullSafe(edges["_bucket"])),
                    "left").drop(edges[key]).drop(edges["_bucket"])
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_bucket", "_lag", "_first", "_carry"))


def ranked_within(df: DataFrame, group: str, value: str, out: str, bucket_rows: int = 250_000) -> DataFrame:
    """``out`` = 1 + rows of the same ``group`` with a strictly higher ``value``
    (SQL ``rank()`` by ``value`` descending, ties sharing a rank).

    Value buckets of about ``bucket_rows`` rows come from approximate quantiles
    computed once as a scalar subquery; equal values always share a bucket, so a rank is the rank inside
    its (group, bucket) plus the row count of the higher buckets of the group.
    """
    buckets = df.count() // bucket_rows + 2
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, max(10_000, 10 * buckets))).scalar()
    v = F.col(value).cast("double")
    x = (df.withColumn("_bounds", bounds)
         .withColumn("_b", F.size(F.filter("_bounds", lambda b: b < v))).drop("_bounds"))
    local = F.rank().over(Window.partitionBy(group, "_b").orderBy(F.col(value).desc()))
    x = x.withColumn("_local", local)
    counts = x.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    above = counts.withColumn("_above", F.coalesce(F.sum("_n").over(
        Window.partitionBy(group).orderBy(F.col("_b").desc())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select(group, "_b", "_above")
    joined = x.join(above, (x[group].eqNullSafe(above[group])) & (x["_b"] == above["_b"]))
    joined = joined.drop(above[group]).drop(above["_b"])
    return (joined.withColumn(out, (F.col("_local") + F.col("_above")).cast("int"))
            .drop("_b", "_local", "_above"))


def carried_before(df: DataFrame, group: list[str], order: str, grain: Column, sums: dict[str, str] | None = None,
                   lasts: dict[str, str] | None = None, descending: bool = False) -> DataFrame:
    """Running sums and last known values over the earlier rows of each group.

    ``sums`` and ``lasts`` map new columns to the columns they run over; the row
    itself is not part of them. A sum starts at 0, a last value at null, and
    null values are passed over. ``order`` must be unique within a group, and
    neither it nor the group's columns null. ``grain`` cuts the order into
    slices (a day, or a thousand positions): a task holds one slice of a group,
    and what earlier slices leave behind comes from a table of groups times
    slices. With ``descending`` the rows run from the last to the first.
    """
    sums, lasts = sums or {}, lasts or {}
    keys = [*group, "_slice"]
    way = F.desc if descending else F.asc
    x = df.withColumn("_slice", grain)
    inside = Window.partitionBy(*keys).orderBy(way(order)).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*group).orderBy(way("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.min_by if descending else F.max_by
    edges = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(v).alias(f"_e_{o}") for o, v in sums.items()],
        *[latest(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(f"_e_{o}") for o, v in lasts.items()])
    edges = edges.select(*keys, *[F.sum(f"_e_{o}").over(across).alias(f"_e_{o}") for o in sums],
                         *[F.last(f"_e_{o}", ignorenulls=True).over(across).alias(f"_e_{o}") for o in lasts])
    x = x.withColumns({**{o: F.sum(v).over(inside) for o, v in sums.items()},
                       **{o: F.last(v, ignorenulls=True).over(inside) for o, v in lasts.items()}})
    return (x.join(edges, keys)
            .withColumns({**{o: F.coalesce(F.col(o), F.lit(0)) + F.coalesce(F.col(f"_e_{o}"), F.lit(0)) for o in sums},
                          **{o: F.coalesce(o, f"_e_{o}") for o in lasts}})
            .drop("_slice", *[f"_e_{o}" for o in [*sums, *lasts]]))
