"""Learned estimates: the cost of a new service, and which vehicles are about
to cross the spending limit.

Both are Spark ML pipelines trained and applied on the cluster; features
are built with DataFrame aggregates (per-vehicle histories pre-aggregated
before they are joined to rows), and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, StringIndexer, Tokenizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.functions import normalize as N
from convoy.operators.limits import active_threshold
from convoy.plans.maintenance import changes_with_op
from convoy.sources.tables import FleetTables

SEED = 7
# Trees are grown over rows kept in memory, a few kilobytes each; a task holds so many.
ROWS_PER_TASK = 50_000


# --- predict_service_cost ---------------------------------------------------------

def _vehicle_profile(vehicles: DataFrame) -> DataFrame:
    return vehicles.select("vehicle_id", N.vehicle_type("type").alias("vehicle_type"),
                           F.coalesce(F.col("capacity"), F.lit(0)).cast("double").alias("capacity"))


def _service_features(rows: DataFrame) -> DataFrame:
    # Services of vehicles missing from the vehicle table get neutral values.
    rows = (rows.fillna(0.0, ["capacity", "prior_services", "prior_mean_cost"])
            .fillna("unknown", ["vehicle_type"]))
    return rows.select(
        "*",
        F.coalesce(F.lower(F.trim("description")), F.lit("")).alias("text"),
        F.coalesce(F.month("maintenance_date"), F.lit(0)).cast("double").alias("month"))


def with_history(rows: DataFrame, services: DataFrame) -> DataFrame:
    """Add how many services the row's vehicle had on earlier days, and their mean cost.

    Services are summed per vehicle and day first, so the running totals pass
    over days, however many services a vehicle has.
    """
    day = F.to_date("maintenance_date").alias("day")
    spent = (services.where(F.col("vehicle_id").isNotNull() & F.col("cost").isNotNull())
             .groupBy("vehicle_id", day)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("cost").cast("double").alias("spent")))
    asked = rows.select("vehicle_id", day, F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("spent")).distinct()
    days = (spent.unionByName(asked).where("day IS NOT NULL").groupBy("vehicle_id", "day")
            .agg(F.sum("n").alias("n"), F.sum("spent").alias("spent")))
    earlier = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = (days.withColumn("prior_services", F.sum("n").over(earlier).cast("double"))
               .withColumn("prior_mean_cost", F.sum("spent").over(earlier) / F.nullif("prior_services", F.lit(0.0)))
               .drop("n", "spent"))
    return rows.withColumn("day", day).join(history, ["vehicle_id", "day"], "left").drop("day")


def cost_training_rows(maintenance: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Stored services with what was known of their vehicle the day before."""
    services = maintenance.where(F.col("vehicle_id").isNotNull() & F.col("cost").isNotNull()
                                 & (F.col("cost") >= 0))
    rows = with_history(services, maintenance).join(_vehicle_profile(vehicles), "vehicle_id", "left")
    return _service_features(rows.withColumn("label", F.col("cost").cast("double")))


def cost_scoring_rows(changes: DataFrame, maintenance: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Pending inserts with what was known of their vehicle the day before."""
    inserts = changes_with_op(changes, "INSERT").where(F.col("vehicle_id").isNotNull())
    return _service_features(with_history(inserts, maintenance)
                             .join(_vehicle_profile(vehicles), "vehicle_id", "left"))


def cost_pipeline() -> Pipeline:
    """Text features of the description, vehicle type, capacity, month and history into a boosted-tree regressor."""
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="text_vec", numFeatures=256),
        StringIndexer(inputCol="vehicle_type", outputCol="type_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=["text_vec", "type_idx", "capacity", "month", "prior_services",
                                   "prior_mean_cost"], outputCol="features", handleInvalid="keep"),
        # Small steps and large leaves: where the features say little, estimates stay near the mean.
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3, stepSize=0.05,
                     minInstancesPerNode=50, seed=SEED),
    ])


def fit_cost_model(training: DataFrame) -> tuple[PipelineModel, float, float]:
    """The model fitted on the older services, the mean cost, and the trust in the model.

    The newest fifth of the services tells how far the model's departures from
    the mean come true: 1 is in full, 0 not at all.
    """
    time = F.unix_micros(F.col("maintenance_date").cast("timestamp"))
    rows, mean, newest = training.agg(F.count("label"), F.avg("label"), F.percentile_approx(time, 0.8)).first()
    recent = F.coalesce(time > F.lit(newest), F.lit(False))
    model = cost_pipeline().fit(training.where(~recent).repartition(1 + rows // ROWS_PER_TASK))
    trust = (model.transform(training.where(recent))
             .agg(F.regr_slope(F.col("label") - mean, F.col("prediction") - mean)).first()[0])
    return model, mean, min(max(trust or 0.0, 0.0), 1.0)


def predict_service_cost(maintenance: DataFrame, vehicles: DataFrame, changes: DataFrame) -> DataFrame:
    """Train on stored services, then score every pending service insert."""
    model, mean, trust = fit_cost_model(cost_training_rows(maintenance, vehicles))
    scored = model.transform(cost_scoring_rows(changes, maintenance, vehicles))
    return scored.select("change_id", "vehicle_id",
                         F.greatest(mean + trust * (F.col("prediction") - mean), F.lit(0.0)).alias("predicted_cost"))


def predict_service_cost_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return predict_service_cost(t.maintenance, t.vehicles, t.maintenance_changes)


# --- vehicle_alert_risk -----------------------------------------------------------

def _as_of_features(vehicles: DataFrame, maintenance: DataFrame, shipments: DataFrame,
                    as_of: F.Column, recent_days: int = 180) -> DataFrame:
    """Per vehicle, what was known at ``as_of``: spend, recent spend, trips."""
    before = maintenance.where(F.col("maintenance_date") < as_of)
    recent = F.col("maintenance_date") >= as_of - F.make_dt_interval(F.lit(recent_days))
    spend = (before.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
             .agg(F.sum("cost").cast("double").alias("spent"), F.count(F.lit(1)).cast("double").alias("services"),
                  F.sum(F.when(recent, F.col("cost")).otherwise(F.lit(0))).cast("double").alias("recent_spent")))
    trips = (shipments.where(F.col("start_date") < as_of).groupBy("vehicle_id")
             .agg(F.count(F.lit(1)).cast("double").alias("trips"),
                  F.count(F.when(N.shipment_status("status") == "Delivered", F.lit(1))).cast("double")
                  .alias("delivered")))
    base = _vehicle_profile(vehicles)
    out = base.join(spend, "vehicle_id", "left").join(trips, "vehicle_id", "left")
    return (out.fillna(0.0, ["spent", "services", "recent_spent", "trips", "delivered", "capacity"])
            .fillna("unknown", ["vehicle_type"]))


def risk_pipeline() -> Pipeline:
    """Headroom, spend, trips and vehicle profile into a logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="vehicle_type", outputCol="type_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=["headroom", "spent", "services", "recent_spent", "trips", "delivered",
                                   "capacity", "type_idx"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def alert_training_rows(vehicles: DataFrame, maintenance: DataFrame, shipments: DataFrame,
                        limits: DataFrame, cutoff_quantile: float = 0.75) -> DataFrame:
    """Vehicles under the limit at a past cutoff, labelled 1 when they have
    crossed it since (the limit alert they would have raised)."""
    threshold = active_threshold(limits).cast("double")
    cutoff = (maintenance.agg(F.percentile_approx(F.unix_micros(F.col("maintenance_date").cast("timestamp")),
                                                  cutoff_quantile)).scalar())
    as_of = F.timestamp_micros(cutoff).cast("timestamp_ntz")
    past = _as_of_features(vehicles, maintenance, shipments, as_of)
    now = (maintenance.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
           .agg(F.sum("cost").cast("double").alias("total_now")))
    rows = past.join(now, "vehicle_id", "left").withColumn("total_now", F.coalesce("total_now", F.lit(0.0)))
    rows = rows.where(~F.coalesce(F.col("spent") > threshold, F.lit(False)))
    return rows.select("*", (threshold - F.col("spent")).alias("headroom"),
                       F.coalesce(F.col("total_now") > threshold, F.lit(False)).cast("double").alias("label"))


def vehicle_alert_risk(vehicles: DataFrame, maintenance: DataFrame, shipments: DataFrame,
                       limits: DataFrame) -> DataFrame:
    """Vehicles not yet over the limit, with the learned probability that
    they cross it next."""
    model = risk_pipeline().fit(alert_training_rows(vehicles, maintenance, shipments, limits))
    threshold = active_threshold(limits).cast("double")
    # As in training, features look back from the date of a service: here the newest one.
    newest = maintenance.agg(F.max("maintenance_date") + F.expr("interval 1 microsecond")).scalar()
    current = _as_of_features(vehicles, maintenance, shipments, newest)
    current = (current.withColumn("headroom", threshold - F.col("spent"))
               .where(~F.coalesce(F.col("spent") > threshold, F.lit(False))))
    scored = model.transform(current)
    return scored.select("vehicle_id", F.col("spent").alias("total_cost"), "headroom",
                         F.element_at(vector_to_array("probability"), 2).alias("risk"))


def vehicle_alert_risk_job(spark: SparkSession, base: str) -> DataFrame:
    t = FleetTables(spark, base)
    return vehicle_alert_risk(t.vehicles, t.maintenance, t.shipments, t.business_limits)
