from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from convoy.plans import learning
from convoy.sources.tables import FleetTables
from tests.conftest import data_dir


def _split(df, key):
    bucket = F.abs(F.xxhash64(key)) % 5
    return df.where(bucket != 0), df.where(bucket == 0)


def _errors(spark, services, vehicles, cutoff):
    """RMSE of scored inserts dated from ``cutoff`` on, and that of the mean before it."""
    known = services.where(F.col("maintenance_date") < cutoff)
    later = services.where((F.col("maintenance_date") >= cutoff) & F.col("vehicle_id").isNotNull() & (F.col("cost") >= 0))
    pending = later.withColumn("change_id", F.col("maintenance_id")).withColumn("op", F.lit("INSERT"))
    scored = learning.predict_service_cost(known, vehicles, pending.withColumn("cost", F.lit(None).cast("decimal(10,2)")))
    mean = known.where("vehicle_id IS NOT NULL AND cost >= 0").agg(F.avg(F.col("cost").cast("double"))).first()[0]
    rmse = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col("cost").cast("double"), 2)))
    return scored.join(later.select(F.col("maintenance_id").alias("change_id"), "cost"), "change_id").agg(
        rmse(F.col("predicted_cost")), rmse(F.lit(mean))).first()


def test_cost_of_later_services_is_no_worse_than_the_mean(spark):
    t = FleetTables(spark, data_dir("sf0.1"))
    model, mean = _errors(spark, t.maintenance, t.vehicles, "2025-07-01")
    assert model <= mean + 1e-9


def test_cost_is_learned_where_the_description_tells_it(spark):
    services = spark.range(2000).selectExpr(
        "id AS maintenance_id", "id % 20 AS vehicle_id",
        "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(cast(id div 4 AS int)) AS maintenance_date",
        "cast(if(id % 3 = 0, 900, 50) + id % 7 AS decimal(10,2)) AS cost",
        "if(id % 3 = 0, 'engine overhaul', 'oil change') AS description")
    vehicles = spark.range(20).selectExpr("id AS vehicle_id", "'Van' AS type", "5 AS capacity")
    model, mean = _errors(spark, services, vehicles, "2025-01-01")
    assert model < 0.5 * mean


def test_history_holds_only_earlier_days(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, 1L, timestamp_ntz '2024-01-01 08:00:00', 10.0BD),
        (2L, 1L, timestamp_ntz '2024-01-01 09:00:00', 20.0BD), (3L, 1L, timestamp_ntz '2024-01-05 00:00:00', 99.0BD),
        (4L, 2L, timestamp_ntz '2024-01-05 00:00:00', 5.0BD), (5L, 1L, NULL, 7.0BD)
        AS t(maintenance_id, vehicle_id, maintenance_date, cost)""")
    got = {r.maintenance_id: (r.prior_services or 0, r.prior_mean_cost) for r in learning.with_history(rows, rows).collect()}
    assert got == {1: (0, None), 2: (0, None), 3: (2, 15.0), 4: (0, None), 5: (0, None)}


def test_cost_predictions_cover_every_pending_insert(spark):
    t = FleetTables(spark, data_dir())
    out = learning.predict_service_cost_job(spark, data_dir())
    inserts = learning.changes_with_op(t.maintenance_changes, "INSERT").where("vehicle_id IS NOT NULL")
    assert out.count() == inserts.count()
    assert out.where("predicted_cost < 0 OR predicted_cost IS NULL").count() == 0


def test_risk_model_ranks_held_out_vehicles(spark):
    t = FleetTables(spark, data_dir("sf0.1"))
    rows = learning.alert_training_rows(t.vehicles, t.maintenance, t.shipments, t.business_limits).cache()
    train, test = _split(rows, "vehicle_id")
    model = learning.risk_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.7


def test_risk_scores_only_vehicles_under_the_limit(spark):
    out = learning.vehicle_alert_risk_job(spark, data_dir())
    assert out.where("headroom < 0").count() == 0
    assert out.where("risk < 0 OR risk > 1").count() == 0


def test_trees_are_grown_over_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(learning, "ROWS_PER_TASK", 200, raising=False)
    parts, pipeline = [], learning.cost_pipeline()

    class Watched:
        def fit(self, rows):
            parts.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
            return pipeline.fit(rows)

    monkeypatch.setattr(learning, "cost_pipeline", Watched)
    services = spark.range(2000).selectExpr(
        "id AS maintenance_id", "id % 20 AS vehicle_id", "cast(id % 7 AS decimal(10,2)) AS cost", "'oil' AS description",
        "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(cast(id div 4 AS int)) AS maintenance_date")
    vehicles = spark.range(20).selectExpr("id AS vehicle_id", "'Van' AS type", "5 AS capacity")
    learning.fit_cost_model(learning.cost_training_rows(services, vehicles))
    assert 1500 < sum(parts) < 2000 and max(parts) <= 220
