"""Distances between the places that routes join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.operators.closure import shortest_distances
from convoy.sources.tables import FleetTables


def shortest_place_distances(routes: DataFrame) -> DataFrame:
    """The shortest way from each place to each other one, over one route or several in a row.

    Places match trimmed and in lower case. Routes lead one way; those without
    a distance above 0 are left out.
    """
    place = lambda c: F.lower(F.trim(c))
    ways = routes.where("distance_km > 0").select(place("start_location").alias("a"), place("end_location").alias("b"),
                                                  "distance_km")
    return shortest_distances(ways, "a", "b", "distance_km").toDF("from_place", "to_place", "distance_km", "legs")


def shortest_place_distances_job(spark: SparkSession, base: str) -> DataFrame:
    return shortest_place_distances(FleetTables(spark, base).routes)
