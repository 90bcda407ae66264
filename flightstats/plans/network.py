"""Route-network jobs: connected groups, reachability and airport importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import is_valid_airport
from flightstats.operators.graph import betweenness, connected_components, pagerank, reachable_hops
from flightstats.operators.persist import materialize
from flightstats.operators.ranking import top_k
from flightstats.plans.inputs import clean_extract


def _valid_legs(spark: SparkSession, source: str) -> DataFrame:
    flights = clean_extract(spark, source)
    return flights.where(is_valid_airport("origin") & is_valid_airport("dest"))


def route_network_components(spark: SparkSession, source: str) -> DataFrame:
    """Connected groups of airports, joined by any flight between two valid airports.

    Flights are first reduced to distinct routes, so the propagation rounds
    run over the route list, never over flights.
    """
    routes = _valid_legs(spark, source).select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct()
    labels = connected_components(routes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("airport"), "component", "size")


def airport_hops_from_origin(spark: SparkSession, source: str, start: str | None = None) -> DataFrame:
    """Fewest flight legs from ``start`` to every reachable airport over non-cancelled flights.

    Without ``start`` the busiest airport (most departures plus arrivals) is used.
    """
    # One row per route and cancellation holds all that the steps below need.
    flights = materialize(clean_extract(spark, source, columns=["origin", "dest", "cancelled"])
                          .groupBy("origin", "dest", "cancelled").agg(F.count(F.lit(1)).alias("n")))
    ends = flights.select(F.explode(F.array("origin", "dest")).alias("airport"), "n").where(is_valid_airport("airport"))
    if start is None:
        best = top_k(ends.groupBy("airport").agg(F.sum("n").alias("flights")), "airport", 1).first()
        if best is None:
            return spark.createDataFrame([], "airport string, hops int")
        start = best.airport
    legs = flights.where(
        is_valid_airport("origin") & is_valid_airport("dest")
        & ~F.coalesce(F.col("cancelled") == 1, F.lit(False))
    ).select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct()
    known = ends.select(F.col("airport").alias("node")).where(F.col("node") == start)
    hops = reachable_hops(legs, start, known)
    flights.unpersist()
    return hops.select(F.col("node").alias("airport"), "hops")


def airport_pagerank(spark: SparkSession, source: str, damping: float = 0.85) -> DataFrame:
    """PageRank of airports in the route network weighted by flights (cancelled included)."""
    weights = _valid_legs(spark, source).groupBy(
        F.col("origin").alias("src"), F.col("dest").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))
    return pagerank(weights, damping).select(F.col("node").alias("airport"), "score")


def airport_betweenness(spark: SparkSession, source: str) -> DataFrame:
    """Airports by the shortest connections between others that pass through them: where a closure hurts most."""
    flown = clean_extract(spark, source).where(
        is_valid_airport("origin") & is_valid_airport("dest") & (F.col("origin") != F.col("dest"))
        & ~F.coalesce(F.col("cancelled") == 1, F.lit(False)))
    scores = betweenness(flown.select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct())
    return scores.select(F.col("node").alias("airport"), "score")
