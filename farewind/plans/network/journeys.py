"""Shortest-path searches and PageRank over the route network."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_add, when

from farewind.execution import materialize
from farewind.functions.times import timestamp_literal
from farewind.operators.graphs import find_min_labels, pagerank
from farewind.operators.joins import lookup_join
from farewind.plans.lookups import min_price_per_flight
from farewind.schemas import FLIGHT_KEY, MONEY_TYPE

# There are as many legs as flights, so partition them to let each iteration read only those leaving the frontier.
_LEG_PARTITIONS = 64


def fewest_legs(flights: DataFrame, home: str) -> DataFrame:
    """Return each airport reachable from ``home`` with its minimum ``legs`` and predecessor (lowest code on ties)."""
    routes = _build_edges(flights).select("src", "dst").distinct()
    initial_label = struct(
        lit(0).alias("legs"), lit(None).cast("string").alias("via_code")
    )
    next_label = struct(
        (col("label.legs") + 1).alias("legs"), col("src").alias("via_code")
    )
    return find_min_labels(routes, home, initial_label, next_label).select(
        col("node").alias("city_code"), "label.*"
    )


def cheapest_routes(flights: DataFrame, fares: DataFrame, home: str) -> DataFrame:
    """Return the lowest total fare from ``home`` to each airport (fewest legs on ties), alongside the direct fare."""
    priced_edges = lookup_join(
        _build_edges(flights),
        min_price_per_flight(fares.filter("price > 0")),
        FLIGHT_KEY,
    )
    routes = materialize(
        priced_edges.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("price").alias("cost"))
    )
    initial_label = struct(
        lit(0).cast(MONEY_TYPE).alias("total_price"), lit(0).alias("legs")
    )
    total_price = try_add("label.total_price", "cost")
    next_label = when(
        total_price.isNotNull(),
        struct(total_price.alias("total_price"), (col("label.legs") + 1).alias("legs")),
    )
    direct_fares = routes.filter(col("src") == home).select(
        col("dst").alias("node"), col("cost").alias("direct_price")
    )
    reachable = find_min_labels(routes, home, initial_label, next_label).join(
        direct_fares, "node", "left"
    )
    return reachable.select(col("node").alias("city_code"), "label.*", "direct_price")


def find_earliest_arrivals(
    flights: DataFrame, home: str, ready_at: datetime, transfer_time: timedelta
) -> DataFrame:
    """Return the earliest arrival at each airport from ``home``, allowing ``transfer_time`` for each connection.

    Timestamps are in each airport's local time, so a leg's arrival can precede its departure. Airports are therefore
    revisited whenever an earlier arrival is found, and legs before ``ready_at`` cannot be filtered out up front.
    """
    departures = _build_edges(flights).groupBy("src", "dst", "departure_sched_time")
    legs = departures.agg(
        F.min("arrival_sched_time").alias("arrival_sched_time")
    ).dropna()
    can_connect = col("departure_sched_time") >= col("label") + lit(transfer_time)
    next_label = when(can_connect, col("arrival_sched_time"))
    reachable = find_min_labels(
        legs,
        home,
        timestamp_literal(ready_at - transfer_time),
        next_label,
        _LEG_PARTITIONS,
    )
    return reachable.filter(col("node") != home).toDF("city_code", "earliest_arrival")


def compute_airport_pagerank(flights: DataFrame, damping: float) -> DataFrame:
    """Return each airport's PageRank and inbound flight count, weighting routes by their distinct flights."""
    distinct_flights = (
        _build_edges(flights)
        .filter("src != dst")
        .select("src", "dst", *FLIGHT_KEY)
        .distinct()
    )
    routes = materialize(
        distinct_flights.groupBy("src", "dst").agg(count("*").alias("weight"))
    )
    return pagerank(routes, damping).toDF("city_code", "score", "inbound_flights")


def _build_edges(flights: DataFrame) -> DataFrame:
    return flights.withColumnsRenamed({"origin": "src", "arrival_city": "dst"}).filter(
        "dst IS NOT NULL"
    )
