"""Reports on the route network."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farewind.execution import materialize
from farewind.operators.neighbours import nearest_neighbours
from farewind.plans.lookups import get_airport_coordinates
from farewind.plans.network import journeys, places
from farewind.schemas import CITY_CODES, FARES, FLIGHTS, LOCATIONS
from farewind.settings import (
    DEFAULT_JOURNEY_START,
    HOME_AIRPORT,
    MIN_CONNECTION_MINUTES,
)
from farewind.warehouse import read_tables


def route_arcs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate flights into one weighted map arc per route, with its distance."""
    flights, city_codes, locations = read_tables(
        spark, data_dir, warehouse_dir, FLIGHTS, CITY_CODES, LOCATIONS
    )
    return places.route_arcs(flights, get_airport_coordinates(city_codes, locations))


def nearby_airports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 3,
    radius_km: float = 300.0,
) -> DataFrame:
    """Find up to ``count`` alternative airports within ``radius_km`` of each destination."""
    airport_coords = materialize(
        get_airport_coordinates(
            *read_tables(spark, data_dir, warehouse_dir, CITY_CODES, LOCATIONS)
        )
    )
    neighbours = nearest_neighbours(airport_coords, "city_code", count, radius_km)
    return neighbours.withColumnsRenamed(
        {"rank": "nearby_rank", "neighbour": "nearby_code"}
    )


def place_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster airport codes that are linked, directly or transitively, by a shared name or coordinates."""
    return places.cluster_places(
        *read_tables(spark, data_dir, warehouse_dir, CITY_CODES, LOCATIONS)
    )


def fewest_legs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    home: str = HOME_AIRPORT,
) -> DataFrame:
    """Find every airport reachable from the home airport and the minimum number of legs to reach it."""
    return journeys.fewest_legs(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS), home
    )


def cheapest_routes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    home: str = HOME_AIRPORT,
) -> DataFrame:
    """Find the lowest total fare from the home airport to every airport by combining separately priced legs."""
    return journeys.cheapest_routes(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES), home
    )


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    home: str = HOME_AIRPORT,
    ready_at: datetime = DEFAULT_JOURNEY_START,
    transfer_minutes: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Find the earliest scheduled arrival at each airport for a traveler starting from the home airport."""
    (flights,) = read_tables(spark, data_dir, warehouse_dir, FLIGHTS)
    return journeys.find_earliest_arrivals(
        flights, home, ready_at, timedelta(minutes=transfer_minutes)
    )


def airport_rank(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    damping: float = 0.85,
) -> DataFrame:
    """Score airports by PageRank on the route network, to choose which destinations the dashboard should cover."""
    return journeys.compute_airport_pagerank(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS), damping
    )
