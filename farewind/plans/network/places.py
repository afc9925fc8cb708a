"""Route map arcs and clustering of airport codes that refer to the same place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from farewind.operators.columns import union_with_label
from farewind.operators.graphs import connected_components
from farewind.operators.joins import lookup_join
from farewind.plans.lookups import (
    ROUTE_KEY,
    join_location_city,
    count_flights_per_route_day,
    with_route_coordinates,
)


def route_arcs(flights: DataFrame, airport_coords: DataFrame) -> DataFrame:
    """Return one arc per route with coordinates at both ends, including its distance, flights and service days."""
    daily_counts = count_flights_per_route_day(flights)
    routes = daily_counts.groupBy(*ROUTE_KEY).agg(
        F.sum("flights").alias("flights"), count("*").alias("service_days")
    )
    coord_cols = ("departure_lat", "departure_lon", "arrival_lat", "arrival_lon")
    return with_route_coordinates(routes, airport_coords).select(
        *ROUTE_KEY, *coord_cols, "distance_km", "flights", "service_days"
    )


def cluster_places(city_codes: DataFrame, locations: DataFrame) -> DataFrame:
    """Cluster airport codes connected by shared coordinates, or by a shared weather city or name within a country.

    Null and empty names never create an edge, even through a matching location.
    """
    names = city_codes.unpivot(
        ["city_code", "country_code"], ["weather_city", "city_name"], "field", "name"
    )
    coords = join_location_city(locations.filter(col("city") != ""), city_codes).drop(
        "country_code"
    )
    attributes = union_with_label(
        "kind", {"name": names.filter(col("name") != ""), "point": coords}
    )
    match_key = struct("country_code", "field", "name", "lat", "lon")
    keyed_codes = attributes.select(
        col("city_code").alias("src"), match_key.alias("trait")
    )
    # Linking each code to the lowest code with the same match key connects the group without an edge for every pair.
    min_code_per_key = keyed_codes.groupBy("trait").agg(F.min("src").alias("dst"))
    edges = lookup_join(keyed_codes, min_code_per_key, ["trait"])
    nodes = city_codes.select(col("city_code").alias("node")).distinct()
    return connected_components(nodes, edges).toDF(
        "city_code", "cluster_code", "cluster_size"
    )
