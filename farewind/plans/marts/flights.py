"""Transformations for the flight marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from farewind.functions.times import format_date, time_text
from farewind.operators.joins import lookup_join
from farewind.plans.lookups import (
    cheapest_fare_per_flight,
    drop_incomplete_fares,
    filter_routed_flights,
)


def join_flight_city(flights: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Join each flight to every city code mapping row for its destination. Unmapped destinations are dropped."""
    return filter_routed_flights(flights).join(city_codes, "city_code")


def day_schedule(flights: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Format flights for display, adding destination names and rendering times of day as strings."""
    departure = col("departure_sched_time")
    return join_flight_city(flights, city_codes).select(
        "flight_iata",
        departure.alias("departure_datetime"),
        time_text(departure).alias("departure_sched_time"),
        "city_code",
        "country_code",
        col("country_kor").alias("arrival_country"),
        col("city_name").alias("arrival_city"),
        "arrival_airport",
        time_text(col("arrival_sched_time")).alias("arrival_sched_time"),
        format_date(departure).alias("today"),
        "origin",
    )


def attach_cheapest_fare(schedule: DataFrame, fares: DataFrame) -> DataFrame:
    """Left join the ``price`` and ``cabin`` of each flight's cheapest fare, preserving the schedule's row count."""
    cheapest = cheapest_fare_per_flight(fares).withColumnRenamed(
        "departure_sched_time", "departure_datetime"
    )
    return lookup_join(
        schedule, cheapest, ["flight_iata", "departure_datetime"], "left"
    )


def priced_departures(schedule: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the schedule rows that have a complete fare, with the cheapest fare's price and cabin."""
    return drop_incomplete_fares(attach_cheapest_fare(schedule.drop("origin"), fares))


def get_origin_coordinates(coordinates: DataFrame) -> DataFrame:
    """Return each airport as an ``origin``, with its distinct coordinate count (``points``) and coordinates if unique."""
    is_unique = count("*") == 1
    distinct_coordinates = coordinates.select(
        col("city_code").alias("origin"), "lat", "lon"
    ).distinct()
    return distinct_coordinates.groupBy("origin").agg(
        count("*").alias("points"),
        when(is_unique, F.min("lat")).alias("departure_lat"),
        when(is_unique, F.min("lon")).alias("departure_lon"),
    )


def join_flight_coordinates(schedule: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Join each schedule row to every coordinate row for its destination."""
    arrivals = coordinates.select(
        "city_code", col("lat").alias("arrival_lat"), col("lon").alias("arrival_lon")
    )
    return schedule.join(arrivals, "city_code")


def attach_origin_coordinates(schedule: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add departure coordinates to each row, or nulls if its origin's coordinates are missing or ambiguous."""
    return lookup_join(
        schedule, get_origin_coordinates(coordinates).drop("points"), ["origin"], "left"
    )


def route_map(schedule: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return the schedule rows, priced or not, with origin and destination coordinates for the route map."""
    return attach_origin_coordinates(
        join_flight_coordinates(schedule, coordinates), coordinates
    ).select(
        "flight_iata",
        "departure_sched_time",
        "city_code",
        "country_code",
        "arrival_lat",
        "arrival_lon",
        "today",
        "departure_lat",
        "departure_lon",
    )


def find_ambiguous_origins(schedule: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return origins with conflicting coordinates, and how many schedule rows lack departure coordinates as a result."""
    departure_counts = schedule.groupBy("origin").agg(
        count("*").alias("scheduled_rows")
    )
    return departure_counts.join(
        get_origin_coordinates(coordinates)
        .filter("points > 1")
        .select("origin", "points"),
        "origin",
    )


def reconcile_marts(
    schedule: DataFrame, route_mart: DataFrame, priced_mart: DataFrame
) -> DataFrame:
    """Return per-country row counts for the schedule and each mart built from it, with the minimum price."""
    combined = (
        priced_mart.select("country_code", lit("priced").alias("mart"), "price")
        .unionByName(
            route_mart.select("country_code", lit("mapped").alias("mart")),
            allowMissingColumns=True,
        )
        .unionByName(
            schedule.select("country_code", lit("scheduled").alias("mart")),
            allowMissingColumns=True,
        )
    )
    counts = (
        count_if(col("mart") == mart).alias(f"{mart}_rows")
        for mart in ("scheduled", "mapped", "priced")
    )
    return combined.groupBy("country_code").agg(
        *counts, F.min("price").alias("min_price")
    )
