"""Deduplicated and aggregated views of the raw tables, shared across jobs.

The raw tables contain duplicates and conflicting versions. These functions centralize the rules for resolving them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring, to_date

from farewind.functions.geo import great_circle_km, is_valid_coordinate
from farewind.operators.joins import lookup_join, disable_broadcast
from farewind.operators.keyed import first_per_key, latest_per_key
from farewind.schemas import FLIGHT_KEY, RATES, VERSION_ORDER, WEATHER

ROUTE_KEY = ("origin", "city_code")
PLACE_KEY = ("country", "city")


def departure_date() -> Column:
    """Return the departure date of a flight or fare, in the airport's local time."""
    return to_date("departure_sched_time").alias("departure_date")


def carrier_code() -> Column:
    """Return the carrier code: the first two characters of the flight number."""
    return substring("flight_iata", 1, 2).alias("carrier")


def filter_routed_flights(flights: DataFrame) -> DataFrame:
    """Keep flights that have a destination, renaming its airport code to ``city_code`` as in the city code mapping."""
    return flights.filter(col("arrival_city").isNotNull()).withColumnRenamed(
        "arrival_city", "city_code"
    )


def count_flights_per_route_day(flights: DataFrame) -> DataFrame:
    """Count distinct ``flights`` per route and departure date."""
    distinct_flights = (
        filter_routed_flights(flights).select(*ROUTE_KEY, *FLIGHT_KEY).distinct()
    )
    return distinct_flights.groupBy(*ROUTE_KEY, departure_date()).agg(
        count("*").alias("flights")
    )


def drop_incomplete_fares(df: DataFrame) -> DataFrame:
    """Drop rows with a null price or cabin."""
    return df.filter(col("price").isNotNull() & col("cabin").isNotNull())


def min_price_per_cabin(fares: DataFrame) -> DataFrame:
    """Return the minimum ``price`` per flight and cabin."""
    return (
        drop_incomplete_fares(fares)
        .groupBy(*FLIGHT_KEY, "cabin")
        .agg(F.min("price").alias("price"))
    )


def min_price_per_flight(fares: DataFrame) -> DataFrame:
    """Return the minimum ``price`` per flight among its complete fares, for joining to flights."""
    return disable_broadcast(
        drop_incomplete_fares(fares)
        .groupBy(*FLIGHT_KEY)
        .agg(F.min("price").alias("price"))
    )


def cheapest_fare_per_flight(fares: DataFrame) -> DataFrame:
    """Like :func:`min_price_per_flight`, but also return the fare's ``cabin``. Ties are broken by cabin name."""
    complete_fares = drop_incomplete_fares(fares).select(*FLIGHT_KEY, "price", "cabin")
    return disable_broadcast(
        first_per_key(complete_fares, FLIGHT_KEY, ["price", "cabin"])
    )


def min_price_per_route_day(flights: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the minimum ``price`` for each route and departure date that has a complete fare."""
    priced_flights = lookup_join(
        filter_routed_flights(flights), min_price_per_flight(fares), FLIGHT_KEY
    )
    return priced_flights.groupBy(*ROUTE_KEY, departure_date()).agg(
        F.min("price").alias("price")
    )


def get_latest_forecasts(weather: DataFrame) -> DataFrame:
    """Return the latest fetched forecast for each date and place."""
    return latest_per_key(weather, WEATHER.key, VERSION_ORDER).drop(*VERSION_ORDER)


def get_latest_rates(rates: DataFrame) -> DataFrame:
    """Return the latest polled rate for each date and country."""
    return latest_per_key(rates, RATES.key, VERSION_ORDER).drop(*VERSION_ORDER)


def with_place_key(city_codes: DataFrame) -> DataFrame:
    """Add ``country`` and ``city``, the join key for locations and forecasts, to the city code mapping."""
    return city_codes.withColumns(
        {"country": col("country_code"), "city": col("weather_city")}
    )


def join_location_city(locations: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Join locations to the city code mapping. One location may match several airport codes."""
    return locations.join(with_place_key(city_codes), list(PLACE_KEY)).select(
        "country_code", "city_code", "lat", "lon"
    )


def get_airport_places(city_codes: DataFrame) -> DataFrame:
    """Return one weather place per airport code, taking the first by country and city if several are mapped."""
    places = with_place_key(city_codes).filter(col("city").isNotNull())
    return first_per_key(
        places.select("city_code", *PLACE_KEY), ["city_code"], PLACE_KEY
    )


def get_airport_coordinates(city_codes: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one valid coordinate pair per airport code, taking the first by latitude and longitude."""
    coordinates = join_location_city(
        locations.filter(is_valid_coordinate(col("lat"), col("lon"))), city_codes
    )
    return first_per_key(
        coordinates.drop("country_code"), ["city_code"], ["lat", "lon"]
    )


def with_route_coordinates(
    routes: DataFrame, coordinates: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each route's endpoint coordinates from :func:`get_airport_coordinates`, and ``distance_km`` between them."""
    origins = coordinates.toDF("origin", "departure_lat", "departure_lon")
    destinations = coordinates.toDF("city_code", "arrival_lat", "arrival_lon")
    joined = lookup_join(
        lookup_join(routes, origins, ["origin"], how), destinations, ["city_code"], how
    )
    coordinate_cols = map(
        col, ("departure_lat", "departure_lon", "arrival_lat", "arrival_lon")
    )
    return joined.withColumn("distance_km", great_circle_km(*coordinate_cols))
