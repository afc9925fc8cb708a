"""Top destinations per origin and day. Windows that compare destinations have one row per destination, not flight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence, struct, try_add

from farewind.functions.numbers import all_finite
from farewind.operators.joins import lookup_join
from farewind.operators.keyed import first_per_key, top_per_key
from farewind.plans.lookups import (
    PLACE_KEY,
    ROUTE_KEY,
    cheapest_fare_per_flight,
    get_airport_places,
    departure_date,
    get_latest_forecasts,
    min_price_per_route_day,
    filter_routed_flights,
)
from farewind.schemas import FLIGHT_KEY


def cheapest_destinations(
    flights_df: DataFrame, fares_df: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` cheapest destinations per origin and day, with the flight and cabin of each lowest fare."""
    priced_df = lookup_join(
        filter_routed_flights(flights_df),
        cheapest_fare_per_flight(fares_df),
        FLIGHT_KEY,
    )
    offers_df = priced_df.select(
        *ROUTE_KEY, departure_date(), *FLIGHT_KEY, "price", "cabin"
    )
    cheapest_df = first_per_key(
        offers_df,
        [*ROUTE_KEY, "departure_date"],
        ["price", "departure_sched_time", "flight_iata", "cabin"],
    )
    return top_per_key(
        cheapest_df,
        ["origin", "departure_date"],
        ["price", "city_code"],
        limit,
        "price_rank",
    ).select(
        "origin",
        "departure_date",
        "price_rank",
        "city_code",
        *FLIGHT_KEY,
        "price",
        "cabin",
    )


def return_trip_fares(
    flights_df: DataFrame, fares_df: DataFrame, min_nights: int, max_nights: int
) -> DataFrame:
    """Find the cheapest return day within the allowed stay per route and outbound day. Ties go to the earliest day."""
    prices_df = min_price_per_route_day(flights_df, fares_df)
    return_legs_df = prices_df.select(
        col("city_code").alias("origin"),
        col("origin").alias("city_code"),
        col("departure_date").alias("return_date"),
        col("price").alias("return_price"),
        explode(sequence(lit(min_nights), lit(max_nights), lit(1))).alias("nights"),
    )
    trip_key = [*ROUTE_KEY, "departure_date"]
    candidates_df = return_legs_df.withColumn(
        "departure_date", date_sub("return_date", "nights")
    )
    return prices_df.join(
        first_per_key(candidates_df, trip_key, ["return_price", "nights"]), trip_key
    ).select(
        *trip_key,
        "return_date",
        col("price").alias("outbound_price"),
        "return_price",
        try_add("price", "return_price").alias("total_price"),
    )


def getaway_frontier(
    flights_df: DataFrame,
    fares_df: DataFrame,
    weather_df: DataFrame,
    city_codes_df: DataFrame,
) -> DataFrame:
    """Return the dry destinations per origin and day that are Pareto-optimal for low price and high temperature."""
    forecasts_df = get_latest_forecasts(weather_df)
    is_dry = (col("rain_amount") == 0) & all_finite("max_temp")
    dry_forecasts_df = forecasts_df.filter(is_dry).join(
        get_airport_places(city_codes_df), list(PLACE_KEY)
    )
    dry_days_df = dry_forecasts_df.select(
        "city_code", col("weather_date").alias("departure_date"), "max_temp"
    )
    candidates_df = lookup_join(
        min_price_per_route_day(flights_df, fares_df),
        dry_days_df,
        ["city_code", "departure_date"],
    )

    # A destination is Pareto-optimal if it is the warmest of those that cost no more, with ties going to the cheapest.
    score = struct("max_temp", (-col("price")).alias("saving"))
    running_max_score = F.max(score).over(
        Window.partitionBy("origin", "departure_date").orderBy("price")
    )
    frontier_df = candidates_df.withColumn(
        "is_unbeaten", score == running_max_score
    ).filter("is_unbeaten")
    return frontier_df.select(
        "origin", "departure_date", "city_code", "price", "max_temp"
    )
