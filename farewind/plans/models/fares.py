"""Economy fare estimation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    regr_intercept,
    regr_slope,
    weekday,
)

from farewind.execution import materialize
from farewind.operators.joins import lookup_join
from farewind.operators.keyed import first_per_key, nulls_last
from farewind.plans.lookups import (
    ROUTE_KEY,
    carrier_code,
    departure_date,
    min_price_per_flight,
    with_route_coordinates,
)
from farewind.schemas import FLIGHT_KEY

_SERVICE_KEY = (*ROUTE_KEY, "flight_iata")


def estimate_fares(
    flights: DataFrame, fares: DataFrame, airport_coords: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the fare of each flight on or after ``cutoff``, alongside its lowest positive economy fare, if any.

    The log fare is modeled as a baseline level per flight number and route plus a weekday effect. Both are medians
    over days, which makes them robust to holiday peaks and mistyped prices. Flights with no price history fall back
    to the carrier's level on the route, then the route level, a distance-based estimate, and finally the global mean.
    """
    route_flights = flights.select(
        *FLIGHT_KEY, "origin", col("arrival_city").alias("city_code"), departure_date()
    )
    economy_fares = fares.filter("cabin = 'ECONOMY' AND price > 0")
    is_training = departure_date() < cutoff
    training = lookup_join(
        route_flights.filter(is_training),
        min_price_per_flight(economy_fares.filter(is_training)),
        FLIGHT_KEY,
    )
    service_levels, weekday_effects = _fit_fare_effects(training)
    carrier_levels = service_levels.groupBy(*ROUTE_KEY, carrier_code()).agg(
        avg("level").alias("carrier_level")
    )
    route_levels = service_levels.groupBy(*ROUTE_KEY).agg(
        avg("level").alias("route_level")
    )

    holdout = first_per_key(
        route_flights.filter(~is_training),
        FLIGHT_KEY,
        nulls_last("city_code", "origin"),
    )
    actual_prices = min_price_per_flight(
        economy_fares.filter(~is_training)
    ).withColumnRenamed("price", "actual_price")
    features = holdout.join(actual_prices, list(FLIGHT_KEY), "left").select(
        "*", carrier_code(), _weekday()
    )
    lookups = {
        _SERVICE_KEY: service_levels,
        (*ROUTE_KEY, "carrier"): carrier_levels,
        ROUTE_KEY: route_levels,
        ("weekday",): weekday_effects,
    }
    for join_keys, lookup_df in lookups.items():
        features = lookup_join(features, lookup_df, join_keys, "left")
    distance_level = _estimate_level_from_distance(
        with_route_coordinates(route_levels, airport_coords, "left")
    )
    level = coalesce("level", "carrier_level", "route_level", distance_level)
    predicted_price = exp(level + coalesce("weekday_effect", lit(0.0)))
    with_coords = with_route_coordinates(features, airport_coords, "left")
    return with_coords.select(
        *FLIGHT_KEY, "actual_price", predicted_price.alias("predicted_price")
    )


def _weekday() -> Column:
    return weekday("departure_date").alias("weekday")


def _fit_fare_effects(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decompose log fares into a ``level`` per flight number and route, and a ``weekday_effect``."""
    log_price = avg(log(col("price").cast("double"))).alias("log_price")
    # Pre-aggregate by day so that each median holds at most one value per date.
    daily_prices = materialize(
        training.groupBy(*_SERVICE_KEY, "departure_date").agg(log_price)
    )
    initial_levels = daily_prices.groupBy(*_SERVICE_KEY).agg(
        avg("log_price").alias("level")
    )
    grouped_by_date = daily_prices.join(initial_levels, list(_SERVICE_KEY)).groupBy(
        "departure_date"
    )
    day_effects = materialize(
        grouped_by_date.agg(avg(col("log_price") - col("level")).alias("day_effect"))
    )
    adjusted_log_price = col("log_price") - coalesce("day_effect", lit(0.0))
    levels = (
        daily_prices.join(day_effects, "departure_date", "left")
        .groupBy(*_SERVICE_KEY)
        .agg(median(adjusted_log_price).alias("level"))
    )
    return materialize(levels), day_effects.groupBy(_weekday()).agg(
        median("day_effect").alias("weekday_effect")
    )


def _estimate_level_from_distance(route_levels: DataFrame) -> Column:
    """Regress route level on log ``distance_km`` and return the prediction, clamped to the observed range."""
    log_distance = log1p("distance_km")
    stats = route_levels.agg(
        regr_intercept("route_level", log_distance),
        regr_slope("route_level", log_distance),
        F.min("route_level"),
        avg("route_level"),
        F.max("route_level"),
    ).first()
    intercept, slope, min_level, mean_level, max_level = (
        lit(value).cast("double") for value in stats
    )
    return least(
        greatest(coalesce(intercept + slope * log_distance, mean_level), min_level),
        max_level,
    )
