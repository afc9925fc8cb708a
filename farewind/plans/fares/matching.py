"""Reconciliation of stored fares against the flight schedule and the latest offers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, try_divide, try_subtract

from farewind.functions.times import MICROSECOND, epoch_micros
from farewind.operators.columns import union_with_label
from farewind.operators.joins import disable_broadcast
from farewind.operators.keyed import latest_per_key
from farewind.operators.timelines import add_nearest_event
from farewind.plans.lookups import (
    carrier_code,
    drop_incomplete_fares,
    departure_date,
    min_price_per_cabin,
)
from farewind.schemas import FARES, FLIGHT_KEY, RESPONSE_ORDER


def get_latest_offers(valid_offers_df: DataFrame) -> DataFrame:
    """Return the latest offer for each flight and cabin. Ties within a response go to the offer listed first."""
    cabin_offers_df = valid_offers_df.filter(col("cabin").isNotNull())
    latest_offers_df = latest_per_key(
        cabin_offers_df, FARES.key, [*RESPONSE_ORDER, -col("offer_position")]
    )
    return latest_offers_df.select(*FARES.key, "price", "fetched_at")


def fare_drift(latest_offers_df: DataFrame, fares_df: DataFrame) -> DataFrame:
    """Join each stored fare to its offer from :func:`get_latest_offers` and compute the price change."""
    stored_fares_df = min_price_per_cabin(fares_df).withColumnRenamed(
        "price", "stored_price"
    )
    return stored_fares_df.join(
        disable_broadcast(latest_offers_df), list(FARES.key)
    ).select(
        *FARES.key,
        "stored_price",
        col("price").alias("latest_price"),
        try_subtract("price", "stored_price").alias("price_change"),
        "fetched_at",
    )


def carrier_fare_coverage(flights_df: DataFrame, fares_df: DataFrame) -> DataFrame:
    """Count scheduled flights, those with a complete fare, and priced but unscheduled flights per carrier and day."""
    is_scheduled = col("is_scheduled")
    has_fare = col("fare_rows") > 0
    counts_df = (
        _full_outer_join_flights(flights_df, drop_incomplete_fares(fares_df))
        .groupBy(carrier_code(), departure_date())
        .agg(
            count_if(is_scheduled).alias("scheduled_flights"),
            count_if(is_scheduled & has_fare).alias("priced_flights"),
            count_if(~is_scheduled).alias("unscheduled_flights"),
        )
    )
    return counts_df.withColumn(
        "coverage", try_divide("priced_flights", "scheduled_flights")
    )


def orphan_fares(
    flights_df: DataFrame, fares_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return priced departures that are missing from the schedule.

    Each includes the nearest scheduled departure of the same flight number within ``tolerance``, if any.
    """
    departures_df = _full_outer_join_flights(flights_df, fares_df)
    with_nearest_df = add_nearest_event(
        departures_df,
        ["flight_iata"],
        "departure_sched_time",
        col("is_scheduled"),
        tolerance,
    )
    gap_micros = epoch_micros(col("departure_sched_time")) - epoch_micros(
        col("nearest")
    )
    return with_nearest_df.filter(~col("is_scheduled")).select(
        *FLIGHT_KEY,
        "fare_rows",
        col("nearest").alias("nearest_departure"),
        (gap_micros / (timedelta(minutes=1) // MICROSECOND)).alias("gap_minutes"),
    )


def _full_outer_join_flights(flights_df: DataFrame, fares_df: DataFrame) -> DataFrame:
    """Full outer join the distinct flight keys of both tables, using a union and aggregation with a single shuffle."""
    flight_keys_df = union_with_label(
        "side",
        {
            "flight": flights_df.select(*FLIGHT_KEY),
            "fare": fares_df.select(*FLIGHT_KEY),
        },
    )
    return flight_keys_df.groupBy(*FLIGHT_KEY).agg(
        bool_or(col("side") == "flight").alias("is_scheduled"),
        count_if(col("side") == "fare").alias("fare_rows"),
    )
