"""Fare price analytics: cabin pivots, fare calendars, outliers, quantiles and currency conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    lag,
    lit,
    try_divide,
    unix_date,
    when,
)

from farewind.execution import materialize, materialized
from farewind.functions.numbers import sign_of_sum
from farewind.operators.joins import lookup_join, disable_broadcast
from farewind.operators.ranks import values_at_ranks
from farewind.plans.lookups import (
    ROUTE_KEY,
    drop_incomplete_fares,
    departure_date,
    min_price_per_flight,
    min_price_per_cabin,
    min_price_per_route_day,
    filter_routed_flights,
)
from farewind.plans.rates.series import filter_valid_rates, join_rate_as_of
from farewind.schemas import FLIGHT_KEY

CABINS = ("ECONOMY", "PREMIUM_ECONOMY", "BUSINESS", "FIRST")
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def cabin_fares(fares: DataFrame) -> DataFrame:
    """Pivot the minimum fare per cabin into one row per flight and add the business-to-economy price ratio."""
    prices = (
        F.min(when(col("cabin") == name, col("price"))).alias(f"{name.lower()}_price")
        for name in CABINS
    )
    ratio = try_divide(
        col("business_price").cast("double"), col("economy_price").cast("double")
    )
    flights = (
        min_price_per_cabin(fares)
        .groupBy(*FLIGHT_KEY)
        .agg(*prices, count("*").alias("cabins"))
    )
    return flights.withColumn("business_ratio", ratio)


def fare_calendar(flights: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the minimum fare per route and day, with the previous priced day's fare and 7-day rolling min and mean."""
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("day_number")
    week_window = route_window.rangeBetween(-6, Window.currentRow)
    daily_prices = min_price_per_route_day(flights, fares).withColumn(
        "day_number", unix_date("departure_date")
    )
    return daily_prices.select(
        *ROUTE_KEY,
        "departure_date",
        col("price").alias("min_price"),
        lag("price").over(route_window).alias("previous_price"),
        F.min("price").over(week_window).alias("week_low"),
        avg(col("price").cast("double")).over(week_window).alias("week_avg"),
    )


def get_price_observations(
    flights: DataFrame, fares: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each flight's distinct complete fares to its distinct values of ``group_cols``."""
    # Deduplicate both sides before the join to avoid row fan-out.
    distinct_flights = (
        filter_routed_flights(flights).select(*group_cols, *FLIGHT_KEY).distinct()
    )
    distinct_fares = (
        drop_incomplete_fares(fares).select(*FLIGHT_KEY, "cabin", "price").distinct()
    )
    return distinct_flights.join(disable_broadcast(distinct_fares), list(FLIGHT_KEY))


def fare_outliers(
    observations: DataFrame, factor: int, min_group_size: int
) -> DataFrame:
    """Return observations more than ``factor`` times above or below the exact median for their route and cabin.

    The observations are materialized only for the duration of the job. They are not shuffled again as long as the
    measured size of the medians allows a broadcast join.
    """
    group_cols = [*ROUTE_KEY, "cabin"]
    price = col("price")
    lower = col("lower")
    upper = col("upper")
    is_high = sign_of_sum((2, price), (-factor, lower), (-factor, upper)) > 0
    is_low = sign_of_sum((2 * factor, price), (-1, lower), (-1, upper)) < 0
    median = (lower.cast("double") + upper.cast("double")) / 2
    # Exact decimal arithmetic is slow, so first filter out prices that are within bounds even allowing for rounding.
    is_inlier = (median > 0) & price.cast("double").between(
        median / factor * 1.001, median * factor / 1.001
    )
    ranks = {
        "lower": lambda size: ceil(size / 2),
        "upper": lambda size: floor(size / 2) + 1,
    }
    with (
        materialized(observations) as prices,
        materialized(
            values_at_ranks(
                prices.withColumn("count", lit(1)), group_cols, "price", **ranks
            )
        ) as medians,
    ):
        candidates = lookup_join(
            prices, medians.filter(col("group_size") >= min_group_size), group_cols
        ).filter(~is_inlier)
        direction = when(is_high, "high").when(is_low, "low").alias("direction")
        columns = (
            *ROUTE_KEY,
            *FLIGHT_KEY,
            "cabin",
            "price",
            median.alias("median_price"),
            "group_size",
            direction,
        )
        return materialize(candidates.select(*columns).filter("direction IS NOT NULL"))


def approx_fare_quantiles(flights: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the p10, p50 and p90 fares per destination and cabin, without interpolating between observed prices.

    Quantiles come from mergeable per-price counts, which stay accurate at any magnitude, unlike a double-based sketch.
    """
    group_cols = ["city_code", "cabin"]
    price_counts = materialize(
        get_price_observations(flights, fares, ["city_code"])
        .groupBy(*group_cols, "price")
        .count()
    )
    ranks = {
        name: lambda size, quantile=quantile: ceil(size * quantile)
        for name, quantile in PRICE_QUANTILES.items()
    }
    return values_at_ranks(
        price_counts, group_cols, "price", **ranks
    ).withColumnRenamed("group_size", "fares")


def fares_in_local_currency(
    flights: DataFrame, fares: DataFrame, city_codes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert each flight's minimum fare using the destination country's latest valid rate as of the departure date."""
    countries = city_codes.select("city_code", "country_kor").dropna().distinct()
    destinations = lookup_join(
        filter_routed_flights(flights), countries, ["city_code"]
    ).select(*FLIGHT_KEY, "country_kor")
    priced = destinations.distinct().join(min_price_per_flight(fares), list(FLIGHT_KEY))
    return join_rate_as_of(priced, filter_valid_rates(rates), departure_date()).select(
        *FLIGHT_KEY,
        "country_kor",
        "price",
        col("quote_date").alias("rate_date"),
        "exchange_rate",
        "currency_unit",
        (col("price").cast("double") / col("exchange_rate")).alias("local_price"),
    )
