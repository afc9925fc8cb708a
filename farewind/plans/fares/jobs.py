"""Fare reports. Prices are in Korean won (KRW)."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from farewind.execution import materialize
from farewind.operators.filters import collect_distinct_days
from farewind.plans.fares import matching, prices, search
from farewind.plans.lookups import ROUTE_KEY
from farewind.schemas import CITY_CODES, FARES, FLIGHTS, OFFER_RESPONSES, RATE_VERSIONS
from farewind.sources.offers import decode_offers, flatten_offers, filter_valid_offers
from farewind.warehouse import Warehouse, read_tables


def fare_search(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    non_stop: bool = False,
    max_offers: int | None = 10,
) -> DataFrame:
    """Search the latest landed offers of every route and date for the lowest total prices.

    ``non_stop`` excludes offers with stops. ``max_offers`` is the limit per search, or ``None`` for no limit.
    """
    return search.fare_search(
        *read_tables(spark, data_dir, warehouse_dir, OFFER_RESPONSES),
        non_stop,
        max_offers
    )


def cabin_fares(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate fares by flight and cabin, and pivot the cabins into columns."""
    return prices.cabin_fares(*read_tables(spark, data_dir, warehouse_dir, FARES))


def fare_calendar(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each route's lowest fare per departure day with the previous day and the trailing week."""
    return prices.fare_calendar(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES)
    )


def fare_outliers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    factor: int = 3,
    min_group_size: int = 10,
) -> DataFrame:
    """Flag fares far from the median of their route and cabin, which would distort a cheapest-fare display."""
    observations_df = prices.get_price_observations(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES), ROUTE_KEY
    )
    return prices.fare_outliers(observations_df, factor, min_group_size)


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute approximate fare quantiles per destination and cabin for the dashboard's price bands."""
    return prices.approx_fare_quantiles(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES)
    )


def fares_in_local_currency(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert each flight's cheapest fare to its destination's currency, using the rate as of the departure day."""
    tables = read_tables(
        spark, data_dir, warehouse_dir, FLIGHTS, FARES, CITY_CODES, RATE_VERSIONS
    )
    return prices.fares_in_local_currency(*tables)


def fare_drift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the price drift between the stored first-seen fares and the latest landed offers."""
    read = Warehouse(spark, data_dir, warehouse_dir).read
    latest_offers_df = materialize(
        matching.get_latest_offers(
            filter_valid_offers(flatten_offers(decode_offers(read(OFFER_RESPONSES))))
        )
    )
    return matching.fare_drift(
        latest_offers_df,
        read(FARES, collect_distinct_days(latest_offers_df, FARES.day_from)),
    )


def carrier_fare_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report fare coverage per carrier and day, exposing unpriced flights the mart drops and fares with no flight."""
    return matching.carrier_fare_coverage(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES)
    )


def orphan_fares(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    reach_minutes: int = 60,
) -> DataFrame:
    """Find fares whose departure time matches no stored flight, with the nearest departure as the likely match."""
    flights_df, fares_df = read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES)
    return matching.orphan_fares(flights_df, fares_df, timedelta(minutes=reach_minutes))
