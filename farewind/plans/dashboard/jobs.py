"""Jobs that build the dashboard datasets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farewind.functions.times import service_day
from farewind.plans.dashboard import overviews, picks
from farewind.schemas import CITY_CODES, FARES, FLIGHTS, RATE_VERSIONS, WEATHER_VERSIONS
from farewind.settings import DEFAULT_MART_RUN_TIME
from farewind.warehouse import Warehouse, read_tables


def destination_overview(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MART_RUN_TIME,
    countries: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Return the service day's priced flights with destination weather and exchange rate.

    ``countries`` and ``cities`` filter the result by country code and airport code.
    """
    read = Warehouse(spark, data_dir, warehouse_dir).read
    city_codes_df = read(CITY_CODES)
    if countries is not None:
        city_codes_df = city_codes_df.filter(col("country_code").isin(list(countries)))
    if cities is not None:
        city_codes_df = city_codes_df.filter(col("city_code").isin(list(cities)))
    flights_df, fares_df, weather_df = (
        read(spec, [service_day(run_time)])
        for spec in (FLIGHTS, FARES, WEATHER_VERSIONS)
    )
    return overviews.destination_overview(
        flights_df, fares_df, weather_df, read(RATE_VERSIONS), city_codes_df
    )


def destination_daily_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize flights, fares, weather and exchange rate per destination and day."""
    tables = read_tables(
        spark,
        data_dir,
        warehouse_dir,
        FLIGHTS,
        FARES,
        WEATHER_VERSIONS,
        RATE_VERSIONS,
        CITY_CODES,
    )
    return overviews.destination_daily_summary(*tables)


def dashboard_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Precompute the daily summary metrics per city, per country and overall for the dashboard filters."""
    return overviews.dashboard_rollup(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES, CITY_CODES)
    )


def cheapest_destinations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Rank the ``count`` cheapest destinations from each origin on each day."""
    return picks.cheapest_destinations(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES), count
    )


def return_trip_fares(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_nights: int = 2,
    max_nights: int = 7,
) -> DataFrame:
    """Find the cheapest round trip per route and outbound day, for stays of ``min_nights`` to ``max_nights``."""
    return picks.return_trip_fares(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES),
        min_nights,
        max_nights
    )


def getaway_frontier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each origin and day, find the dry destinations that are Pareto-optimal for low fare and high temperature."""
    tables = read_tables(
        spark, data_dir, warehouse_dir, FLIGHTS, FARES, WEATHER_VERSIONS, CITY_CODES
    )
    return picks.getaway_frontier(*tables)
