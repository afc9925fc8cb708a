"""Jobs that fit models on historical data and return predictions alongside actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farewind.plans.lookups import get_airport_coordinates
from farewind.plans.models import departures, fares, weather
from farewind.schemas import (
    CITY_CODES,
    FARES,
    FLIGHTS,
    LOCATIONS,
    WEATHER_LOG,
    WEATHER_VERSIONS,
)
from farewind.settings import DEFAULT_FLIGHT_CUTOFF, DEFAULT_WEATHER_CUTOFF
from farewind.warehouse import Warehouse, read_tables


def fare_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_FLIGHT_CUTOFF,
) -> DataFrame:
    """Estimate an economy fare for every flight on or after ``cutoff``, including flights with no fare."""
    read = Warehouse(spark, data_dir, warehouse_dir).read
    return fares.estimate_fares(
        read(FLIGHTS),
        read(FARES),
        get_airport_coordinates(read(CITY_CODES), read(LOCATIONS)),
        cutoff,
    )


def departure_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_FLIGHT_CUTOFF,
) -> DataFrame:
    """Forecast flight counts per destination and day, to help detect loads with abnormally low or high volume."""
    return departures.forecast_departures(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS), cutoff
    )


def forecast_correction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a linear correction of the forecast high temperature for each lead time."""
    return weather.forecast_correction(
        *read_tables(spark, data_dir, warehouse_dir, WEATHER_LOG)
    )


def rain_probability(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_WEATHER_CUTOFF,
) -> DataFrame:
    """Estimate the probability of rain at a destination from a forecast made one to seven days earlier."""
    return weather.rain_probability(
        *read_tables(spark, data_dir, warehouse_dir, WEATHER_LOG), cutoff
    )


def climate_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    kinds: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Group places into ``kinds`` climate clusters so the dashboard can suggest destinations with similar weather."""
    return weather.cluster_by_climate(
        *read_tables(spark, data_dir, warehouse_dir, WEATHER_VERSIONS), kinds, seed
    )
