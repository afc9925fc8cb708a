"""Forecast report jobs. All except the outlook read the weather log, which retains superseded versions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farewind.functions.times import service_day
from farewind.plans.weather import forecasts
from farewind.schemas import CITY_CODES, FLIGHTS, WEATHER_LOG, WEATHER_VERSIONS
from farewind.settings import DEFAULT_MART_RUN_TIME
from farewind.warehouse import Warehouse, read_tables


def city_weather_outlook(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MART_RUN_TIME,
) -> DataFrame:
    """Summarize the eight-day forecast starting on the service day, per airport code, for the weather panel."""
    read = Warehouse(spark, data_dir, warehouse_dir).read
    days = [
        service_day(run_time) + timedelta(days=lead)
        for lead in range(forecasts.MAX_LEAD_DAYS + 1)
    ]
    return forecasts.city_weather_outlook(
        read(WEATHER_VERSIONS, days), read(CITY_CODES)
    )


def forecast_revisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert forecast versions into validity periods that show when the forecast condition changed."""
    return forecasts.forecast_revisions(
        *read_tables(spark, data_dir, warehouse_dir, WEATHER_LOG)
    )


def forecast_error_by_lead(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure per country how far forecasts made one to seven days ahead differ from the same-day forecast."""
    return forecasts.forecast_error_by_lead(
        *read_tables(spark, data_dir, warehouse_dir, WEATHER_LOG)
    )


def forecast_before_departure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    notice_hours: int = 72,
) -> DataFrame:
    """Join each flight to the destination forecast that was available ``notice_hours`` before departure."""
    tables = read_tables(
        spark, data_dir, warehouse_dir, FLIGHTS, CITY_CODES, WEATHER_LOG
    )
    return forecasts.forecast_before_departure(*tables, timedelta(hours=notice_hours))
