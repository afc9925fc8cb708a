"""Jobs that build the marts. The service day is the date of ``run_time`` in UTC+9."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farewind.functions.times import service_day
from farewind.plans.marts import builds, flights
from farewind.schemas import FARES
from farewind.settings import DEFAULT_MART_RUN_TIME
from farewind.warehouse import Warehouse


def city_coordinates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build the mart of locations and their airport codes. An existing mart is kept unless ``rebuild`` is set."""
    return builds.build_city_coordinates(
        Warehouse(spark, data_dir, warehouse_dir), rebuild
    )


def latest_fx(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the exchange rate mart with the rates for the latest quote date and their country codes."""
    return builds.build_latest_fx(Warehouse(spark, data_dir, warehouse_dir))


def city_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MART_RUN_TIME,
) -> DataFrame:
    """Overwrite the weather mart with the latest forecast for the service day, per airport code."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return builds.build_city_weather(
        warehouse, builds.CITY_WEATHER, [service_day(run_time)]
    )


def day_schedule(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MART_RUN_TIME,
) -> DataFrame:
    """Overwrite the day schedule with the service day's flights and destination names, without prices."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    schedule = builds.read_schedule(warehouse, [service_day(run_time)])
    return warehouse.replace_table(builds.DAY_SCHEDULE, schedule).drop("origin")


def route_map(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MART_RUN_TIME,
) -> DataFrame:
    """Overwrite the route map mart with the service day's flights, priced or not, and their endpoint coordinates."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return builds.build_route_map(
        warehouse, builds.read_schedule(warehouse, [service_day(run_time)])
    )


def priced_departures(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MART_RUN_TIME,
) -> DataFrame:
    """Overwrite the priced departures mart with the service day's flights, destinations and cheapest fares."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    day = service_day(run_time)
    return builds.build_priced_departures(
        warehouse, builds.read_schedule(warehouse, [day]), day
    )


def flight_marts_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MART_RUN_TIME,
) -> DataFrame:
    """Rebuild the route map and priced departures marts from one day schedule, and reconcile row counts per country."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return flights.reconcile_marts(
        *builds.build_flight_marts(warehouse, service_day(run_time))
    )


def priced_departures_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Backfill the day-partitioned priced departures mart in one pass, for the full history or only ``days``."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    mart = warehouse.table(builds.PRICED_DEPARTURES_BY_DAY)
    mart.replace(
        flights.priced_departures(
            builds.read_schedule(warehouse, days), warehouse.read(FARES, days)
        ),
        days,
    )
    return mart.read()


def city_weather_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Backfill the day-partitioned weather mart in one pass, for all past and forecast dates or only ``days``."""
    return builds.build_city_weather(
        Warehouse(spark, data_dir, warehouse_dir), builds.CITY_WEATHER_BY_DAY, days
    )
