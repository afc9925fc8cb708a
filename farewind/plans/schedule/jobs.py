"""Reports on the flight schedule."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from farewind.plans.schedule import timetable, traffic
from farewind.schemas import FARES, FLIGHTS, SCHEDULE_PAGES, TableSpec
from farewind.settings import MIN_CONNECTION_MINUTES
from farewind.sources.schedule import decode_schedule, filter_valid_flights
from farewind.warehouse import Warehouse, read_tables

DAILY_SKETCHES = TableSpec(
    "analytics", "daily_flight_number_sketches", day_from="departure_date"
)


def schedule_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect flights retimed or diverted between schedule fetches, which the first-write-wins history never records."""
    (pages,) = read_tables(spark, data_dir, warehouse_dir, SCHEDULE_PAGES)
    return timetable.schedule_changes(filter_valid_flights(decode_schedule(pages)))


def codeshare_groups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group flight numbers that appear to be the same physical flight, and identify the cheapest to book."""
    return timetable.codeshare_groups(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS, FARES)
    )


def peak_departure_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    window_minutes: int = 60,
) -> DataFrame:
    """Find the busiest departure window of ``window_minutes`` for each origin and day."""
    (flights,) = read_tables(spark, data_dir, warehouse_dir, FLIGHTS)
    return timetable.peak_departure_windows(flights, timedelta(minutes=window_minutes))


def onward_connections(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_wait_minutes: int = MIN_CONNECTION_MINUTES,
    max_wait_minutes: int = 360,
) -> DataFrame:
    """Count the onward flights that a passenger could catch after each arrival."""
    (flights,) = read_tables(spark, data_dir, warehouse_dir, FLIGHTS)
    min_wait = timedelta(minutes=min_wait_minutes)
    max_wait = timedelta(minutes=max_wait_minutes)
    return timetable.onward_connections(flights, min_wait, max_wait)


def route_service_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each route's periods of consecutive service days, which show launches, suspensions and discontinuations."""
    return timetable.route_service_spells(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS)
    )


def approx_distinct_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct flights and flight numbers per destination and month."""
    return traffic.estimate_distinct_flights(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS)
    )


def rolling_distinct_flights(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Collection[date] | None = None,
    span_days: int = 7,
) -> DataFrame:
    """Estimate distinct flight numbers per destination over the trailing ``span_days``, from stored daily sketches.

    If ``days`` is given, only the sketches for those days are rebuilt, and no other flights are read.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    sketch_table = warehouse.table(DAILY_SKETCHES)
    sketch_table.replace(
        traffic.build_daily_sketches(warehouse.read(FLIGHTS, days)), days
    )
    return traffic.estimate_rolling_distinct_flights(sketch_table.read(), span_days)


def frequent_routes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_share: float = 0.002,
) -> DataFrame:
    """Find the most frequent routes in the flight history."""
    return traffic.frequent_routes(
        *read_tables(spark, data_dir, warehouse_dir, FLIGHTS), min_share
    )
