"""Read-only data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from farewind.operators.columns import union_with_label
from farewind.operators.constraints import count_violations
from farewind.plans.quality import bridge, feeds, spellings, tables
from farewind.schemas import (
    CATALOG_PAGES,
    CITY_CODES,
    CSV_LINES,
    INPUT_RATES,
    INPUT_WEATHER,
    FARES,
    FLIGHTS,
    FORECAST_RESPONSES,
    LOCATIONS,
    OFFER_RESPONSES,
    RATE_RESPONSES,
    RATES,
    SCHEDULE_PAGES,
    WEATHER,
)
from farewind.sources import csv_lines, forecasts, schedule
from farewind.warehouse import Warehouse, read_tables

HISTORIES = (FLIGHTS, FARES, INPUT_WEATHER, INPUT_RATES)
STORED_TABLES = (*HISTORIES, CITY_CODES, LOCATIONS)

# Pairs each feed with the top-level field that holds its records. The exchange rate feed's body is the array itself.
FEED_ARRAYS = (
    (SCHEDULE_PAGES, "data"),
    (OFFER_RESPONSES, "data"),
    (FORECAST_RESPONSES, "daily"),
    (RATE_RESPONSES, None),
    (CATALOG_PAGES, "data"),
)


def schedule_page_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether each schedule run's pagination is complete, with its unreadable, missing and unused pages."""
    (pages,) = read_tables(spark, data_dir, warehouse_dir, SCHEDULE_PAGES)
    return feeds.schedule_page_audit(
        schedule.index_pages(schedule.decode_schedule(pages))
    )


def missing_schedule_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the page offset ranges missing from each schedule run so that they can be refetched."""
    (pages,) = read_tables(spark, data_dir, warehouse_dir, SCHEDULE_PAGES)
    return schedule.missing_pages(schedule.index_pages(schedule.decode_schedule(pages)))


def response_quality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count raw responses by feed, fetch date and parse status."""
    read = Warehouse(spark, data_dir, warehouse_dir).read
    return union_with_label(
        "feed",
        {
            spec.name: feeds.response_quality(read(spec), field)
            for spec, field in FEED_ARRAYS
        },
    )


def forecast_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each raw forecast batch against the weather table's not-null and string length constraints."""
    responses, locations = read_tables(
        spark, data_dir, warehouse_dir, FORECAST_RESPONSES, LOCATIONS
    )
    flattened = forecasts.flatten_forecasts(
        forecasts.decode_forecasts(responses), locations
    )
    return feeds.forecast_violations(responses, flattened)


def check_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows in each stored table that violate a not-null or string length constraint."""
    read = Warehouse(spark, data_dir, warehouse_dir).read
    return union_with_label(
        "table_name",
        {spec.name: count_violations(read(spec), spec) for spec in STORED_TABLES},
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize duplicates of each stored table's primary key, which is declared but not enforced."""
    read = Warehouse(spark, data_dir, warehouse_dir).read
    return union_with_label(
        "table_name",
        {
            spec.name: tables.duplicate_keys(read(spec), spec.key)
            for spec in STORED_TABLES
        },
    )


def profile_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count rows, nulls and distinct values for every column of the four history tables."""
    read = Warehouse(spark, data_dir, warehouse_dir).read
    return union_with_label(
        "table_name",
        {spec.name: tables.profile_counts(read(spec)) for spec in HISTORIES},
    )


def unmatched_places(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each feed's place names that are missing from the bridge table, and count the rows the marts drop."""
    sources = read_tables(
        spark, data_dir, warehouse_dir, CITY_CODES, FLIGHTS, WEATHER, RATES, LOCATIONS
    )
    return bridge.unmatched_places(*sources)


def dashboard_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count flights per day for which the dashboard has a city name, coordinates, fare, forecast or exchange rate."""
    sources = read_tables(
        spark,
        data_dir,
        warehouse_dir,
        CITY_CODES,
        FLIGHTS,
        FARES,
        WEATHER,
        RATES,
        LOCATIONS,
    )
    return bridge.dashboard_coverage(*sources)


def weather_city_suggestions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest the closest known location name for each bridge table city name that matches no location."""
    return spellings.suggest_weather_cities(
        *read_tables(spark, data_dir, warehouse_dir, CITY_CODES, LOCATIONS)
    )


def bridge_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the airport codes that ``load_city_codes`` would add, remove or change, with their flight counts."""
    lines, current, flights = read_tables(
        spark, data_dir, warehouse_dir, CSV_LINES, CITY_CODES, FLIGHTS
    )
    upload = csv_lines.get_latest_valid_upload(csv_lines.scan_city_codes(lines))
    return bridge.bridge_changes(
        current, current if upload is None else upload, flights
    )
