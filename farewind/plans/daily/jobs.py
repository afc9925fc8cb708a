"""The scheduler's single entry point for the daily pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from farewind.execution import run_concurrently
from farewind.functions.times import service_day
from farewind.operators.columns import union_with_label
from farewind.plans.loads import feeds
from farewind.plans.marts import builds
from farewind.schemas import FARES, FLIGHTS, RATES, WEATHER
from farewind.settings import DEFAULT_LOAD_RUN_TIME
from farewind.warehouse import Warehouse

# Output tables of a run as (table spec, date column), keyed by the standalone job that writes each table.
WRITTEN_TABLES = {
    "ingest_flights": (FLIGHTS, "departure_sched_time"),
    "ingest_fares": (FARES, "departure_sched_time"),
    "ingest_weather": (WEATHER, "weather_date"),
    "ingest_fx": (RATES, "exchange_date"),
    "city_coordinates": (builds.CITY_COORDINATES, None),
    "latest_fx": (builds.LATEST_FX, "date"),
    "city_weather": (builds.CITY_WEATHER, "date"),
    "route_map": (builds.ROUTE_MAP, "today"),
    "priced_departures": (builds.PRICED_DEPARTURES, "departure_datetime"),
}


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_LOAD_RUN_TIME,
) -> DataFrame:
    """Incrementally load all four feeds, build all five marts for the service day, and summarize the nine tables.

    Marts are built only if every load succeeds. Each step is atomic and idempotent, so an interrupted run can be
    completed by rerunning it.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    service_date = service_day(run_time)
    run_concurrently(
        spark,
        lambda: feeds.load_new_runs(warehouse),
        lambda: feeds.load_new_weather(warehouse),
        lambda: feeds.load_new_rates(warehouse),
    )
    run_concurrently(
        spark,
        lambda: builds.build_city_coordinates(warehouse),
        lambda: builds.build_flight_marts(warehouse, service_date),
        lambda: builds.build_city_weather(
            warehouse, builds.CITY_WEATHER, [service_date]
        ),
        lambda: builds.build_latest_fx(warehouse),
    )
    summaries = {
        job: _summarize_table(warehouse.read(spec), date_column)
        for job, (spec, date_column) in WRITTEN_TABLES.items()
    }
    return union_with_label("job", summaries)


def _summarize_table(rows: DataFrame, date_column: str | None) -> DataFrame:
    row_date = (col(date_column) if date_column else lit(None)).cast("date")
    return rows.agg(count("*").alias("row_count"), F.max(row_date).alias("newest_day"))
