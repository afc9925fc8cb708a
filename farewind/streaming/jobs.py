"""Streaming job entry points. Each job resumes from its last run in the same warehouse and returns its stored table.

Results do not depend on file arrival order, micro-batch boundaries or restarts.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farewind.functions.times import service_day
from farewind.operators.columns import union_with_label
from farewind.plans.loads import feeds
from farewind.plans.marts import builds
from farewind.schemas import (
    CITY_CODES,
    CSV_LINES,
    FARES,
    FLIGHT_KEY,
    FLIGHTS,
    FORECAST_RESPONSES,
    OFFER_RESPONSES,
    RATE_RESPONSES,
    SCHEDULE_PAGES,
    WEATHER,
)
from farewind.settings import DEFAULT_LOAD_RUN_TIME
from farewind.streaming import boards, loads
from farewind.streaming.runner import AVAILABLE_NOW, TriggerConfig, Stream
from farewind.warehouse import Warehouse


def stream_flights(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    run_time: datetime = DEFAULT_LOAD_RUN_TIME,
) -> DataFrame:
    """Insert new flights as schedule pages land, refresh the flight marts per micro-batch, and return all rows added so far."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loads.run_flight_feed_stream(
        Stream(warehouse, "flights", pace), run_time, SCHEDULE_PAGES
    )
    return loads.read_streamed_rows(warehouse, FLIGHTS)


def stream_fares(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    run_time: datetime = DEFAULT_LOAD_RUN_TIME,
) -> DataFrame:
    """Insert first-seen fares as offers land, refresh the flight marts per micro-batch, and return all rows added so far."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loads.run_flight_feed_stream(
        Stream(warehouse, "fares", pace), run_time, OFFER_RESPONSES
    )
    return loads.read_streamed_rows(warehouse, FARES)


def stream_flight_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    run_time: datetime = DEFAULT_LOAD_RUN_TIME,
) -> DataFrame:
    """Load schedule pages and offers as they land, refresh the map and flight marts, and return both labelled by ``mart``.

    A mart supports only one writer at a time, so use this job to process both feeds continuously.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    loads.run_flight_feed_stream(
        Stream(warehouse, "flight_marts", pace),
        run_time,
        SCHEDULE_PAGES,
        OFFER_RESPONSES,
    )
    marts = union_with_label(
        "mart",
        {
            spec.name: warehouse.read(spec)
            for spec in (builds.PRICED_DEPARTURES, builds.ROUTE_MAP)
        },
    )
    shared_columns = [
        "mart",
        "flight_iata",
        "departure_sched_time",
        "city_code",
        "country_code",
        "today",
    ]
    return marts.select(
        *shared_columns, *(name for name in marts.columns if name not in shared_columns)
    )


def stream_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    run_time: datetime = DEFAULT_LOAD_RUN_TIME,
) -> DataFrame:
    """Upsert forecasts as they land, refresh the weather mart after each micro-batch, and return the weather history.

    A source batch may span several micro-batches, so an invalid forecast rejects only its own response.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stream = Stream(warehouse, "weather", pace)

    def process_batch(responses: DataFrame, _: int) -> None:
        feeds.load_weather(warehouse, responses, refuse_by="response_id")
        builds.build_city_weather(
            warehouse, builds.CITY_WEATHER, [service_day(run_time + stream.uptime())]
        )

    stream.follow(FORECAST_RESPONSES, process_batch)
    if not warehouse.table(WEATHER).exists():
        # No file has landed yet, so run an empty micro-batch to initialize the table from the input history.
        process_batch(warehouse.table(FORECAST_RESPONSES).read(), 0)
    return warehouse.read(WEATHER)


def stream_fx(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert exchange rates as they land, overwrite the FX mart after each micro-batch, and return the mart."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stream = Stream(warehouse, "rates", pace)

    def process_batch(responses: DataFrame, _: int) -> None:
        feeds.load_rates(warehouse, responses)
        builds.build_latest_fx(warehouse)

    stream.follow(RATE_RESPONSES, process_batch)
    mart = warehouse.table(builds.LATEST_FX)
    return mart.read() if mart.exists() else builds.build_latest_fx(warehouse)


def stream_staged_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load each line of the staged flight and fare files exactly once, and return the load ledger."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stream = Stream(warehouse, "staged_files", pace)

    def process_batch(lines: DataFrame, micro_batch_id: int) -> None:
        loads.load_staged_lines(warehouse, lines, stream.identity(), micro_batch_id)

    stream.follow(CSV_LINES, process_batch)
    return loads.read_ledger(warehouse)


def stream_priced_board(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a live table of priced departures from flights and fares in input files and loads, in any arrival order."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stream = Stream(warehouse, "priced_board", pace)
    events = boards.build_board_events(
        stream.read_and_watch(FLIGHTS), stream.read_and_watch(FARES)
    )
    stream.run(
        events,
        lambda batch_df, _: boards.update_priced_board(
            warehouse, batch_df, warehouse.read(CITY_CODES)
        ),
    )
    return warehouse.table(boards.PRICED_BOARD).read()


def stream_fare_drops(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    drop_percent: int = 10,
) -> DataFrame:
    """Maintain a live table of fares whose latest price is at least ``drop_percent`` percent below the first price seen."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stream = Stream(warehouse, "fare_drops", pace)
    stream.follow(
        OFFER_RESPONSES,
        lambda responses, _: boards.update_fare_drops(
            warehouse, responses, drop_percent
        ),
    )
    return warehouse.table(boards.FARE_DROPS).read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    window_minutes: int = 15,
) -> DataFrame:
    """Monitor the fare feed for failed and empty responses, per origin and time window."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stream = Stream(warehouse, "feed_health", pace)

    def process_batch(responses: DataFrame, micro_batch_id: int) -> None:
        boards.update_feed_health(
            warehouse, responses, window_minutes, stream.identity(), micro_batch_id
        )

    stream.follow(OFFER_RESPONSES, process_batch)
    return warehouse.table(boards.FEED_HEALTH).read()


def stream_departure_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live daily flight counts per destination country from input files and loads, including late data."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    stream = Stream(warehouse, "departure_counts", pace)
    flights = stream.read_and_watch(FLIGHTS).select(*FLIGHT_KEY, "arrival_city")
    stream.run(
        flights,
        lambda batch_df, _: boards.update_departure_counts(
            warehouse, batch_df, warehouse.read(CITY_CODES)
        ),
    )
    return warehouse.table(boards.DEPARTURE_COUNTS).read()
