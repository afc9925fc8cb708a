"""Jobs that fetch the feeds or flatten landed responses for inspection without loading them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from farewind.execution import cached, materialize, run_concurrently, new_scratch_path
from farewind.operators.columns import union_with_label
from farewind.operators.filters import preview
from farewind.plans.feeds import deliveries, landing, requests
from farewind.schemas import (
    CATALOG_PAGES,
    CSV_LINES,
    FORECAST_RESPONSES,
    LOCATIONS,
    OFFER_RESPONSES,
    RATE_RESPONSES,
    RESPONSE_ORDER,
    SCHEDULE_PAGES,
    TableSpec,
)
from farewind.settings import HOME_AIRPORT
from farewind.sources import catalogs, csv_lines, forecasts, offers, rates, schedule
from farewind.sources.fetch import Fetcher
from farewind.sources.offers import USUAL_TERMS, FareSearchParams
from farewind.sources.responses import explode_items
from farewind.warehouse import Warehouse, read_tables

log = logging.getLogger(__name__)

INCOMPLETE_RUNS = TableSpec("reports", "incomplete_runs")


def fetch_feed_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    fetcher: Fetcher,
    landing_dir: str | None = None,
    origins: Sequence[str] = (HOME_AIRPORT,),
    forecast_batches: int = 64,
    terms: FareSearchParams = USUAL_TERMS,
    runaway_pages: int = 100_000,
) -> DataFrame:
    """Poll the four feeds with ``fetcher``, land the responses with their request keys, and return them by ``feed``.

    Schedules are fetched for ``origins`` and all previously polled origins, fares for the destinations in the new
    schedules, and forecasts once per coordinate. Coordinates are split into ``forecast_batches`` batches because one
    invalid forecast causes its whole batch to be rejected. ``terms`` holds the fare search parameters.

    A schedule run ends at its first partial page; the job fails if there is none within ``runaway_pages`` pages.
    Unparseable pages are retried, and those that still fail are logged and listed in the ``incomplete_runs`` report.

    Pass the input directory as ``landing_dir`` to make the responses available to the load jobs. By default they are
    written to a scratch directory.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    poller = landing.Poller(
        fetcher,
        Warehouse(spark, landing_dir or new_scratch_path(spark, "landing")),
        terms,
    )
    requested_origins = spark.range(1).select(
        explode(lit(list(origins)).cast("array<string>")).alias("origin")
    )
    airports = (
        warehouse.read_or_empty(SCHEDULE_PAGES)
        .select("origin")
        .union(requested_origins)
    )
    (pages, offer_responses), forecast_responses, rate_responses = run_concurrently(
        spark,
        lambda: poller.poll_flights(airports, runaway_pages),
        lambda: poller.poll_weather(warehouse.read(LOCATIONS), forecast_batches),
        poller.poll_rates,
    )
    missing_pages = schedule.missing_pages(
        schedule.index_pages(schedule.decode_schedule(pages))
    )
    if gap_count := warehouse.replace_table(INCOMPLETE_RUNS, missing_pages).count():
        log.warning(
            "%d stretches of schedule pages stayed unreadable; see the report %s",
            gap_count,
            INCOMPLETE_RUNS.name,
        )
    feed_names = (
        SCHEDULE_PAGES.name,
        OFFER_RESPONSES.name,
        FORECAST_RESPONSES.name,
        RATE_RESPONSES.name,
    )
    return union_with_label(
        "feed",
        dict(
            zip(
                feed_names, (pages, offer_responses, forecast_responses, rate_responses)
            )
        ),
    )


def land_csv_files(spark: SparkSession, data_dir: str, *, csv_dir: str) -> DataFrame:
    """Ingest new files under ``csv_dir/kind=<kind>/load_date=<date>/`` as numbered input lines and return those lines.

    ``kind`` is ``flights`` or ``fares`` for staged files, and ``city_codes`` or ``locations`` for uploads.
    """
    return deliveries.land_csv_files(Warehouse(spark, data_dir), csv_dir)


def fare_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    terms: FareSearchParams = USUAL_TERMS,
) -> DataFrame:
    """Plan one fare request per schedule run and destination served on the date of the run's first flight."""
    (pages,) = read_tables(spark, data_dir, warehouse_dir, SCHEDULE_PAGES)
    with cached(schedule.decode_schedule(pages)) as decoded:
        return materialize(offers.plan_fare_requests(decoded, terms=terms))


def lookup_offers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each planned fare request with its attempt and offer counts, so unanswered requests can be retried."""
    (responses,) = read_tables(spark, data_dir, warehouse_dir, OFFER_RESPONSES)
    return requests.summarize_fare_requests(
        fare_requests(spark, data_dir, warehouse_dir), responses
    )


def forecast_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the forecast request for each date and location and whether it succeeded, so gaps can be refetched."""
    return requests.forecast_requests(
        *read_tables(spark, data_dir, warehouse_dir, LOCATIONS, FORECAST_RESPONSES)
    )


def flatten_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every landed departure with its position in the feed, including retries and out-of-range pages."""
    (pages,) = read_tables(spark, data_dir, warehouse_dir, SCHEDULE_PAGES)
    return schedule.flatten_flights(schedule.decode_schedule(pages)).drop(
        "fetched_at", "page_offset"
    )


def scan_flight_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the valid flights a load reads from each run, excluding superseded retries and out-of-range pages."""
    (pages,) = read_tables(spark, data_dir, warehouse_dir, SCHEDULE_PAGES)
    return schedule.filter_valid_flights(
        schedule.scan_flight_pages(materialize(schedule.decode_schedule(pages)))
    )


def flatten_offers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every landed offer with its per-traveler price and total price, flagging malformed offers."""
    (responses,) = read_tables(spark, data_dir, warehouse_dir, OFFER_RESPONSES)
    return offers.flatten_offers(offers.decode_offers(responses)).drop(
        "fetched_at", "batch_id", "departure_date"
    )


def flatten_forecasts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all versions of the landed forecasts per location and day, without validation."""
    responses, locations = read_tables(
        spark, data_dir, warehouse_dir, FORECAST_RESPONSES, LOCATIONS
    )
    return forecasts.flatten_forecasts(
        forecasts.decode_forecasts(responses), locations
    ).select(
        "response_id",
        "day_position",
        "fetched_at",
        "country",
        "city",
        "weather_date",
        "weather_condition",
        "max_temp",
        "min_temp",
        "rain_amount",
    )


def clean_fx_quotes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse landed quotes into label, unit and rate, before alias expansion, to spot new labels and invalid quotes."""
    (responses,) = read_tables(spark, data_dir, warehouse_dir, RATE_RESPONSES)
    is_valid = col("label").isNotNull() & col("exchange_rate").isNotNull()
    return (
        rates.clean_fx_quotes(rates.decode_quotes(responses))
        .drop("fetched_at")
        .withColumn("is_valid", is_valid)
    )


def expand_aliases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the countries each landed quote label maps to, with quote counts, for reviewing the alias list."""
    (responses,) = read_tables(spark, data_dir, warehouse_dir, RATE_RESPONSES)
    quotes = rates.clean_fx_quotes(rates.decode_quotes(responses)).filter(
        "label IS NOT NULL"
    )
    labels = quotes.groupBy("label").agg(
        F.count("*").alias("quotes"), F.max("exchange_date").alias("last_quoted")
    )
    return rates.expand_aliases(labels).select(
        "label", "country", "quotes", "last_quoted"
    )


def scan_catalog_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the airport, city and country catalog records, excluding superseded retries and out-of-range pages."""
    (pages,) = read_tables(spark, data_dir, warehouse_dir, CATALOG_PAGES)
    return union_with_label(
        "endpoint",
        {
            name: catalogs.scan_catalog_pages(pages, name)
            for name in catalogs.CATALOG_FIELDS
        },
    )


def scan_staged_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the valid staged flight and fare lines as typed rows with their source file and line number."""
    (lines,) = read_tables(spark, data_dir, warehouse_dir, CSV_LINES)
    scans = {
        kind: csv_lines.scan_staged_csv(lines, kind) for kind in csv_lines.STAGED_KINDS
    }
    return union_with_label(
        "kind",
        {
            kind: csv_lines.select_accepted_records(scanned)
            for kind, scanned in scans.items()
        },
    )


def preview_flights(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the first ``count`` raw departures received from the schedule feed."""
    (pages,) = read_tables(spark, data_dir, warehouse_dir, SCHEDULE_PAGES)
    sort_cols = [*RESPONSE_ORDER, "position"]
    departures = explode_items(schedule.decode_schedule(pages), "position").select(
        *sort_cols,
        "origin",
        col("item.flight.iata").alias("flight_iata"),
        col("item.departure.scheduled").alias("departure_scheduled"),
        col("item.arrival.iata").alias("arrival_city"),
        col("item.arrival.airport").alias("arrival_airport"),
    )
    return preview(departures, sort_cols, count).drop(*sort_cols)
