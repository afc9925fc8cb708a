"""Parse the schedule feed, a paginated list of an airport's departures. A run is one pass over one origin's pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    struct,
    when,
)

from farewind.functions.times import format_date, iso_prefix
from farewind.operators.constraints import drop_null_keys
from farewind.schemas import FLIGHTS, RESPONSE_ORDER
from farewind.settings import PAGE_SIZE
from farewind.sources.responses import decode, explode_items, build_provenance

RUN_KEY = ("batch_id", "origin")

_ITEM = """struct<
    flight: struct<iata: string>,
    departure: struct<airport: string, scheduled: string>,
    arrival: struct<iata: string, airport: string, scheduled: string>>"""


def decode_schedule(pages: DataFrame) -> DataFrame:
    """Decode landed schedule pages."""
    return decode(pages, "data", _ITEM)


def index_pages(decoded: DataFrame) -> DataFrame:
    """Build a page index with one row per run and requested offset, giving the response to use and the run's last page.

    ``response_id`` and ``item_count`` come from the latest readable response at the offset, or are null if there is none.
    ``last_offset`` is the offset of the run's first non-full page, or null; ``is_used`` is false for pages beyond it.
    """
    page_sizes = decoded.select(
        *RUN_KEY,
        "page_offset",
        *RESPONSE_ORDER,
        array_size("items").alias("item_count"),
    )
    readable_page = when(
        col("item_count").isNotNull(), struct(*RESPONSE_ORDER, "item_count")
    )
    offset_stats = page_sizes.groupBy(*RUN_KEY, "page_offset").agg(
        F.max(readable_page).alias("page"),
        count("*").alias("responses"),
        count_if(col("item_count").isNull()).alias("unreadable"),
    )
    # The window runs over one small metadata row per page, without the items array.
    partial_page_offset = when(col("item_count") < PAGE_SIZE, col("page_offset"))
    last_offset = F.min(partial_page_offset).over(Window.partitionBy(*RUN_KEY))
    return (
        offset_stats.select(
            *RUN_KEY,
            "page_offset",
            "responses",
            "unreadable",
            "page.response_id",
            "page.item_count",
        )
        .withColumn("last_offset", last_offset)
        .withColumn("is_used", col("item_count").isNotNull() & _is_within_run())
    )


def scan_flight_pages(decoded: DataFrame) -> DataFrame:
    """Keep the latest readable response per page, dropping pages past the end of a run. Scans ``decoded`` twice."""
    return decoded.join(
        index_pages(decoded).filter("is_used").select("response_id"),
        "response_id",
        "left_semi",
    )


def missing_pages(page_index: DataFrame) -> DataFrame:
    """Return the ranges of missing page offsets per run. ``last_missing`` is null if the run's last page was never seen."""
    offset = col("page_offset").cast("bigint")
    aligned_pages = page_index.filter(col("is_used") & is_page_start()).select(
        *RUN_KEY, "last_offset", offset.alias("present")
    )
    start_sentinels = page_index.select(
        *RUN_KEY, "last_offset", lit(-PAGE_SIZE).alias("present")
    ).distinct()
    next_offset = lead("present").over(Window.partitionBy(*RUN_KEY).orderBy("present"))
    gaps = aligned_pages.unionByName(start_sentinels).select(
        *RUN_KEY,
        (col("present") + PAGE_SIZE).alias("first_missing"),
        coalesce(
            next_offset - PAGE_SIZE, floor(col("last_offset") / PAGE_SIZE) * PAGE_SIZE
        ).alias("last_missing"),
    )
    return gaps.filter(
        col("last_missing").isNull() | (col("first_missing") <= col("last_missing"))
    )


def is_page_start() -> Column:
    """Return a predicate that is true when ``page_offset`` is a non-negative multiple of ``PAGE_SIZE``."""
    return (col("page_offset") >= 0) & (col("page_offset") % PAGE_SIZE == 0)


def flatten_flights(decoded: DataFrame) -> DataFrame:
    """Return one row per listed departure, with its position in the feed. Invalid departures are not dropped."""
    item = col("item")
    return explode_items(decoded, "item_position").select(
        "response_id",
        "item_position",
        "fetched_at",
        *RUN_KEY,
        "page_offset",
        item["flight"]["iata"].alias("flight_iata"),
        iso_prefix(item["departure"]["scheduled"]).alias("departure_sched_time"),
        item["arrival"]["iata"].alias("arrival_city"),
        item["arrival"]["airport"].alias("arrival_airport"),
        item["departure"]["airport"].alias("departure_airport"),
        iso_prefix(item["arrival"]["scheduled"]).alias("arrival_sched_time"),
    )


def filter_valid_flights(decoded: DataFrame) -> DataFrame:
    """Flatten departures and keep those that have a flight number and a valid departure time."""
    return drop_null_keys(flatten_flights(decoded), FLIGHTS)


def build_flight_rows(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Project valid departures to the flight table schema, with provenance and any ``extra_columns``."""
    flights = filter_valid_flights(decoded).withColumn(
        "created_date", format_date(col("departure_sched_time"))
    )
    return flights.select(
        *FLIGHTS.columns, build_provenance("item_position"), *extra_columns
    )


def _is_within_run() -> Column:
    return col("last_offset").isNull() | (col("page_offset") <= col("last_offset"))
