"""Poll the feeds and land their responses in the input directory."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from farewind.execution import checkpoint, materialized
from farewind.functions.payloads import parse_payload
from farewind.operators.columns import project_columns
from farewind.operators.joins import lookup_join
from farewind.plans.feeds.requests import format_forecast_query
from farewind.schemas import (
    FORECAST_RESPONSES,
    OFFER_RESPONSES,
    RATE_RESPONSES,
    SCHEDULE_PAGES,
    TableSpec,
)
from farewind.settings import PAGE_SIZE
from farewind.sources.fetch import Fetcher
from farewind.sources.offers import FareSearchParams, plan_fare_requests
from farewind.sources.schedule import RUN_KEY, decode_schedule
from farewind.warehouse import Warehouse

# Longer runs continue in the next fetch round, so an incorrect reported total cannot trigger millions of requests.
_PAGES_PER_BATCH = 1000


@dataclass(frozen=True)
class Poller:
    """Sends requests and appends the responses to the input directory of ``landing`` for batch and streaming loads."""

    fetcher: Fetcher
    landing: Warehouse
    terms: FareSearchParams

    def land(self, feed: TableSpec, requests: DataFrame) -> DataFrame:
        """Send ``requests`` once, append the responses with IDs greater than any existing ID, and return them."""
        first_id = get_next_id(self.landing, feed, "response_id")
        responses = self.fetcher.send(feed.name, requests)
        responses_with_ids = responses.withColumn(
            "response_id", monotonically_increasing_id() + first_id
        )
        return deliver(self.landing, feed, responses_with_ids).filter(
            col("response_id") >= first_id
        )

    def poll_flights(
        self, airports: DataFrame, max_pages: int
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch the paginated schedule and then the fares for each ``origin``; return the pages and offer responses.

        Pages are fetched in parallel, in rounds, until every run returns a partial page. A run that has not ended
        after ``max_pages`` pages is assumed to paginate forever and raises ``RuntimeError``.
        """
        batch_id = get_next_id(self.landing, SCHEDULE_PAGES, "batch_id")
        first_pages = airports.distinct().withColumns(
            {"batch_id": lit(batch_id), "page_offset": lit(0)}
        )
        page_dfs = [self.land(SCHEDULE_PAGES, first_pages)]
        page_sizes = checkpoint(_extract_page_sizes(page_dfs[0]))
        while True:
            with materialized(
                plan_next_pages(page_sizes, self.fetcher.attempts)
            ) as requests:
                max_start_offset = (
                    requests.groupBy(*RUN_KEY)
                    .agg(F.min("page_offset").alias("start"))
                    .agg(F.max("start"))
                )
                if (offset := max_start_offset.first()[0]) is None:
                    break
                if offset >= max_pages * PAGE_SIZE:
                    raise RuntimeError(
                        f"a schedule run of batch {batch_id} has not ended after {max_pages} pages"
                    )
                page_dfs.append(self.land(SCHEDULE_PAGES, requests))
            page_sizes = checkpoint(page_sizes.union(_extract_page_sizes(page_dfs[-1])))
        pages = reduce(DataFrame.union, page_dfs)
        return pages, self.land(
            OFFER_RESPONSES,
            plan_fare_requests(decode_schedule(pages), terms=self.terms),
        )

    def poll_weather(self, locations: DataFrame, num_batches: int) -> DataFrame:
        """Fetch the forecast for each distinct coordinate, hashing the coordinates into ``num_batches`` batches."""
        batch_id = pmod(xxhash64("lat", "lon"), num_batches) + get_next_id(
            self.landing, FORECAST_RESPONSES, "batch_id"
        )
        request = format_forecast_query(col("lat"), col("lon"))
        coordinates = locations.select("lat", "lon").distinct()
        return self.land(
            FORECAST_RESPONSES,
            coordinates.withColumns({"batch_id": batch_id, "request": request}),
        )

    def poll_rates(self) -> DataFrame:
        """Fetch the current exchange rate quotes, which arrive in a single response."""
        currency = lit(self.terms.currency_code).alias("currency_code")
        return self.land(RATE_RESPONSES, self.landing.spark.range(1).select(currency))


def get_next_id(landing: Warehouse, spec: TableSpec, id_col: str) -> int:
    """Return the next available value of a landing table's ID column."""
    return (landing.read_or_empty(spec).agg(F.max(id_col)).first()[0] or 0) + 1


def plan_next_pages(page_sizes: DataFrame, max_attempts: int) -> DataFrame:
    """Return the pages to request next, given the ``items`` count and reported ``total`` of every response so far.

    An unparseable page before the end of its run is retried, up to ``max_attempts`` attempts in total. A run with no
    partial page continues while its last page was parseable or its total indicates more pages. The total is only a
    hint for sizing the round: once it is exceeded, each round grows the number of pages beyond it by 25%.
    """
    offset = col("page_offset")
    pages = page_sizes.groupBy(*RUN_KEY, offset).agg(
        F.max("items").alias("items"),
        F.max("total").alias("total"),
        count("*").alias("tries"),
    )
    runs = pages.groupBy(*RUN_KEY).agg(
        F.min(when(col("items") < PAGE_SIZE, offset)).alias("end"),
        F.max(when(col("items").isNotNull(), offset)).alias("last_readable"),
        coalesce(F.max("total"), lit(PAGE_SIZE)).alias("announced"),
        (F.max(offset) + PAGE_SIZE).alias("first"),
    )
    failed_pages = lookup_join(
        pages.filter(col("items").isNull() & (col("tries") < max_attempts)),
        runs,
        RUN_KEY,
    )
    retries = failed_pages.filter("`end` IS NULL OR page_offset < `end`").select(
        *RUN_KEY, offset
    )

    start = col("first")
    total = col("announced")
    max_span = (_PAGES_PER_BATCH - 1) * PAGE_SIZE
    failed_span = start - col("last_readable") - PAGE_SIZE
    active_runs = runs.filter(
        col("end").isNull()
        & ((failed_span == 0) | (start <= total) & (failed_span <= max_span))
    )
    stop = start + least(
        greatest(total - start, (start - total) / 4), lit(max_span)
    ).cast("int")
    return retries.union(
        active_runs.select(*RUN_KEY, explode(sequence(start, stop, lit(PAGE_SIZE))))
    )


def deliver(landing: Warehouse, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a table in the input directory and return the full table."""
    project_columns(rows, spec.columns).write.mode("append").parquet(
        landing.input_path(spec)
    )
    return landing.read(spec)


def _extract_page_sizes(responses: DataFrame) -> DataFrame:
    page = parse_payload(
        col("body"), "struct<pagination: struct<total: bigint>, data: array<string>>"
    )
    size_cols = array_size("page.data").alias("items"), "page.pagination.total"
    return responses.withColumn("page", page).select(
        *RUN_KEY, "page_offset", *size_cols
    )
