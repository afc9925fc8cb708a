"""Loads for the four JSON feeds. Each writes its target table and its rejected-input report concurrently."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, xxhash64

from farewind.execution import cached, materialize, materialized, run_concurrently
from farewind.operators.filters import collect_distinct_days
from farewind.operators.joins import anti_join_existing
from farewind.operators.keyed import first_per_key
from farewind.plans.loads.ledger import FeedSubscription, due_responses
from farewind.schemas import (
    FARES,
    FLIGHTS,
    FORECAST_RESPONSES,
    LOCATIONS,
    OFFER_RESPONSES,
    PROVENANCE_TYPE,
    RATE_LOG,
    RATE_RESPONSES,
    RATES,
    SCHEDULE_PAGES,
    WEATHER,
    WEATHER_LOG,
    TableSpec,
)
from farewind.sinks.merges import (
    append_missing,
    validate_and_collect_days,
    insert_new_keys,
    upsert_latest,
)
from farewind.sources import forecasts, offers, rates, schedule
from farewind.sources.responses import find_unreadable_responses
from farewind.warehouse import Warehouse

MISSING_PAGES = TableSpec("reports", "missing_pages")
UNREADABLE_PAGES = TableSpec(
    "reports", "unreadable_pages", key=("response_id",), day_from="fetched_at"
)
REFUSED_OFFERS = TableSpec(
    "reports",
    "refused_offers",
    key=("response_id", "offer_position"),
    day_from="fetched_at",
)
REFUSED_FORECASTS = TableSpec(
    "reports", "refused_forecasts", key=("response_id", "reason"), day_from="fetched_at"
)
REFUSED_QUOTES = TableSpec(
    "reports", "refused_quotes", key=("response_id",), day_from="fetched_at"
)

FLIGHT_SUBSCRIPTION = FeedSubscription("flights", SCHEDULE_PAGES)


def get_fare_subscriptions(
    day: date | None = None, party_total: bool = False
) -> list[FeedSubscription]:
    """Return the fare load's subscriptions, including schedules, as a new page can add an already answered request."""
    return [
        FeedSubscription("fares", feed, f"{day=} {party_total=}")
        for feed in (SCHEDULE_PAGES, OFFER_RESPONSES)
    ]


@contextmanager
def due_runs(
    warehouse: Warehouse, *intakes: FeedSubscription
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield the decoded pages and, if subscribed to, the offer responses of every schedule run with a new response."""
    with (
        due_responses(warehouse, schedule.RUN_KEY, *intakes) as pending,
        cached(schedule.decode_schedule(pending[SCHEDULE_PAGES.name])) as pages,
    ):
        yield pages, pending.get(OFFER_RESPONSES.name)


def read_landed_schedule(warehouse: Warehouse) -> DataFrame:
    """Read and decode all schedule pages. Callers should cache the result, since it is read several times."""
    return schedule.decode_schedule(warehouse.read(SCHEDULE_PAGES))


def decode_requested_offers(
    pages: DataFrame, responses: DataFrame, day: date | None = None
) -> DataFrame:
    """Decode only the offer ``responses`` that match a request planned from the schedule ``pages``."""
    return offers.decode_offers(
        offers.lookup_offers(offers.plan_fare_requests(pages, day), responses)
    )


def load_flights(warehouse: Warehouse, pages: DataFrame) -> None:
    """Insert the first occurrence of each new flight, and report unparseable and missing pages."""
    table = warehouse.ensure_table(FLIGHTS)
    report = warehouse.table(MISSING_PAGES)
    missing = schedule.missing_pages(schedule.index_pages(pages))
    if report.exists():
        missing = missing.unionByName(
            anti_join_existing(report.read(), pages, schedule.RUN_KEY)
        )
    run_concurrently(
        warehouse.spark,
        lambda: insert_new_keys(
            table,
            schedule.build_flight_rows(schedule.scan_flight_pages(pages)),
            ["provenance"],
        ),
        lambda: warehouse.quarantine(
            UNREADABLE_PAGES, find_unreadable_responses(pages)
        ),
        lambda: report.replace(missing),
    )


def load_fares(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    day: date | None = None,
    party_total: bool = False,
) -> None:
    """Insert the first offer for each new fare, using only responses to requests planned from the schedule."""
    table = warehouse.ensure_table(FARES)
    with cached(decode_requested_offers(pages, responses, day)) as decoded:
        flattened = offers.flatten_offers(decoded, party_total)
        run_concurrently(
            warehouse.spark,
            lambda: insert_new_keys(table, offers.fare_rows(flattened), ["provenance"]),
            lambda: warehouse.quarantine(
                REFUSED_OFFERS, offers.refused_offers(decoded, flattened)
            ),
        )


def load_new_runs(warehouse: Warehouse) -> None:
    """Load the flights and fares of each schedule run that has a new response, decoding its pages once for both."""
    with due_runs(warehouse, FLIGHT_SUBSCRIPTION, *get_fare_subscriptions()) as (
        pages,
        responses,
    ):
        run_concurrently(
            warehouse.spark,
            lambda: load_flights(warehouse, pages),
            lambda: load_fares(warehouse, pages, responses),
        )


def get_pending_rows(
    warehouse: Warehouse, spec: TableSpec, batch: DataFrame
) -> DataFrame:
    """Return the rows that loading ``batch`` would insert into the flight or fare table."""
    deduped = materialize(
        first_per_key(batch, spec.key, ["provenance"]).drop("provenance")
    )
    return anti_join_existing(
        deduped,
        warehouse.read(spec, collect_distinct_days(deduped, spec.day_from)),
        spec.key,
        spec.required,
    )


def load_new_weather(warehouse: Warehouse, zone: str = "UTC") -> None:
    """Load each forecast batch that has a new response. All batches are reloaded when the locations change."""
    # ``places`` is a checksum of the locations. The f-string below embeds the variable name in the subscription.
    places = (
        warehouse.read(LOCATIONS)
        .distinct()
        .agg(bit_xor(xxhash64(*LOCATIONS.columns)))
        .first()[0]
    )
    with due_responses(
        warehouse,
        ["batch_id"],
        FeedSubscription("weather", FORECAST_RESPONSES, f"{zone=} {places=}"),
    ) as pending:
        load_weather(warehouse, pending[FORECAST_RESPONSES.name], zone=zone)


def load_weather(
    warehouse: Warehouse,
    responses: DataFrame,
    refuse_by: str = "batch_id",
    zone: str = "UTC",
) -> None:
    """Log and upsert valid forecasts. Rows with the same ``refuse_by`` value are accepted or rejected together."""
    with cached(forecasts.decode_forecasts(responses)) as decoded:
        flattened = forecasts.flatten_forecasts(
            decoded, warehouse.read(LOCATIONS).distinct(), zone
        )
        run_concurrently(
            warehouse.spark,
            lambda: _log_and_upsert_versions(
                warehouse,
                WEATHER,
                WEATHER_LOG,
                forecasts.build_weather_rows(flattened, refuse_by),
            ),
            lambda: warehouse.quarantine(
                REFUSED_FORECASTS, forecasts.refused_forecasts(decoded, flattened)
            ),
        )


def load_new_rates(warehouse: Warehouse) -> None:
    """Load the exchange rate responses that have not been processed yet."""
    with due_responses(
        warehouse, ["response_id"], FeedSubscription("rates", RATE_RESPONSES)
    ) as pending:
        load_rates(warehouse, pending[RATE_RESPONSES.name])


def load_rates(warehouse: Warehouse, responses: DataFrame) -> None:
    """Log and upsert the quotes from fully valid ``responses``, and quarantine the other responses."""
    with cached(rates.decode_quotes(responses)) as decoded:
        run_concurrently(
            warehouse.spark,
            lambda: _log_and_upsert_versions(
                warehouse, RATES, RATE_LOG, rates.build_rate_rows(decoded)
            ),
            lambda: warehouse.quarantine(REFUSED_QUOTES, rates.refused_quotes(decoded)),
        )


def _log_and_upsert_versions(
    warehouse: Warehouse, spec: TableSpec, log_spec: TableSpec, valid_rows: DataFrame
) -> None:
    """Append all versions to the log table and upsert the latest version per key into the target table."""
    history = warehouse.read_or_empty(spec.plus(row_id="bigint"))
    with materialized(
        valid_rows.withColumn("row_id", lit(None).cast("bigint"))
    ) as versions:
        run_concurrently(
            warehouse.spark,
            lambda: append_missing(
                warehouse.ensure_table(log_spec),
                versions,
                validate_and_collect_days(versions, log_spec),
            ),
            lambda: upsert_latest(
                warehouse.table(spec.plus(provenance=PROVENANCE_TYPE)),
                versions,
                history,
            ),
        )
