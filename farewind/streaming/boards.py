"""Live table definitions and the incremental updates applied to them in each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, window

from farewind.execution import materialized
from farewind.functions.payloads import payload_length
from farewind.operators.filters import collect_distinct_days
from farewind.operators.joins import lookup_join
from farewind.plans.lookups import cheapest_fare_per_flight, departure_date
from farewind.schemas import (
    FARES,
    FLIGHT_KEY,
    FLIGHTS,
    MONEY_TYPE,
    RESPONSE_ORDER,
    TIMESTAMP,
    TableSpec,
)
from farewind.sinks.merges import append_missing, replace_rows, merge_day_partitions
from farewind.sinks.table import Table
from farewind.sources.offers import decode_offers, flatten_offers, filter_valid_offers
from farewind.warehouse import Warehouse

_FLIGHT_COLUMNS = {"flight_iata": "string", "departure_sched_time": TIMESTAMP}
_QUOTE_TYPE = f"struct<fetched_at:{TIMESTAMP},response_id:bigint,price:{MONEY_TYPE}>"

PRICED_BOARD = TableSpec(
    "analytics",
    "priced_board",
    {
        **_FLIGHT_COLUMNS,
        "origin": "string",
        "city_code": "string",
        "country_code": "string",
        "price": MONEY_TYPE,
        "cabin": "string",
    },
    day_from="departure_sched_time",
)
# Flights and fares that the board has ingested from input files. Rows written by loads are read from their own tables.
BOARD_EVENTS = TableSpec(
    "state",
    "priced_board_events",
    {
        name: data_type
        for name, data_type in PRICED_BOARD.columns.items()
        if name != "country_code"
    },
    day_from="departure_sched_time",
)

FARE_QUOTES = TableSpec(
    "state",
    "fare_quotes",
    {**_FLIGHT_COLUMNS, "cabin": "string", "first": _QUOTE_TYPE, "latest": _QUOTE_TYPE},
    day_from="departure_sched_time",
)
FARE_DROPS = TableSpec(
    "analytics",
    "fare_drops",
    {
        **_FLIGHT_COLUMNS,
        "cabin": "string",
        "first_price": MONEY_TYPE,
        "latest_price": MONEY_TYPE,
        "latest_at": TIMESTAMP,
    },
    day_from="departure_sched_time",
)

COUNTED_FLIGHTS = TableSpec(
    "state",
    "counted_flights",
    {**_FLIGHT_COLUMNS, "country_code": "string"},
    key=(*FLIGHT_KEY, "country_code"),
    required=FLIGHT_KEY,
    day_from="departure_sched_time",
)
DEPARTURE_COUNTS = TableSpec(
    "analytics",
    "departure_counts",
    {
        "departure_date": "date",
        "country_code": "string",
        "flights": "bigint",
        "first_departure": TIMESTAMP,
        "last_departure": TIMESTAMP,
    },
)

FEED_HEALTH = TableSpec(
    "analytics",
    "fare_feed_health",
    {
        "origin": "string",
        "window_start": TIMESTAMP,
        "responses": "bigint",
        "failed": "bigint",
        "empty_responses": "bigint",
        "offers": "bigint",
        "failure_rate": "double",
    },
    key=("origin", "window_start"),
    day_from="window_start",
)


def build_board_events(flights: DataFrame, fares: DataFrame) -> DataFrame:
    """Union flights and fares into one event stream, filling missing columns with nulls."""
    departures = flights.select(
        *FLIGHT_KEY, "origin", col("arrival_city").alias("city_code")
    )
    return departures.unionByName(
        fares.select(*FLIGHT_KEY, "price", "cabin"), allowMissingColumns=True
    )


def update_priced_board(
    warehouse: Warehouse, events: DataFrame, city_codes: DataFrame
) -> None:
    """Reprice the flights affected by ``events`` (see :func:`build_board_events`) or by loads since the last update.

    Unaffected flights are never shuffled. New rows are appended, and a day partition is rewritten only when an
    existing row changes.
    """
    board, event_log, flights, fares = map(
        warehouse.table, (PRICED_BOARD, BOARD_EVENTS, FLIGHTS, FARES)
    )
    event_log.append(events)
    new_events = _read_new_rows(event_log, board).unionByName(
        build_board_events(_read_new_rows(flights, board), _read_new_rows(fares, board))
    )
    with materialized(new_events.select(*FLIGHT_KEY).distinct()) as affected_keys:
        days = collect_distinct_days(affected_keys, "departure_sched_time")
        all_events = event_log.read(days).unionByName(
            build_board_events(flights.read_written(days), fares.read_written(days))
        )
        affected_events, existing_rows = (
            df.join(affected_keys, list(FLIGHT_KEY), "left_semi")
            for df in (all_events, board.read(days))
        )
        routes = _with_country(
            affected_events.drop("price", "cabin"), city_codes
        ).filter("country_code IS NOT NULL")
        repriced_rows = routes.distinct().join(
            cheapest_fare_per_flight(affected_events), list(FLIGHT_KEY)
        )
        replace_rows(
            board, existing_rows, repriced_rows, _versions(event_log, flights, fares)
        )


def update_fare_drops(
    warehouse: Warehouse, responses: DataFrame, drop_percent: int
) -> None:
    """Update each fare's first and latest quote from ``responses``, then recompute price drops for the affected days."""
    offers = filter_valid_offers(flatten_offers(decode_offers(responses)))
    quote = struct(*RESPONSE_ORDER, "price")
    new_quotes = offers.filter("cabin IS NOT NULL").select(
        *FARES.key, quote.alias("first"), quote.alias("latest")
    )
    quotes = warehouse.table(FARE_QUOTES)
    days = merge_day_partitions(quotes, new_quotes, _get_first_and_latest_quotes)

    first_price = col("first.price")
    latest_price = col("latest.price")
    reduced_fares = quotes.read(days).filter(
        (first_price > 0) & (latest_price * 100 <= first_price * (100 - drop_percent))
    )
    fare_drops = reduced_fares.withColumns(
        {
            "first_price": first_price,
            "latest_price": latest_price,
            "latest_at": col("latest.fetched_at"),
        }
    )
    warehouse.table(FARE_DROPS).replace(fare_drops, days)


def update_departure_counts(
    warehouse: Warehouse, flights: DataFrame, city_codes: DataFrame
) -> None:
    """Record previously unseen ``flights``, then recompute counts for the days with incoming or newly loaded flights."""
    seen_flights, counts, loaded_flights = map(
        warehouse.table, (COUNTED_FLIGHTS, DEPARTURE_COUNTS, FLIGHTS)
    )

    def to_flight_countries(df: DataFrame) -> DataFrame:
        return _with_country(
            df.withColumnRenamed("arrival_city", "city_code"), city_codes
        ).select(*seen_flights.spec.columns)

    days = collect_distinct_days(flights, "departure_sched_time")
    append_missing(seen_flights, to_flight_countries(flights).distinct(), days)
    days |= collect_distinct_days(
        _read_new_rows(loaded_flights, counts), "departure_sched_time"
    )

    updated_counts = (
        seen_flights.read(days)
        .unionByName(to_flight_countries(loaded_flights.read_written(days)))
        .distinct()
        .groupBy(departure_date(), "country_code")
        .agg(
            count("*").alias("flights"),
            F.min("departure_sched_time").alias("first_departure"),
            F.max("departure_sched_time").alias("last_departure"),
        )
    )
    unchanged_counts = counts.read().filter(~col("departure_date").isin(sorted(days)))
    counts.replace(
        unchanged_counts.unionByName(updated_counts),
        increments=_versions(loaded_flights),
    )


def update_feed_health(
    warehouse: Warehouse,
    responses: DataFrame,
    window_minutes: int,
    stream_id: str,
    micro_batch_id: int,
) -> None:
    """Add ``responses`` to the counts per origin and tumbling window, skipping micro-batches that were already applied."""
    table = warehouse.table(FEED_HEALTH)
    offer_count = col("offers")
    response_metrics = responses.withColumn(
        "offers", payload_length(col("body"), "data")
    ).select(
        "origin",
        window("fetched_at", f"{window_minutes} minutes")["start"].alias(
            "window_start"
        ),
        lit(1).alias("responses"),
        offer_count.isNull().cast("int").alias("failed"),
        offer_count.eqNullSafe(0).cast("int").alias("empty_responses"),
        coalesce(offer_count, lit(0)).alias("offers"),
    )
    if micro_batch_id > table.increment(stream_id):
        merge_day_partitions(
            table,
            _aggregate_feed_health(response_metrics),
            _aggregate_feed_health,
            {stream_id: micro_batch_id},
        )


def _aggregate_feed_health(counts: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("responses", "failed", "empty_responses", "offers")
    )
    return (
        counts.groupBy(*FEED_HEALTH.key)
        .agg(*sums)
        .withColumn("failure_rate", col("failed") / col("responses"))
    )


def _read_new_rows(source: Table, target: Table) -> DataFrame:
    """Read the rows written to ``source`` since the version ``target`` last recorded via :func:`_versions`."""
    return source.read_written(since=target.increment(source.spec.name))


def _versions(*sources: Table) -> dict[str, int]:
    return {source.spec.name: source.version for source in sources}


def _with_country(df: DataFrame, city_codes: DataFrame) -> DataFrame:
    return lookup_join(
        df,
        city_codes.select("city_code", "country_code").distinct(),
        ["city_code"],
        "left",
    )


def _get_first_and_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the cheapest quote from the first response and from the latest response for each fare."""
    latest = col("latest")
    latest_then_cheapest = struct(
        latest["fetched_at"], latest["response_id"], -latest["price"]
    )
    return quotes.groupBy(*FARES.key).agg(
        F.min("first").alias("first"),
        max_by(latest, latest_then_cheapest).alias("latest"),
    )
