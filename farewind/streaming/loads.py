"""Micro-batch loads from the streaming feeds into the raw tables."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from farewind.execution import cached, run_concurrently, repartition_if_needed
from farewind.functions.times import service_day
from farewind.operators.columns import union_with_label
from farewind.plans.loads.csv_files import REJECTED_LINES
from farewind.plans.loads.feeds import REFUSED_OFFERS, UNREADABLE_PAGES
from farewind.plans.marts.builds import DAY_SCHEDULE, build_flight_marts
from farewind.schemas import (
    CITY_CODES,
    FARES,
    FLIGHTS,
    LOCATIONS,
    OFFER_RESPONSES,
    PROVENANCE_TYPE,
    SCHEDULE_PAGES,
    TableSpec,
)
from farewind.sinks.merges import upsert_earliest
from farewind.sources import csv_lines, offers, schedule
from farewind.sources.responses import find_unreadable_responses
from farewind.streaming.runner import Stream
from farewind.warehouse import Warehouse

STAGED_TABLES = {
    kind: replace(spec, name=f"staged_{kind}")
    for kind, spec in csv_lines.STAGED_KINDS.items()
}

_LINE_COUNTS = ("accepted_lines", "rejected_lines", "skipped_lines")
LEDGER_ENTRIES = TableSpec(
    "state",
    "staged_file_ledger",
    {
        "kind": "string",
        "load_date": "date",
        "file_id": "bigint",
        **dict.fromkeys(_LINE_COUNTS, "bigint"),
    },
)


def run_flight_feed_stream(
    stream: Stream, run_time: datetime, *feeds: TableSpec
) -> None:
    """Upsert schedule pages, offers or both into their tables, and rebuild the flight marts after each micro-batch.

    A micro-batch commits only after the marts are rebuilt. A run with no new data also rebuilds them, because the
    service day may have changed. Feeds can load before the city code and location tables exist; the marts are
    skipped until those are available.
    """
    warehouse, loaders = stream.warehouse, {
        SCHEDULE_PAGES.name: fold_flights,
        OFFER_RESPONSES.name: fold_fares,
    }
    is_refreshed = False

    def refresh_marts() -> None:
        nonlocal is_refreshed
        if warehouse.has(DAY_SCHEDULE) or (
            warehouse.has(CITY_CODES) and warehouse.has(LOCATIONS)
        ):
            build_flight_marts(warehouse, service_day(run_time + stream.uptime()))
        is_refreshed = True

    def load_feed(responses: DataFrame, feed: TableSpec) -> None:
        feed_df = responses.filter(col("feed") == feed.name).select(*feed.columns)
        loaders[feed.name](warehouse, repartition_if_needed(feed_df, feed.key))

    def process_batch(responses: DataFrame, _: int) -> None:
        run_concurrently(
            warehouse.spark, *(partial(load_feed, responses, feed) for feed in feeds)
        )
        refresh_marts()

    for spec in (FLIGHTS, FARES):
        warehouse.ensure_table(spec)
    stream.run(
        union_with_label("feed", {feed.name: stream.read(feed) for feed in feeds}),
        process_batch,
    )
    if not is_refreshed:
        refresh_marts()


def fold_flights(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert the flights from all readable ``pages`` and quarantine the unreadable pages.

    Each page is processed without the rest of its pagination run, so out-of-sequence pages are loaded too.
    """
    table = warehouse.ensure_table(FLIGHTS.plus(provenance=PROVENANCE_TYPE))
    with cached(schedule.decode_schedule(pages)) as decoded_df:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_earliest(table, schedule.build_flight_rows(decoded_df)),
            lambda: warehouse.quarantine(
                UNREADABLE_PAGES, find_unreadable_responses(decoded_df)
            ),
        )


def fold_fares(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert the valid offers in ``responses`` into the fare table and quarantine the invalid ones."""
    table = warehouse.ensure_table(FARES.plus(provenance=PROVENANCE_TYPE))
    with cached(offers.decode_offers(responses)) as decoded_df:
        flattened_df = offers.flatten_offers(decoded_df)
        run_concurrently(
            warehouse.spark,
            lambda: upsert_earliest(table, offers.fare_rows(flattened_df)),
            lambda: warehouse.quarantine(
                REFUSED_OFFERS, offers.refused_offers(decoded_df, flattened_df)
            ),
        )


def read_streamed_rows(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the rows of the flight or fare table that were written by a stream."""
    df = warehouse.table(spec.plus(provenance=PROVENANCE_TYPE)).read_written()
    return df.filter("provenance IS NOT NULL").drop("provenance")


def load_staged_lines(
    warehouse: Warehouse, lines_df: DataFrame, stream_id: str, batch_id: int
) -> None:
    """Append accepted lines to their typed tables, quarantine rejected lines, and record line counts in the ledger."""

    def append(spec: TableSpec, df: DataFrame) -> None:
        warehouse.table(spec).append_once(df, stream_id, batch_id)

    with (
        cached(csv_lines.scan_staged_csv(lines_df, "flights")) as flights_df,
        cached(csv_lines.scan_staged_csv(lines_df, "fares")) as fares_df,
    ):
        validated_df = flights_df.drop("record").unionByName(fares_df.drop("record"))
        skipped_df = lines_df.filter(
            col("kind").isin(*csv_lines.STAGED_KINDS) & csv_lines.is_skipped()
        )
        run_concurrently(
            warehouse.spark,
            partial(
                append,
                STAGED_TABLES["flights"],
                csv_lines.select_accepted_records(flights_df),
            ),
            partial(
                append,
                STAGED_TABLES["fares"],
                csv_lines.select_accepted_records(fares_df),
            ),
            partial(
                warehouse.quarantine,
                REJECTED_LINES,
                csv_lines.rejected_lines(validated_df),
            ),
        )
        # Write the ledger last so that it never counts lines that have not been stored.
        append(LEDGER_ENTRIES, _count_lines(validated_df, skipped_df))


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return one row per staged file, with its line counts summed across micro-batches."""
    entries_df = warehouse.table(LEDGER_ENTRIES).read()
    return entries_df.groupBy("kind", *csv_lines.FILE_KEY).agg(
        *(F.sum(name).alias(name) for name in _LINE_COUNTS)
    )


def _count_lines(validated_df: DataFrame, skipped_df: DataFrame) -> DataFrame:
    outcome = when(col("reason").isNull(), "accepted_lines").otherwise("rejected_lines")
    lines_df = validated_df.withColumn("outcome", outcome).drop("reason")
    return (
        lines_df.unionByName(skipped_df.withColumn("outcome", lit("skipped_lines")))
        .groupBy("kind", *csv_lines.FILE_KEY)
        .agg(*(count_if(col("outcome") == name).alias(name) for name in _LINE_COUNTS))
    )
