"""Jobs that write the raw tables. Each load job returns the contents of its target table after the write."""

from datetime import date, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farewind.execution import cached, run_concurrently
from farewind.functions.times import service_day
from farewind.operators.columns import union_with_label
from farewind.plans.loads import csv_files, feeds, repairs, staged_feeds, versions
from farewind.schemas import (
    CITY_CODES,
    CSV_LINES,
    FARES,
    FLIGHTS,
    LOCATIONS,
    OFFER_RESPONSES,
    PROVENANCE_TYPE,
    RATE_LOG,
    RATES,
    WEATHER,
    WEATHER_LOG,
    WEATHER_VERSIONS,
    TableSpec,
)
from farewind.settings import DEFAULT_MART_RUN_TIME
from farewind.sinks.merges import insert_new_keys
from farewind.sources import csv_lines, offers, schedule
from farewind.warehouse import Warehouse

SUPERSEDED_FOLDERS = TableSpec("reports", "superseded_folders")


def load_city_codes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the city code mapping, which links place names across feeds, with its latest valid upload."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return csv_files.refresh_from_upload(
        warehouse, CITY_CODES, csv_lines.scan_city_codes(warehouse.read(CSV_LINES))
    )


def load_locations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the forecast locations table with its latest valid upload."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return csv_files.refresh_from_upload(
        warehouse, LOCATIONS, csv_lines.scan_locations(warehouse.read(CSV_LINES))
    )


def ingest_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert flights from the landed schedule pages that are not yet in the flight history."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with feeds.due_runs(warehouse, feeds.FLIGHT_SUBSCRIPTION) as (pages, _):
        feeds.load_flights(warehouse, pages)
    return warehouse.read(FLIGHTS)


def ingest_fares(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date | None = None,
    party_total: bool = False,
) -> DataFrame:
    """Insert first-seen fares for each schedule run's destinations. Existing prices are never updated.

    Offers are filtered to departures on ``day``, which defaults to the date of each run's first flight. The price is
    the first traveler's, or the total for all travelers in the offer if ``party_total`` is set.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with feeds.due_runs(warehouse, *feeds.get_fare_subscriptions(day, party_total)) as (
        pages,
        responses,
    ):
        feeds.load_fares(warehouse, pages, responses, day, party_total)
    return warehouse.read(FARES)


def pending_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the flights that ``ingest_flights`` would insert, without writing anything."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with cached(feeds.read_landed_schedule(warehouse)) as pages:
        return feeds.get_pending_rows(
            warehouse,
            FLIGHTS,
            schedule.build_flight_rows(schedule.scan_flight_pages(pages)),
        )


def pending_fares(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the fares that ``ingest_fares`` would insert, without writing anything."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    with cached(feeds.read_landed_schedule(warehouse)) as pages:
        responses = feeds.decode_requested_offers(
            pages, warehouse.read(OFFER_RESPONSES)
        )
        return feeds.get_pending_rows(
            warehouse, FARES, offers.fare_rows(offers.flatten_offers(responses))
        )


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Upsert landed forecasts into the weather history, keeping the latest version.

    A batch with any invalid row is rejected. Forecast dates are computed in the time zone ``zone``.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    feeds.load_new_weather(warehouse, zone)
    return warehouse.read(WEATHER)


def ingest_fx(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert landed quotes into the exchange rate history, keeping the latest version.

    A response with any invalid quote is rejected.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    feeds.load_new_rates(warehouse)
    return warehouse.read(RATES)


def feed_version_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new forecasts and rates, then return every delivered or accepted version with the current ones flagged."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    run_concurrently(
        spark,
        partial(feeds.load_new_weather, warehouse),
        partial(feeds.load_new_rates, warehouse),
    )
    return versions.build_version_log(
        warehouse.read(WEATHER_LOG), warehouse.read(RATE_LOG)
    )


def stage_and_load_feeds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage landed flights and fares as date-partitioned CSV under ``staging/feeds``, then bulk-load those files.

    A row's load date comes from the first page of its schedule run. Flights are appended even if they already exist;
    fares are inserted only for new keys. No staged row is loaded twice. Returns all rows this job has loaded so far.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    staged_feeds.stage_and_load(warehouse)
    loaded_by_kind = {
        kind: warehouse.table(spec).read()
        for kind, spec in staged_feeds.STAGED_LOAD_SPECS.items()
    }
    return union_with_label("kind", loaded_by_kind).drop("load_number")


def stage_daily_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_MART_RUN_TIME,
) -> DataFrame:
    """Stage flights and fares as daily CSV partitions under ``staging/daily``, and read them back.

    The first run backfills the full history. Every run then overwrites only the partition for its service day.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def stage(kind: str) -> DataFrame:
        if not csv_files.get_daily_csv(warehouse, kind).is_complete():
            csv_files.write_daily_csv(warehouse, kind)
        csv_files.write_daily_csv(warehouse, kind, [service_day(run_time)])
        return csv_files.get_daily_csv(warehouse, kind).read()

    flights, fares = run_concurrently(
        spark, partial(stage, "flights"), partial(stage, "fares")
    )
    return union_with_label("kind", {"flights": flights, "fares": fares})


def load_staged_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append every well-formed line of the staged flight files to the history, without checking for existing keys.

    Not idempotent: a rerun appends duplicates, which ``compact_flights`` removes.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.ensure_table(FLIGHTS)
    csv_files.load_staged(
        warehouse,
        csv_lines.scan_staged_csv(warehouse.read(CSV_LINES), "flights"),
        table.append,
    )
    return table.read()


def load_staged_fares(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the first well-formed staged line for each fare key that is not yet in the history."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table = warehouse.ensure_table(FARES)
    write_fn = partial(insert_new_keys, table, order=[*csv_lines.FILE_KEY, "line_no"])
    csv_files.load_staged(
        warehouse,
        csv_lines.scan_staged_csv(warehouse.read(CSV_LINES), "fares"),
        write_fn,
    )
    return table.read()


def staged_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the staged flight and fare lines that a load would reject, with the reason, without loading any."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    lines = warehouse.read(CSV_LINES)
    scanned = (
        csv_lines.scan_staged_csv(lines, kind) for kind in csv_lines.STAGED_KINDS
    )
    rejected_flights, rejected_fares = map(csv_lines.rejected_lines, scanned)
    warehouse.quarantine(
        csv_files.REJECTED_LINES, rejected_flights.unionByName(rejected_fares)
    )
    return warehouse.read(csv_files.REJECTED_LINES)


def compact_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the flight history deduplicated to one row per flight, with its original row and version counts."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    compacted = repairs.compact_flights(
        warehouse.read(FLIGHTS.plus(provenance=PROVENANCE_TYPE))
    )
    compacted_spec = FLIGHTS.plus(
        stored_rows="bigint", versions="bigint", provenance=PROVENANCE_TYPE
    )
    return warehouse.replace_table(compacted_spec, compacted).drop("provenance")


def compact_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the weather history with only the latest forecast per key and its original version count."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    compacted = repairs.compact_weather(warehouse.read(WEATHER_VERSIONS))
    return warehouse.replace_table(
        WEATHER.plus(versions="bigint", provenance=PROVENANCE_TYPE), compacted
    ).drop("provenance")


def tidy_stored_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the folders that repeated loads leave in each daily partition, and return per-table statistics.

    Row data is unchanged. Superseded folders are listed in the ``superseded_folders`` report rather than deleted,
    because only the storage owner knows when their last reader has finished. Like any writer, this job must not run
    concurrently with a load.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    table_stats, superseded_paths = [], []
    for table in warehouse.written_tables("raw", "analytics", "reports", "state"):
        count_before = len(table.folders())
        table.merge_folders()
        superseded = table.superseded_folders()
        count_after = len(table.folders())
        superseded_paths += superseded
        table_stats.append(
            (
                table.spec.layer,
                table.spec.name,
                table.read().count(),
                count_before,
                count_after,
                len(superseded),
            )
        )
    paths = pa.table({"path": pa.array(superseded_paths, pa.string())})
    warehouse.replace_table(SUPERSEDED_FOLDERS, spark.createDataFrame(paths))
    counts_ddl = "row_count bigint, folders_before bigint, folders_after bigint, superseded_folders bigint"
    return spark.createDataFrame(
        table_stats, f"layer string, table_name string, {counts_ddl}"
    )
