"""Load flights and fares via CSV staging: write landed responses as date-partitioned files, then load those files."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, to_date

from farewind.execution import cached, materialized, run_concurrently
from farewind.operators.constraints import first_violated_rule
from farewind.operators.filters import collect_distinct_days, filter_service_days
from farewind.operators.joins import anti_join_existing
from farewind.operators.keyed import first_per_key
from farewind.plans.loads.feeds import decode_requested_offers
from farewind.plans.loads.ledger import (
    FeedSubscription,
    due_responses,
    filter_responses_by_units,
)
from farewind.schemas import FARES, OFFER_RESPONSES, SCHEDULE_PAGES, TableSpec
from farewind.sinks.csv import DatedCsv
from farewind.sources import offers, schedule
from farewind.sources.csv_lines import STAGED_KINDS
from farewind.sources.schedule import RUN_KEY
from farewind.warehouse import Warehouse

# Write-ahead logs of the rows loaded from staged files. Rows are written here first, tagged with their load number.
STAGED_LOAD_SPECS = {
    kind: TableSpec(
        "state",
        f"{kind}_from_staging",
        {"load_date": "date", **spec.columns, "load_number": "bigint"},
        day_from="load_date",
    )
    for kind, spec in STAGED_KINDS.items()
}


def stage_and_load(warehouse: Warehouse) -> None:
    """Restage every load date that has a new page or offer, then load the staged rows not already loaded."""
    subscriptions = (
        FeedSubscription("staging", feed) for feed in (SCHEDULE_PAGES, OFFER_RESPONSES)
    )
    with due_responses(warehouse, RUN_KEY, *subscriptions) as pending:
        days = collect_distinct_days(pending[SCHEDULE_PAGES.name], "fetched_at")
        landed_pages = warehouse.read(SCHEDULE_PAGES)
        run_dates = landed_pages.groupBy(*RUN_KEY).agg(
            to_date(F.min("fetched_at")).alias("load_date")
        )
        with (
            materialized(filter_service_days(run_dates, "load_date", days)) as runs,
            cached(
                schedule.decode_schedule(
                    filter_responses_by_units(landed_pages, runs.drop("load_date"))
                )
            ) as pages,
        ):
            responses = decode_requested_offers(
                pages,
                filter_responses_by_units(
                    warehouse.read(OFFER_RESPONSES), runs.drop("load_date")
                ),
            )
            flights = _prepare_for_staging(
                schedule.build_flight_rows(
                    schedule.scan_flight_pages(pages), "batch_id"
                ),
                runs,
            )
            fares = _prepare_for_staging(
                offers.fare_rows(offers.flatten_offers(responses), *RUN_KEY), runs
            )
            deduplicated_fares = first_per_key(
                fares, ["load_date", *FARES.key], ["provenance"]
            )
            run_concurrently(
                warehouse.spark,
                lambda: _round_trip_csv(warehouse, "flights", flights, days),
                lambda: _round_trip_csv(warehouse, "fares", deduplicated_fares, days),
            )


def _prepare_for_staging(df: DataFrame, runs: DataFrame) -> DataFrame:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.join(runs, list(RUN_KEY)).withColumns(
        {name: nullif(name, lit("")) for name in string_cols}
    )


def _round_trip_csv(
    warehouse: Warehouse, kind: str, df: DataFrame, days: Collection[date]
) -> None:
    spec = STAGED_KINDS[kind]
    staging = DatedCsv(warehouse.spark, warehouse.root, "feeds", kind, spec.columns)
    staging.write(df)
    rejection_rules = {
        "malformed": col("record").isNotNull(),
        "missing_key": col("flight_iata").isNull()
        | col("departure_sched_time").isNull(),
    }
    staged = filter_service_days(staging.read(malformed="record"), "load_date", days)
    with materialized(
        staged.withColumn("reason", first_violated_rule(rejection_rules))
    ) as checked:
        rejects_spec = TableSpec(
            "reports",
            f"rejected_staged_{kind}",
            key=tuple(checked.columns),
            day_from="load_date",
        )
        warehouse.quarantine(
            rejects_spec, checked.filter("reason IS NOT NULL").distinct()
        )
        _load_idempotently(
            warehouse,
            kind,
            checked.filter("reason IS NULL").drop("record", "reason"),
            days,
        )


def _load_idempotently(
    warehouse: Warehouse, kind: str, valid_rows: DataFrame, days: Collection[date]
) -> None:
    """Append new rows to the load log, then to the target table.

    The target commits the last applied load number in the same write as the rows, so a retry adds no duplicates.
    """
    target = warehouse.ensure_table(STAGED_KINDS[kind])
    load_log = warehouse.table(STAGED_LOAD_SPECS[kind])

    def get_rows_to_insert(df: DataFrame) -> DataFrame:
        if kind == "flights":
            return df
        existing = target.read(collect_distinct_days(df, FARES.day_from))
        return anti_join_existing(
            first_per_key(df, FARES.key, ["load_date"]),
            existing,
            FARES.key,
            FARES.required,
        )

    if (
        load_log.exists()
        and (last_applied := target.increment(load_log.spec.name)) < load_log.version
    ):
        target.append_once(
            get_rows_to_insert(
                load_log.read().filter(col("load_number") > last_applied)
            ),
            load_log.spec.name,
            load_log.version,
        )
    previous_version = load_log.version
    new_rows = (
        get_rows_to_insert(valid_rows)
        .select(*valid_rows.columns)
        .exceptAll(load_log.read(days).drop("load_number"))
    )
    load_log.append(new_rows.withColumn("load_number", lit(previous_version + 1)))
    target.append_once(
        load_log.read_written(since=previous_version),
        load_log.spec.name,
        load_log.version,
    )
