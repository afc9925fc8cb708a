"""CSV loads for uploaded location reference data and for flights and fares staged by day."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from farewind.execution import cached, run_concurrently
from farewind.schemas import TableSpec
from farewind.sinks.csv import DatedCsv
from farewind.sources import csv_lines
from farewind.warehouse import Warehouse

REJECTED_LINES = TableSpec(
    "reports", "rejected_lines", key=("line_id",), day_from="load_date"
)
REFUSED_UPLOADS = TableSpec(
    "reports", "refused_uploads", key=("line_id",), day_from="load_date"
)


def refresh_from_upload(
    warehouse: Warehouse, spec: TableSpec, scanned: DataFrame
) -> DataFrame:
    """Overwrite a reference table with its latest valid upload, quarantine invalid lines, and return the table."""

    def refresh() -> DataFrame:
        upload = csv_lines.get_latest_valid_upload(scanned)
        return (
            warehouse.read_or_empty(spec)
            if upload is None
            else warehouse.full_refresh(spec, upload)
        )

    refreshed, _ = run_concurrently(
        warehouse.spark,
        refresh,
        lambda: warehouse.quarantine(
            REFUSED_UPLOADS, csv_lines.rejected_lines(scanned)
        ),
    )
    return refreshed


def load_staged(
    warehouse: Warehouse, scanned: DataFrame, write_fn: Callable[[DataFrame], object]
) -> None:
    """Pass the valid records of staged files to ``write_fn`` and quarantine the rest, parsing each line only once."""
    with cached(scanned) as lines:
        run_concurrently(
            warehouse.spark,
            lambda: write_fn(csv_lines.select_accepted_records(lines)),
            lambda: warehouse.quarantine(
                REJECTED_LINES, csv_lines.rejected_lines(lines)
            ),
        )


def get_daily_csv(warehouse: Warehouse, kind: str) -> DatedCsv:
    """Return the CSV sink that stages stored ``flights`` or ``fares``, partitioned by departure date."""
    return DatedCsv(
        warehouse.spark,
        warehouse.root,
        "daily",
        kind,
        csv_lines.STAGED_KINDS[kind].columns,
    )


def write_daily_csv(
    warehouse: Warehouse, kind: str, days: Collection[date] | None = None
) -> None:
    """Export the ``kind`` table as daily CSV partitions, overwriting only ``days`` if given and all days otherwise."""
    spec = csv_lines.STAGED_KINDS[kind]
    df = warehouse.read(spec, days).withColumn("load_date", to_date(spec.day_from))
    get_daily_csv(warehouse, kind).write(df, all_days=days is None)
