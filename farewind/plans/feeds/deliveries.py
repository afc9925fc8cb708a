"""Idempotent ingestion of CSV files into the landing zone as numbered lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from farewind.execution import materialized
from farewind.operators.columns import create_empty_df
from farewind.operators.keyed import latest_per_key
from farewind.plans.feeds.landing import deliver
from farewind.schemas import CSV_LINES, LANDING, TableSpec
from farewind.sources.csv_files import (
    FILE_LISTING_KEY,
    compute_file_hashes,
    list_csv_files,
    add_line_numbers,
    read_csv_files,
)
from farewind.warehouse import Warehouse

_FILE_COLUMNS = {
    "file_path": "string",
    "file_size": "bigint",
    "modified_micros": "bigint",
}
_LANDED_LINES = CSV_LINES.plus(**_FILE_COLUMNS)
# Ingestion ledger with one row per file read. A line's ID is its file's ``line_base`` plus its line number.
LANDED_FILES = TableSpec(
    LANDING,
    "csv_files",
    {
        **_FILE_COLUMNS,
        **dict.fromkeys(("file_id", "line_base", "lines", "content"), "bigint"),
    },
    key=("file_id",),
)


def land_csv_files(landing: Warehouse, csv_dir: str) -> DataFrame:
    """Append and return the lines of files that are new or whose content changed since their path was last ingested.

    Files already in the ledger with the same size and modification time are not read. New IDs are assigned in order
    of load date and path.
    """
    ledger = _recover_ledger(landing)
    changed_files = list_csv_files(landing.spark, csv_dir).join(
        ledger, list(FILE_LISTING_KEY), "left_anti"
    )
    # Collecting the paths is safe: Spark already holds the file list on the driver to plan any scan.
    paths = [file.path for file in changed_files.select("path").collect()]
    if not paths:
        return create_empty_df(landing.spark, CSV_LINES.columns)

    last_file_id, last_line_id = _get_last_ids(ledger)
    with materialized(read_csv_files(landing.spark, csv_dir, paths)) as scanned:
        lines = add_line_numbers(scanned)
        with materialized(
            _assign_file_ids(
                compute_file_hashes(lines, "load_date"),
                ledger,
                last_file_id,
                last_line_id,
            )
        ) as files:
            new_files = files.filter(col("file_id") > last_file_id).select(
                "file_path", "file_id", "line_base"
            )
            new_lines = lines.join(new_files, "file_path").withColumn(
                "line_id", col("line_base") + col("line_no")
            )
            landed_lines = deliver(landing, _LANDED_LINES, new_lines)
            deliver(landing, LANDED_FILES, files)
    return landed_lines.filter(col("line_id") > last_line_id).drop(*FILE_LISTING_KEY)


def _recover_ledger(landing: Warehouse) -> DataFrame:
    """Return the ledger after backfilling files whose lines an interrupted run landed but did not record."""
    ledger = landing.read_or_empty(LANDED_FILES)
    untracked_lines = landing.read_or_empty(_LANDED_LINES).filter(
        col("line_id") > _get_last_ids(ledger)[1]
    )
    if untracked_lines.isEmpty():
        return ledger
    line_bases = untracked_lines.groupBy("file_id").agg(
        (F.max("line_id") - count("*")).alias("line_base")
    )
    return deliver(
        landing,
        LANDED_FILES,
        compute_file_hashes(untracked_lines, "file_id").join(line_bases, "file_id"),
    )


def _get_last_ids(ledger: DataFrame) -> tuple[int, int]:
    last_file_id, last_line_id = ledger.agg(
        F.max("file_id"), F.max(col("line_base") + col("lines"))
    ).first()
    return last_file_id or 0, last_line_id or 0


def _assign_file_ids(
    files: DataFrame, ledger: DataFrame, last_file_id: int, last_line_id: int
) -> DataFrame:
    """Reuse the existing IDs of files with unchanged content and assign the next available IDs to the rest."""
    join_keys = ["file_path", "lines", "content"]
    latest = latest_per_key(ledger, ["file_path"], ["file_id"]).select(
        *join_keys, "file_id", "line_base"
    )
    is_new = col("file_id").isNull()
    running_window = Window.orderBy("load_date", "file_path")
    line_offset = F.sum(when(is_new, col("lines"))).over(running_window) - col("lines")
    return files.join(latest, join_keys, "left").withColumns(
        {
            "file_id": coalesce(
                "file_id", last_file_id + count_if(is_new).over(running_window)
            ),
            "line_base": coalesce("line_base", last_line_id + line_offset),
        }
    )
