"""Read and write access to the input and output tables of jobs."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farewind import files
from farewind.execution import materialized, get_shared_dir, repartition_if_needed
from farewind.operators.constraints import check_constraints
from farewind.operators.filters import collect_distinct_days, filter_service_days
from farewind.schemas import LANDING, TableSpec, to_ddl
from farewind.sinks.merges import append_missing
from farewind.sinks.table import Table


class Warehouse:
    """An input directory of ``<table>.parquet`` datasets, overlaid by the tables that jobs have written.

    Loads never modify the input. They write to ``<warehouse_dir>/<layer>/<table>``, and subsequent jobs with the
    same ``warehouse_dir`` read the loaded table. If ``warehouse_dir`` is omitted, output goes to a new directory
    under ``spark.checkpoint.dir``, which is useful for trial runs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._root = warehouse_dir
        self._trial_name = f"warehouse-{uuid.uuid4().hex}"

    @property
    def root(self) -> str:
        """The output directory of this warehouse."""
        if self._root is None:
            self._root = f"{get_shared_dir(self.spark)}/{self._trial_name}"
        return self._root

    def input_path(self, spec: TableSpec) -> str:
        """Return the path of a table's input file or directory."""
        return f"{self.data_dir}/{spec.delivered_as or spec.name}.parquet"

    def is_delivered(self, spec: TableSpec) -> bool:
        """Return whether the table exists in the input directory."""
        return files.exists(self.spark, self.input_path(spec))

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists in the input directory or has been written by a job."""
        return self.is_delivered(spec) or self.table(spec).exists()

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to an output table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def read(self, spec: TableSpec, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``days``, falling back to the input if no job has written it."""
        if self._root is not None and (table := self.table(spec)).exists():
            return table.read(days)
        if not spec.columns:
            raise FileNotFoundError(
                f"no job has written {spec.layer}/{spec.name} in this warehouse"
            )
        input_df = self.spark.read.schema(to_ddl(spec.columns)).parquet(
            self.input_path(spec)
        )
        if spec.layer == LANDING:
            return repartition_if_needed(input_df, spec.key)
        return filter_service_days(input_df, spec.day_from, days)

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return self.read(spec) if self.is_delivered(spec) else self.table(spec).read()

    def written_tables(self, *layers: str) -> list[Table]:
        """Return all existing tables in the given layers, each with its most recently written schema."""
        names = (
            (layer, name)
            for layer in layers
            for name in files.list_names(self.spark, f"{self.root}/{layer}")
        )
        return [
            table
            for layer, name in names
            if (table := self.table(TableSpec(layer, name))).exists()
        ]

    def create_views(self) -> list[str]:
        """Register written raw tables, marts and reports as ``<layer>_<table>`` temp views and return the names."""
        views = []
        for table in self.written_tables("raw", "analytics", "reports"):
            views.append(f"{table.spec.layer}_{table.spec.name}")
            table.read().createOrReplaceTempView(views[-1])
        return views

    def ensure_table(self, spec: TableSpec) -> Table:
        """Return a table, creating it if needed on top of its historical input data, or empty if there is none."""
        table = self.table(spec)
        table.create_if_absent(
            inherit=self.input_path(spec) if self.is_delivered(spec) else None
        )
        return table

    def replace_table(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def full_refresh(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Validate ``df`` against a declared table's constraints, then overwrite the table, keeping its schema."""
        check_constraints(df, spec)
        return self.replace_table(spec, df)

    def create_table_once(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Write ``df`` only if the table does not exist, and return the stored rows."""
        table = self.table(spec)
        if not table.exists():
            table.replace(df)
        return table.read()

    def quarantine(self, spec: TableSpec, rejected_df: DataFrame) -> None:
        """Append rejected records to a report partitioned by day. Existing rows are kept and replays are idempotent."""
        report = self.table(spec)
        if report.exists():
            with materialized(rejected_df) as entries_df:
                append_missing(
                    report, entries_df, collect_distinct_days(entries_df, spec.day_from)
                )
        else:
            report.append(rejected_df)


def read_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *specs: TableSpec
) -> list[DataFrame]:
    """Return the current rows of each table, for read-only jobs."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return [warehouse.read(spec) for spec in specs]
