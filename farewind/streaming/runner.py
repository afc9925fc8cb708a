"""Run Structured Streaming queries over input tables."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farewind import files
from farewind.execution import repartition_if_needed
from farewind.schemas import TableSpec, to_ddl
from farewind.warehouse import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a stream.

    By default the stream processes all available files and then stops, so it can be scheduled like a batch job.
    Setting ``every`` to an interval such as ``"5 minutes"`` keeps it running until stopped. ``files_per_increment``
    limits the number of files per micro-batch.
    """

    every: str | None = None
    files_per_increment: int | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class Stream:
    """A named stream whose checkpoint is stored in the warehouse, alongside its output tables."""

    warehouse: Warehouse
    name: str
    pace: TriggerConfig = AVAILABLE_NOW
    started: float = field(default_factory=time.monotonic, init=False)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input table as a streaming DataFrame with its declared schema."""
        reader = self.warehouse.spark.readStream.schema(to_ddl(spec.columns))
        if self.pace.files_per_increment:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_increment)
        # By default Spark skips files over a week older than the newest one, which can drop a copied backlog.
        reader = reader.option("maxFileAge", "36500d")
        # A plain path must be a directory, whereas a glob pattern also matches a single-file table.
        parent_dir, _, name = self.warehouse.input_path(spec).rpartition("/")
        return reader.parquet(f"{parent_dir}/{{{name}}}")

    def read_and_watch(self, spec: TableSpec) -> DataFrame:
        """Like :meth:`read`, but also trigger a micro-batch, possibly empty, whenever a load changes the table."""
        versions_df = self.warehouse.spark.readStream.text(
            f"{self.warehouse.table(spec).path}/_versions/*.json"
        )
        return (
            self.read(spec)
            .unionByName(versions_df.filter(lit(False)), allowMissingColumns=True)
            .drop("value")
        )

    def run(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` with each micro-batch of ``df`` and its batch ID, resuming from the checkpoint."""
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", self._progress_dir()).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow(
        self, spec: TableSpec, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Stream one landing table, repartitioning each micro-batch as needed to parallelize parsing."""
        self.run(
            self.read(spec),
            lambda df, batch_id: process_batch(
                repartition_if_needed(df, spec.key), batch_id
            ),
        )

    def identity(self) -> str:
        """Return the streaming query ID. It is stable across restarts, and batch IDs are unique within it."""
        return json.loads(
            files.read_text(self.warehouse.spark, f"{self._progress_dir()}/metadata")
        )["id"]

    def uptime(self) -> timedelta:
        """Return a long-running stream's elapsed time, used to advance its service day; zero for a one-off run."""
        return timedelta(
            seconds=time.monotonic() - self.started if self.pace.every else 0
        )

    def _progress_dir(self) -> str:
        return f"{self.warehouse.root}/streams/{self.name}"
