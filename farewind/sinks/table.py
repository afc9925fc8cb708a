"""A versioned table made of immutable data folders and a small manifest that lists the current ones.

Overwriting a folder in place loses the table if the job fails midway. Instead, Spark always writes to a new folder,
and the write is committed when the next numbered manifest appears in ``_versions``. Nothing is ever deleted. A table
supports one writer at a time: a write fails if the table changed after it was opened.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, to_date

from farewind import files
from farewind.operators.columns import create_empty_df, project_columns
from farewind.operators.filters import filter_service_days
from farewind.schemas import TableSpec, to_ddl

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    inherited: str | None = None
    increments: dict[str, int] = field(default_factory=dict)


class Table:
    """A snapshot of a warehouse table, as of when it was opened or last written through this object."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._version = _Version()
        if version_number := self._newest_number():
            self._version = _Version(
                **json.loads(files.read_text(spark, self._version_path(version_number)))
            )

    @property
    def version(self) -> int:
        """The current version number, which equals the number of commits."""
        return self._version.number

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return self.version > 0

    def increment(self, source: str) -> int:
        """Return the last committed increment number for ``source``, or -1 if there is none."""
        return self._version.increments.get(source, -1)

    def folders(
        self, days: Collection[date] | None = None, since: int = 0
    ) -> list[str]:
        """List the current data folders, optionally limited to ``days`` and to writes after version ``since``."""
        newer_folders = (
            folder
            for folder in self._version.folders
            if _parse_version_number(folder) > since
        )
        return [
            f"{self.path}/{folder}"
            for folder in newer_folders
            if days is None or _parse_partition_day(folder) in days
        ]

    def days(self) -> set[date] | None:
        """Return the partition days in the manifest, or ``None`` if the table does not exist or has inherited data."""
        return (
            set(map(_parse_partition_day, self._version.folders))
            if self.exists() and self._version.inherited is None
            else None
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders referenced only by older versions. They can be expired once no reader needs them."""
        current_folders, superseded = set(self._version.folders), []
        current_write_dirs = {folder.partition("/")[0] for folder in current_folders}
        for name in files.list_names(self.spark, self.path):
            if name in current_write_dirs:
                superseded += [
                    folder
                    for folder in self._day_folders(name)
                    if folder not in current_folders
                ]
            elif name[0].isdigit() and _parse_version_number(name) <= self.version:
                superseded.append(name)
        return [f"{self.path}/{folder}" for folder in superseded]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those of ``days`` using partition pruning."""
        written = self.read_written(days)
        if self._version.inherited is None:
            return written
        inherited = self.spark.read.schema(written.schema).parquet(
            self._version.inherited
        )
        return filter_service_days(inherited, self.spec.day_from, days).unionByName(
            written
        )

    def read_written(
        self, days: Collection[date] | None = None, since: int = 0
    ) -> DataFrame:
        """Like :meth:`read`, but exclude inherited rows and folders written at or before version ``since``."""
        columns = self.spec.columns or self._version.columns
        if not columns:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        folders = self.folders(days, since)
        return (
            self.spark.read.schema(to_ddl(columns)).parquet(*folders)
            if folders
            else create_empty_df(self.spark, columns)
        )

    def create_if_absent(self, inherit: str | None = None) -> None:
        """Create the table with its declared schema, either empty or backed by the Parquet data at ``inherit``.

        Inherited data is read in place and is never copied or modified. Only a full overwrite drops the reference.
        """
        if not self.exists():
            self._publish(
                columns=dict(self.spec.columns),
                inherited=inherit and files.qualify_path(self.spark, inherit),
            )

    def replace(
        self,
        rows: DataFrame,
        days: Collection[date] | None = None,
        increments: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically remove all rows, or only the non-inherited rows of ``days``, and add ``rows``.

        ``increments`` are recorded in the same commit. A declared schema is preserved; a table without one takes the
        schema of ``rows``.
        """
        changes = {"increments": {**self._version.increments, **(increments or {})}}
        if days is None:
            changes["inherited"] = None
        if self.spec.columns:
            rows = project_columns(rows, self.spec.columns)
        retained_folders = [
            folder
            for folder in self._version.folders
            if days is not None and _parse_partition_day(folder) not in days
        ]
        new_folders = self._write(
            rows, to_date(self.spec.day_from) if self.spec.day_from else None
        )
        self._publish(
            columns=dict(rows.dtypes),
            folders=[*retained_folders, *new_folders],
            **changes,
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without checking for duplicate keys."""
        self.replace(rows, days=())

    def append_once(self, rows: DataFrame, stream: str, increment: int) -> None:
        """Append a stream's numbered increment idempotently.

        The write is skipped if an earlier run committed the increment but failed before recording its progress.
        """
        if increment > self.increment(stream):
            self.replace(rows, days=(), increments={stream: increment})

    def merge_folders(self) -> None:
        """Compact each partition that spans several folders into one, keeping all rows and merging their schemas."""
        folder_counts = Counter(map(_parse_partition_day, self._version.folders))
        if fragmented_days := {
            day for day, count in folder_counts.items() if count > 1
        }:
            rows = self.spark.read.option("mergeSchema", True).parquet(
                *self.folders(fragmented_days)
            )
            day = (
                None
                if None in fragmented_days
                else regexp_extract("_metadata.file_path", "/day=([^/]+)/[^/]+$", 1)
            )
            retained_folders = [
                folder
                for folder in self._version.folders
                if _parse_partition_day(folder) not in fragmented_days
            ]
            self._publish(folders=[*retained_folders, *self._write(rows, day)])

    def _write(self, rows: DataFrame, day: Column | None) -> list[str]:
        folder = f"{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        # Rebalance to control file sizes: a small partition gets one file, and a large one is split across tasks.
        if day is None:
            rows.hint("rebalance").write.parquet(f"{self.path}/{folder}")
            return [folder]
        rows.withColumn("day", day).hint("rebalance", "day").write.partitionBy(
            "day"
        ).parquet(f"{self.path}/{folder}")
        return self._day_folders(folder)

    def _day_folders(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [f"{folder}/{name}" for name in names if name.startswith("day=")]

    def _publish(self, **changes) -> None:
        if self.exists() and replace(self._version, **changes) == self._version:
            return
        version = replace(self._version, number=self.version + 1, **changes)
        files.publish(
            self.spark,
            self._version_path(version.number),
            json.dumps(asdict(version), indent=1).encode(),
        )
        self._version = version
        log.info("%s is now at version %d", self.path, version.number)

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers have no gaps, so no listing is needed."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._version_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_path(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:010d}.json"


def _parse_version_number(folder: str) -> int:
    return int(folder.partition("-")[0])


def _parse_partition_day(folder: str) -> date | None:
    day = folder.partition("/day=")[2]
    return date.fromisoformat(day) if day else None
