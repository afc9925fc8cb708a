"""Job execution helpers for caching, truncating lineage and running independent writes concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from farewind import files

_SHARED_DIR_LOCK = threading.Lock()
_MAX_TASKS_PER_SPLIT = 32


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives each of them, as named by ``spark.checkpoint.dir``.

    A session on a single machine may leave the setting unset and gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SHARED_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder on storage that the whole cluster shares"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="farewind-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`new_scratch_path`, but files under the path are deleted when the application exits."""
    return f"{_get_application_dir(get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back, truncating the lineage.

    Unlike a checkpoint, this gives the planner accurate size statistics and allows column pruning downstream.
    The files persist until the application exits, so use this for data that backs a job's result.
    """
    return _parquet_round_trip(rows, new_temp_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits.

    Prefer this for shuffle output, where caching would retain every shuffle partition, even nearly empty ones.
    """
    with files.temporary_folder(
        rows.sparkSession, get_shared_dir(rows.sparkSession)
    ) as path:
        yield _parquet_round_trip(rows, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage.

    The cache is populated eagerly, because concurrent steps would otherwise race to populate it.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def repartition_if_needed(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition freshly read ``rows`` if the scan would leave at least half of the cores idle.

    Raw text compresses so well that even a few splits can be expensive to parse. Large inputs are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    splits = rows.rdd.getNumPartitions()
    return (
        rows.repartition(min(cores, splits * _MAX_TASKS_PER_SPLIT), *partition_cols)
        if 0 < 2 * splits <= cores
        else rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, wait for all of them, and return their results or raise the first failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@lru_cache
def _get_application_dir(parent: str) -> str:
    return files.create_temp_dir(SparkSession.active(), parent)


def _parquet_round_trip(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
