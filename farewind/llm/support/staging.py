"""Materialize intermediate results to truncate lineage, cleaning up so that disk usage does not accumulate."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from farewind import files
from farewind.execution import new_temp_path, get_shared_dir

StageFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Operators may run concurrently in one session, so writers are reference-counted. The last one restores the config.
_active_writers: Counter[SparkSession] = Counter()
_active_writers_lock = threading.Lock()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function that writes a DataFrame to the shared directory and reads it back. Files are deleted on exit."""
    with files.temporary_folder(spark, get_shared_dir(spark)) as staging_dir:
        stage_ids = count()
        yield lambda df: _materialize_at(df, f"{staging_dir}/{next(stage_ids)}")


def store_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that must outlive its workspace. The files are kept until the application ends."""
    return _materialize_at(df, new_temp_path(df.sparkSession, "result"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each write in the block instead of waiting for garbage collection."""
    with _active_writers_lock:
        if (
            owns_conf := bool(_active_writers[spark])
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        ):
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            _active_writers[spark] -= owns_conf
            if owns_conf and not _active_writers[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
