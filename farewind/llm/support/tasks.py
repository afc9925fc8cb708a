"""Run vectorised code inside Spark tasks on size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, wraps
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farewind import files
from farewind.execution import new_temp_path
from farewind.llm.support.arrays import split_offsets_by_weight
from farewind.llm.support.worker_memory import task_memory

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

_BATCH_BYTES = 1 << 20
# Per-row overhead counted towards the batch size, which caps the row count when texts are short.
_ROW_BYTES = 1 << 10
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Columns]],
    schema: str,
    sized_by: str = "text",
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` receives size-bounded batches and yields mappings of column name to array.

    Each batch holds up to ``batch_bytes`` of the string or array column ``sized_by``, plus at most one extra row.
    Unless already configured, the session's Arrow batch size limit is set to a few megabytes, because both the JVM and
    Python buffer batches off-heap.
    """
    if df.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            column = batch[sized_by]
            sizes = (
                pc.list_value_length(column)
                if pa.types.is_list(column.type)
                else pc.binary_length(column)
            )
            weights = sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
            for start, end in pairwise(split_offsets_by_weight(weights, batch_bytes)):
                yield batch.slice(start, end - start)

    @wraps(func, assigned=("__name__",))
    def process_partition(batches):
        with task_memory():
            for columns in func(split_batches(batches)):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


@lru_cache(maxsize=1)
def ship_package(context: SparkContext) -> None:
    """Zip and distribute this package so that executors can import it even if it is not installed there."""
    package_dir = Path(files.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = f"{new_temp_path(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.publish(spark, path, buffer.getvalue())
    context.addPyFile(path)
