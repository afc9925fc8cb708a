"""Fault injection for simulating a job failure during a write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from farewind import files


@contextmanager
def stopped_before(table: str) -> Iterator[None]:
    """Inject a failure after ``table``'s data files are written but before the commit; expect the block to raise."""
    original_publish = files.publish

    def publish_or_fail(spark: SparkSession, path: str, content: bytes) -> None:
        if f"/{table}/" in path and b'"folders": []' not in content:
            raise RuntimeError("stopped by the test")
        original_publish(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "publish", publish_or_fail)
        yield
