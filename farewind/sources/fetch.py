"""Send a DataFrame of requests from the executors, using a caller-supplied fetch function."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

Fetch = Callable[[str, Mapping[str, Any]], str | None]

# Return responses to Spark in small batches, because a response body can be much larger than its request.
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class Fetcher:
    """Send feed requests with retries and bounded concurrency.

    ``fetch(feed, request)`` receives the name of the feed's landing table and the request's columns, and returns the
    response body. It manages URLs and credentials, so neither is ever stored in a table, and it must be picklable. A
    retried Spark task resends its requests.

    A call that raises ``OSError``, as network clients do, is tried up to ``attempts`` times with exponential backoff
    and then recorded with a null body. Any other error fails the job. At most ``connections`` requests per feed run
    concurrently.
    """

    fetch: Fetch
    attempts: int = 3
    pause_seconds: float = 1.0
    connections: int = 8

    def send(self, feed: str, requests: DataFrame) -> DataFrame:
        """Return ``requests`` with ``fetched_at`` (UTC) and ``body`` added. Every action on the result resends them."""
        fetch = self.fetch
        max_attempts = self.attempts
        backoff_seconds = self.pause_seconds

        def fetch_with_retries(
            request: Mapping[str, Any],
        ) -> tuple[datetime, str | None]:
            body = None
            for attempt in range(max_attempts):
                if attempt:
                    time.sleep(backoff_seconds * 2 ** (attempt - 1))
                try:
                    body = fetch(feed, request)
                    break
                except OSError as error:
                    # Log only the exception type, because the message may contain a URL with an API key.
                    logging.getLogger(__name__).warning(
                        "%s request %s failed: %s", feed, request, type(error).__name__
                    )
            return datetime.now(UTC).replace(tzinfo=None), body

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                    timestamps, bodies = zip(
                        *map(fetch_with_retries, chunk.to_pylist())
                    )
                    timestamped = chunk.append_column(
                        "fetched_at", pa.array(timestamps, pa.timestamp("us"))
                    )
                    yield timestamped.append_column(
                        "body", pa.array(bodies, pa.string())
                    )

        response_fields = [
            StructField("fetched_at", TimestampNTZType()),
            StructField("body", StringType()),
        ]
        return requests.repartition(self.connections).mapInArrow(
            fetch_partition, StructType([*requests.schema, *response_fields])
        )
