"""Per-key time-range lookups that avoid self-joins and a single task per key.

The input must have one row per key and timestamp. Rows are partitioned into daily buckets, and those near midnight
are replicated into the adjacent bucket so that each bucket can be processed independently.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from farewind.functions.times import MICROSECOND, epoch_micros

_TIME_BUCKET_WIDTH = timedelta(days=1)


def sum_events_ahead(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    count_column: str,
    lookahead: timedelta,
) -> DataFrame:
    """For each row, sum ``count_column`` from its timestamp through ``lookahead`` later, both bounds inclusive.

    Adds the sum as ``events_ahead``, and ``first_ahead``, the earliest timestamp with events in that range or null.
    """
    descending_window = Window.partitionBy(*keys, "_slice").orderBy(desc("_micros"))
    from_current_window = descending_window.rangeBetween(Window.unboundedPreceding, 0)
    after_lookahead_window = descending_window.rangeBetween(
        Window.unboundedPreceding, -(lookahead // MICROSECOND) - 1
    )
    # Subtract two running sums: Spark updates a growing frame incrementally but recomputes a sliding one for each row.
    event_count = F.sum(count_column).over(from_current_window) - coalesce(
        F.sum(count_column).over(after_lookahead_window), lit(0)
    )
    next_event_time = F.min(when(col(count_column) > 0, col(time_column))).over(
        from_current_window
    )
    windowed_df = _explode_time_buckets(
        df, time_column, seen_from_before=lookahead, seen_from_after=timedelta(0)
    ).withColumns({"events_ahead": event_count, "first_ahead": next_event_time})
    return _drop_bucket_replicas(windowed_df).withColumn(
        "first_ahead", when(col("events_ahead") > 0, col("first_ahead"))
    )


def add_nearest_event(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    is_event: Column,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``nearest``, the closest event timestamp within ``tolerance`` or null. Ties go to the earlier event."""
    bucket_window = Window.partitionBy(*keys, "_slice")
    event_time = when(is_event, col(time_column))
    windowed_df = _explode_time_buckets(
        df, time_column, seen_from_before=tolerance, seen_from_after=tolerance
    ).withColumns(
        {
            "_before": F.max(event_time).over(bucket_window.orderBy(time_column)),
            "_after": F.min(event_time).over(bucket_window.orderBy(desc(time_column))),
        }
    )
    gap_before = col(time_column) - col("_before")
    gap_after = col("_after") - col(time_column)
    min_gap = least(gap_before, gap_after, lit(tolerance))
    nearest = when(gap_before == min_gap, col("_before")).when(
        gap_after == min_gap, col("_after")
    )
    return (
        _drop_bucket_replicas(windowed_df)
        .withColumn("nearest", nearest)
        .drop("_before", "_after")
    )


def _time_bucket_at(offset: timedelta) -> Column:
    return floor(
        (col("_micros") + offset // MICROSECOND) / (_TIME_BUCKET_WIDTH // MICROSECOND)
    )


def _explode_time_buckets(
    df: DataFrame,
    time_column: str,
    seen_from_before: timedelta,
    seen_from_after: timedelta,
) -> DataFrame:
    buckets = sequence(
        _time_bucket_at(-seen_from_before), _time_bucket_at(seen_from_after)
    )
    return df.withColumn("_micros", epoch_micros(col(time_column))).withColumn(
        "_slice", explode(buckets)
    )


def _drop_bucket_replicas(bucketed_df: DataFrame) -> DataFrame:
    return bucketed_df.filter(col("_slice") == _time_bucket_at(timedelta(0))).drop(
        "_slice", "_micros"
    )
