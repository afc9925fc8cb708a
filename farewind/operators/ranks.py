"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, when

from farewind.execution import materialize
from farewind.operators.joins import lookup_join

# Each histogram band is about 3% wide, so a group has at most a few thousand bands regardless of its value range.
_BANDS_PER_LOG_UNIT = 32


def values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the value at each of the requested ``ranks``.

    Each function in ``ranks`` maps the group size to a 1-based position in ascending order. Keys and values must not
    be null, and each input row represents ``count`` occurrences of its value.

    Spark's exact ``percentile`` holds a whole group in one task's memory. Here a log-scale histogram finds the band
    containing each position, and only the distinct values in those bands are sorted. ``rows`` is read twice. The
    selected bands are materialized so that Spark knows their size and can avoid shuffling ``rows`` when they are few.
    """
    numeric_value = col(value).cast("double")
    band = floor(
        signum(numeric_value) * log1p(F.abs(numeric_value)) * _BANDS_PER_LOG_UNIT
    )
    banded_df = rows.select(*keys, value, "count", band.alias("_band"))
    positions = {name: rank_fn(col("group_size")) for name, rank_fn in ranks.items()}

    group_window = Window.partitionBy(*keys)
    histogram_df = banded_df.groupBy(*keys, "_band").agg(
        F.sum("count").alias("_in_band")
    )
    cumulative_histogram_df = histogram_df.withColumns(
        {
            "_below": F.sum("_in_band").over(group_window.orderBy("_band"))
            - col("_in_band"),
            "group_size": F.sum("_in_band").over(group_window),
        }
    )
    is_target_band = reduce(
        or_,
        (
            (pos - col("_below")).between(1, col("_in_band"))
            for pos in positions.values()
        ),
    )

    target_rows_df = lookup_join(
        banded_df,
        materialize(cumulative_histogram_df.filter(is_target_band)),
        [*keys, "_band"],
    )
    candidates_df = target_rows_df.groupBy(
        *keys, "group_size", "_band", "_below", value
    ).agg(F.sum("count").alias("count"))
    cumulative_count = col("_below") + F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    ranked_df = candidates_df.withColumn("_through", cumulative_count)
    return ranked_df.groupBy(*keys, "group_size").agg(
        *(
            F.min(when(col("_through") >= pos, col(value))).alias(name)
            for name, pos in positions.items()
        )
    )
