"""Top-N selection and deduplication by key.

Spark applies a limit on ``row_number`` within each task before the shuffle, so a key with millions of versions
shuffles only its top N rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number, xxhash64

Ordering = Sequence[str | Column]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Keep each key's first ``limit`` rows by ``order``, numbered from 1 in ``rank_column``."""
    # The window sorts by key. Leading with the key's hash resolves nearly every comparison on one machine word.
    rank_window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)
    return df.withColumn(rank_column, row_number().over(rank_window)).filter(
        col(rank_column) <= limit
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Keep each key's first row by ``order``. Null is the smallest value unless ``order`` specifies otherwise."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Keep each key's row with the greatest ``order``. Null is the smallest value."""
    return first_per_key(df, keys, [desc(sort_column) for sort_column in order])


def nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the named columns."""
    return [asc_nulls_last(name) for name in names]
