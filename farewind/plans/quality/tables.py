"""Data-quality checks for stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
)

from farewind.schemas import VERSION_ORDER


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates on ``key_cols``. Rows that differ only in load order do not conflict."""
    value_struct = struct(
        *(name for name in df.columns if name not in (*key_cols, *VERSION_ORDER))
    )
    key_stats = df.groupBy(*key_cols).agg(
        count("*").alias("rows"),
        (F.min(value_struct) != F.max(value_struct)).alias("conflicts"),
    )
    return key_stats.agg(
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        count("*").alias("key_count"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        count_if("conflicts").alias("conflicting_keys"),
        coalesce(F.max("rows"), lit(0)).alias("max_rows_per_key"),
    )


def profile_counts(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for every column in one scan. Null counts as one distinct value."""
    profiles = []
    for name in df.columns:
        null_count = count("*") - count(name)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                null_count.alias("null_count"),
                (count_distinct(name) + least(null_count, lit(1))).alias(
                    "distinct_count"
                ),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
