"""Compute global running totals without moving the table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from farewind.llm.support.staging import StageFn


def range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, salting with the source partition id to avoid skew from ties."""
    salted_df = df.withColumn("_source", spark_partition_id())
    return (
        salted_df.repartitionByRange(*order, "_source")
        .sortWithinPartitions(*order)
        .drop("_source")
    )


def compute_partition_offsets(
    df: DataFrame, partition_col: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """For each partition id in ``partition_col``, sum each of ``amounts`` over all preceding partitions."""
    sums_df = df.groupBy(partition_col).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    window_spec = Window.partitionBy(lit(0)).orderBy(partition_col)
    return sums_df.select(
        partition_col,
        *((F.sum(name).over(window_spec) - col(name)).alias(name) for name in amounts),
    )


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    stage: StageFn,
) -> DataFrame:
    """Add an inclusive running total column for each entry in ``amounts``, named after its key.

    Each range partition is summed independently, and only one row per partition is broadcast. ``df`` is scanned twice.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = stage(range_partition(df, order).withColumns(position_cols))
    offsets_df = compute_partition_offsets(
        sorted_df,
        "_part",
        {f"_before_{name}": amount for name, amount in amounts.items()},
    )
    window_spec = (
        Window.partitionBy("_part")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (col(f"_before_{name}") + F.sum(amount).over(window_spec)).alias(name)
        for name, amount in amounts.items()
    ]
    return sorted_df.join(broadcast(offsets_df), "_part").select(*df.columns, *totals)
