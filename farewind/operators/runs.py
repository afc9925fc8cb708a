"""Run-length encoding of consecutive rows with the same value (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)


def run_length_encode(
    rows: DataFrame, keys: Sequence[str], order: Column, value: Column, chunk: Column
) -> DataFrame:
    """Return one row per maximal run of equal ``value`` within each key, with rows sorted by ``order``.

    Each run has ``value``, ``start`` (the ``order`` of its first row), ``length``, ``previous`` (the previous run's
    value) and ``end`` (the next run's start). ``order`` must be unique within a key. Neither ``order`` nor ``value``
    may be null, so wrap nullable values in a struct.

    ``chunk`` must be non-decreasing in ``order``, for example its hour. Runs are first computed within each chunk.
    Only the boundary runs, at most two per chunk, are then merged across the chunks of a key.
    """
    projected_df = rows.select(
        *keys, chunk.alias("_chunk"), order.alias("start"), value.alias("value")
    )
    unit_runs_df = projected_df.withColumns(
        {
            "length": lit(1),
            "previous": lit(None).cast(projected_df.schema["value"].dataType),
            "end": lit(None).cast(projected_df.schema["start"].dataType),
        }
    )
    is_interior_run = col("previous").isNotNull() & col("end").isNotNull()
    chunk_runs_df = _join_up(unit_runs_df, keys).withColumn(
        "_chunk", when(is_interior_run, col("_chunk"))
    )
    return _join_up(chunk_runs_df, keys).drop("_chunk")


def _join_up(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill null ``previous`` and ``end`` from adjacent partial runs, then merge consecutive runs of equal value."""
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("start")
    linked_df = pieces.withColumns(
        {
            "previous": coalesce("previous", lag("value").over(chunk_window)),
            "end": coalesce("end", lead("start").over(chunk_window)),
        }
    )
    run_id = count_if(~col("previous").eqNullSafe(col("value"))).over(chunk_window)
    merged_df = (
        linked_df.withColumn("_run", run_id)
        .groupBy(*keys, "_chunk", "_run", "value")
        .agg(
            F.min("start").alias("start"),
            F.sum("length").alias("length"),
            min_by("previous", "start").alias("previous"),
            max_by("end", "start").alias("end"),
        )
    )
    return merged_df.drop("_run")
