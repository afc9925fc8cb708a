"""Split an ordered table into shards that minimise the maximum shard size, using only DataFrame functions."""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, shiftright, struct

from farewind.llm.support.running import add_running_totals
from farewind.llm.support.staging import store_result, workspace

# The initial histogram has at most 2**12 bins. Refinement splits the 33 bins around a split point into 2**5 each.
_FIRST_CELL_BITS = 12
_CLOSER_CELL_BITS = 5
_NEIGHBOUR_CELLS = 16


class _BoundaryBin(NamedTuple):
    """The first and last group boundary in a histogram bin, as cumulative sizes and cumulative row counts."""

    low: int
    high: int
    rows_at_low: int
    rows_at_high: int


def assign_shards(
    rows: DataFrame, size: Column, group: Column, order: Column, shards: int
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based, contiguous ``slot`` within that shard to each row.

    Rows are sorted by ``group`` and then ``order``, and split only at group boundaries. A binary search finds the
    minimum capacity at which greedy packing needs at most ``shards`` shards. Among the split points that respect that
    capacity, those closest to an even split are chosen so that the last shards are not underfilled.

    Sizes are summed in parallel across partitions, even within a skewed group. The search uses a histogram that is
    refined only around the split points, so its memory use grows with ``shards`` and the logarithm of the total size.

    Null is treated as a regular group, and sizes that are null or below 1 count as 1. Tied rows get adjacent slots.
    Shards are left empty if there are too few groups. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    weight = greatest(size.cast("long"), lit(1)).alias("size")
    with workspace(rows.sparkSession) as stage:
        packed_df = stage(
            rows.select(
                struct("*").alias("row"),
                weight,
                group.alias("group"),
                order.alias("order"),
            )
        )
        totals_df = stage(
            add_running_totals(
                packed_df,
                ["group", "order"],
                {"end": col("size"), "rows": lit(1)},
                stage,
            )
        )
        boundaries = stage(
            totals_df.groupBy("group").agg(
                F.max("end").alias("end"), F.max("rows").alias("rows")
            )
        )
        starts, row_offsets = (
            _long_array_literal(values)
            for values in zip(*_find_shard_starts(boundaries, shards))
        )
        shard = F.size(F.filter(starts, lambda start: start < col("end"))) - 1
        assigned_row = (
            col("row")
            .withField("shard", shard)
            .withField("slot", col("rows") - 1 - row_offsets[shard])
        )
        return store_result(totals_df.select(assigned_row.alias("row")).select("row.*"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot. Large shards span multiple tasks."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _find_shard_starts(boundaries: DataFrame, shards: int) -> list[tuple[int, int]]:
    """Return the cumulative size and row count at the start of each shard.

    The search may split anywhere inside a bin, so the capacity it finds is a lower bound. Once every split point is a
    bin endpoint, all are real group boundaries and the bound is achieved. Until then, the bins around the unresolved
    split points are refined.
    """
    total = boundaries.select(F.max("end")).first()[0] or 0
    bins = [
        _BoundaryBin(0, 0, 0, 0),
        *_bin_boundaries(boundaries, total.bit_length() - _FIRST_CELL_BITS),
    ]
    while True:
        capacity = bisect_left(
            range(total + 1),
            True,
            key=lambda size: _greedy_max_offset(bins, size, shards) == total,
        )
        starts = _find_balanced_starts(bins, capacity, shards)
        rows_by_offset = {b.low: b.rows_at_low for b in bins} | {
            b.high: b.rows_at_high for b in bins
        }
        unresolved = [start for start in starts if start not in rows_by_offset]
        if not unresolved:
            return [(start, rows_by_offset[start]) for start in starts]
        bins = _refine_bins(boundaries, bins, unresolved)


def _bin_boundaries(boundaries: DataFrame, width_bits: int) -> list[_BoundaryBin]:
    bin_id = shiftright("end", max(width_bits, 0)).alias("cell")
    bins_df = (
        boundaries.groupBy(bin_id)
        .agg(F.min("end"), F.max("end"), F.min("rows"), F.max("rows"))
        .drop("cell")
    )
    return sorted(_BoundaryBin(*row) for row in bins_df.collect())


def _refine_bins(
    boundaries: DataFrame, bins: list[_BoundaryBin], split_points: list[int]
) -> list[_BoundaryBin]:
    bin_indices = [
        bisect_left(bins, point, key=lambda b: b.high) for point in split_points
    ]
    bin_ranges = [
        bins[max(idx - _NEIGHBOUR_CELLS, 1) : idx + _NEIGHBOUR_CELLS + 1]
        for idx in bin_indices
    ]
    bins_to_split = {b for bin_range in bin_ranges for b in bin_range}
    predicate = " OR ".join(
        f"`end` BETWEEN {bin_range[0].low} AND {bin_range[-1].high}"
        for bin_range in bin_ranges
    )
    width_bits = (
        max(b.high - b.low for b in bins_to_split).bit_length() - _CLOSER_CELL_BITS
    )
    return sorted(
        [
            *(set(bins) - bins_to_split),
            *_bin_boundaries(boundaries.filter(predicate), width_bits),
        ]
    )


def _greedy_max_offset(bins: list[_BoundaryBin], capacity: int, shards: int) -> int:
    offset = 0
    for _ in range(shards):
        offset = _floor_cut(bins, offset + capacity)
    return offset


def _find_balanced_starts(
    bins: list[_BoundaryBin], capacity: int, shards: int
) -> list[int]:
    total = bins[-1].high
    # Run the greedy pass in reverse to find the earliest feasible start of the last n shards.
    earliest_starts = [total]
    for _ in range(shards - 1):
        earliest_starts.append(_ceil_cut(bins, earliest_starts[-1] - capacity))
    starts = [0]
    for remaining in range(shards - 1, 0, -1):
        start = starts[-1]
        target = start + (total - start) // (remaining + 1)
        nearest = min(
            _floor_cut(bins, target),
            _ceil_cut(bins, target),
            key=lambda point: abs(point - target),
        )
        lower_bound = max(
            earliest_starts[remaining], _ceil_cut(bins, min(start + 1, total))
        )
        starts.append(
            min(max(nearest, lower_bound), _floor_cut(bins, start + capacity))
        )
    return starts


def _floor_cut(bins: list[_BoundaryBin], position: int) -> int:
    return min(
        position, bins[bisect_right(bins, position, key=lambda b: b.low) - 1].high
    )


def _ceil_cut(bins: list[_BoundaryBin], position: int) -> int:
    return max(position, bins[bisect_left(bins, position, key=lambda b: b.high)].low)


def _long_array_literal(values: tuple[int, ...]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
