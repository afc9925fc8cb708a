"""Exact k-nearest-neighbour search by great-circle distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from farewind.functions.geo import cartesian_km, great_circle_km
from farewind.operators.joins import lookup_join
from farewind.operators.keyed import top_per_key

_COORDINATE_COLUMNS = ["lat", "lon"]
_CELL_COLUMNS = ["level", "x", "y", "z"]

# Cell width halves with each level. For a radius of 300 km, the finest cells are 30 cm wide.
_FINEST_LEVEL = 20


def nearest_neighbours(
    points_df: DataFrame, id_column: str, k: int, radius_km: float
) -> DataFrame:
    """Return the ``k`` nearest other points within ``radius_km`` of each point, breaking ties by the smaller ID.

    ``points_df`` has one row per ``id_column`` with ``lat`` and ``lon``. The result has ``id_column``, a 1-based
    ``rank``, ``neighbour`` and ``distance_km``.

    Points are indexed in a multi-resolution 3D grid. For each location, the search finds the smallest enclosing cell
    with enough points; the nearest neighbours then lie in the 27 surrounding cells of the next coarser level. Dense
    regions are thus searched with small cells, and the number of comparisons grows linearly rather than quadratically.
    """
    k_with_self = k + 1
    # Among points with identical coordinates, only the first k + 1 by ID can be a nearest neighbour of any point.
    candidates_df = top_per_key(
        points_df, _COORDINATE_COLUMNS, [id_column], k_with_self
    ).select(col(id_column).alias("neighbour"), *_COORDINATE_COLUMNS)
    levels = explode(sequence(lit(0), lit(_FINEST_LEVEL)))
    cells_df = candidates_df.withColumn("level", levels).withColumns(
        _grid_cell(radius_km)
    )

    cell_counts_df = cells_df.groupBy(*_CELL_COLUMNS).agg(count("*").alias("held"))
    finest_dense_level = F.max(when(col("held") >= k_with_self, col("level")))
    search_cells_df = (
        lookup_join(cells_df, cell_counts_df, _CELL_COLUMNS)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(greatest(finest_dense_level - 1, lit(0)).alias("level"))
        .withColumns(_grid_cell(radius_km))
    )
    for axis in "xyz":
        search_cells_df = search_cells_df.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )

    pairs_df = search_cells_df.join(
        cells_df.withColumnsRenamed({"lat": "to_lat", "lon": "to_lon"}), _CELL_COLUMNS
    )
    distance = great_circle_km(col("lat"), col("lon"), col("to_lat"), col("to_lon"))
    within_radius_df = pairs_df.select(
        *_COORDINATE_COLUMNS, "neighbour", distance.alias("distance_km")
    ).filter(col("distance_km") <= radius_km)
    distance_order = ["distance_km", "neighbour"]
    nearest_by_location_df = top_per_key(
        within_radius_df, _COORDINATE_COLUMNS, distance_order, k_with_self
    ).drop("rank")
    neighbours_df = lookup_join(
        points_df, nearest_by_location_df, _COORDINATE_COLUMNS
    ).filter(col(id_column) != col("neighbour"))
    return top_per_key(neighbours_df, [id_column], distance_order, k).select(
        id_column, "rank", "neighbour", "distance_km"
    )


def _grid_cell(radius_km: float) -> dict[str, Column]:
    cell_width_km = radius_km / F.pow(lit(2.0), col("level"))
    return {
        axis: floor(km / cell_width_km)
        for axis, km in cartesian_km(col("lat"), col("lon")).items()
    }
