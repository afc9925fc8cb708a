"""Exact maximum inner product search, using branch and bound over blocks of dimensions."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from farewind.llm.support.arrays import (
    flatten_lists,
    get_list_lengths,
    lengths_to_segment_ids,
    concat_ranges,
)
from farewind.llm.support.tasks import ship_package

_DIMENSIONS_PER_BLOCK = 16
# Inflates upper bounds enough to cover rounding error in their square roots.
_BOUND_SAFETY_FACTOR = 1 + 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision; null if any input is null or not finite."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Each is hash-partitioned into blocks of about ``block_rows``
    rows, and a task searches one candidate block for one query block, so neither side has to fit in memory.

    Ranks start at 1 and ties go to the smaller id. A query never matches its own id, and gets all candidates if there
    are fewer than ``k``. Rows with a null id or vector are ignored, and shorter vectors are zero-padded.
    Queries are deduplicated, but a duplicate candidate can occupy several ranks. Scores are exact within the int64
    range and saturate at its limits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ship_package(queries_df.sparkSession.sparkContext)
    queries_df = _filter_valid_vectors(queries_df).distinct().toDF("query_id", "query")
    candidates_df = _filter_valid_vectors(candidates_df)
    num_query_blocks, num_candidate_blocks = (
        max(ceil(df.count() / block_rows), 1) for df in (queries_df, candidates_df)
    )
    tiled_queries_df = _assign_tiles(
        queries_df,
        xxhash64("query_id", "query"),
        num_query_blocks,
        num_candidate_blocks,
    )
    tiled_candidates_df = _assign_tiles(
        candidates_df,
        xxhash64("vec_id", spark_partition_id()),
        num_candidate_blocks,
        num_query_blocks,
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, k)

    tiles = tiled_queries_df.groupBy("own", "other").cogroup(
        tiled_candidates_df.groupBy("other", "own")
    )
    matches_df = tiles.applyInArrow(
        search_tile, "query_id long, fingerprint long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "fingerprint").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _assign_tiles(
    df: DataFrame, fingerprint: Column, num_blocks: int, num_other_blocks: int
) -> DataFrame:
    blocked_df = df.withColumn("fingerprint", fingerprint).withColumn(
        "own", pmod("fingerprint", lit(num_blocks))
    )
    return blocked_df.withColumn(
        "other", explode(sequence(lit(0).cast("long"), lit(num_other_blocks - 1)))
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors, candidate_vectors = _to_vertical_layout(
        queries["query"].combine_chunks(), candidates["vector"].combine_chunks()
    )
    query_norms = _compute_suffix_norms(query_vectors)
    candidate_norms = _compute_suffix_norms(candidate_vectors)
    query_rows, match_ids, scores = [], [], []
    for row, query_id in enumerate(queries["query_id"].to_pylist()):
        top_idx, top_scores = _branch_and_bound(
            query_vectors[..., row],
            query_norms[:, row],
            candidate_vectors,
            candidate_norms,
            candidate_ids != query_id,
            k,
        )
        query_rows += [row] * len(top_idx)
        match_ids += candidate_ids[top_idx].tolist()
        scores += map(int, top_scores)
    matches = queries.select(["query_id", "fingerprint"]).take(
        pa.array(query_rows, pa.int64())
    )
    matches = matches.append_column("vec_id", pa.array(match_ids, pa.int64()))
    return matches.append_column("score", pa.array(scores, pa.int64()))


def _to_vertical_layout(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Reshape queries and candidates to (block, dimension, vector), with dimensions sorted by descending maximum product.

    Values are doubles when every score is exactly representable as one, and Python integers otherwise.
    """
    num_blocks = ceil(
        max(get_list_lengths(array).max(initial=1) for array in arrays)
        / _DIMENSIONS_PER_BLOCK
    )
    matrices = [
        np.zeros((num_blocks * _DIMENSIONS_PER_BLOCK, len(array)), np.int64)
        for array in arrays
    ]
    for matrix, array in zip(matrices, arrays):
        matrix[
            concat_ranges(0, get_list_lengths(array)),
            lengths_to_segment_ids(get_list_lengths(array)),
        ] = flatten_lists(array)
    max_products = np.prod(
        [np.abs(matrix.astype(float)).max(axis=1, initial=0) for matrix in matrices],
        axis=0,
    )
    order = np.argsort(-max_products)
    dtype = float if max_products.sum() < 2**51 else object
    return [
        matrix[order]
        .astype(dtype)
        .reshape(num_blocks, _DIMENSIONS_PER_BLOCK, matrix.shape[1])
        for matrix in matrices
    ]


def _compute_suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """For each block and vector, return the L2 norm of the dimensions from that block onward."""
    return _BOUND_SAFETY_FACTOR * np.sqrt(
        np.square(vectors.astype(float)).sum(axis=1)[::-1].cumsum(axis=0)[::-1]
    )


def _branch_and_bound(
    query: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    is_eligible: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` eligible candidates.

    Before each subsequent block, the current top ``k`` are scored in full to set a threshold. By Cauchy-Schwarz, the
    remaining dimensions add at most the product of their norms, so candidates that cannot reach the threshold are pruned.
    """
    active_idx = np.flatnonzero(is_eligible)
    partial_scores = (query[0] @ candidates[0])[active_idx]
    threshold = -np.inf
    for block in range(1, len(candidates)):
        if len(active_idx) > k:
            current_top_idx = active_idx[np.argpartition(partial_scores, -k)[-k:]]
            threshold = max(
                threshold,
                min(
                    np.tensordot(query, candidates[..., current_top_idx], 2).min(),
                    _INT64_INFO.max,
                ),
            )
            keep_idx = np.flatnonzero(
                threshold - partial_scores
                <= query_norms[block] * candidate_norms[block, active_idx]
            )
            active_idx = active_idx[keep_idx]
            partial_scores = partial_scores[keep_idx]
        partial_scores = partial_scores + query[block] @ candidates[block].take(
            active_idx, axis=1
        )
    scores = np.clip(partial_scores, _INT64_INFO.min, _INT64_INFO.max)
    top_idx = np.argsort(-scores, kind="stable")[:k]
    return active_idx[top_idx], scores[top_idx]
