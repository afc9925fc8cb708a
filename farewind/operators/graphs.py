"""Iterative graph algorithms over an edge DataFrame with ``src`` and ``dst`` columns.

Each runs to convergence with no iteration limit. Lineage is truncated by checkpointing to the shared directory, so
losing an executor costs at most one step.
"""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from farewind import files
from farewind.execution import checkpoint, materialize, materialized, get_shared_dir
from farewind.operators.joins import lookup_join

# Broadcast frontiers of up to this many nodes to avoid shuffling the edges.
_MAX_BROADCAST_NODES = 200_000
_RANK_STEPS_PER_CHECKPOINT = 6


def find_min_labels(
    edges_df: DataFrame,
    source: str,
    initial_label: Column,
    next_label: Column,
    num_partitions: int = 1,
) -> DataFrame:
    """Return the minimum ``label`` over all paths from ``source`` to each reachable ``node``.

    ``initial_label`` is the source's label. ``next_label`` computes the label at an edge's destination from ``label``
    and the edge's columns, or null if the edge cannot be traversed. It must be monotonic: a smaller label must never
    produce a worse one. Only the frontier of nodes whose label just improved is expanded. Edges are hash-partitioned
    by ``src`` into ``num_partitions`` directories, so each iteration reads only the frontier's partitions.
    """
    spark = edges_df.sparkSession
    with files.temporary_folder(spark, get_shared_dir(spark)) as path:
        partitioned_df = edges_df.withColumn(
            "part", _hash_partition_id("src", num_partitions)
        )
        partitioned_df.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        return _relax_labels(
            spark.read.schema(partitioned_df.schema).parquet(path),
            source,
            initial_label,
            next_label,
            num_partitions,
        )


def _hash_partition_id(node_col: str, num_partitions: int) -> Column:
    return pmod(xxhash64(node_col), lit(num_partitions))


def _relax_labels(
    edges_df: DataFrame,
    source: str,
    initial_label: Column,
    next_label: Column,
    num_partitions: int,
) -> DataFrame:
    labels_df = edges_df.sparkSession.range(0, 1, numPartitions=1).select(
        lit(source).alias("node"),
        initial_label.alias("label"),
        lit(True).alias("improved"),
    )
    while True:
        frontier_df = labels_df.filter("improved").select(
            col("node").alias("src"), "label"
        )
        frontier_size, frontier_partitions = frontier_df.agg(
            F.count("*"), collect_set(_hash_partition_id("src", num_partitions))
        ).first()
        if not frontier_size:
            return labels_df.select("node", "label")
        if frontier_size <= _MAX_BROADCAST_NODES:
            frontier_df = broadcast(frontier_df)
        out_edges_df = edges_df.filter(col("part").isin(frontier_partitions)).join(
            frontier_df, "src"
        )
        candidates_df = out_edges_df.select(
            col("dst").alias("node"), next_label.alias("label")
        ).dropna()
        min_labels_df = (
            labels_df.select("node", "label", col("label").alias("known"))
            .unionByName(candidates_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("label").alias("label"),
                (~F.min("label").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        labels_df = checkpoint(min_labels_df)


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its undirected ``component``, identified by the smallest node, and that component's ``size``.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours. Reseeding the hash
    each time shrinks even a long chain by a constant fraction, so the number of iterations is logarithmic.
    """
    members_df = nodes_df.select("node", col("node").alias("group"))
    with ExitStack() as stack:
        links_df = stack.enter_context(materialized(_symmetrize_edges(edges_df)))
        for iteration in count():
            if links_df.isEmpty():
                break
            src, dst = (
                struct(xxhash64(lit(iteration), endpoint), col(endpoint).alias("node"))
                for endpoint in ("src", "dst")
            )
            min_neighbours_df = links_df.groupBy("src").agg(
                F.min(least(src, dst))["node"].alias("into")
            )
            merges_df = stack.enter_context(materialized(min_neighbours_df))
            members_df = _relabel_merged_nodes(members_df, "group", merges_df)
            links_df = _symmetrize_edges(
                _relabel_merged_nodes(
                    _relabel_merged_nodes(links_df, "src", merges_df), "dst", merges_df
                )
            )
            links_df = stack.enter_context(materialized(links_df))
        members_df = materialize(members_df)
    components_df = members_df.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members_df, components_df, ["group"]).drop("group")


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, weighted by edge ``weight``, and its ``inbound_weight``.

    Dangling nodes distribute their score uniformly, as teleportation does, so scores are proportional to the solution
    of ``mass = 1 + damping * received``. Only nodes with outgoing edges are iterated over. Once no mass increases by
    more than ``tolerance`` in an iteration, every score has a relative error of at most ``tolerance``.
    ``edges_df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_weights_df = edges_df.groupBy("src").agg(F.sum("weight").alias("sent"))
    transitions_df = lookup_join(edges_df, out_weights_df, ["src"]).withColumn(
        "share", damping * col("weight") / col("sent")
    )
    # Zero-weight self-loops keep every source node in each iteration's result and carry its previous mass forward.
    self_loops_df = out_weights_df.select(
        "src", col("src").alias("dst"), lit(0).alias("weight"), lit(0.0).alias("share")
    )
    links_df = transitions_df.drop("sent").unionByName(self_loops_df)
    non_dangling_links_df = materialize(
        lookup_join(links_df, out_weights_df.select(col("src").alias("dst")), ["dst"])
    )

    new_mass = (1 + F.sum(col("share") * col("mass"))).alias("mass")
    previous_mass = F.max(when(col("src") == col("dst"), col("mass"))).alias("former")
    masses_df = out_weights_df.select("src", lit(1.0).alias("mass"))
    has_converged = False
    while not has_converged:
        for _ in range(_RANK_STEPS_PER_CHECKPOINT):
            updated_df = (
                non_dangling_links_df.join(masses_df, "src")
                .groupBy("dst")
                .agg(new_mass, previous_mass)
            )
            masses_df = updated_df.withColumnRenamed("dst", "src")
        masses_df = checkpoint(masses_df)
        has_converged = masses_df.filter(
            col("mass") - col("former") > tolerance
        ).isEmpty()

    nodes_df = checkpoint(
        links_df.join(masses_df, "src")
        .groupBy("dst")
        .agg(new_mass, F.sum("weight").alias("inbound_weight"))
    )
    score = col("mass") / nodes_df.select(F.sum("mass")).scalar()
    return nodes_df.select(
        col("dst").alias("node"), score.alias("score"), "inbound_weight"
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return (
        edges_df.filter("src != dst")
        .select(inline(array(forward, backward)))
        .distinct()
    )


def _relabel_merged_nodes(
    df: DataFrame, node_col: str, merges_df: DataFrame
) -> DataFrame:
    joined_df = df.join(merges_df.withColumnRenamed("src", node_col), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("into", node_col)).drop("into")
