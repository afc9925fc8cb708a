"""Cluster near-duplicate documents using LSH over SetSketch registers, a likelihood filter and exact Jaccard checks.

Exact duplicates are collapsed into one node first. Nodes that share an LSH bucket (the values of one band) are never
expanded into pairs. They are packed into bounded-size blocks, and each task compares two blocks and returns only a
spanning forest:

1. Compare every node with its pivot, the most central node in its buckets. This connects even a very large cluster
   of near duplicates in linear time.
2. In each bucket that still spans several components, compare the nodes outside the largest one with all the others.

Any two nodes in a bucket are therefore either compared or already connected, regardless of the bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from farewind.llm import set_sketch
from farewind.llm.set_sketch import REGISTER_DTYPE, NUM_REGISTERS, JointLikelihood
from farewind.llm.support.arrays import (
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from farewind.llm.support.components import find_component_roots
from farewind.llm.support.documents import (
    DOC_KEY,
    select_texts,
    join_texts_to_findings,
    join_findings,
    anti_join_findings,
)
from farewind.llm.support.running import add_running_totals
from farewind.llm.support.staging import StageFn, store_result, workspace
from farewind.llm.support.tasks import Batches, Columns, map_batches
from farewind.llm.support.words import Words
from farewind.operators.joins import lookup_join

# Fixed overhead added to each node's text size, which caps the number of nodes per block.
_NODE_BYTES = 2048


@dataclass(frozen=True)
class _SimilarityCriteria:
    """Shingle size and Jaccard threshold for a match, and the allowed false-negative rate of the sketches."""

    shingle_words: int
    similarity: float
    miss_rate: float

    @property
    def band_width(self) -> int:
        return set_sketch.band_width(self.similarity, self.miss_rate)

    @property
    def bands(self) -> int:
        return NUM_REGISTERS // self.band_width


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first`` for each document.

    Shingles are the distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter text is one shingle.
    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``. There are no false
    positives. LSH banding and the likelihood filter each miss a pair right at the threshold with probability
    ``miss_rate``, and more similar pairs far less often.

    ``component_id`` is the smallest id in the connected component, or null if all of its ids are null. ``is_first``
    marks exactly one row per component, which has that id. A document without words matches nothing.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    criteria = _SimilarityCriteria(shingle_words, similarity, miss_rate)
    with workspace(docs.sparkSession) as stage:
        sketches = stage(
            _compute_sketches(docs, shingle_words).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        representative = min_by(
            struct(col("row").alias("node"), *DOC_KEY, "registers"), "row"
        ).alias("copy")
        nodes = stage(
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(representative)
            .select("digest", "copy.*")
        )
        node_groups = _cluster_nodes(docs, nodes, criteria, block_bytes, stage)

        digest_groups = nodes.join(node_groups, "node", "left").select(
            "digest", coalesce("group", "node").alias("group")
        )
        doc_groups = lookup_join(
            sketches.drop("registers"), digest_groups, ["digest"], "left"
        )
        doc_groups = stage(
            doc_groups.select(
                *DOC_KEY, "n_shingles", "row", coalesce("group", "row").alias("group")
            )
        )
        first_doc = F.min(struct(col("doc_id").isNull(), *DOC_KEY, "row")).alias(
            "first"
        )
        with_first = lookup_join(
            doc_groups, doc_groups.groupBy("group").agg(first_doc), ["group"]
        )
        is_first = (col("row") == col("first.row")).alias("is_first")
        return store_result(
            with_first.select(
                *DOC_KEY,
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                is_first,
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first document of each :func:`group_near_duplicates` component, deduplicated by id and text.

    Only the keys of duplicates are joined to the documents, and only rows with a repeated key are aggregated with
    their text.
    """
    by_key = group_near_duplicates(docs, **options).groupBy(*DOC_KEY)
    key_counts = by_key.agg(
        bool_or("is_first").alias("is_kept"), count("*").alias("copies")
    )
    duplicate_keys = store_result(key_counts.where("NOT is_kept OR copies > 1"))
    repeated_docs = join_findings(
        docs,
        store_result(duplicate_keys.where("is_kept").select(*DOC_KEY)),
        "left_semi",
    )
    keyed_docs = repeated_docs.select(
        "document", "document.doc_id", xxhash64("document.text").alias("text_hash")
    )
    return anti_join_findings(docs, duplicate_keys).union(
        keyed_docs.dropDuplicates(DOC_KEY).select("document.*")
    )


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sizes, shingle_ids, hashes = Words.split(
                batch["text"], lower=True
            ).shingle_sets(shingle_words)
            registers = [
                row.tobytes()
                for row in set_sketch.compute_set_sketches(hashes[shingle_ids], sizes)
            ]
            yield {
                **{name: batch[name] for name in (*DOC_KEY, "digest")},
                "n_shingles": sizes,
                "registers": registers,
            }

    texts = select_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    schema = (
        "doc_id long, text_hash long, digest binary, n_shingles long, registers binary"
    )
    return map_batches(texts, sketch_batches, schema)


def _cluster_nodes(
    docs: DataFrame,
    nodes: DataFrame,
    criteria: _SimilarityCriteria,
    block_bytes: int,
    stage: StageFn,
) -> DataFrame:
    """Return the connected component (``group``) of every ``node`` that shares a bucket with another node."""
    members = stage(_build_lsh_buckets(nodes, criteria))
    candidates = (
        join_texts_to_findings(
            docs, nodes.drop("digest").join(_select_pivots(members), "node")
        )
        .drop(*DOC_KEY)
        .dropDuplicates(["node"])
    )
    node_data = stage(
        candidates.withColumn("bytes", octet_length("text") + _NODE_BYTES)
    )
    node_sizes = node_data.select("node", "pivot", "bytes")

    # First pass: compare each block with itself and its pivots. Nodes with the same label are known to be connected.
    initial_blocks = _assign_blocks(node_sizes, ["pivot"], block_bytes, stage)
    block_nodes = initial_blocks.select(
        "block", explode(array("node", "pivot")).alias("node")
    ).distinct()
    block_nodes = block_nodes.withColumns(
        {"low": col("block"), "high": col("block"), "label": col("node")}
    )
    first_pass_edges = stage(_compare_block_pairs(block_nodes, node_data, criteria))
    labels = first_pass_edges.groupBy(col("label").alias("node")).agg(
        F.min("root").alias("label")
    )

    # Second pass: co-locate nodes that are not connected to their pivot, so that few blocks need to be shuffled.
    unresolved = stage(_find_unresolved_members(members.join(labels, "node")))
    labelled_nodes = stage(
        node_sizes.join(unresolved.select("node", "label").distinct(), "node")
    )
    order = ["pivot", col("label") != col("pivot"), "label"]
    reassigned_blocks = stage(
        _assign_blocks(labelled_nodes, order, block_bytes, stage).select(
            "node", "label", "block"
        )
    )
    block_pairs = _build_block_pairs(
        unresolved.drop("label").join(reassigned_blocks, "node")
    )
    second_pass_edges = stage(
        _compare_block_pairs(
            block_pairs.join(reassigned_blocks, "node"), node_data, criteria
        )
    )

    # A pivot can appear in several blocks, so it connects the labels it was assigned in each of them.
    pivot_edges = (
        first_pass_edges.toDF("node", "root")
        .join(labels, "node")
        .select("label", "root")
    )
    roots = find_component_roots(second_pass_edges.union(pivot_edges), stage).toDF(
        "label", "root"
    )
    return lookup_join(labels, roots, ["label"], "left").select(
        "node", coalesce("root", "label").alias("group")
    )


def _build_lsh_buckets(nodes: DataFrame, criteria: _SimilarityCriteria) -> DataFrame:
    """Return each ``node`` of each non-singleton ``bucket``, with the total size of its buckets as ``centrality``."""
    band_bytes = criteria.band_width * REGISTER_DTYPE.itemsize
    band_starts = explode(
        sequence(lit(1), lit(criteria.bands * band_bytes), lit(band_bytes))
    ).alias("start")
    bucket = xxhash64("start", substring("registers", "start", lit(band_bytes))).alias(
        "bucket"
    )
    node_buckets = nodes.select("node", "registers", band_starts).select("node", bucket)
    collisions = lookup_join(
        node_buckets,
        node_buckets.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
    )
    return collisions.select(
        "bucket",
        "node",
        F.sum("count").over(Window.partitionBy("node")).alias("centrality"),
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``centrality`` and its ``pivot``, the most central node in any of its buckets."""
    bucket_centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    by_node = lookup_join(members, bucket_centres, ["bucket"]).groupBy("node")
    return by_node.agg(
        F.max("centre")["node"].alias("pivot"), F.max("centrality").alias("centrality")
    )


def _assign_blocks(
    nodes: DataFrame, order: list, block_bytes: int, stage: StageFn
) -> DataFrame:
    with_offsets = add_running_totals(
        nodes, [*order, "node"], {"end": col("bytes")}, stage
    )
    return with_offsets.withColumn("block", expr(f"(`end` - bytes) div {block_bytes}"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets with several labels; ``stray`` flags those without the bucket's most common one."""
    most_common_label = F.max(struct("count", "label"))["label"].alias("common")
    bucket_stats = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(most_common_label, count("*").alias("labels"))
    )
    unresolved = lookup_join(members, bucket_stats.where("labels > 1"), ["bucket"])
    return unresolved.select(
        "bucket", "node", "label", (col("label") != col("common")).alias("stray")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Return one row per participating ``node`` for each pair of blocks (``low``, ``high``) that must be compared."""
    bucket_blocks = members.groupBy("bucket", "block").agg(
        collect_list("node").alias("nodes"),
        collect_list(when(col("stray"), col("node"))).alias("strays"),
    )
    probe_blocks = bucket_blocks.where(size("strays") > 0).select(
        "bucket", col("block").alias("origin"), "strays"
    )
    pair_key = least("origin", "block").alias("low"), greatest("origin", "block").alias(
        "high"
    )
    pair_nodes = array_distinct(flatten(collect_list(concat("strays", "nodes")))).alias(
        "nodes"
    )
    block_pairs = (
        probe_blocks.join(bucket_blocks.drop("strays"), "bucket")
        .groupBy(*pair_key)
        .agg(pair_nodes)
    )
    return block_pairs.select("low", "high", explode("nodes").alias("node"))


def _compare_block_pairs(
    pair_nodes: DataFrame, node_data: DataFrame, criteria: _SimilarityCriteria
) -> DataFrame:
    """Return each ``label`` in each block pair, with the ``root`` label of its component within that pair."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            block_pair.sort_by([("centrality", "descending"), ("node", "descending")]),
            criteria,
        )

    enriched_nodes = pair_nodes.join(
        node_data.select("node", "centrality", "registers", "text"), "node"
    )
    return enriched_nodes.groupBy("low", "high").applyInArrow(
        compare_blocks, "label long, root long"
    )


def _build_spanning_forest(
    block_pair: pa.Table, criteria: _SimilarityCriteria
) -> pa.Table:
    """Connect matching nodes of the low and high blocks, skipping pairs that are already connected."""
    registers = (
        to_byte_buffer(block_pair["registers"].combine_chunks())[0]
        .view(REGISTER_DTYPE)
        .reshape(-1, NUM_REGISTERS)
    )
    bands = registers[:, : criteria.bands * criteria.band_width].reshape(
        -1, criteria.bands, criteria.band_width
    )
    buckets = bands @ mix64(np.arange(1, criteria.band_width + 1, dtype=np.uint64))
    sizes, shingle_ids, hashes = Words.split(
        block_pair["text"].combine_chunks(), lower=True
    ).shingle_sets(criteria.shingle_words)
    offsets = lengths_to_offsets(sizes)
    shingle_mask = np.zeros(len(hashes), bool)
    numerator, denominator = (
        Fraction(criteria.similarity).limit_denominator(10**6).as_integer_ratio()
    )

    components, labels = pd.factorize(block_pair["label"].to_numpy())
    blocks = block_pair["block"].to_numpy()
    is_pending = blocks == block_pair["high"][0].as_py()
    for node in np.flatnonzero(blocks == block_pair["low"][0].as_py()):
        is_pending[node] = False
        candidates = np.flatnonzero(is_pending & (components != components[node]))
        candidates = candidates[(buckets[candidates] == buckets[node]).any(axis=1)]
        if len(candidates):
            likelihood = JointLikelihood(
                registers[node], sizes[node], registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                likelihood.could_reach(criteria.similarity, criteria.miss_rate)
            ]
        if len(candidates):
            node_shingles = shingle_ids[offsets[node] : offsets[node + 1]]
            shingle_mask[node_shingles] = True
            is_shared = shingle_mask[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            shingle_mask[node_shingles] = False
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                denominator * intersection
                >= numerator * (sizes[node] + sizes[candidates] - intersection)
            ]
            to_merge = np.append(components[matches], components[node])
            components[np.isin(components, to_merge)] = to_merge.min()
    return (
        pa.table({"label": block_pair["label"], "root": labels[components]})
        .group_by(["label", "root"])
        .aggregate([])
    )
