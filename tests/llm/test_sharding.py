"""Shards are contiguous, never split a group, and minimize the maximum shard size."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from farewind.llm import queries, sharding
from farewind.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import read_table_rows
from tests.support import assert_rows_equal, sort_rows


def compute_min_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Compute the smallest achievable maximum shard size by dynamic programming over all split points."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(
                    best[: end + 1], prefix_sums[end] - prefix_sums[: end + 1]
                ).min()
                for end in range(len(prefix_sums))
            ]
        )
    return best[-1]


def test_assigns_consecutive_slots_and_colocates_duplicates(spark, corpus):
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text")
    ]
    assignments = queries.balanced_shards(spark, corpus).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert sort_rows((*row[:4], row.grown_shard) for row in assignments) == sort_rows(
        expected
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in texts}
    )
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        0 <= shard < 16 and sorted(slots) == list(range(len(slots)))
        for shard, slots in slots_by_shard.items()
    )


@pytest.mark.parametrize(
    ("largest", "hot_rows", "shards"), [(10**6, 0, 16), (40, 0, 7), (1000, 700, 5)]
)
def test_minimizes_max_shard_size_with_coarse_histogram(
    spark, monkeypatch, largest, hot_rows, shards
):
    monkeypatch.setattr(sharding, "_FIRST_CELL_BITS", 3)
    monkeypatch.setattr(sharding, "_NEIGHBOUR_CELLS", 1)
    rng = random.Random(largest)
    rows = [
        (group, rng.randint(1, largest)) for group in [*range(1400), *[333] * hot_rows]
    ]
    df = spark.createDataFrame(rows, "key long, bytes long")
    assignments = assign_shards(
        df, col("bytes"), col("key"), col("bytes"), shards
    ).collect()
    group_sizes, shard_sizes = Counter(), Counter()
    for row in assignments:
        group_sizes[row.key] += row.bytes
        shard_sizes[row.shard] += row.bytes
    assert [
        row[:2] for row in sorted(assignments, key=lambda row: (row.shard, row.slot))
    ] == sorted(rows)
    assert len({(row.key, row.shard) for row in assignments}) == 1400
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) == compute_min_max_shard_size(
        [group_sizes[key] for key in range(1400)], shards
    )


def test_handles_nulls_and_column_name_collisions_and_writes_in_slot_order(
    spark, tmp_path
):
    rows = [(None, None, "x", "old"), ("a", 5, "z", "old"), ("a", 0, "y", "old")]
    df = spark.createDataFrame(rows, "group string, size int, end string, shard string")
    sharded_df = assign_shards(df, col("size"), col("group"), col("end"), shards=4)
    assert_rows_equal(
        sharded_df, [(None, None, "x", 0, 0), ("a", 0, "y", 1, 0), ("a", 5, "z", 1, 1)]
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert pq.read_table(tmp_path / "shards" / "shard=1")["end"].to_pylist() == [
        "y",
        "z",
    ]
