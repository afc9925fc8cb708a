"""Tests for the utilities shared by the corpus operators."""

import random
from itertools import accumulate, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from farewind import files
from farewind.llm.support.components import find_component_roots
from farewind.llm.support.running import range_partition, add_running_totals
from farewind.llm.support.staging import workspace
from farewind.llm.support.words import Words
from tests import support

TEXTS = st.lists(
    st.sampled_from(["a", "B", "É", "\x00", "longer-than-8", " ", "\n", "\x0b"]),
    max_size=30,
).map("".join)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=5), st.integers(1, 7))
def test_ngram_hashes_and_ids_match_only_for_equal_ngrams(texts, size):
    words = Words.split(pa.array(["skipped", *texts])[1:], lower=True)
    tokenized = [text.encode().lower().split() for text in texts]
    ngrams_per_doc = [
        [
            b" ".join(tokens[i : i + size]).decode()
            for i in range(len(tokens) - size + 1)
        ]
        for tokens in tokenized
    ]
    starts = words.gram_starts(size)
    all_ngrams = sum(ngrams_per_doc, [])
    hashes = words.gram_hashes(size)[starts].tolist()
    assert words.phrases(starts, starts + size).to_pylist() == all_ngrams
    assert len(set(hashes)) == len(set(all_ngrams)) == len(set(zip(hashes, all_ngrams)))
    assert words.shingle_sets(size)[0].tolist() == [
        len(set(ngrams)) or int(bool(tokens))
        for ngrams, tokens in zip(ngrams_per_doc, tokenized)
    ]


def test_running_totals_span_partitions_and_staging_tables_are_cleaned_up(spark):
    df = spark.range(500, numPartitions=5).select((col("id") * 37 % 500).alias("key"))
    with support.settings(spark, NO_COALESCE_CONF), workspace(spark) as stage:
        totals_df = stage(add_running_totals(df, ["key"], {"total": col("key")}, stage))
        support.assert_rows_equal(totals_df, enumerate(accumulate(range(500))))
        staged_files = totals_df.inputFiles()
    assert staged_files and not any(files.exists(spark, path) for path in staged_files)


def test_range_partition_avoids_skew_when_all_keys_are_equal(spark):
    with support.settings(spark, NO_COALESCE_CONF):
        partitioned_df = range_partition(
            spark.range(800, numPartitions=8).select((col("id") * 0).alias("key")),
            ["key"],
        )
        assert (
            max(
                count
                for _, count in partitioned_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            <= 300
        )


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = spark.createDataFrame(
        [
            *pairwise(path),
            *((150, leaf) for leaf in range(100, 200)),
            (7, 7),
            (300, 300),
        ]
    )
    with workspace(spark) as stage:
        expected = [(node, 0) for node in range(1, 60)] + [
            (node, 100) for node in range(101, 200)
        ]
        support.assert_rows_equal(find_component_roots(edges, stage), expected)
