"""Importance resampling selects unlabeled high-quality documents and samples in proportion to the weights."""

import math

import pytest
from pyspark.sql.functions import avg, col, lit

from farewind.llm import queries
from farewind.llm.quality import resample_by_importance
from farewind.llm.support.documents import read_table
from tests.llm.corpus import make_documents, read_table_rows
from tests.support import assert_rows_equal, sort_rows, collect_sorted_rows


def test_selection_agrees_with_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    resampled_df = resample_by_importance(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = resampled_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] >= 0.97 and selection_rates[0] <= 0.15


def test_ranks_every_row_once_and_rejects_blank_documents(spark, corpus):
    texts = read_table_rows(corpus, "documents", "doc_id", "text")
    ranked_rows = queries.quality_sample(spark, corpus).collect()
    expected = [(doc_id, not (text or "").encode().split()) for doc_id, text in texts]
    assert sort_rows(
        (row.doc_id, row.log_weight is None) for row in ranked_rows
    ) == sort_rows(expected)
    assert sorted(row.rank for row in ranked_rows) == list(range(1, len(texts) + 1))
    assert sorted(row.rank for row in ranked_rows if row.kept) == list(
        range(1, sum(row.kept for row in ranked_rows) + 1)
    )
    assert not any(row.kept for row in ranked_rows if row.log_weight is None)


def test_samples_k_documents_by_weight_regardless_of_partitioning(spark):
    docs = make_documents(spark, ["wanted", "other"] * 4000)
    labels = spark.range(0, 4000, 2).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    )
    resampled_df = resample_by_importance(docs, labels, k=600)
    # The target word counts are 2000 and 0, versus 1000 each expected from the corpus. Smoothing adds 512 to each.
    weights = dict(
        resampled_df.select(col("doc_id") % 2, "log_weight").distinct().collect()
    )
    assert weights == pytest.approx({0: math.log(2512 / 1512), 1: math.log(512 / 1512)})
    selected_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            resampled_df.filter("selected").select("doc_id")
        )
    ]
    assert len(selected_ids) == 600
    assert sum(doc_id % 2 == 0 for doc_id in selected_ids) / 600 == pytest.approx(
        2512 / 3024, abs=0.06
    )
    assert_rows_equal(
        resample_by_importance(docs.repartition(7), labels, k=600),
        collect_sorted_rows(resampled_df),
    )


def test_selects_all_non_blank_documents_without_labels(spark, empty_corpus):
    resampled_df = resample_by_importance(
        make_documents(spark, ["a b", "c", None]),
        read_table(spark, empty_corpus, "labels"),
    )
    assert_rows_equal(
        resampled_df.select("doc_id", "selected"), [(0, True), (1, True), (2, False)]
    )
