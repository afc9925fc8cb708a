"""Every operator returns the same result when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from farewind.execution import new_temp_path
from farewind.llm.contamination import find_contamination
from farewind.llm.credentials import scan_credentials
from farewind.llm.near_duplicates import group_near_duplicates
from farewind.llm.piece_codec import encode_pieces
from farewind.llm.quality import resample_by_importance
from farewind.llm.queries import BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE
from farewind.llm.repeated_spans import remove_repeated_spans
from farewind.llm.sharding import assign_shards
from farewind.llm.support.documents import read_table, select_texts
from farewind.llm.token_counts import count_tokens
from farewind.llm.token_files import read_token_files, write_token_files
from farewind.llm.top_k import quantise, top_inner_products
from tests.support import assert_rows_equal, collect_sorted_rows


def run_similarity_search(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors, vectors, k=3)


def round_trip_token_files(docs: DataFrame) -> DataFrame:
    path = new_temp_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, BYTE_TOKENIZER_FILE, end_id=2)
    return read_token_files(docs.sparkSession, path, as_bytes=True)


def shard_documents(docs: DataFrame) -> DataFrame:
    return assign_shards(
        select_texts(docs),
        octet_length("text"),
        col("text_hash"),
        col("doc_id"),
        shards=4,
    )


OPERATORS = {
    "token_counts": lambda read: count_tokens(read("documents"), PIECE_MODEL_FILE),
    "quality": lambda read: resample_by_importance(read("documents"), read("labels")),
    "near_duplicates": lambda read: group_near_duplicates(read("documents")),
    "pieces": lambda read: encode_pieces(read("documents"), PIECE_MODEL_FILE),
    "top_k": lambda read: run_similarity_search(read("embeddings")),
    "token_files": lambda read: round_trip_token_files(read("documents")),
    "repeated_spans": lambda read: remove_repeated_spans(read("documents")),
    "shards": lambda read: shard_documents(read("documents")),
    "credentials": lambda read: scan_credentials(read("documents")),
    "contamination": lambda read: find_contamination(
        read("documents"), read("benchmark")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_when_every_read_task_is_retried(
    spark, awkward_corpus, tmp_path, name
):
    def fail_first_attempt(batches):
        yield from batches
        if (task := TaskContext.get()).attemptNumber() == 0:
            (tmp_path / str(task.taskAttemptId())).touch()
            raise OSError("this failure is made up for the test")

    def read_input(table: str) -> DataFrame:
        return read_table(spark, awkward_corpus, table).drop("a.b")

    def read_input_with_failures(table: str) -> DataFrame:
        df = read_input(table)
        return df.mapInArrow(fail_first_attempt, df.schema)

    assert_rows_equal(
        OPERATORS[name](read_input_with_failures),
        collect_sorted_rows(OPERATORS[name](read_input)),
    )
    assert any(tmp_path.iterdir())
