"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the other input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from farewind.llm.contamination import drop_contaminated
from farewind.llm.credentials import redact_credentials
from farewind.llm.near_duplicates import drop_near_duplicates
from farewind.llm.piece_codec import encode_pieces
from farewind.llm.quality import filter_by_importance
from farewind.llm.queries import PIECE_MODEL_FILE
from farewind.llm.support.documents import read_table
from farewind.llm.support.staging import store_result, workspace


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling towards highly rated ones. Documents without words are dropped."""
    return filter_by_importance(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and update ``n_chars`` for the modified texts."""
    return redact_credentials(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids."""
    return encode_pieces(docs, PIECE_MODEL_FILE)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with workspace(spark) as materialize:
        for stage_fn in cleaning_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return store_result(final_stage(spark, docs, sf_dir))
