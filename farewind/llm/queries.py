"""Corpus operators configured with production parameters, each taking a SparkSession and a data directory.

Where an operator returns text or long arrays, the query returns a digest instead so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from farewind.execution import new_scratch_path
from farewind.llm.contamination import find_contamination
from farewind.llm.credentials import HIGH_CONFIDENCE_KINDS, scan_credentials
from farewind.llm.near_duplicates import group_near_duplicates
from farewind.llm.piece_codec import encode_pieces
from farewind.llm.quality import resample_by_importance
from farewind.llm.repeated_spans import remove_repeated_spans
from farewind.llm.sharding import assign_shards
from farewind.llm.support.documents import read_table, select_texts
from farewind.llm.token_counts import count_tokens
from farewind.llm.token_files import read_token_files, write_token_files
from farewind.llm.top_k import quantise, top_inner_products

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the model's context length."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), PIECE_MODEL_FILE)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the high-quality documents, and whether it was sampled."""
    sample_df = resample_by_importance(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return sample_df.select(
        "doc_id", "log_weight", "rank", col("selected").alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    groups_df = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )
    return groups_df.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode_pieces(read_table(spark, data_dir, "documents"), PIECE_MODEL_FILE)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, with vectors quantised to steps of 1/256."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids, then read the files back to report each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, BYTE_TOKENIZER_FILE, end_id=2
    )
    tokens_df = read_token_files(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words and return word counts and a digest of the remaining text."""
    cleaned_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts in the same shard."""
    sizes_df = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("group"),
    )
    sharded_df = assign_shards(
        sizes_df, col("size"), col("group"), col("doc_id"), shards=16
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's high-confidence findings.

    The ``spans`` column lists all findings, including linked low-confidence ones.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scan_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    docs_df = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    contamination_df = find_contamination(docs_df, benchmark_df, window=10)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
