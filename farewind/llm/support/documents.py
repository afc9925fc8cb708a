"""Helpers for reading corpus tables and joining operator findings back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

# Ids may be null or duplicated, so the join key combines the id with a hash of the text.
DOC_KEY = ["doc_id", "text_hash"]
# At this load factor, the bit filter still rules out three quarters of the non-matching documents.
_MAX_KEYS_PER_WORD = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text``."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to findings on ``DOC_KEY``.

    Document columns are nested in a ``document`` struct to avoid name collisions with the findings columns.
    """
    doc_id, text_hash = _key_columns()
    packed_df = docs.select(
        struct("*").alias("document"),
        doc_id.alias("own_id"),
        text_hash.alias("own_hash"),
    )
    join_condition = col("own_id").eqNullSafe(col("doc_id")) & (
        col("own_hash") == col("text_hash")
    )
    return packed_df.join(findings, join_condition, how).drop(
        "own_id", "own_hash", *DOC_KEY
    )


def join_texts_to_findings(
    docs: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the output of :func:`select_texts` to the findings and return the columns of both."""
    return (
        join_findings(select_texts(docs), findings, how)
        .select("document.*", "*")
        .drop("document")
    )


def anti_join_findings(
    docs: DataFrame, findings: DataFrame, filter_words: int = 1 << 18
) -> DataFrame:
    """Return the documents with no match in ``findings``, which is scanned several times.

    A broadcast bit filter of at most ``filter_words`` longs rules out most documents map-side, so only possible matches
    are shuffled for the exact join. If there are too many findings for the filter to help, all documents are joined.
    """
    keys_df = findings.select(*DOC_KEY)

    def exact_anti_join(df: DataFrame) -> DataFrame:
        return join_findings(df, keys_df, "left_anti").select("document.*")

    def get_bit_position(*key_cols: Column | str) -> tuple[Column, Column]:
        key_hash = xxhash64(*key_cols)
        return pmod(key_hash, filter_words).alias("word"), shiftrightunsigned(
            key_hash, 58
        ).cast("int").alias("bit")

    if keys_df.count() > _MAX_KEYS_PER_WORD * filter_words:
        return exact_anti_join(docs)
    bitmap_df = (
        keys_df.select(*get_bit_position(*DOC_KEY))
        .groupBy("word")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )
    packed_df = docs.select(
        struct("*").alias("document"), *get_bit_position(*_key_columns())
    )
    joined_df = packed_df.join(broadcast(bitmap_df), "word", "left")
    may_match = getbit("bits", "bit").eqNullSafe(1)
    unmatched_df, candidates_df = (
        joined_df.filter(condition).select("document.*")
        for condition in (~may_match, may_match)
    )
    return unmatched_df.union(exact_anti_join(candidates_df))


def merge_spans(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array.

    Intervals are deduplicated first so that a heavily duplicated row does not skew its document's partition.
    """
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    merged_df = (
        spans.select(*key_cols, "start", "end")
        .distinct()
        .withColumn("opening", merged_start)
        .withColumn(
            "opening",
            F.max("opening").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*key_cols, col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )
    return merged_df.groupBy(*key_cols).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), xxhash64(text_or_empty()).alias(
        "text_hash"
    )
