"""Read the files in ``<csv_dir>/kind=<kind>/load_date=<date>/`` as numbered lines."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    unix_micros,
    xxhash64,
)

from farewind.operators.joins import lookup_join

# File metadata used for change detection. A file is not read again while these values are unchanged.
FILE_LISTING_KEY = ("file_path", "file_size", "modified_micros")


def list_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """List each input file's ``FILE_LISTING_KEY`` columns and the ``path`` to read it from, without opening it."""
    return _select_with_file_metadata(
        spark.read.format("binaryFile").load(csv_dir), "path"
    )


def read_csv_files(
    spark: SparkSession, csv_dir: str, paths: Sequence[str]
) -> DataFrame:
    """Read the files at ``paths`` as lines, each with its file metadata and scan order.

    Only LF and CRLF are treated as line terminators.
    """
    reader = spark.read.schema("value string, kind string, load_date date").option(
        "basePath", csv_dir
    )
    raw_lines = reader.text(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths], lineSep="\n"
    )
    return _select_with_file_metadata(
        raw_lines,
        "kind",
        "load_date",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("scan_order"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` to the materialized output of :func:`read_csv_files`.

    A large file is scanned in blocks by many tasks. Only the blocks are sorted, not the lines: each line number is
    the block's offset plus the line's position within the block.
    """
    block_key = ["file_path", "file_block_start"]
    blocks = lines.groupBy(*block_key).agg(
        count("*").alias("lines"), F.min("scan_order").alias("first_scanned")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = blocks.select(
        *block_key,
        (running_total - col("lines") - col("first_scanned") + 1).alias("shift")
    )
    numbered = lookup_join(lines, offsets, block_key).withColumn(
        "line_no", expr("int(scan_order + shift)")
    )
    return numbered.drop("shift", "scan_order", "file_block_start")


def compute_file_hashes(lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per file with the given ``columns``, its line count (``lines``) and its hash (``content``)."""
    return lines.groupBy(*FILE_LISTING_KEY, *columns).agg(
        count("*").alias("lines"), bit_xor(xxhash64("line_no", "line")).alias("content")
    )


def _select_with_file_metadata(df: DataFrame, *columns) -> DataFrame:
    modified_micros = unix_micros("_metadata.file_modification_time").alias(
        "modified_micros"
    )
    return df.select(
        "_metadata.file_path", "_metadata.file_size", modified_micros, *columns
    )
