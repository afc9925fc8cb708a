"""Write a corpus as one ordered stream of token ids in patched frame-of-reference blocks, and read it back.

``<path>/segments`` stores the stream in ``doc_id`` order, one file per partition. Each segment holds whole documents:

    part, offset                 partition id, and the segment's token offset within that partition
    first_doc_id, last_doc_id    min/max statistics for data skipping
    doc_ids, doc_lengths         document ids and their token counts, which sum to n_tokens
    blocks, block_starts         the bytes described in :mod:`farewind.llm.patched_blocks`, and their index

``<path>/parts`` stores each partition's offset in the stream as ``part_start``. It is written last, so output without
it is incomplete. Both use uncompressed Parquet, which delegates retries and storage support to Spark's writers.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id
from tokenizers import Tokenizer

from farewind.llm.patched_blocks import VALUES_PER_BLOCK, pack, unpack
from farewind.llm.support.arrays import (
    to_byte_buffer,
    split_offsets_by_weight,
    flatten_lists,
    get_list_lengths,
    to_list_array,
    lengths_to_offsets,
)
from farewind.llm.support.documents import select_texts
from farewind.llm.support.running import range_partition, compute_partition_offsets
from farewind.llm.support.staging import releasing_shuffles
from farewind.llm.support.tasks import Batches, Columns, map_batches
from farewind.llm.support.vocabulary import WordCache, read_tokenizer
from farewind.llm.support.worker_memory import kept_while_used

_SEGMENT_SCHEMA = (
    "offset long, first_doc_id long, last_doc_id long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "block_starts array<long>, blocks binary"
)
_SEGMENT_TOKENS = 1 << 17
_BATCH_BYTES = 4 << 20
_MAX_BROADCAST_PARTS = 1_000_000
# Segments are large, so keep row groups small and have the writer check their size after every row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Byte classes that determine where a text can be split into words.
_UNSURE, _SPACE, _LINE_FEED, _VISIBLE, _LETTER, _STOP = range(6)
_PUNCTUATION = b",.;:!?"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    folder: str | None = None,
    percentile: int = 90,
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the stream to the new folder ``path``.

    No other special tokens are added, so a null or empty text encodes to just ``end_id``. Null document ids sort last,
    and duplicate ids are ordered by text hash. The texts are shuffled once, to range-partition them by id.
    """
    broadcast_definition = docs_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file, folder)
    )

    def pack_segments(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for batch in batches:
            encoded = _build_encoder(broadcast_definition.value).encode(batch["text"])
            lengths = get_list_lengths(encoded) + 1
            stream = np.insert(flatten_lists(encoded), np.cumsum(lengths - 1), end_id)
            doc_offsets = lengths_to_offsets(lengths)
            for start, end in pairwise(
                split_offsets_by_weight(lengths, _SEGMENT_TOKENS)
            ):
                token_ids = stream[doc_offsets[start] : doc_offsets[end]]
                doc_ids = batch["doc_id"][start:end]
                blocks, block_starts = pack(token_ids, percentile)
                yield {
                    "offset": [offset],
                    "first_doc_id": [pc.min(doc_ids).as_py()],
                    "last_doc_id": [pc.max(doc_ids).as_py()],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": [doc_ids.to_pylist()],
                    "doc_lengths": [lengths[start:end].tolist()],
                    "block_starts": [block_starts],
                    "blocks": [blocks.tobytes()],
                }
                offset += len(token_ids)

    sorted_df = range_partition(
        select_texts(docs_df), [asc_nulls_last("doc_id"), "text_hash"]
    ).drop("text_hash")
    segments_df = map_batches(
        sorted_df, pack_segments, _SEGMENT_SCHEMA, batch_bytes=_BATCH_BYTES
    )
    with releasing_shuffles(docs_df.sparkSession):
        segments_df.withColumn("part", spark_partition_id()).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(f"{path}/segments")
    written_df = docs_df.sparkSession.read.parquet(f"{path}/segments")
    compute_partition_offsets(
        written_df, "part", {"part_start": col("n_tokens")}
    ).write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return one row per document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and token ``ids``.

    ``between`` filters to an inclusive ``doc_id`` range, and only blocks that overlap the range are decoded.
    ``as_bytes`` returns the token ids as one binary value of little-endian uint32s instead of an array.
    """

    def unpack_segments(batches: Batches) -> Iterator[Columns]:
        for segment in chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            doc_ids = segment["doc_ids"].values
            doc_offsets = lengths_to_offsets(segment["doc_lengths"].values.to_numpy())
            if between:
                start = pc.less(doc_ids, between[0]).true_count
                end = pc.less_equal(doc_ids, between[1]).true_count
                if start >= end:
                    continue
                doc_ids = doc_ids[start:end]
                doc_offsets = doc_offsets[start : end + 1]
            block_range = slice(
                doc_offsets[0] // VALUES_PER_BLOCK,
                (doc_offsets[-1] - 1) // VALUES_PER_BLOCK + 1,
            )
            blocks = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
            token_ids = unpack(
                blocks, segment["block_starts"].values.to_numpy()[block_range]
            )
            offsets = doc_offsets - block_range.start * VALUES_PER_BLOCK
            yield {
                "doc_id": doc_ids,
                "start": segment["part_start"].as_py()
                + segment["offset"].as_py()
                + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": (
                    _to_little_endian_bytes(token_ids, offsets)
                    if as_bytes
                    else to_list_array(token_ids.view(np.int32), offsets)
                ),
            }

    segments_df = spark.read.parquet(f"{path}/segments")
    if between:
        segments_df = segments_df.filter(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    parts_df = spark.read.parquet(f"{path}/parts")
    joined_df = segments_df.join(
        parts_df.hint(
            "broadcast" if parts_df.count() <= _MAX_BROADCAST_PARTS else "merge"
        ),
        "part",
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(joined_df, unpack_segments, schema, sized_by="blocks")


class TextEncoder:
    """A ``tokenizers`` wrapper that caches encodings per word when doing so produces identical token ids.

    This holds for plain byte-level BPE, whose pre-tokenizer always splits before the last space or line feed preceding
    a visible character, after such a line feed, and between a letter and punctuation. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            WordCache(self._encode_each)
            if _is_plain_byte_level(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if self._words is None:
            return self._encode_each(texts)
        content, offsets = to_byte_buffer(texts)
        classes = np.frombuffer(content.tobytes().translate(_BYTE_CLASSES), np.uint8)
        prev_classes = np.roll(classes, 1)
        next_classes = np.roll(classes, -1)
        next_classes[offsets[offsets > 0] - 1] = _UNSURE
        is_last_whitespace = ((classes == _SPACE) | (classes == _LINE_FEED)) & (
            next_classes >= _VISIBLE
        )
        is_line_start = (prev_classes == _LINE_FEED) & (classes >= _VISIBLE)
        return self._words.encode(
            content,
            offsets,
            is_last_whitespace
            | is_line_start
            | (prev_classes == _LETTER) & (classes == _STOP),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _classify_byte(byte: int) -> int:
    if byte in _PUNCTUATION:
        return _STOP
    if bytes([byte]).isalpha():
        return _LETTER
    if 0x20 < byte < 0x7F or (byte >= 0xC0 and byte not in _UNICODE_SPACE_LEAD_BYTES):
        return _VISIBLE
    return {ord(" "): _SPACE, ord("\n"): _LINE_FEED}.get(byte, _UNSURE)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    may_cross_boundary = is_context_sensitive or any(
        set(token["content"].encode()) & {*b" \n", *_PUNCTUATION}
        for token in added_tokens
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
        or may_cross_boundary
    )


@kept_while_used
def _build_encoder(definition: bytes) -> TextEncoder:
    return TextEncoder(definition)


def _to_little_endian_bytes(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
