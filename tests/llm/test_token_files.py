"""Token IDs read from packed files exactly match the output of the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farewind.llm import queries
from farewind.llm.patched_blocks import VALUES_PER_BLOCK, pack, unpack
from farewind.llm.support.vocabulary import read_tokenizer
from farewind.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
)

PIECES = [
    "a",
    "Word",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "é",
    "漢",
    "'s",
    "'",
    ",",
    ".",
    "7",
]
TEXTS = st.lists(
    st.sampled_from([*PIECES, "<|endoftext|>"]) | st.text(max_size=2), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_tokenizer(queries.BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer(queries.BYTE_TOKENIZER_FILE))


def test_token_files_contain_all_documents_in_id_order(spark, corpus, library):
    expected = []
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        ids = np.array(
            [*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, len(ids), zlib.crc32(ids)))
    actual = sorted(
        queries.packed_tokens(spark, corpus).collect(), key=lambda row: row.start
    )
    assert support.sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == support.sort_rows(expected)
    assert actual == sorted(
        actual, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    )[:-1].tolist()


def test_reads_document_range_across_part_files(spark, tmp_path, library):
    texts = [generate_text(seed, 30_000 if seed % 9 == 0 else 50) for seed in range(40)]
    path = str(tmp_path / "tokens")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents(spark, texts),
            path,
            queries.BYTE_TOKENIZER_FILE,
            end_id=50256,
        )
    ids = [
        [*encoding.ids, 50256]
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    expected = [
        (doc_id, sum(map(len, ids[:doc_id])), len(ids[doc_id]), ids[doc_id])
        for doc_id in range(7, 34)
    ]
    assert len(pq.read_table(f"{path}/parts")) > 2
    support.assert_rows_equal(read_token_files(spark, path, between=(7, 33)), expected)


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert TextEncoder(tokenizer_json).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_packed_block_matches_documented_layout():
    values = np.array([1000, 1001] * 64)
    values[5] = 1000 + 0x20001
    packed, offsets = pack(values)
    assert (
        packed.tobytes()
        == (1000).to_bytes(4, "little")
        + bytes([1, 1, 3])
        + b"\xaa" * 16
        + b"\x05"
        + b"\x00\x00\x01"
    )
    assert offsets.tolist() == [0]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([0, 0.05, 0.5]),
    st.sampled_from([0, 50, 90, 100]),
)
def test_values_round_trip_and_blocks_decode_independently(
    size, bits, outlier_rate, percentile
):
    rng = np.random.default_rng(size)
    values = np.where(
        rng.random(size) < outlier_rate,
        rng.integers(0, 2**32, size),
        rng.integers(0, 2**bits, size),
    )
    packed, offsets = pack(values, percentile)
    assert unpack(packed, offsets)[:size].tolist() == values.tolist()
    last_block = values[(len(offsets) - 1) * VALUES_PER_BLOCK :]
    assert (
        unpack(packed, offsets[-1:])[: len(last_block)].tolist() == last_block.tolist()
    )
