"""Test the counting and encoding transducers against the sentencepiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farewind.llm import piece_codec, queries, token_counts
from farewind.llm.piece_codec import PieceTransducer, decode_pieces
from farewind.llm.piece_model import PieceModel, compile_model
from farewind.llm.support import vocabulary
from farewind.llm.token_counts import CountingTransducer
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_table_rows
from tests.support import assert_rows_equal, get_physical_plan

TEXTS = [text for text in EDGE_CASE_TEXTS if text is not None]
FRAGMENTS = (
    st.sampled_from(
        ["a", "aa", "the", "ing", " ", " " * 15, "▁", "\n", "-" * 70, "é", "🙂", "ст"]
    )
    | st.text()
)
BATCHES = st.lists(
    st.lists(FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=5
)

# Appending these protobuf fields to a model file overrides its settings.
AS_UNIGRAM = b"\x12\x02\x18\x01"
NO_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
SQUEEZED_SPACES = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file():
    return vocabulary.read_tokenizer(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def counter(model_file):
    return CountingTransducer(compile_model(model_file))


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceTransducer(compile_model(model_file))


def test_token_counts_match_sentencepiece_without_shuffle(spark, corpus, sentencepiece):
    texts = [
        (doc_id, text or "")
        for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text")
    ]
    expected_counts = [
        (doc_id, len(text.encode()), len(sentencepiece.encode(text)))
        for doc_id, text in texts
    ]
    counts_df = queries.token_counts(spark, corpus)
    assert_rows_equal(counts_df, [(*row, row[2] > 4096) for row in expected_counts])
    assert "Exchange" not in get_physical_plan(counts_df)


def test_encodings_match_sentencepiece_and_round_trip(spark, corpus, sentencepiece):
    expected = []
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        ids = sentencepiece.encode(text or "")
        expected.append((doc_id, ids, len(ids), "▁" not in (text or "")))
    assert_rows_equal(queries.piece_encodings(spark, corpus), expected)


@settings(deadline=None, max_examples=150, database=None)
@given(BATCHES)
def test_ids_and_counts_match_sentencepiece_for_arbitrary_text(
    counter, codec, sentencepiece, texts
):
    expected = [sentencepiece.encode(text) for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert counter.count(pa.array(texts)).tolist() == [len(ids) for ids in expected]


def test_counts_runs_with_long_range_dependencies_across_chunks(counter, sentencepiece):
    texts = [
        prefix + unit * size
        for unit in ("a", " ", "-", "ab")
        for prefix in ("", "x", "xy ")
        for size in (126, 127, 5001)
    ]
    assert counter.count(pa.array(texts)).tolist() == [
        len(sentencepiece.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("min_parts", [1, 16, 10**9])
def test_vectorized_and_scalar_arc_relaxation_give_same_path(
    model_file, sentencepiece, monkeypatch, min_parts
):
    monkeypatch.setattr(piece_codec, "_MIN_PARTS_PER_STEP", min_parts)
    texts = [*TEXTS, generate_text(1, 300), generate_text(2, 300).replace(" ", "")]
    assert PieceTransducer(compile_model(model_file)).encode(
        pa.array(texts)
    ).to_pylist() == sentencepiece.encode(texts)


def test_encodes_very_long_runs_in_full(codec, sentencepiece):
    texts = ["a" * 300_001, "x" + " " * 50_000, "ab" * 100_000]
    assert codec.encode(pa.array(texts)).to_pylist() == sentencepiece.encode(texts)


def test_results_are_independent_of_cache_size(model_file, sentencepiece, monkeypatch):
    monkeypatch.setattr(token_counts, "_MAX_TABLE_BYTES", 0)
    monkeypatch.setattr(vocabulary, "_MAX_WORDS", 20)
    counter = CountingTransducer(compile_model(model_file))
    codec = PieceTransducer(compile_model(model_file))
    for text in (generate_text(seed, 60) for seed in (1, 2, 1)):
        assert codec.encode(pa.array([text])).to_pylist() == [
            sentencepiece.encode(text)
        ]
        assert counter.count(pa.array([text])).tolist() == [
            len(sentencepiece.encode(text))
        ]


@pytest.mark.parametrize("overrides", [SQUEEZED_SPACES, NO_DUMMY_PREFIX])
def test_normalizer_respects_model_settings(model_file, overrides):
    reference = SentencePieceProcessor(model_proto=model_file + overrides)
    model = PieceModel(model_file + overrides)
    codec = PieceTransducer(model)
    expected = reference.encode(TEXTS)
    assert codec.encode(pa.array(TEXTS)).to_pylist() == expected
    assert codec.decode(pa.array(expected)).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]
    assert CountingTransducer(model).count(pa.array(TEXTS)).tolist() == [
        len(ids) for ids in expected
    ]


def test_unigram_model_selects_highest_scoring_path(model_file):
    model_proto = model_file + AS_UNIGRAM + NO_DUMMY_PREFIX
    words = [*generate_text(1, 200).split(), "internationalisation", "x𓀀y"]
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert PieceTransducer(PieceModel(model_proto)).encode(
        pa.array(words)
    ).to_pylist() == reference.encode(words)


def test_rejects_model_without_byte_fallback(model_file):
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(model_file + NO_BYTE_FALLBACK)


def test_decodes_valid_invalid_and_null_ids(spark, sentencepiece):
    hello_ids = sentencepiece.encode("hello")
    lead_byte_id = sentencepiece.piece_to_id("<0xE2>")
    valid_ids = [
        sentencepiece.encode(" two  🙂𓀀"),
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [*hello_ids, lead_byte_id, lead_byte_id],
        [],
    ]
    rows = [*enumerate(valid_ids), (None, None), (9, [*hello_ids, None, -1, 32000])]
    expected = [
        (doc_id, sentencepiece.decode(ids)) for doc_id, ids in enumerate(valid_ids)
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        queries.PIECE_MODEL_FILE,
    )
    assert_rows_equal(
        decoded_df,
        [*expected, (None, ""), (9, sentencepiece.decode([*hello_ids, 0, 0, 0]))],
    )
