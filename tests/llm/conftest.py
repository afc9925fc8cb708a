"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from farewind.llm.queries import PIECE_MODEL_FILE
from farewind.llm.support.vocabulary import read_tokenizer
from tests.llm.corpus import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """A few hundred realistic documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge cases: nulls in every column, duplicate rows and IDs, empty and very long texts, column name conflicts."""
    return write_tables(
        tmp_path_factory.mktemp("awkward_corpus"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A corpus in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample_corpus", "awkward_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """A corpus directory, parametrized over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sentencepiece() -> SentencePieceProcessor:
    """The reference SentencePiece encoder, loaded with the production model."""
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL_FILE))
