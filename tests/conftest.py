"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farewind.session import get_local_session
from tests.awkward import generate_edge_case_tables
from tests.inputs import Inputs


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session that retries failed tasks like a cluster. Its time zone has DST, which must not affect results."""
    session = get_local_session(
        4,
        "4g",
        {
            "spark.master": "local[4,2]",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Two months of realistic feeds and history."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case tables with ties, duplicates, nulls and malformed input, each split across two files."""
    inputs = Inputs(tmp_path_factory.mktemp("awkward"))
    tables = generate_edge_case_tables(seed=1)
    for file_index in range(2):
        inputs.add(**{name: rows[file_index::2] for name, rows in tables.items()})
    return inputs.data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An input directory in which every table is empty."""
    return Inputs(tmp_path_factory.mktemp("empty")).data_dir


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """An input directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs(tmp_path: Path) -> Inputs:
    """Empty input tables for a test to populate, plus a warehouse directory."""
    return Inputs(tmp_path)
