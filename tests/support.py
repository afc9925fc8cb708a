"""Test helpers for comparing results, inspecting query plans and overriding Spark configuration."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from farewind.statements import load_statement

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first and floats last, so that rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has the expected rows, including duplicates, in any order and within float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] + expected[len(actual):])[:5]}"


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the schema and rows of ``df`` match DuckDB's result for SQL statement ``name`` on the same input."""
    expected = connect_duckdb(data_dir).sql(load_statement(name))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} != {list(zip(expected.columns, types))}"
    assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
