"""Test that table writes are atomic and affect only the targeted partitions."""

import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, upper

from farewind import files
from farewind.schemas import TableSpec
from farewind.sinks.table import Table
from tests.inputs import jan
from tests.interruptions import stopped_before
from tests.support import assert_rows_equal

NOTES = TableSpec(
    "raw", "notes", {"written_on": "date", "note": "string"}, day_from="written_on"
)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda spec=NOTES: Table(spark, str(tmp_path / spec.name), spec)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        [(jan(day), note) for day, note in rows], "written_on date, note string"
    )


def test_new_table_is_empty_with_declared_schema(open_table):
    open_table().create_if_absent()
    assert open_table().exists()
    assert open_table().read().dtypes == list(NOTES.columns.items())
    assert_rows_equal(open_table().read(), [])


def test_schema_is_enforced_when_declared_and_inferred_otherwise(open_table, notes):
    mismatched_df = notes((1, "a")).select(
        lit(7).alias("extra"), "note", col("written_on").cast("string")
    )
    open_table().replace(mismatched_df)
    assert_rows_equal(open_table().read(), [(jan(1), "a")])

    schemaless_spec = TableSpec("analytics", "free")
    open_table(schemaless_spec).replace(notes((1, "a")))
    open_table(schemaless_spec).replace(mismatched_df)
    assert open_table(schemaless_spec).read().dtypes == mismatched_df.dtypes


def test_partition_overwrite_preserves_other_partitions(open_table, notes):
    table = open_table()
    table.replace(notes((1, "a"), (2, "b"), (3, "c")))
    first_day_folders = table.folders([jan(1)])
    table.replace(notes((2, "new")), [jan(2), jan(3)])
    assert table.folders([jan(1)]) == first_day_folders
    assert_rows_equal(open_table().read(), [(jan(1), "a"), (jan(2), "new")])
    assert all("day=2024-01-02" in path for path in table.read([jan(2)]).inputFiles())


def test_failed_or_interrupted_write_preserves_existing_rows(open_table, notes):
    open_table().replace(notes((1, "old")))
    with pytest.raises(SparkRuntimeException, match="broken"):
        open_table().replace(
            notes((1, "new")).withColumn("note", raise_error(lit("broken")))
        )
    with stopped_before("notes"):
        open_table().append(notes((1, "new")))
    assert_rows_equal(open_table().read(), [(jan(1), "old")])


def test_overwriting_table_from_itself_preserves_read_snapshot(open_table, notes):
    table = open_table()
    table.replace(notes((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("note", upper("note")))
    assert_rows_equal(snapshot_df, [(jan(1), "a")])
    assert_rows_equal(table.read(), [(jan(1), "A")])


def test_concurrent_write_is_rejected(open_table, notes):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(notes((1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.append(notes((1, "second")))
    assert_rows_equal(open_table().read(), [(jan(1), "first")])


def test_inherited_rows_are_read_in_place(open_table, notes, tmp_path: Path):
    notes((1, "old"), (2, "old")).write.parquet(str(tmp_path / "history"))
    table = open_table()
    table.create_if_absent(inherit=str(tmp_path / "history"))
    table.append(notes((2, "new")))
    assert_rows_equal(open_table().read([jan(2)]), [(jan(2), "old"), (jan(2), "new")])
    assert_rows_equal(open_table().read_written(), [(jan(2), "new")])


def test_append_once_is_idempotent_per_stream_and_batch_id(open_table, notes):
    for stream_id, batch_id in (("a", 0), ("a", 0), ("a", 1), ("b", 0)):
        open_table().append_once(
            notes((1, f"{stream_id}{batch_id}")), stream_id, batch_id
        )
    assert_rows_equal(
        open_table().read(), [(jan(1), "a0"), (jan(1), "a1"), (jan(1), "b0")]
    )


@pytest.mark.parametrize("versions", [1, 2, 3, 1023, 1024, 1500])
def test_latest_version_lookup_uses_bounded_number_of_file_checks(
    open_table, tmp_path, monkeypatch, versions
):
    (versions_dir := tmp_path / NOTES.name / "_versions").mkdir(parents=True)
    for version in range(1, versions + 1):
        (versions_dir / f"{version:010d}.json").write_text(
            json.dumps({"number": version})
        )
    checked_paths, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda spark, path: checked_paths.append(path) or original_exists(spark, path),
    )
    monkeypatch.setattr(files, "list_names", None)
    assert open_table().version == versions
    assert len(checked_paths) <= 22
