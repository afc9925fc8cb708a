"""Tests for the command-line interface."""

import pytest

from farewind import cli
from farewind.registry import JOBS
from tests import inputs as make
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, inputs, tmp_path):
    inputs.add(
        city_codes=[make.bridge()],
        flight_history=[make.flight(), make.flight("ZZ2", make.at(16))],
    )
    options = [
        "--warehouse-dir",
        inputs.warehouse_dir,
        "--run-time",
        "2024-01-16T00:00+09:00",
    ]
    cli.main(
        [
            "day_schedule",
            inputs.data_dir,
            *options,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("flight_iata"), [("ZZ2",)]
    )


def test_streaming_job_accepts_files_per_increment_option(inputs, capsys):
    inputs.add(flight_history=[make.flight()])
    cli.main(["stream_departure_counts", inputs.data_dir, "--files-per-increment", "5"])
    assert "2024-01-15 09:00:00" in capsys.readouterr().out
