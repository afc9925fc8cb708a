"""Compare sketch estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from farewind.plans.fares.jobs import approx_fare_quantiles
from farewind.plans.schedule import jobs
from tests import inputs as make
from tests.inputs import at, jan
from tests.support import assert_rows_equal, connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Create input for one destination with far more flights and prices than a sketch can represent exactly."""
    departures = [(f"ZZ{i % 30_011}", at(1 + i % 9)) for i in range(60_000)]
    flights = [make.flight(*departure) for departure in departures]
    fares = [
        make.fare(*departure, price=i**2 % 1_000_003)
        for i, departure in enumerate(departures)
    ]
    return (
        make.Inputs(tmp_path_factory.mktemp("busy"))
        .add(flight_history=flights * 2, fare_history=fares)
        .data_dir
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "busy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, expected):
    """Assert that the two key columns and the exact count are equal, and the remaining estimates are within 3%."""
    actual, expected = sorted(actual), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.03)


def test_distinct_flights_per_month(spark, data_dir):
    exact_sql = """
        SELECT arrival_city, date_trunc('month', departure_sched_time)::DATE, count(*),
               count(DISTINCT (flight_iata, departure_sched_time)), count(DISTINCT flight_iata)
        FROM flight_history WHERE arrival_city NOT NULL GROUP BY ALL"""
    assert_close_counts(
        collect_sorted_rows(jobs.approx_distinct_flights(spark, data_dir)),
        connect_duckdb(data_dir).sql(exact_sql).fetchall(),
    )


def test_distinct_flight_numbers_per_trailing_week(spark, data_dir):
    exact_sql = """
        SELECT d.*, count(DISTINCT flight_iata)
        FROM (SELECT arrival_city, departure_sched_time::DATE AS day, count(*) FROM flight_history GROUP BY ALL) d
        JOIN flight_history f ON f.arrival_city = d.arrival_city AND departure_sched_time::DATE BETWEEN day - 6 AND day
        GROUP BY ALL"""
    assert_close_counts(
        collect_sorted_rows(jobs.rolling_distinct_flights(spark, data_dir)),
        connect_duckdb(data_dir).sql(exact_sql).fetchall(),
    )


def test_rolling_count_uses_stored_sketches_without_earlier_input(
    spark, inputs, tmp_path
):
    inputs.add(
        flight_history=[
            make.flight(flight_number, at(10)) for flight_number in ("ZZ1", "ZZ2")
        ]
    )
    jobs.rolling_distinct_flights(spark, *inputs.dirs)
    incremental_inputs = make.Inputs(tmp_path / "later")
    incremental_inputs.add(
        flight_history=[
            make.flight(flight_number, at(16)) for flight_number in ("ZZ2", "ZZ3")
        ]
    )
    rolling_df = jobs.rolling_distinct_flights(
        spark, incremental_inputs.data_dir, inputs.warehouse_dir, days=[jan(16)]
    )
    assert_rows_equal(rolling_df, [("NRT", jan(10), 2, 2), ("NRT", jan(16), 2, 3)])


def test_fare_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_sql = """
        SELECT arrival_city, cabin, list(price ORDER BY price)
        FROM (
            SELECT DISTINCT arrival_city, flight_iata, departure_sched_time, cabin, price
            FROM flight_history JOIN fare_history USING (flight_iata, departure_sched_time)
        )
        WHERE arrival_city NOT NULL AND cabin NOT NULL AND price NOT NULL GROUP BY ALL"""
    prices_by_group = {
        (city, cabin): prices
        for city, cabin, prices in connect_duckdb(data_dir).sql(prices_sql).fetchall()
    }
    actual = collect_sorted_rows(approx_fare_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, len(prices)) for group, prices in prices_by_group.items()
    )
    for city, cabin, count, *quantiles in actual:
        prices, tolerance = prices_by_group[city, cabin], 0.002 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert price in prices
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= probability * count
                <= bisect_right(prices, price) + tolerance
            )
