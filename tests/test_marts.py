"""Tests for the data marts on hand-computed cases, and for the daily run that builds them."""

import csv
from pathlib import Path

import pytest

from farewind.plans.catalogs import jobs as catalogs
from farewind.plans.daily.jobs import daily_run
from farewind.plans.dashboard.jobs import destination_overview
from farewind.plans.marts import builds, jobs
from farewind.warehouse import Warehouse
from tests import inputs as make
from tests.inputs import at, jan
from tests.interruptions import stopped_before
from tests.support import (
    assert_matches_statement,
    assert_rows_equal,
    collect_sorted_rows,
)


@pytest.fixture
def world(inputs):
    """Inputs for Seoul and Tokyo: one priced and one unpriced flight on Jan 15, and a priced flight on Jan 16."""
    return inputs.add(
        city_codes=[
            make.bridge(),
            make.bridge("HND"),
            make.bridge("ICN", "KR", "Seoul", "한국"),
        ],
        locations=[
            make.location(),
            make.location("Tokyo", "US", 1.0, 1.0),
            make.location("Seoul", "KR", 37.5, 126.5),
        ],
        flight_history=[
            make.flight(),
            make.flight("ZZ2", to="HND"),
            make.flight("ZZ3", at(16)),
            make.flight("ZZ4", to="nrt"),
        ],
        fare_history=[
            make.fare(price=900, cabin="BUSINESS"),
            make.fare(),
            make.fare("ZZ2", cabin=None),
            make.fare("ZZ3", at(16)),
        ],
        weather_history=[make.forecast(), make.forecast(jan(16), high=12.0)],
        fx_history=[make.rate(), make.rate(jan(14), 1.0, "한국")],
    )


def test_unpriced_flight_is_in_route_map_but_not_priced_departures(spark, world):
    priced_df = jobs.priced_departures(spark, *world.dirs)
    actual_df = priced_df.select(
        "flight_iata", "departure_sched_time", "price", "cabin"
    )
    assert_rows_equal(actual_df, [("ZZ1", "09:00:00", 300, "ECONOMY")])
    route_map_df = jobs.route_map(spark, *world.dirs).select(
        "flight_iata", "departure_lat", "arrival_lat"
    )
    assert_rows_equal(route_map_df, [("ZZ1", 37.5, 35.5), ("ZZ2", 37.5, 35.5)])


def test_marts_contain_only_current_service_day(spark, world):
    for run_time, flight_iata, max_temp in (
        (at(15, "14:59:59"), "ZZ1", 10.0),
        (at(15, "15:00"), "ZZ3", 12.0),
    ):
        assert_rows_equal(
            jobs.priced_departures(spark, *world.dirs, run_time).select("flight_iata"),
            [(flight_iata,)],
        )
        weather_df = jobs.city_weather(spark, *world.dirs, run_time)
        assert_rows_equal(
            weather_df.select("city_code", "max_temp"),
            [("NRT", max_temp), ("HND", max_temp)],
        )


def test_latest_fx_has_one_rate_per_country_quoted_on_latest_date(spark, world):
    assert_rows_equal(
        jobs.latest_fx(spark, *world.dirs), [(jan(15), "JP", "일본", 9.0, "옌")]
    )


def test_coordinates_are_rebuilt_only_on_request(spark, world):
    initial_rows = collect_sorted_rows(jobs.city_coordinates(spark, *world.dirs))
    world.add(city_codes=[make.bridge("GMP", "KR", "Seoul")])
    assert_rows_equal(jobs.city_coordinates(spark, *world.dirs), initial_rows)
    assert_rows_equal(
        jobs.city_coordinates(spark, *world.dirs, rebuild=True),
        [*initial_rows, ("KR", "GMP", 37.5, 126.5)],
    )


def test_ambiguous_origin_has_null_coordinates_and_is_reported(spark, world):
    world.add(locations=[make.location("Seoul", "KR", 38.0, 127.0)])
    assert_rows_equal(
        jobs.route_map(spark, *world.dirs).select("departure_lat", "departure_lon"),
        [(None, None)] * 2,
    )
    assert_rows_equal(
        Warehouse(spark, *world.dirs).read(builds.AMBIGUOUS_ORIGINS), [("ICN", 2, 2)]
    )


def test_overlong_city_code_is_reported_not_truncated(spark, world):
    world.add(city_codes=[make.bridge("RJAA")])
    assert_rows_equal(
        jobs.city_weather(spark, *world.dirs).select("city_code"), [("NRT",), ("HND",)]
    )
    violations_df = Warehouse(spark, *world.dirs).read(builds.CITY_WEATHER_VIOLATIONS)
    assert_rows_equal(
        violations_df.select("city_code", "reason"), [("RJAA", "long_city_code")]
    )


@pytest.mark.parametrize(
    "name",
    ["latest_fx", "city_weather", "day_schedule", "route_map", "priced_departures"],
)
def test_failed_build_preserves_previous_mart(spark, world, name):
    build_mart = getattr(jobs, name)
    mart_spec = getattr(builds, name.upper())
    build_mart(spark, *world.dirs)
    previous_rows = collect_sorted_rows(Warehouse(spark, *world.dirs).read(mart_spec))
    world.add(city_codes=[make.bridge(), make.bridge(country_code="XX")])
    with stopped_before(name):
        build_mart(spark, *world.dirs)
    assert_rows_equal(Warehouse(spark, *world.dirs).read(mart_spec), previous_rows)


def test_backfill_recomputes_only_requested_days(spark, world):
    jobs.priced_departures_backfill(spark, *world.dirs)
    jobs.city_weather_backfill(spark, *world.dirs)
    world.add(
        fare_history=[make.fare(price=1), make.fare("ZZ3", at(16), price=1)],
        weather_history=[
            make.forecast(jan(day), at(16), high=30.0) for day in (15, 16)
        ],
    )
    flights_df = jobs.priced_departures_backfill(spark, *world.dirs, days=[jan(16)])
    assert_rows_equal(
        flights_df.select("today", "price"), [("2024-01-15", 300), ("2024-01-16", 1)]
    )
    weather_df = jobs.city_weather_backfill(spark, *world.dirs, days=[jan(16)])
    assert_rows_equal(
        weather_df.select("date", "max_temp").distinct(),
        [(jan(15), 10.0), (jan(16), 30.0)],
    )


def test_overview_filters_only_remove_rows(spark, sample_dir):
    unfiltered_df = destination_overview(spark, sample_dir)
    city, country = unfiltered_df.select("city_code", "country_code").first()
    country_df = destination_overview(spark, sample_dir, countries=[country])
    assert_rows_equal(
        country_df,
        collect_sorted_rows(
            unfiltered_df.filter(unfiltered_df.country_code == country)
        ),
    )
    country_city_df = destination_overview(
        spark, sample_dir, countries=[country], cities=[city, "none"]
    )
    assert_rows_equal(
        country_city_df,
        collect_sorted_rows(country_df.filter(country_df.city_code == city)),
    )


def test_city_directory_export_overwrites_previous_export(spark, inputs):
    inputs.add(catalog_pages=[make.catalog_page("cities", {"iata_code": "OLD"})])
    catalogs.city_directory(spark, *inputs.dirs)
    tokyo = {"iata_code": "TYO", "city_name": "Tokyo, East", "country_iso2": "JP"}
    japan = {"country_iso2": "JP", "country_name": "Japan"}
    inputs.add(
        catalog_pages=[
            make.catalog_page("cities", tokyo, {"iata_code": "XXX"}),
            make.catalog_page("countries", japan),
        ]
    )
    directory_df = catalogs.city_directory(spark, *inputs.dirs)
    assert_rows_equal(
        directory_df,
        [("TYO", "Tokyo, East", "JP", "Japan", None), ("XXX", None, None, "", "")],
    )

    csv_paths = Path(inputs.warehouse_dir, "exports", "city_directory").rglob("*.csv")
    exported_rows = [
        row
        for path in csv_paths
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [list(row) for row in exported_rows] == [directory_df.columns] * 2
    assert sorted(row["city_name"] for row in exported_rows) == ["", "Tokyo, East"]


def test_written_tables_can_be_queried_with_sql(spark, world):
    daily_run(spark, *world.dirs, at(15))
    assert "reports_refused_offers" in Warehouse(spark, *world.dirs).create_views()
    unpriced_sql = "SELECT flight_iata FROM raw_flight_history EXCEPT SELECT flight_iata FROM analytics_priced_departures"
    assert_rows_equal(spark.sql(unpriced_sql), [("ZZ2",), ("ZZ3",), ("ZZ4",)])


def test_rerun_completes_refresh_interrupted_between_marts(
    spark, awkward_dir, tmp_path
):
    with stopped_before("route_map"):
        jobs.flight_marts_refresh(spark, awkward_dir, str(tmp_path))
    refreshed_df = jobs.flight_marts_refresh(spark, awkward_dir, str(tmp_path))
    assert_matches_statement(refreshed_df, "flight_marts_refresh", awkward_dir)
