"""Test that streams reach the same final state regardless of input order, batching and interruptions."""

import threading
import time
from collections import Counter

import pytest

from farewind.plans.loads.csv_files import REJECTED_LINES
from farewind.plans.marts.builds import CITY_WEATHER
from farewind.schemas import FARES, FLIGHTS
from farewind.streaming import boards, jobs, loads
from farewind.streaming.runner import TriggerConfig
from farewind.warehouse import Warehouse
from tests import inputs as make
from tests.inputs import at, jan
from tests.interruptions import stopped_before
from tests.support import assert_rows_equal

# Stream name -> (source tables, last table written in each micro-batch).
STREAMS = {
    "stream_flights": (["schedule_pages"], "unreadable_pages"),
    "stream_fares": (["offer_responses"], "refused_offers"),
    "stream_flight_marts": (["schedule_pages", "offer_responses"], "route_map"),
    "stream_weather": (["forecast_responses"], "city_weather"),
    "stream_fx": (["fx_responses"], "latest_fx"),
    "stream_staged_files": (["csv_lines"], "staged_file_ledger"),
    "stream_priced_board": (["flight_history", "fare_history"], "priced_board"),
    "stream_fare_drops": (["offer_responses"], "fare_drops"),
    "stream_feed_health": (["offer_responses"], "fare_feed_health"),
    "stream_departure_counts": (["flight_history"], "departure_counts"),
}


def test_late_arriving_earlier_offer_replaces_streamed_fare_but_not_historical_fare(
    spark, inputs
):
    def make_offer_response(fetch_time, price):
        return make.offers(
            [make.offer("1", price), make.offer("2", price, cabin=None)],
            at(15, fetch_time),
        )

    inputs.add(fare_history=[make.fare(price=300)])
    for fetch_time, price, expected in (
        ("02:00", "200", 200),
        ("03:00", "100", 200),
        ("01:00", "400", 400),
    ):
        added_df = jobs.stream_fares(
            spark,
            *inputs.add(offer_responses=[make_offer_response(fetch_time, price)]).dirs,
        )
        assert_rows_equal(added_df.select("flight_iata", "price"), [("ZZ2", expected)])
    assert_rows_equal(
        Warehouse(spark, *inputs.dirs).read(FARES).select("flight_iata", "price"),
        [("ZZ1", 300), ("ZZ2", 400)],
    )


def test_new_flights_are_appended_without_rewriting_partition(spark, inputs):
    jobs.stream_flights(
        spark, *inputs.add(schedule_pages=[make.page([make.schedule_item()])]).dirs
    )
    (initial_folder,) = Warehouse(spark, *inputs.dirs).table(FLIGHTS).folders()
    jobs.stream_flights(
        spark,
        *inputs.add(
            schedule_pages=[
                make.page([make.schedule_item(), make.schedule_item("ZZ2")])
            ]
        ).dirs,
    )
    assert initial_folder in Warehouse(spark, *inputs.dirs).table(FLIGHTS).folders()


def test_flights_load_without_location_lookup_tables(spark, tmp_path):
    inputs = make.Inputs(tmp_path, empty_tables=()).add(
        schedule_pages=[make.page([make.schedule_item()])]
    )
    assert jobs.stream_flights(spark, *inputs.dirs).count() == 1


def test_priced_board_joins_flights_and_fares_in_either_arrival_order(spark, inputs):
    inputs.add(
        city_codes=[make.bridge()],
        flight_history=[make.flight()],
        fare_history=[make.fare("ZZ2")],
    )
    assert_rows_equal(jobs.stream_priced_board(spark, *inputs.dirs), [])
    inputs.add(flight_history=[make.flight("ZZ2")], fare_history=[make.fare(price=500)])
    assert_rows_equal(
        jobs.stream_priced_board(spark, *inputs.dirs).select("price"), [(500,), (300,)]
    )
    inputs.add(fare_history=[make.fare(price=400)])
    assert_rows_equal(
        jobs.stream_priced_board(spark, *inputs.dirs).select("price"), [(400,), (300,)]
    )


def test_fare_drop_is_removed_when_price_recovers(spark, inputs):
    for fetch_time, price, expected in (
        ("01:00", "100", []),
        ("02:00", "90", [(100, 90)]),
        ("03:00", "91", []),
    ):
        inputs.add(
            offer_responses=[make.offers([make.offer(price=price)], at(15, fetch_time))]
        )
        assert_rows_equal(
            jobs.stream_fare_drops(spark, *inputs.dirs).select(
                "first_price", "latest_price"
            ),
            expected,
        )


def test_weather_mart_is_updated_after_each_micro_batch(spark, inputs):
    inputs.add(city_codes=[make.bridge()], locations=[make.location()])
    for day, max_temp in ((15, 5.0), (16, 8.0)):
        inputs.add(
            forecast_responses=[
                make.forecasts([make.daily_forecast(jan(17), max_temp)], at(day))
            ]
        )
        jobs.stream_weather(spark, *inputs.dirs)
        assert_rows_equal(
            Warehouse(spark, *inputs.dirs)
            .read(CITY_WEATHER)
            .select("date", "max_temp"),
            [(jan(17), max_temp)],
        )


def test_micro_batch_replay_does_not_duplicate_staged_lines(
    spark, awkward_dir, tmp_path
):
    with stopped_before(loads.LEDGER_ENTRIES.name):
        jobs.stream_staged_files(spark, awkward_dir, str(tmp_path))
    ledger_counts = Counter()
    for entry in jobs.stream_staged_files(spark, awkward_dir, str(tmp_path)).collect():
        ledger_counts.update(
            {entry.kind: entry.accepted_lines, "rejected": entry.rejected_lines}
        )

    warehouse = Warehouse(spark, awkward_dir, str(tmp_path))
    tables = loads.STAGED_TABLES | {"rejected": REJECTED_LINES}
    assert {
        name: warehouse.read(spec).count() for name, spec in tables.items()
    } == ledger_counts


def test_long_running_stream_processes_new_files_until_stopped(spark, inputs):
    thread = threading.Thread(
        target=jobs.stream_feed_health,
        args=(spark, *inputs.dirs, TriggerConfig(every="1 second")),
    )
    thread.start()
    try:
        for expected_count in (1, 2):
            inputs.add(offer_responses=[make.offers([])])
            deadline = time.monotonic() + 120
            warehouse = Warehouse(spark, *inputs.dirs)
            while (
                warehouse.table(boards.FEED_HEALTH)
                .read()
                .filter(f"responses = {expected_count}")
                .isEmpty()
            ):
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        thread.join()
