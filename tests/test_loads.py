"""Tests for load jobs on hand-computed cases: loaded rows, error reports, idempotency and failure recovery.

All malformed response bodies and CSV lines are synthetic.
"""

from datetime import datetime
from pathlib import Path

import pytest

from farewind.plans.loads import csv_files, feeds, jobs
from farewind.schemas import CITY_CODES, FLIGHTS, RATES, WEATHER
from farewind.warehouse import Warehouse
from tests import inputs as make
from tests.inputs import MORNING, at, jan
from tests.interruptions import stopped_before
from tests.support import assert_rows_equal, collect_sorted_rows

IDEMPOTENT_LOADS = {
    "ingest_flights": "flight_history",
    "ingest_fares": "fare_history",
    "ingest_weather": "weather_history",
    "ingest_fx": "fx_history",
    "load_staged_fares": "fare_history",
    "load_city_codes": "city_codes",
    "load_locations": "locations",
    "staged_rejects": "rejected_lines",
}


def make_schedule_items(prefix, count):
    return [make.schedule_item(f"{prefix}{number}") for number in range(count)]


@pytest.mark.parametrize(
    "name", ["ingest_flights", "ingest_fares", "ingest_weather", "ingest_fx"]
)
def test_initial_load_succeeds_without_history_table(spark, tmp_path, name):
    inputs = make.Inputs(tmp_path, empty_tables=()).add(
        locations=[make.location()],
        schedule_pages=[make.page([make.schedule_item()])],
        offer_responses=[make.offers([make.offer()])],
        forecast_responses=[make.forecasts([make.daily_forecast()])],
        fx_responses=[make.response([make.quote()])],
    )
    assert getattr(jobs, name)(spark, *inputs.dirs).count() == 1


def test_pagination_uses_latest_valid_page_per_offset_up_to_first_short_page(
    spark, inputs
):
    malformed_page = make.page('{"data": [', 100, at(15, "03:00"))
    pages = [
        make.page(make_schedule_items("A", 100), 0),
        make.page(make_schedule_items("superseded", 5), 100),
        make.page(make_schedule_items("B", 100), 100, at(15, "02:00")),
        malformed_page,
        make.page(make_schedule_items("C", 7), 400),
        make.page(make_schedule_items("stray", 3), 500),
        make.page(make_schedule_items("D", 100), 0, batch=2),
    ]
    assert (
        jobs.ingest_flights(spark, *inputs.add(schedule_pages=pages).dirs).count()
        == 307
    )

    warehouse = Warehouse(spark, *inputs.dirs)
    assert_rows_equal(
        warehouse.read(feeds.UNREADABLE_PAGES).select("response_id"),
        [(malformed_page["response_id"],)],
    )
    assert_rows_equal(
        warehouse.read(feeds.MISSING_PAGES),
        [(1, "ICN", 200, 300), (2, "ICN", 100, None)],
    )


def test_new_flights_are_appended_without_copying_history(spark, inputs):
    inputs.add(flight_history=[make.flight()] * 2)
    inputs.add(
        schedule_pages=[
            make.page([make.schedule_item(to="KIX"), make.schedule_item("ZZ2")])
        ]
    )
    loaded_df = jobs.ingest_flights(spark, *inputs.dirs).select(
        "flight_iata", "departure_sched_time", "arrival_city"
    )
    assert_rows_equal(
        loaded_df,
        [("ZZ1", MORNING, "NRT"), ("ZZ1", MORNING, "NRT"), ("ZZ2", MORNING, "NRT")],
    )
    assert Warehouse(spark, *inputs.dirs).table(FLIGHTS).read_written().count() == 1


def test_sentinel_dates_load_idempotently(spark, inputs):
    timestamps = ["0001-01-01T00:00:00", "1582-10-10T00:00:00", "9999-12-31T23:59:59"]
    inputs.add(
        schedule_pages=[
            make.page([make.schedule_item(departs=ts) for ts in timestamps])
        ]
    )
    inputs.add(flight_history=[make.flight(departs=datetime(1582, 10, 10))])
    for _ in range(2):
        assert_rows_equal(
            jobs.ingest_flights(spark, *inputs.dirs).select("created_date"),
            [(ts[:10],) for ts in timestamps],
        )


def test_ingest_fares_filters_by_day(spark, inputs):
    tomorrow = "2024-01-16T09:00:00"
    inputs.add(
        schedule_pages=[
            make.page([make.schedule_item(), make.schedule_item("ZZ2", tomorrow)])
        ],
        offer_responses=[
            make.offers([make.offer()]),
            make.offers([make.offer("2", departs=tomorrow)], day=jan(16)),
        ],
    )
    assert_rows_equal(
        jobs.ingest_fares(spark, *inputs.dirs, day=jan(16)).select("flight_iata"),
        [("ZZ2",)],
    )


def test_existing_prices_are_preserved_and_malformed_offers_are_quarantined(
    spark, inputs
):
    offers = [
        make.offer(price="250"),
        make.offer(price="899.5", cabin="BUSINESS"),
        make.offer(price="800", cabin="BUSINESS"),
        make.offer(price="50", cabin=None),
        make.offer(price="free"),
    ]
    inputs.add(
        fare_history=[make.fare(price=300)],
        schedule_pages=[make.page([make.schedule_item()])],
        offer_responses=[
            make.offers(offers),
            make.offers([make.offer("9")], to="not asked for"),
            make.offers([]),
        ],
    )
    for _ in range(2):
        loaded_df = jobs.ingest_fares(spark, *inputs.dirs)
        assert_rows_equal(
            loaded_df.select("cabin", "price"),
            [("ECONOMY", 300), ("BUSINESS", 900), (None, 50)],
        )
    rejected_df = Warehouse(spark, *inputs.dirs).read(feeds.REFUSED_OFFERS)
    assert_rows_equal(
        rejected_df.select("offer_position", "reason"), [(4, "bad_price")]
    )


def test_party_total_uses_offer_total_as_price(spark, inputs):
    offers = [
        make.offer(price=None, total="600"),
        make.offer("2", price="300", total=None),
    ]
    inputs.add(
        schedule_pages=[make.page([make.schedule_item()])],
        offer_responses=[make.offers(offers)],
    )
    assert_rows_equal(
        jobs.ingest_fares(spark, *inputs.dirs, party_total=True).select("price"),
        [(600,)],
    )


def test_invalid_forecast_rejects_entire_batch(spark, inputs):
    responses = [
        make.forecasts([make.daily_forecast(jan(15), weather=[])], batch=1),
        make.forecasts([make.daily_forecast(jan(16))], batch=2),
        make.forecasts([make.daily_forecast(jan(17), high=None)], batch=2),
        make.forecasts("<html>", batch=1),
    ]
    inputs.add(locations=[make.location()], forecast_responses=responses)
    loaded_df = jobs.ingest_weather(spark, *inputs.dirs)
    assert_rows_equal(
        loaded_df.select("weather_date", "weather_condition", "rain_amount"),
        [(jan(15), "", 0.0)],
    )
    rejected_df = Warehouse(spark, *inputs.dirs).read(feeds.REFUSED_FORECASTS)
    assert_rows_equal(
        rejected_df.select("batch_id", "reason"),
        [(1, "unreadable"), (2, "no_max_temp")],
    )


def test_aliases_map_to_countries_and_invalid_quote_rejects_entire_response(
    spark, inputs
):
    valid_quotes = [
        make.quote("유로", "1,440.5"),
        make.quote("위안화", "180"),
        make.quote("사우디 리얄", "350"),
    ]
    inputs.add(
        fx_responses=[
            make.response(valid_quotes),
            make.response([make.quote("미국 달러"), make.quote(value="-")]),
        ]
    )
    loaded_df = jobs.ingest_fx(spark, *inputs.dirs).select(
        "country", "currency_unit", "exchange_rate"
    )
    assert (
        loaded_df.filter("currency_unit = '유로' AND exchange_rate = 1440.5").count()
        == 9
    )
    assert_rows_equal(
        loaded_df.filter("currency_unit != '유로'"),
        [("중국", "위안화", 180.0), ("사우디아라비아", "리얄", 350.0)],
    )
    assert_rows_equal(
        Warehouse(spark, *inputs.dirs).read(feeds.REFUSED_QUOTES).select("reason"),
        [("bad_rate",)],
    )


def test_upsert_rewrites_only_affected_partitions(spark, inputs, tmp_path):
    inputs.add(
        fx_history=[
            make.rate(jan(day), 1.0, fetched=at(day, "02:00")) for day in (1, 2, 3)
        ]
    )
    jobs.ingest_fx(spark, *inputs.dirs)
    warehouse = Warehouse(spark, *inputs.dirs)
    unaffected_dirs = warehouse.table(RATES).folders([jan(1)])

    poll_times = [at(2, "01:00"), at(3, "02:00"), at(4, "02:00")]
    next_inputs = make.Inputs(tmp_path / "next").add(
        fx_responses=[make.response([make.quote()], ts) for ts in poll_times]
    )
    with stopped_before(RATES.name):
        jobs.ingest_fx(spark, next_inputs.data_dir, inputs.warehouse_dir)
    assert warehouse.read(RATES).filter("exchange_rate = 1").count() == 3

    loaded_df = jobs.ingest_fx(
        spark, next_inputs.data_dir, inputs.warehouse_dir
    ).select("exchange_date", "exchange_rate")
    assert_rows_equal(
        loaded_df, [(jan(1), 1.0), (jan(2), 1.0), (jan(3), 9.0), (jan(4), 9.0)]
    )
    assert warehouse.table(RATES).folders([jan(1)]) == unaffected_dirs


def test_latest_valid_upload_overwrites_city_codes(spark, inputs):
    inputs.add(
        city_codes=[make.bridge()],
        csv_lines=make.csv_file("city_codes", ["a,b,c,d,e,f,g", "too,few"], jan(17)),
    )
    assert_rows_equal(
        jobs.load_city_codes(spark, *inputs.dirs).select("city_code"), [("NRT",)]
    )

    inputs.add(
        csv_lines=make.csv_file(
            "city_codes",
            ['NA,"St. John\'s, ""East""",SJE,Namibia,x,, 나미비아', ""],
            jan(16),
        )
    )
    with stopped_before(CITY_CODES.name):
        jobs.load_city_codes(spark, *inputs.dirs)
    warehouse = Warehouse(spark, *inputs.dirs)
    assert_rows_equal(warehouse.read(CITY_CODES).select("city_code"), [("NRT",)])

    expected = ("NA", "SJE", "Namibia", 'St. John\'s, "East"', "", " 나미비아")
    assert_rows_equal(jobs.load_city_codes(spark, *inputs.dirs), [expected])
    assert_rows_equal(
        warehouse.read(csv_files.REFUSED_UPLOADS).select("line", "reason"),
        [("too,few", "field_count")],
    )


def test_load_staged_flights_skips_and_reports_invalid_lines(spark, inputs):
    valid_line = "ZZ1,2024-01-15T09:00:00+09:00,NRT,,,,2024-01-15,ICN"
    lines = [
        valid_line,
        valid_line.replace("T09", "T29"),
        "",
        valid_line + ",extra",
        valid_line,
        valid_line.removeprefix("ZZ1"),
    ]
    inputs.add(
        flight_history=[make.flight()], csv_lines=make.csv_file("flights", lines)
    )
    assert_rows_equal(
        jobs.load_staged_flights(spark, *inputs.dirs).select(*FLIGHTS.key),
        [("ZZ1", MORNING)] * 3,
    )
    rejected_df = Warehouse(spark, *inputs.dirs).read(csv_files.REJECTED_LINES)
    assert_rows_equal(
        rejected_df.select("line_no", "reason"),
        [(3, "bad_time"), (5, "field_count"), (7, "missing_key")],
    )


def test_restaging_overwrites_only_service_day_partition(spark, inputs):
    jobs.stage_daily_csv(
        spark,
        *inputs.add(
            flight_history=[make.flight("ZZ1", at(day)) for day in (14, 15)]
        ).dirs,
    )
    inputs.add(flight_history=[make.flight("ZZ2", at(day)) for day in (14, 15)])
    staged_df = jobs.stage_daily_csv(spark, *inputs.dirs)
    assert_rows_equal(
        staged_df.select("load_date", "flight_iata"),
        [(jan(14), "ZZ1"), (jan(15), "ZZ1"), (jan(15), "ZZ2")],
    )

    (csv_path,) = Path(inputs.warehouse_dir).glob(
        "staging/daily/kind=flights/load_date=2024-01-15/*.csv"
    )
    assert csv_path.read_text().replace('"', "").splitlines()[0] == ",".join(
        FLIGHTS.columns
    )


@pytest.mark.parametrize(
    ("compact", "spec"),
    [(jobs.compact_flights, FLIGHTS), (jobs.compact_weather, WEATHER)],
)
def test_compaction_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, compact, spec
):
    warehouse = Warehouse(spark, awkward_dir, str(tmp_path))
    uncompacted_count = warehouse.read(spec).count()
    with stopped_before(spec.name):
        compact(spark, awkward_dir, str(tmp_path))
    assert warehouse.read(spec).count() == uncompacted_count

    compacted_rows = collect_sorted_rows(
        compact(spark, awkward_dir, str(tmp_path)).select(*spec.columns)
    )
    recompacted_df = compact(spark, awkward_dir, str(tmp_path))
    assert len(compacted_rows) < uncompacted_count
    assert_rows_equal(
        recompacted_df.filter("versions = 1").select(*spec.columns), compacted_rows
    )
