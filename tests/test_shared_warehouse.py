"""Test that jobs sharing a warehouse read each other's output and process new data incrementally."""

import csv
from pathlib import Path

import pytest

from farewind.plans.catalogs.jobs import draft_bridge_rows
from farewind.plans.daily.jobs import daily_run
from farewind.plans.feeds.jobs import land_csv_files
from farewind.plans.loads import feeds
from farewind.plans.loads import jobs as loads
from farewind.plans.marts import builds
from farewind.plans.marts.jobs import route_map
from farewind.plans.models.jobs import forecast_correction, rain_probability
from farewind.plans.rates.jobs import fx_movements
from farewind.plans.weather import jobs as weather
from farewind.schemas import FARES, FLIGHTS, TableSpec
from farewind.sources import forecasts, offers, rates, responses, schedule
from farewind.streaming import boards
from farewind.streaming import jobs as streams
from farewind.warehouse import Warehouse
from tests import inputs as make
from tests.inputs import at, jan
from tests.interruptions import stopped_before
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def warehouse(spark, inputs):
    inputs.add(city_codes=[make.bridge()], locations=[make.location()])
    return Warehouse(spark, *inputs.dirs)


@pytest.fixture
def decoded_ids(monkeypatch):
    """Record the ID of every response passed to a parser."""
    ids = set()

    def decode_spy(df, *args):
        ids.update(row.response_id for row in df.select("response_id").collect())
        return responses.decode(df, *args)

    for source in (schedule, offers, forecasts, rates):
        monkeypatch.setattr(source, "decode", decode_spy)
    return ids


def make_feed_responses(day: int) -> dict[str, list[dict]]:
    fetched_at = at(day, "01:00")
    departs_at = f"2024-01-{day}T09:00:00"
    days = [
        make.daily_forecast(
            jan(day + lead), day + 3.0 * lead, weather=[{"main": f"Sky {day}"}]
        )
        for lead in (0, 1)
    ]
    return {
        "schedule_pages": [
            make.page(
                [make.schedule_item(departs=departs_at)], fetched=fetched_at, batch=day
            )
        ],
        "offer_responses": [
            make.offers(
                [make.offer(price=str(day), departs=departs_at)],
                fetched_at,
                day=jan(day),
                batch=day,
            )
        ],
        "forecast_responses": [make.forecasts(days, fetched_at, batch=day)],
        "fx_responses": [make.response([make.quote(value=str(day))], fetched_at)],
    }


def test_daily_runs_keep_all_versions_and_parse_each_response_once(
    spark, inputs, warehouse, decoded_ids
):
    inputs.add(
        weather_history=[make.forecast(fetched=at(12), high=1.0)],
        fx_history=[make.rate(fetched=at(15))],
    )
    for day in (15, 16):
        feed_responses = make_feed_responses(day)
        daily_run(spark, *inputs.add(**feed_responses).dirs, run_time=at(day))
        assert decoded_ids == {
            rows[0]["response_id"] for rows in feed_responses.values()
        }
        assert_rows_equal(
            warehouse.read(builds.PRICED_DEPARTURES).select("price"), [(day,)]
        )
        decoded_ids.clear()

    partition_dirs = set(Path(inputs.warehouse_dir).glob("raw/*/*/day=*"))
    daily_run(spark, *inputs.dirs, run_time=at(16))
    assert (
        not decoded_ids
        and set(Path(inputs.warehouse_dir).glob("raw/*/*/day=*")) == partition_dirs
    )

    assert_rows_equal(
        weather.forecast_error_by_lead(spark, *inputs.dirs).select(
            "lead_days", "mean_error"
        ),
        [(3, -14.0), (1, 2.0)],
    )
    assert_rows_equal(
        forecast_correction(spark, *inputs.dirs).select("lead_days", "pairs"),
        [(3, 1), (1, 1)],
    )
    assert_rows_equal(
        rain_probability(spark, *inputs.dirs).select("lead_days", "rained"),
        [(3, False), (1, False), (1, None)],
    )
    assert_rows_equal(
        weather.forecast_before_departure(spark, *inputs.dirs).select("max_temp"),
        [(1.0,), (None,)],
    )
    assert weather.forecast_revisions(spark, *inputs.dirs).count() == 5
    assert_rows_equal(
        fx_movements(spark, *inputs.dirs).select("polls", "open_rate", "close_rate"),
        [(2, 9.0, 15.0), (1, 16.0, 16.0)],
    )


def test_late_arriving_page_is_processed_with_its_original_batch(
    spark, inputs, warehouse, decoded_ids
):
    other_batch_page = make.page([make.schedule_item("YY1")], 100, batch=2)
    inputs.add(
        schedule_pages=[make.page([make.schedule_item("ZZ100")], 100), other_batch_page]
    )
    inputs.add(offer_responses=[make.offers([make.offer()], to="KIX")])
    loads.ingest_flights(spark, *inputs.dirs)
    assert loads.ingest_fares(spark, *inputs.dirs).count() == 0

    decoded_ids.clear()
    first_page = make.page(
        [make.schedule_item(f"ZZ{number}", to="KIX") for number in range(100)], 0, at(1)
    )
    inputs.add(
        schedule_pages=[first_page, make.page([make.schedule_item("STRAY")], 200)]
    )
    assert loads.ingest_flights(spark, *inputs.dirs).count() == 102
    assert loads.ingest_fares(spark, *inputs.dirs).count() == 1
    assert other_batch_page["response_id"] not in decoded_ids
    assert_rows_equal(warehouse.read(feeds.MISSING_PAGES), [(2, "ICN", 0, 0)])


def test_new_location_backfills_previously_landed_forecasts(spark, inputs):
    inputs.add(forecast_responses=[make.forecasts([make.daily_forecast()])])
    assert loads.ingest_weather(spark, *inputs.dirs).count() == 0
    assert (
        loads.ingest_weather(
            spark, *inputs.add(locations=[make.location()]).dirs
        ).count()
        == 1
    )


def test_route_map_includes_airport_added_after_coordinates_build(
    spark, inputs, warehouse
):
    builds.build_city_coordinates(warehouse)
    inputs.add(
        city_codes=[make.bridge("KIX", weather_city="Osaka")],
        locations=[make.location("Osaka")],
    )
    inputs.add(flight_history=[make.flight(), make.flight("ZZ2", to="KIX")])
    assert_rows_equal(
        route_map(spark, *inputs.dirs).select("city_code"), [("NRT",), ("KIX",)]
    )


def test_streamed_rows_propagate_downstream_and_are_replaced_by_earlier_record_after_compaction(
    spark, inputs, warehouse
):
    inputs.add(**make_feed_responses(17))
    streams.stream_fares(spark, *inputs.dirs)
    streams.stream_flights(spark, *inputs.dirs)
    assert_rows_equal(
        warehouse.read(builds.PRICED_DEPARTURES).select("city_code", "price"),
        [("NRT", 17)],
    )
    assert_rows_equal(
        streams.stream_priced_board(spark, *inputs.dirs).select("city_code", "price"),
        [("NRT", 17)],
    )
    assert_rows_equal(
        streams.stream_departure_counts(spark, *inputs.dirs).select(
            "country_code", "flights"
        ),
        [("JP", 1)],
    )

    loads.compact_flights(spark, *inputs.dirs)
    inputs.add(
        schedule_pages=[
            make.page(
                [make.schedule_item(departs="2024-01-17T09:00:00", to="XXX")],
                fetched=at(1),
            )
        ]
    )
    assert_rows_equal(
        streams.stream_flights(spark, *inputs.dirs).select("arrival_city"), [("XXX",)]
    )
    assert (
        warehouse.read(builds.ROUTE_MAP).count()
        == streams.stream_priced_board(spark, *inputs.dirs).count()
        == 0
    )
    assert_rows_equal(
        streams.stream_departure_counts(spark, *inputs.dirs).select(
            "country_code", "flights"
        ),
        [(None, 1)],
    )


def test_priced_board_rewrites_partition_only_when_listed_price_drops(
    spark, inputs, warehouse
):
    def run_and_get_folders(**tables):
        streams.stream_priced_board(spark, *inputs.add(**tables).dirs)
        return set(warehouse.table(boards.PRICED_BOARD).folders())

    initial_folders = run_and_get_folders(
        flight_history=[make.flight(), make.flight("ZZ2")], fare_history=[make.fare()]
    )
    assert initial_folders < run_and_get_folders(
        fare_history=[make.fare("ZZ2"), make.fare(price=301)]
    )
    assert initial_folders.isdisjoint(
        run_and_get_folders(fare_history=[make.fare(price=299)])
    )


def test_staged_csv_round_trip_preserves_rows(spark, inputs, tmp_path):
    flights = [
        make.flight("ZZ1", at(14), arrival_airport=' "Narita",\r2 '),
        make.flight("ZZ2", arrives=at(16)),
    ]
    inputs.add(flight_history=flights, fare_history=[make.fare()])
    for _ in range(2):
        loads.stage_daily_csv(spark, *inputs.dirs)
    staging_dir = f"{inputs.warehouse_dir}/staging/daily"
    assert (
        spark.read.csv(
            f"{staging_dir}/kind=flights/load_date=2024-01-15", header=True
        ).count()
        == 1
    )

    target_inputs = make.Inputs(tmp_path / "elsewhere")
    landed_df = land_csv_files(
        spark, target_inputs.data_dir, csv_dir=staging_dir
    ).select("file_id", "kind", "load_date")
    assert_rows_equal(
        landed_df.distinct(),
        [(1, "flights", jan(14)), (2, "fares", jan(15)), (3, "flights", jan(15))],
    )
    source_rows = collect_sorted_rows(Warehouse(spark, *inputs.dirs).read(FLIGHTS))
    assert_rows_equal(
        loads.load_staged_flights(spark, *target_inputs.dirs), source_rows
    )
    assert_rows_equal(
        loads.load_staged_fares(spark, *target_inputs.dirs).select("price"), [(300,)]
    )


def test_feeds_are_staged_and_loaded_exactly_once_despite_interruptions_and_late_batches(
    spark, inputs, warehouse
):
    items = [
        make.schedule_item(),
        make.schedule_item(),
        make.schedule_item("ZZ2", to=' a,"b"\r\n'),
        make.schedule_item(""),
    ]
    offer_response = make.offers(
        [make.offer(cabin=""), make.offer(price="1", cabin=None)]
    )
    inputs.add(
        flight_history=[make.flight()],
        schedule_pages=[make.page(items)],
        offer_responses=[offer_response],
    )
    with stopped_before(FLIGHTS.name):
        loads.stage_and_load_feeds(spark, *inputs.dirs)
    inputs.add(schedule_pages=[make.page([make.schedule_item()], batch=2)])
    for _ in range(2):
        added_df = loads.stage_and_load_feeds(spark, *inputs.dirs).select(
            "kind", "arrival_city", "price"
        )
        assert_rows_equal(
            added_df,
            [("flights", "NRT", None)] * 3
            + [("flights", ' a,"b"\r\n', None), ("fares", None, 300)],
        )
    assert (warehouse.read(FLIGHTS).count(), warehouse.read(FARES).count()) == (5, 1)
    assert_rows_equal(
        warehouse.read(TableSpec("reports", "rejected_staged_flights")).select(
            "reason"
        ),
        [("missing_key",)],
    )


def test_draft_bridge_rows_are_exported_in_csv_upload_format(spark, inputs):
    city = {"iata_code": "NRT", "city_name": "Tokyo", "country_iso2": "JP"}
    country = {"country_iso2": "JP", "country_name": "Japan", "currency_name": "Yen"}
    inputs.add(
        flight_history=[make.flight()],
        catalog_pages=[
            make.catalog_page("cities", city),
            make.catalog_page("countries", country),
        ],
    )
    draft_bridge_rows(spark, *inputs.dirs)
    (csv_path,) = Path(inputs.warehouse_dir).glob("exports/draft_bridge_rows/*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines()))[1:] == [
        ["JP", "Tokyo", "NRT", "Japan", "Yen", "", ""]
    ]


def test_table_compaction_preserves_rows_and_reports_superseded_folders(
    spark, inputs, warehouse
):
    table = warehouse.table(FLIGHTS)
    extended_spec = FLIGHTS.plus(stored_rows="bigint")
    inputs.add(flight_history=[make.flight(), make.flight(departs=at(1))])
    flights_df = warehouse.read(FLIGHTS)
    table.append(flights_df)
    warehouse.table(extended_spec).append(
        flights_df.filter("created_date = '2024-01-15'").selectExpr(
            "*", "7 AS stored_rows"
        )
    )
    old_rows = collect_sorted_rows(warehouse.read(extended_spec))
    old_folders = warehouse.table(FLIGHTS).folders([jan(15)])

    assert_rows_equal(
        loads.tidy_stored_tables(spark, *inputs.dirs),
        [("raw", FLIGHTS.name, 3, 3, 2, 2)],
    )
    assert_rows_equal(warehouse.read(extended_spec), old_rows)
    assert warehouse.table(FLIGHTS).folders([jan(1)]) == table.folders([jan(1)])
    assert_rows_equal(
        warehouse.read(loads.SUPERSEDED_FOLDERS),
        [(old_folders[0],), (str(Path(old_folders[1]).parent),)],
    )
