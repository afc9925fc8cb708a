"""Test the reports against hand-computed results for ties, nulls, duplicates and boundaries. All input is synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from farewind.registry import JOBS
from farewind.sources.offers import FareSearchParams
from tests.inputs import (
    MORNING,
    Inputs,
    at,
    bridge,
    catalog_page,
    csv_file,
    daily_forecast,
    fare,
    flight,
    forecast,
    forecasts,
    jan,
    schedule_item,
    location,
    offer,
    offers,
    page,
    quote,
    rate,
    response,
)
from tests.support import assert_rows_equal


@dataclass(frozen=True)
class ReportCase:
    """A job name, its input tables, and the expected rows for a subset of its output columns."""

    job: str
    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    options: dict = field(default_factory=dict)


def make_full_page(start: int, day: int = 15) -> list[dict]:
    return [
        schedule_item(f"ZZ{number}", f"2024-01-{day}T09:00:00")
        for number in range(start, start + 100)
    ]


def with_stopover(direct_offer: dict) -> dict:
    return direct_offer | {
        "itineraries": [{"segments": direct_offer["itineraries"][0]["segments"] * 2}]
    }


# Offset 0 is retried, 100 is never parseable, 200 ends pagination and 300 is past the last page.
PAGES = [
    page([schedule_item("OLD1", to="OLD")]),
    page(make_full_page(0, day=16), fetched=at(15, "02:00")),
    page("<html>", 100),
    page(
        [
            schedule_item("ZZ900", "2024-01-16T23:00:00-09:00", "KIX"),
            schedule_item("ZZ901", to="FUK"),
            schedule_item(None, to="CTS"),
        ],
        200,
    ),
    page([schedule_item("ZZ999", "2024-01-16T09:00:00", "OKA")], 300),
]
OFFER_RESPONSES = [
    offers(None, day=jan(16)),
    offers([offer("1", "300.5"), offer("1", "100"), offer("2", "7")], day=jan(16)),
    offers([offer("3")], to="FUK"),
]
RATE_RESPONSES = [
    response(
        [quote("위안화", "1,234.5"), quote(" 일본　옌 백", "1e3"), quote(None)],
        at(15, "15:00"),
    ),
    response({"error": 1}),
]
AIRPORT_PAGES = [
    catalog_page("airports", {"airport_name": "Superseded"}),
    catalog_page(
        "airports",
        {"airport_name": "A", "country_name": "Ja\r\npan"},
        {"airport_name": "a", "country_name": "Japan"},
    ),
    catalog_page("airports", {"airport_name": "A"}, offset=100),
    catalog_page("airports", {"airport_name": "Stray"}, offset=200),
]
FARE_LINES = csv_file(
    "fares",
    [
        "ZZ1,2024-01-15T09:00:00,5,ECONOMY,x",
        "ZZ2,2024-01-15T09:00:00,,,x",
        "ZZ2,2024-01-15T09:00:00,9,,x",
        "ZZ3,2024-01-15T09:00:00,2.5,FIRST,x",
        ",never,x,,x",
        "ZZ4,2024-02-30T09:00:00,x,,x",
        "ZZ4,2024-01-15T09:00:00,1e3,,x",
        'ZZ4,"open,1,,x',
    ],
)
# ZZ1 is stored twice for Narita and once for Osaka, ZZ2 has no complete fare, and YY1 has an unknown destination code.
NETWORK_TABLES = {
    "city_codes": [
        bridge(),
        bridge(),
        bridge("KIX", weather_city="Osaka"),
        bridge("ICN", "KR", "Seoul", "한국"),
    ],
    "locations": [
        location(lat=0.0, lon=179.5),
        location("Seoul", "KR", 0.0, -179.5),
        location("tokyo"),
    ],
    "flight_history": [
        flight(),
        flight(),
        flight(to="KIX"),
        flight("ZZ2"),
        flight("YY1", to="nrt"),
        flight("YY2", to=None),
    ],
    "fare_history": [
        fare(),
        fare(price=900, cabin="BUSINESS"),
        fare("ZZ2", price=1, cabin=None),
        fare("XX1", price=0),
    ],
    "weather_history": [
        forecast(high=5.0),
        forecast(high=6.0),
        forecast(high=7.0, fetched=at(14)),
        forecast(city="Nara"),
    ],
    "fx_history": [
        rate(jan(12), 10.0),
        rate(jan(14), 0.0),
        rate(jan(16), 11.0),
        rate(country="중국"),
    ],
}
RATE_TABLES = {
    "fx_history": [
        rate(jan(12), 3.0),
        rate(jan(12), 1.0),
        rate(jan(12), 5.0, fetched=at(14)),
        rate(jan(14), 4.0),
        rate(jan(15), 0.0),
        rate(jan(14), 2.0, "중국"),
    ]
}
LEAD_TIME_TABLES = {
    "weather_history": [
        forecast(jan(10), at(9, "01:00"), 99.0),
        forecast(jan(10), at(9, "02:00"), 1.0, rain=1.0),
        forecast(jan(10), at(10), 4.0),
        forecast(jan(11), at(10), 10.0),
        forecast(jan(11), at(11), 6.0),
        forecast(jan(11), at(4), 8.0),
        forecast(jan(11), at(3), 0.0),
        forecast(jan(12), at(11), 0.0),
    ]
}
FARE_SEARCH_TABLES = {
    "offer_responses": [
        offers([offer("9", total="1")]),
        offers(
            [
                offer("1", total="50"),
                with_stopover(offer("2", None, total="9.5")),
                offer("3", total="50"),
                offer("4"),
            ]
        ),
        offers("cut off"),
        offers([offer(total="1")], to="KIX"),
        offers([], to="KIX"),
        offers([offer(total="1")], to=None),
    ]
}
KM_PER_DEGREE = 6371 * math.pi / 180


def make_priced_flights(*prices: int, to: str = "NRT") -> dict[str, list[dict]]:
    flight_numbers = [f"{to}{number}" for number in range(len(prices))]
    fares = [fare(number, price=price) for number, price in zip(flight_numbers, prices)]
    return {
        "flight_history": [flight(number, to=to) for number in flight_numbers],
        "fare_history": fares,
    }


def union_tables(*datasets: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in set().union(*datasets)
    }


CASES = [
    ReportCase(
        "fare_requests",
        {"schedule_pages": PAGES},
        "destination departure_date non_stop",
        [("NRT", jan(16), True), ("KIX", jan(16), True)],
    ),
    ReportCase(
        "fare_requests",
        {"schedule_pages": [page([schedule_item()])]},
        "adults non_stop max_offers",
        [(1, False, 10)],
        {"terms": FareSearchParams(allow_stops=True, max_offers=10)},
    ),
    ReportCase(
        "lookup_offers",
        {"schedule_pages": PAGES, "offer_responses": OFFER_RESPONSES},
        "destination attempts answered offers",
        [("NRT", 2, True, 3), ("KIX", 0, False, 0)],
    ),
    ReportCase(
        "flatten_flights",
        {"schedule_pages": PAGES[2:]},
        "item_position flight_iata departure_sched_time",
        [
            (0, "ZZ900", at(16, "23:00")),
            (1, "ZZ901", MORNING),
            (2, None, MORNING),
            (0, "ZZ999", at(16, "09:00")),
        ],
    ),
    ReportCase(
        "scan_flight_pages",
        {"schedule_pages": PAGES},
        "flight_iata",
        [(f"ZZ{n}",) for n in (*range(100), 900, 901)],
    ),
    ReportCase(
        "preview_flights",
        {"schedule_pages": PAGES},
        "row_no flight_iata",
        list(
            enumerate(
                [
                    "OLD1",
                    "ZZ900",
                    "ZZ901",
                    None,
                    "ZZ999",
                    "ZZ0",
                    "ZZ1",
                    "ZZ2",
                    "ZZ3",
                    "ZZ4",
                ],
                1,
            )
        ),
    ),
    ReportCase(
        "schedule_page_audit",
        {"schedule_pages": [*PAGES, page(make_full_page(0), batch=2)]},
        "responses unreadable last_offset used_pages stray_pages missing_pages item_count complete",
        [(5, 1, 200, 2, 1, 1, 103, False), (1, 0, None, 1, 0, 0, 100, False)],
    ),
    ReportCase(
        "missing_schedule_pages",
        {"schedule_pages": [*PAGES, page(make_full_page(0), batch=2)]},
        "batch_id first_missing last_missing",
        [(1, 100, 100), (2, 100, None)],
    ),
    ReportCase(
        "pending_flights",
        {"schedule_pages": PAGES[3:], "flight_history": [flight("ZZ901")]},
        "flight_iata",
        [("ZZ900",)],
    ),
    ReportCase(
        "pending_fares",
        {
            "schedule_pages": PAGES,
            "offer_responses": OFFER_RESPONSES,
            "fare_history": [fare("ZZ2")],
        },
        "flight_iata price created_date",
        [("ZZ1", 301, "2024-01-16")],
    ),
    ReportCase(
        "forecast_requests",
        {
            "locations": [location(), location(), location("Nara", lat=1e-6)],
            "forecast_responses": [
                forecasts([]),
                forecasts(None),
                forecasts([daily_forecast()], at(16)),
            ],
        },
        "run_date request attempts answered",
        [
            (jan(15), "lat=35.50000&lon=139.50000&units=metric", 2, False),
            (jan(16), "lat=35.50000&lon=139.50000&units=metric", 1, True),
            (jan(15), "lat=0.00000&lon=139.50000&units=metric", 0, False),
            (jan(16), "lat=0.00000&lon=139.50000&units=metric", 0, False),
        ],
    ),
    ReportCase(
        "flatten_forecasts",
        {
            "locations": [location()] * 2,
            "forecast_responses": [
                forecasts([daily_forecast(rain=2, weather=[{"main": "Rain"}]), {}])
            ],
        },
        "day_position weather_date weather_condition max_temp rain_amount",
        [(0, jan(15), "Rain", 10.0, 2.0), (1, None, "", None, 0.0)] * 2,
    ),
    ReportCase(
        "forecast_violations",
        {
            "locations": [location("é" * 32)],
            "forecast_responses": [
                forecasts([{}, daily_forecast(weather=[{"main": "x" * 33}])]),
                forecasts(None, batch=2),
            ],
        },
        "batch_id candidate_rows no_date no_max_temp long_city long_condition passed",
        [(1, 2, 1, 1, 0, 1, False), (2, 0, 0, 0, 0, 0, True)],
    ),
    ReportCase(
        "clean_fx_quotes",
        {"fx_responses": RATE_RESPONSES},
        "exchange_date label currency_unit exchange_rate is_valid",
        [
            (jan(16), "위안화", "위안화", 1234.5, True),
            (jan(16), "일본", "옌", None, False),
            (jan(16), None, None, 9.0, False),
        ],
    ),
    ReportCase(
        "expand_aliases",
        {"fx_responses": RATE_RESPONSES},
        "label country quotes",
        [("위안화", "중국", 1), ("일본", "일본", 1)],
    ),
    ReportCase(
        "scan_catalog_pages",
        {"catalog_pages": AIRPORT_PAGES},
        "page_offset airport_name",
        [(0, "A"), (0, "a"), (100, "A")],
    ),
    ReportCase(
        "catalog_value_lists",
        {"catalog_pages": AIRPORT_PAGES},
        "field_name field_value records",
        [
            ("airport_name", "A", 2),
            ("airport_name", "a", 1),
            ("country_name", "Japan", 2),
            ("city_iata_code", None, 3),
        ],
    ),
    ReportCase(
        "response_quality",
        {
            "schedule_pages": [
                page(body)
                for body in (
                    "",
                    '{"data":[{}]},null],"x":[1',
                    '{"Data":[]}',
                    [],
                    [{}, None],
                )
            ]
        },
        "status responses records",
        [
            ("no_body", 1, 0),
            ("not_json", 1, 0),
            ("no_array", 1, 0),
            ("empty", 1, 0),
            ("ok", 1, 2),
        ],
    ),
    ReportCase(
        "scan_staged_csv",
        {"csv_lines": FARE_LINES},
        "line_no price",
        [(2, 5), (3, None), (4, 9), (5, 3)],
    ),
    ReportCase(
        "load_staged_fares",
        {"csv_lines": FARE_LINES, "fare_history": [fare()] * 2},
        "flight_iata price",
        [("ZZ1", 300), ("ZZ1", 300), ("ZZ2", None), ("ZZ3", 3)],
    ),
    ReportCase(
        "staged_rejects",
        {"csv_lines": FARE_LINES},
        "line_no reason",
        [(6, "missing_key"), (7, "bad_time"), (8, "bad_price"), (9, "field_count")],
    ),
    ReportCase(
        "compact_flights",
        {
            "flight_history": [
                flight(to=None),
                flight(),
                flight(),
                flight(to="KIX", origin="GMP"),
            ]
        },
        "arrival_city origin stored_rows versions",
        [("KIX", "GMP", 4, 3)],
    ),
    ReportCase(
        "compact_weather",
        NETWORK_TABLES,
        "city max_temp versions",
        [("Tokyo", 6.0, 3), ("Nara", 10.0, 1)],
    ),
    ReportCase(
        "day_schedule",
        NETWORK_TABLES,
        "flight_iata city_code",
        [("ZZ1", "NRT")] * 4 + [("ZZ2", "NRT")] * 2 + [("ZZ1", "KIX")],
    ),
    ReportCase(
        "duplicate_keys",
        NETWORK_TABLES,
        "table_name row_count key_count repeated_keys conflicting_keys max_rows_per_key",
        [
            ("flight_history", 6, 4, 1, 1, 3),
            ("fare_history", 4, 4, 0, 0, 1),
            ("weather_history", 4, 2, 1, 1, 3),
            ("fx_history", 4, 4, 0, 0, 1),
            ("city_codes", 4, 3, 1, 0, 2),
            ("locations", 3, 3, 0, 0, 1),
        ],
    ),
    ReportCase(
        "profile_counts",
        {
            "fare_history": [
                fare(cabin=cabin) for cabin in (None, None, "", "first", "FIRST")
            ]
        },
        "row_count null_count distinct_count",
        [(5, 2, 4)] + [(5, 0, 1)] * 4 + [(0, 0, 0)] * 23,
    ),
    ReportCase(
        "unmatched_places",
        NETWORK_TABLES,
        "source_table country_code place lost_rows",
        [
            ("flight_history", None, "nrt", 1),
            ("flight_history", None, None, 1),
            ("weather_history", "JP", "Nara", 1),
            ("locations", "JP", "tokyo", 1),
            ("fx_history", None, "중국", 1),
        ],
    ),
    ReportCase(
        "dashboard_coverage",
        NETWORK_TABLES,
        "flights priced named mapped with_weather with_rate",
        [(5, 2, 3, 2, 2, 3)],
    ),
    ReportCase(
        "bridge_changes",
        NETWORK_TABLES
        | {
            "csv_lines": csv_file(
                "city_codes",
                [
                    "JP,Tokyo,NRT,Japan,,Tokyo,일본",
                    "JP,Osaka,KIX,Japan,,,일본",
                    "JP,,nrt,,,,",
                ],
            )
        },
        "city_code change_type old_rows new_rows flights",
        [
            ("KIX", "changed", 1, 1, 1),
            ("nrt", "added", 0, 1, 1),
            ("ICN", "removed", 1, 0, 0),
        ],
    ),
    ReportCase(
        "draft_bridge_rows",
        {
            "flight_history": [
                flight(to="FUK"),
                flight(to="FUK"),
                flight("ZZ2", to="FUK", origin="FUK"),
                flight("ZZ3"),
            ],
            "city_codes": [bridge(country_kor="나")] * 3
            + [bridge(code, country_kor="다") for code in ("KIX", "CTS")],
            "locations": [location("Fukuoka")],
            "catalog_pages": [
                catalog_page(
                    "cities",
                    {"iata_code": "FUK", "city_name": "Fukuoka", "country_iso2": "JP"},
                )
            ],
        },
        "city_code in_catalog country_name weather_city country_kor flights",
        [("FUK", True, "", "Fukuoka", "다", 2), ("ICN", False, None, None, None, 2)],
    ),
    ReportCase(
        "destination_daily_summary",
        NETWORK_TABLES,
        "city_code flights priced_flights avg_price max_temp exchange_rate",
        [("NRT", 2, 1, 300.0, 6.0, 0.0), ("KIX", 1, 1, 300.0, None, 0.0)],
    ),
    ReportCase(
        "dashboard_rollup",
        NETWORK_TABLES,
        "rollup_level city_code flights destinations carriers max_price",
        [
            ("city", "NRT", 2, 1, 1, 300),
            ("city", "KIX", 1, 1, 1, 300),
            ("country", None, 2, 2, 1, 300),
            ("all", None, 2, 2, 1, 300),
        ],
    ),
    ReportCase(
        "cheapest_destinations",
        union_tables(
            make_priced_flights(5, 0, 0, to="ZZZ"),
            *(
                make_priced_flights(7, to=code)
                for code in ("EEE", "DDD", "CCC", "BBB", "AAA")
            ),
        ),
        "price_rank flight_iata",
        list(enumerate(["ZZZ1", "AAA0", "BBB0", "CCC0", "DDD0"], 1)),
    ),
    ReportCase(
        "return_trip_fares",
        {
            "flight_history": [
                flight(departs=at(1)),
                *(flight("ZZ2", at(day), "ICN", "NRT") for day in (2, 3, 8, 9)),
            ],
            "fare_history": [
                fare(departs=at(1)),
                *(
                    fare("ZZ2", at(day), 50 if day in (3, 8) else 1)
                    for day in (2, 3, 8, 9)
                ),
            ],
        },
        "city_code return_date total_price",
        [("NRT", jan(3), 350)],
    ),
    ReportCase(
        "getaway_frontier",
        union_tables(
            *(
                make_priced_flights(price, to=code)
                | {
                    "city_codes": [bridge(code, weather_city=code)],
                    "weather_history": [forecast(high=high, rain=rain, city=code)],
                }
                for code, price, high, rain in [
                    ("A", 5, 9, 0),
                    ("B", 5, 9, 0),
                    ("C", 6, 9, 0),
                    ("D", 7, 20, 0),
                    ("E", 1, 30, 1),
                ]
            )
        ),
        "city_code",
        [("A",), ("B",), ("D",)],
    ),
    ReportCase(
        "fare_search",
        FARE_SEARCH_TABLES,
        "price_rank flight_iata stops offer_total",
        [(1, "ZZ2", 1, 10), (2, "ZZ1", 0, 50), (3, "ZZ3", 0, 50)],
    ),
    ReportCase(
        "fare_search",
        FARE_SEARCH_TABLES,
        "price_rank flight_iata",
        [(1, "ZZ1")],
        {"non_stop": True, "max_offers": 1},
    ),
    ReportCase(
        "cabin_fares",
        NETWORK_TABLES,
        "flight_iata economy_price cabins business_ratio",
        [("ZZ1", 300, 2, 3.0), ("XX1", 0, 1, None)],
    ),
    ReportCase(
        "fare_calendar",
        {
            "flight_history": [flight(departs=at(day)) for day in (1, 7, 8, 20)],
            "fare_history": [
                fare(departs=at(day), price=10 * day) for day in (1, 7, 8, 20)
            ],
        },
        "min_price previous_price week_low week_avg",
        [
            (10, None, 10, 10.0),
            (70, 10, 10, 40.0),
            (80, 70, 70, 75.0),
            (200, 80, 200, 200.0),
        ],
    ),
    ReportCase(
        "fare_outliers",
        union_tables(
            make_priced_flights(3 * 10**17, 3 * 10**17 + 1, *[10**17] * 8),
            make_priced_flights(
                3 * 10**37 - 1, 3 * 10**37, *[9 * 10**37] * 8, to="KIX"
            ),
            make_priced_flights(1000, *[1] * 8, to="FUK"),
        ),
        "flight_iata group_size direction",
        [("NRT1", 10, "high"), ("KIX0", 10, "low")],
    ),
    ReportCase(
        "approx_fare_quantiles",
        union_tables(
            make_priced_flights(*range(1, 21)),
            make_priced_flights(10**37 + 1, to="KIX"),
        ),
        "city_code fares p10 p50 p90",
        [("NRT", 20, 2, 10, 18), ("KIX", 1, *[10**37 + 1] * 3)],
    ),
    ReportCase(
        "fares_in_local_currency",
        NETWORK_TABLES,
        "flight_iata rate_date local_price",
        [("ZZ1", jan(12), 30.0)],
    ),
    ReportCase(
        "fare_drift",
        {
            "offer_responses": [*OFFER_RESPONSES, offers([offer(price="1")], at(14))],
            "fare_history": [fare(), fare(price=400)],
        },
        "flight_iata stored_price latest_price price_change",
        [("ZZ1", 300, 301, 1)],
    ),
    ReportCase(
        "carrier_fare_coverage",
        NETWORK_TABLES,
        "carrier scheduled_flights priced_flights unscheduled_flights coverage",
        [("ZZ", 2, 1, 0, 0.5), ("YY", 2, 0, 0, 0.0), ("XX", 0, 0, 1, None)],
    ),
    ReportCase(
        "orphan_fares",
        {
            "flight_history": [
                flight(departs=at(14, "23:00")),
                flight(departs=at(15, "01:00")),
            ],
            "fare_history": [
                fare(departs=at(15, time_of_day))
                for time_of_day in ("00:00", "00:00", "01:00", "02:00:01")
            ],
        },
        "fare_rows nearest_departure gap_minutes",
        [(2, at(14, "23:00"), 60.0), (1, None, None)],
    ),
    ReportCase(
        "fx_daily_series",
        RATE_TABLES,
        "calendar_date exchange_rate age_days",
        [
            (jan(12), 1.0, 0),
            (jan(13), 1.0, 1),
            (jan(14), 4.0, 0),
            (jan(15), 0.0, 0),
            (jan(14), 2.0, 0),
            (jan(15), 2.0, 1),
        ],
    ),
    ReportCase(
        "fx_movements",
        RATE_TABLES,
        "polls open_rate high_rate low_rate close_rate change_ratio avg_close_5",
        [
            (3, 5.0, 5.0, 1.0, 1.0, None, 1.0),
            (1, 4.0, 4.0, 4.0, 4.0, 4.0, 2.5),
            (1, 2.0, 2.0, 2.0, 2.0, None, 2.0),
        ],
    ),
    ReportCase(
        "fx_trend",
        RATE_TABLES,
        "quote_days daily_factor fitted_rate projected_rate",
        [(2, 2.0, 4.0, 512.0), (1, None, None, None)],
    ),
    ReportCase(
        "city_weather_outlook",
        {
            "city_codes": [bridge()],
            "weather_history": [
                forecast(jan(day), condition=condition, rain=float(day == 22))
                for day, condition in {
                    14: "Snow",
                    15: "Snow",
                    16: "",
                    18: "",
                    22: "Rain",
                    23: "Snow",
                }.items()
            ],
        },
        "forecast_days wet_days conditions main_condition",
        [(4, 1, ["Snow", "", "", "Rain"], "Rain")],
    ),
    ReportCase(
        "forecast_revisions",
        {
            "weather_history": [
                forecast(fetched=at(14, time_of_day), condition=condition)
                for time_of_day, condition in [
                    ("03:00", "A"),
                    ("01:59", "B"),
                    ("01:59", "A"),
                    ("02:00", "A"),
                    ("02:30", ""),
                ]
            ]
        },
        "valid_from valid_to weather_condition versions",
        [
            (at(14, "01:59"), at(14, "02:30"), "A", 2),
            (at(14, "02:30"), at(14, "03:00"), "", 1),
            (at(14, "03:00"), None, "A", 1),
        ],
    ),
    ReportCase(
        "forecast_error_by_lead",
        LEAD_TIME_TABLES,
        "lead_days pairs mean_error mean_abs_error rms_error rain_agreement",
        [(1, 2, 0.5, 3.5, math.sqrt(12.5), 0.5), (7, 1, 2.0, 2.0, 2.0, 1.0)],
    ),
    ReportCase(
        "forecast_correction",
        LEAD_TIME_TABLES,
        "lead_days intercept slope",
        [(1, 4 - 2 / 9, 2 / 9), (7, None, None)],
    ),
    ReportCase(
        "forecast_before_departure",
        NETWORK_TABLES
        | {
            "weather_history": [
                forecast(fetched=at(12, time_of_day), high=high)
                for high, time_of_day in enumerate(["09:00", "09:00", "09:01"])
            ]
        },
        "flight_iata city_code max_temp",
        [("ZZ1", "NRT", 1.0), ("ZZ2", "NRT", 1.0), ("ZZ1", "KIX", None)],
    ),
    ReportCase(
        "schedule_changes",
        {
            "schedule_pages": [
                page([schedule_item(), schedule_item(to=None)]),
                page([schedule_item(to=None), schedule_item()], fetched=at(16)),
            ]
        },
        "item_position old_city new_city",
        [(1, "NRT", None), (1, None, "NRT")],
    ),
    ReportCase(
        "codeshare_groups",
        {
            "flight_history": [
                *(flight(number, arrives=at(16)) for number in ("ZZ1", "ZZ1", "AA1")),
                flight("BB1"),
                flight("BB2"),
            ],
            "fare_history": [fare(), fare("AA1")],
        },
        "flight_numbers cheapest_flight min_price",
        [(["AA1", "ZZ1"], "AA1", 300)],
    ),
    ReportCase(
        "peak_departure_windows",
        {
            "flight_history": [
                flight(departs=departure_time)
                for departure_time in (
                    at(14, "09:00"),
                    at(14, "10:00"),
                    at(14, "23:30"),
                    at(15),
                    at(15),
                )
            ]
        },
        "day_flights window_start peak_flights",
        [(3, at(14, "23:30"), 2), (1, at(15), 1)],
    ),
    ReportCase(
        "onward_connections",
        {
            "flight_history": [
                flight(departs=at(14), arrives=at(14, "23:30")),
                *(
                    flight("ZZ2", at(15, time_of_day), "KIX", "NRT")
                    for time_of_day in ("00:29", "00:30", "00:30", "05:30", "05:31")
                ),
            ]
        },
        "connections first_connection",
        [(2, at(15, "00:30"))],
    ),
    ReportCase(
        "route_service_spells",
        {"flight_history": [flight(departs=at(day)) for day in (1, 2, 2, 4, 9)]},
        "first_date last_date flights idle_days_before",
        [(jan(1), jan(2), 2, None), (jan(4), jan(4), 1, 1), (jan(9), jan(9), 1, 4)],
    ),
    ReportCase(
        "frequent_routes",
        {
            "flight_history": [flight()] * 997
            + [flight(to="KIX")] * 2
            + [flight(to="FUK"), flight(to=None)]
        },
        "city_code approx_rows total_rows",
        [("NRT", 997, 1000), ("KIX", 2, 1000)],
    ),
    ReportCase(
        "route_arcs",
        NETWORK_TABLES,
        "origin city_code distance_km flights service_days",
        [("ICN", "NRT", KM_PER_DEGREE, 2, 1)],
    ),
    ReportCase(
        "nearby_airports",
        NETWORK_TABLES,
        "city_code nearby_code distance_km",
        [("ICN", "NRT", KM_PER_DEGREE), ("NRT", "ICN", KM_PER_DEGREE)],
    ),
    ReportCase(
        "feed_version_log",
        {
            "locations": [location()] * 2,
            "weather_history": [forecast(high=1.0)],
            "forecast_responses": [
                forecasts([daily_forecast(high=2.0), daily_forecast(high=3.0)]),
                forecasts([daily_forecast(), {}], batch=2),
            ],
            "fx_history": [rate(fetched=at(15, "02:00"))],
            "fx_responses": [response([quote()]), *RATE_RESPONSES],
        },
        "feed source item_position max_temp is_current",
        [
            ("forecast", "stored", None, 1.0, False),
            ("forecast", "landed", 0, 2.0, False),
            ("forecast", "landed", 1, 3.0, True),
            ("rate", "stored", None, None, True),
            ("rate", "landed", 0, None, False),
        ],
    ),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future for each selected case. Cases run concurrently because jobs on small inputs mostly wait."""

    def run_case(case, inputs):
        result_df = JOBS[case.job](spark, *inputs.dirs, **case.options)
        assert_rows_equal(result_df.select(*case.columns.split()), case.expected)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        id(case): executor.submit(
            run_case, case, Inputs(tmp_path_factory.mktemp(case.job)).add(**case.tables)
        )
        for case in selected_cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job)
def test_job_returns_expected_rows(outcomes, case):
    outcomes[id(case)].result()
