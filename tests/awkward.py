"""Random input drawn from small value pools, so that ties, duplicates and boundary values are common.

All data here, including the malformed response bodies and CSV lines, is synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests import inputs as make

CODES = ["ICN", "AAA", "BBB", "CCC", "DDD", "EEE", "aaa", "AAA ", "LONG", ""]
COUNTRIES = ["KR", "KR", "NA", "NA", "DE", "KOR"]
CITIES = [
    "Alba",
    "Alba",
    "Brno",
    "Zoë",
    "Zoe\u0308",
    "alba",
    "Al-ba ",
    "",
    "\U0001f334",
    "\ufb01",
    "x" * 33,
]
KOREAN_COUNTRY_NAMES = ["독일", "중국", "일본", "덴마크", "일본 "]
FLIGHT_NUMBERS = ["ZZ1", "ZZ2", "ZZ3", "YY1", "YY2", "zz1", "Z", ""]
CABINS = [
    "ECONOMY",
    "ECONOMY",
    "ECONOMY",
    "BUSINESS",
    "FIRST",
    "PREMIUM_ECONOMY",
    "economy",
    "",
    None,
]
CONDITIONS = ["Clear", "Clear", "Rain", "rain", ""]
NAMES = [
    "Field",
    'A "B", C',
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    '"',
    '""',
    "#",
    "\\N",
    "",
    None,
]
PRICES = [0, 10, 90, 100, 100, 101, 110, 120, 300, 301, 1000, -5, 10**17, None]
PRICE_TEXTS = ["100", "90", "89.5", "90.5", "100.49", "-0.5", "0", "007", "9" * 30]
BAD_PRICE_TEXTS = [
    "9" * 31,
    "1e3",
    " 5",
    "5\n",
    "1,000",
    ".5",
    "5.",
    "+5",
    "NaN",
    "٣",
    "",
]
BAD_TIME_TEXTS = [
    "2024-02-30T09:00:00",
    "2024-01-15T24:00:00",
    "2024-01-15T09:00:60",
    "2024-01-15 09:00:00",
    "2024-1-15T09:00:000",
    "0000-01-15T09:00:00",
    "2024-01-15T09:00",
    "",
]
TIMES_OF_DAY = [
    "00:00",
    "00:30",
    "01:00",
    "02:30",
    "06:00",
    "06:00:00.000001",
    "07:00",
    "23:00",
    "23:30",
    "23:59:59.999999",
]
# 2024-03-10 02:30 falls in the DST gap of the test session's time zone.
DAYS = [
    *map(make.jan, (1, 2, 8, 9, 14, 15, 15, 15, 16, 17)),
    date(2023, 12, 31),
    date(2024, 3, 10),
]
POINTS = [
    (0.0, 0.0),
    (-0.0, 1),
    (1.25, 0.5),
    (89.5, 10),
    (89.25, -170),
    (5, 179.75),
    (5.5, -179.5),
    (95, 0),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    return _RandomRowGenerator(seed).tables()


class _RandomRowGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "city_codes": self.repeated(self.bridge, 18),
            "locations": self.repeated(self.location, 24)
            + [make.location("x" * 33, "KOR", 7.0, 7.0)],
            "flight_history": self.repeated(self.flight, 900),
            "fare_history": self.repeated(self.fare, 1200),
            "weather_history": [self.forecast() for _ in range(2500)],
            "fx_history": [self.rate() for _ in range(80)],
            "schedule_pages": [self.page() for _ in range(60)],
            "offer_responses": [self.offers() for _ in range(500)],
            "forecast_responses": [self.forecasts() for _ in range(80)],
            "fx_responses": [self.quotes() for _ in range(60)],
            "catalog_pages": [self.catalog_page() for _ in range(50)],
            "csv_lines": self.csv_lines(),
        }
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def repeated(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5)

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self) -> datetime:
        return datetime.fromisoformat(
            f"{self.choice(DAYS)}T{self.choice(TIMES_OF_DAY)}"
        )

    def fetched(self) -> datetime:
        return make.at(
            self.choice([15, 16]),
            self.choice(["01:00", "01:14:59", "01:15", "14:59:59", "15:00"]),
        )

    def time_text(self) -> str:
        valid = self.moment().isoformat(timespec="seconds") + self.choice(
            ["", "Z", "+09:00", ".5-05:00"]
        )
        return self.mostly(valid, BAD_TIME_TEXTS)

    def price_text(self) -> str:
        return self.mostly(self.choice(PRICE_TEXTS), BAD_PRICE_TEXTS)

    def measure(self, values: list[float]) -> float:
        return self.mostly(
            self.choice(values), [math.nan, math.inf, -math.inf, -0.0], 0.06
        )

    def body(self, payload) -> str | None:
        text = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        invalid = [
            None,
            "",
            " ",
            "<html>502</html>",
            "null",
            "7",
            '"text"',
            '{"data":null}',
            '{"data":{},"daily":"x"}',
        ]
        invalid += [
            '{"Data":[{}],"Daily":[{}]}',
            "{'data':[]}",
            text[:-1],
            text[: len(text) // 2],
        ]
        invalid += [text + "}", text + "]", text + " x", text + text, f"{text},{text}"]
        return self.mostly(self.choice([text, f" {text}\n"]), invalid, 0.25)

    def thinned(self, record: dict, error_rate: float = 0.08):
        """Return the record or, with probability ``error_rate``, None or a copy with one field missing or null."""
        field_name = self.choice(list(record))
        without_field = {
            key: value for key, value in record.items() if key != field_name
        }
        return self.mostly(
            record,
            [None, without_field, {**without_field, field_name: None}],
            error_rate,
        )

    def bridge(self) -> dict:
        city = self.choice([*CITIES, None])
        country_kor = self.choice([*KOREAN_COUNTRY_NAMES, None])
        return make.bridge(
            self.choice(CODES),
            self.choice(COUNTRIES),
            city,
            country_kor,
            city_name=self.choice(NAMES),
        )

    def location(self) -> dict:
        return make.location(
            self.choice(CITIES[:-1]), self.choice(COUNTRIES[:4]), *self.choice(POINTS)
        )

    def flight(self) -> dict:
        route = self.choice([*CODES, "AAA", "AAA", None]), self.choice(CODES[:4])
        names = {
            "arrival_airport": self.choice(NAMES),
            "departure_airport": self.choice(NAMES),
        }
        departure_time = self.moment()
        arrival_time = self.mostly(
            departure_time + timedelta(hours=1),
            [self.moment(), self.moment(), None],
            0.4,
        )
        return make.flight(
            self.choice(FLIGHT_NUMBERS), departure_time, *route, arrival_time, **names
        )

    def fare(self) -> dict:
        return make.fare(
            self.choice(FLIGHT_NUMBERS),
            self.moment(),
            self.choice(PRICES),
            self.choice(CABINS),
        )

    def forecast(self) -> dict:
        valid_at = self.moment()
        fetched_at = self.mostly(
            valid_at - timedelta(days=self.choice([-1, 0, 0, 1, 3, 3, 4, 7, 8])),
            [self.fetched()],
        )
        return make.forecast(
            valid_at.date(),
            fetched_at,
            self.measure([1.5, 10.0, 10.0, 25.25]),
            self.mostly(self.choice(CONDITIONS), ["y" * 33], 0.03),
            self.measure([0.0, 0.0, 0.0, 2.5]),
            self.choice(CITIES),
            country=self.choice(COUNTRIES),
            min_temp=self.measure([0.0, -3.0]),
        )

    def rate(self) -> dict:
        value = self.measure([0.0, -1.0, 9.0, 9.5, 1440.5])
        return make.rate(
            self.choice(DAYS[1:-2]),
            value,
            self.choice(KOREAN_COUNTRY_NAMES),
            self.fetched(),
        )

    def page(self) -> dict:
        def make_item() -> dict:
            arrival_time = self.choice(
                ["2024-01-15T12:00:00", "2024-01-15T12:00:00", self.time_text(), None]
            )
            number = self.choice([*FLIGHT_NUMBERS, None])
            destination = self.choice(["AAA", "AAA", "BBB", "", None])
            return self.thinned(
                make.schedule_item(number, self.time_text(), destination, arrival_time)
            )

        body = self.body(
            {
                "data": [
                    make_item()
                    for _ in range(self.choice([0, 3, 99, 100, 100, 100, 101]))
                ]
            }
        )
        offset = self.choice([0, 0, 100, 100, 200, 300, 500, 150])
        return make.page(
            body, offset, self.fetched(), self.randrange(6), self.choice(CODES[:2])
        )

    def offers(self) -> dict:
        def make_offer() -> dict:
            number = self.mostly(self.choice("12"), [None, ""])
            carrier = self.mostly("ZZ", [None, "YY"])
            price = self.price_text()
            total = self.price_text()
            offer = make.offer(
                number, price, self.choice(CABINS), self.time_text(), total, carrier
            )
            incomplete_offers = [
                {**offer, "itineraries": [{"segments": []}]},
                {**offer, "travelerPricings": []},
            ]
            return self.thinned(self.mostly(offer, incomplete_offers, 0.05))

        body = self.body(
            {"data": [make_offer() for _ in range(self.choice([0, 1, 5, 20]))]}
        )
        request = (
            self.choice(["AAA", "BBB", "", None]),
            self.choice(DAYS),
            self.randrange(6),
            self.choice(CODES[:2]),
        )
        return make.offers(body, self.fetched(), *request)

    def forecasts(self) -> dict:
        def make_daily_forecast() -> dict:
            weather_edge_cases = [[], [None], [{}], None, [{"main": "y" * 33}]]
            weather = self.mostly(
                [{"main": self.choice(CONDITIONS)}], weather_edge_cases, 0.2
            )
            rain = self.choice([None, 0, 1.5])
            entry = make.daily_forecast(
                self.choice(DAYS), self.choice([5, 7.5]), weather=weather, rain=rain
            )
            return self.thinned(
                {**entry, "dt": entry["dt"] + self.choice([0, 43_199, 43_200])}, 0.03
            )

        body = self.body(
            {"daily": [make_daily_forecast() for _ in range(self.choice([0, 3, 5]))]}
        )
        point = self.mostly(self.choice(POINTS), [(7.0, 7.0), (8.0, 8.0), (0.0, 1.0)])
        return make.forecasts(body, self.fetched(), self.randrange(25), *point)

    def quotes(self) -> dict:
        def make_quote() -> dict:
            name = self.choice(
                [
                    "유로",
                    "위안화",
                    "일본 옌",
                    "\u3000일본\u00a0엔 100",
                    "덴마아크\t크로네",
                    "독일\u0085마르크",
                ]
            )
            value = self.mostly(
                self.choice(["1,440.5", "9", "0", "1,2,3", "-4.25"]),
                ["", "N/A", "1e3"],
                0.03,
            )
            return self.thinned(
                make.quote(self.mostly(name, ["", " "], 0.02), value), 0.02
            )

        return make.response(
            self.body([make_quote() for _ in range(self.choice([0, 3, 6]))]),
            self.fetched(),
        )

    def catalog_page(self) -> dict:
        def make_record() -> dict:
            names = {
                f"{kind}_name": self.choice(NAMES)
                for kind in ("airport", "city", "country", "currency")
            }
            codes = {
                "iata_code": self.choice(CODES),
                "city_iata_code": self.choice(CODES),
            }
            return self.thinned(
                {
                    **names,
                    **codes,
                    "country_iso2": self.choice([*COUNTRIES, *CODES, None]),
                },
                0.2,
            )

        pagination = self.thinned({"total": self.choice([200, 250])}, 0.2)
        body = self.body(
            {"pagination": pagination, "data": [make_record() for _ in range(4)]}
        )
        endpoint = self.choice(["airports", "cities", "countries"])
        return make.response(
            body, self.fetched(), endpoint=endpoint, page_offset=100 * self.randrange(5)
        )

    def csv_line(self, values: list, error_rate: float) -> str:
        def format_field(value: str | None) -> str:
            text = (value or "").replace("\n", " ").replace("\r", " ")
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if "," in text or '"' in text or self.random() < 0.2 else text

        line = ",".join(map(format_field, values))
        malformed = [
            line + ",",
            line.rpartition(",")[0],
            '"' + line,
            line + '"',
            '"a"b' + line,
            " " + line,
            " ",
            "",
        ]
        return self.mostly(line, malformed, error_rate)

    def csv_lines(self) -> list[dict]:
        def make_flight() -> list:
            route = [self.choice(CODES), self.choice(NAMES), self.choice(NAMES)]
            return [
                self.choice(FLIGHT_NUMBERS),
                self.time_text(),
                *route,
                self.time_text(),
                "2024-01-15",
                self.choice(CODES),
            ]

        def make_fare() -> list:
            return [
                self.choice(FLIGHT_NUMBERS),
                self.time_text(),
                self.price_text(),
                self.choice(CABINS),
                self.choice(NAMES),
            ]

        def make_city_code() -> list:
            codes = [
                self.choice([*COUNTRIES, ""]),
                self.choice(NAMES),
                self.choice([*CODES, "NEW"]),
            ]
            return [
                *codes,
                "Japan",
                self.choice(NAMES),
                self.choice(CITIES),
                self.choice(KOREAN_COUNTRY_NAMES),
            ]

        def make_location() -> list:
            return [
                self.choice([*COUNTRIES, ""]),
                self.choice(NAMES),
                "-12.5",
                self.mostly("200", ["", "1e1"], 0.03),
            ]

        kinds = {
            "flights": (make_flight, 60, 0.15),
            "fares": (make_fare, 90, 0.15),
            "city_codes": (make_city_code, 10, 0.06),
        }
        kinds |= {"locations": (make_location, 10, 0.04), "other": (make_fare, 2, 0)}
        rows = []
        for kind, (make_row, size, error_rate) in kinds.items():
            for count in (size, size, size, size, size, 0):
                lines = [self.csv_line(make_row(), error_rate) for _ in range(count)]
                rows += make.csv_file(kind, lines, make.jan(self.choice([15, 16, 17])))
        return rows
