"""Table specs for the landing and raw layers. Marts and reports are declared alongside their jobs.

All timestamps are timezone-naive: flight times are in the airport's local time, and fetch times are in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY_TYPE = "decimal(38,0)"
TIMESTAMP = "timestamp_ntz"

# The layer for responses and files that have been received but not yet parsed.
LANDING = "landing"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark SQL types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table's location, schema and constraints.

    A table without declared ``columns`` takes its schema from the data written to it. ``day_from`` names a date or
    timestamp column used to partition the table by day, so that days can be read and overwritten individually.
    ``delivered_as`` names the input table that seeds this table, if that differs from ``name``.
    """

    layer: str
    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    day_from: str | None = None
    delivered_as: str | None = None

    def plus(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with extra metadata columns, which are null in files written without them."""
        return replace(self, columns={**self.columns, **columns})


FLIGHT_KEY = ("flight_iata", "departure_sched_time")

CITY_CODES = TableSpec(
    "raw",
    "city_codes",
    {
        "country_code": "string",
        "city_code": "string",
        "country_name": "string",
        "city_name": "string",
        "weather_city": "string",
        "country_kor": "string",
    },
    key=("city_code",),
    required=("country_code", "city_code"),
)

LOCATIONS = TableSpec(
    "raw",
    "locations",
    {"country": "string", "city": "string", "lat": "double", "lon": "double"},
    key=("country", "city"),
    required=("country", "city", "lat", "lon"),
)

FLIGHTS = TableSpec(
    "raw",
    "flight_history",
    {
        "flight_iata": "string",
        "departure_sched_time": TIMESTAMP,
        "arrival_city": "string",
        "arrival_airport": "string",
        "departure_airport": "string",
        "arrival_sched_time": TIMESTAMP,
        "created_date": "string",
        "origin": "string",
    },
    key=FLIGHT_KEY,
    required=FLIGHT_KEY,
    day_from="departure_sched_time",
)

FARES = TableSpec(
    "raw",
    "fare_history",
    {
        "flight_iata": "string",
        "departure_sched_time": TIMESTAMP,
        "price": MONEY_TYPE,
        "cabin": "string",
        "created_date": "string",
    },
    key=(*FLIGHT_KEY, "cabin"),
    required=FLIGHT_KEY,
    day_from="departure_sched_time",
)

WEATHER = TableSpec(
    "raw",
    "weather_history",
    {
        "weather_date": "date",
        "country": "string",
        "city": "string",
        "weather_condition": "string",
        "max_temp": "double",
        "min_temp": "double",
        "rain_amount": "double",
        "created_date": TIMESTAMP,
    },
    key=("weather_date", "country", "city"),
    required=(
        "weather_date",
        "country",
        "city",
        "weather_condition",
        "max_temp",
        "min_temp",
        "rain_amount",
    ),
    max_lengths={"country": 2, "city": 32, "weather_condition": 32},
    day_from="weather_date",
)

RATES = TableSpec(
    "raw",
    "fx_history",
    {
        "exchange_date": "date",
        "country": "string",
        "exchange_rate": "double",
        "currency_unit": "string",
        "created_date": TIMESTAMP,
    },
    key=("exchange_date", "country"),
    required=(
        "exchange_date",
        "country",
        "exchange_rate",
        "currency_unit",
        "created_date",
    ),
    day_from="exchange_date",
)

RESPONSE_ORDER = ("fetched_at", "response_id")

# A row's position in its source feed. Storing it with the row makes merges independent of batch arrival order.
PROVENANCE_TYPE = f"struct<fetched_at:{TIMESTAMP},response_id:bigint,position:int>"

# The input history tables contain every version, and ``row_id`` gives their load order.
INPUT_WEATHER = WEATHER.plus(row_id="bigint")
INPUT_RATES = RATES.plus(row_id="bigint")

# Tie-breaker for equal fetch times: loaded versions sort after input history versions, whose provenance is null.
LOAD_ORDER = ("provenance", "row_id")
VERSION_ORDER = ("created_date", *LOAD_ORDER)

# Specs with the columns needed to select the latest versions. After the first load, the tables hold only those.
WEATHER_VERSIONS = INPUT_WEATHER.plus(provenance=PROVENANCE_TYPE)
RATE_VERSIONS = INPUT_RATES.plus(provenance=PROVENANCE_TYPE)

# Logs of every version from the input history and later loads, used to report on forecast and rate changes.
WEATHER_LOG = replace(
    WEATHER_VERSIONS,
    name="weather_log",
    key=(*WEATHER.key, "provenance"),
    delivered_as=WEATHER.name,
)
RATE_LOG = replace(
    RATE_VERSIONS,
    name="fx_log",
    key=(*RATES.key, "provenance"),
    delivered_as=RATES.name,
)


def _build_response_spec(name: str, **request_keys: str) -> TableSpec:
    columns = {
        "response_id": "bigint",
        "fetched_at": TIMESTAMP,
        **request_keys,
        "body": "string",
    }
    return TableSpec(LANDING, name, columns, key=("response_id",))


SCHEDULE_PAGES = _build_response_spec(
    "schedule_pages", batch_id="bigint", origin="string", page_offset="int"
)
OFFER_RESPONSES = _build_response_spec(
    "offer_responses",
    batch_id="bigint",
    origin="string",
    destination="string",
    departure_date="date",
)
FORECAST_RESPONSES = _build_response_spec(
    "forecast_responses", batch_id="bigint", lat="double", lon="double"
)
RATE_RESPONSES = _build_response_spec("fx_responses")
CATALOG_PAGES = _build_response_spec(
    "catalog_pages", endpoint="string", page_offset="int"
)

CSV_LINES = TableSpec(
    LANDING,
    "csv_lines",
    {
        "line_id": "bigint",
        "file_id": "bigint",
        "kind": "string",
        "load_date": "date",
        "line_no": "int",
        "line": "string",
    },
    key=("line_id",),
)
