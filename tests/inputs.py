"""Builders for input rows. All values, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farewind import schemas

INPUT_TABLES = {
    spec.name: spec
    for spec in (
        schemas.CITY_CODES,
        schemas.LOCATIONS,
        schemas.FLIGHTS,
        schemas.FARES,
        schemas.INPUT_WEATHER,
        schemas.INPUT_RATES,
        schemas.SCHEDULE_PAGES,
        schemas.OFFER_RESPONSES,
        schemas.FORECAST_RESPONSES,
        schemas.RATE_RESPONSES,
        schemas.CATALOG_PAGES,
        schemas.CSV_LINES,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    schemas.TIMESTAMP: pa.timestamp("us"),
    schemas.MONEY_TYPE: pa.decimal128(38, 0),
}

_ids = count(1)


class Inputs:
    """An input directory with one subdirectory of Parquet files per table, plus a warehouse directory."""

    def __init__(self, root: Path, empty_tables=tuple(INPUT_TABLES)):
        self.data_dir = str(root / "input")
        self.warehouse_dir = str(root / "warehouse")
        self.add(**dict.fromkeys(empty_tables, []))

    @property
    def dirs(self) -> tuple[str, str]:
        """The input and warehouse directories, in the order that jobs accept them."""
        return self.data_dir, self.warehouse_dir

    def add(self, **tables: list[dict]) -> "Inputs":
        """Append one Parquet file with the given rows to each named table."""
        for name, rows in tables.items():
            schema = pa.schema(
                {
                    column: _ARROW_TYPES[dtype]
                    for column, dtype in INPUT_TABLES[name].columns.items()
                }
            )
            table_dir = Path(self.data_dir) / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"part-{next(_ids):06d}.parquet",
            )
        return self


def jan(day: int) -> date:
    return date(2024, 1, day)


def at(day: int, time_of_day: str = "00:00") -> datetime:
    return datetime.fromisoformat(f"{jan(day)}T{time_of_day}")


MORNING = at(15, "09:00")
FETCHED_AT = at(15, "01:00")


def bridge(
    city_code="NRT",
    country_code="JP",
    weather_city="Tokyo",
    country_kor="일본",
    **other,
) -> dict:
    names = {
        "country_name": "Japan",
        "city_name": weather_city,
        "country_kor": country_kor,
    }
    return {
        "city_code": city_code,
        "country_code": country_code,
        "weather_city": weather_city,
        **names,
        **other,
    }


def location(city="Tokyo", country="JP", lat=35.5, lon=139.5) -> dict:
    return {"country": country, "city": city, "lat": lat, "lon": lon}


def flight(
    number="ZZ1", departs=MORNING, to="NRT", origin="ICN", arrives=None, **other
) -> dict:
    key = {
        "flight_iata": number,
        "departure_sched_time": departs,
        "created_date": str(departs.date()),
    }
    return {
        **key,
        "arrival_city": to,
        "origin": origin,
        "arrival_sched_time": arrives,
        **other,
    }


def fare(number="ZZ1", departs=MORNING, price=300, cabin="ECONOMY") -> dict:
    key = {
        "flight_iata": number,
        "departure_sched_time": departs,
        "created_date": str(departs.date()),
    }
    return {**key, "price": price, "cabin": cabin}


def forecast(
    day=jan(15),
    fetched=FETCHED_AT,
    high=10.0,
    condition="Clear",
    rain=0.0,
    city="Tokyo",
    **other,
) -> dict:
    key = {
        "row_id": next(_ids),
        "weather_date": day,
        "country": "JP",
        "city": city,
        "created_date": fetched,
    }
    return {
        **key,
        "weather_condition": condition,
        "max_temp": high,
        "min_temp": 0.0,
        "rain_amount": rain,
        **other,
    }


def rate(day=jan(15), value=9.0, country="일본", fetched=FETCHED_AT) -> dict:
    key = {
        "row_id": next(_ids),
        "exchange_date": day,
        "country": country,
        "created_date": fetched,
    }
    return {**key, "exchange_rate": value, "currency_unit": "옌"}


def response(body, fetched=FETCHED_AT, **request) -> dict:
    """Build an API response row. String and ``None`` bodies are stored as is; others are serialized to JSON."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"response_id": next(_ids), "fetched_at": fetched, "body": text, **request}


def schedule_item(
    number="ZZ1", departs="2024-01-15T09:00:00+09:00", to="NRT", arrives=None
) -> dict:
    arrival = {"iata": to, "scheduled": arrives}
    return {
        "flight": {"iata": number},
        "departure": {"scheduled": departs},
        "arrival": arrival,
    }


def page(payload, offset=0, fetched=FETCHED_AT, batch=1, origin="ICN") -> dict:
    body = {"data": payload} if isinstance(payload, list) else payload
    return response(body, fetched, batch_id=batch, origin=origin, page_offset=offset)


def offer(
    number="1",
    price="300",
    cabin="ECONOMY",
    departs="2024-01-15T09:00:00",
    total=None,
    carrier="ZZ",
) -> dict:
    return {
        "itineraries": [
            {
                "segments": [
                    {
                        "carrierCode": carrier,
                        "number": number,
                        "departure": {"at": departs},
                    }
                ]
            }
        ],
        "price": {"total": total},
        "travelerPricings": [
            {"price": {"total": price}, "fareDetailsBySegment": [{"cabin": cabin}]}
        ],
    }


def offers(
    payload, fetched=FETCHED_AT, to="NRT", day=jan(15), batch=1, origin="ICN"
) -> dict:
    body = {"data": payload} if isinstance(payload, list) else payload
    return response(
        body, fetched, batch_id=batch, origin=origin, destination=to, departure_date=day
    )


def daily_forecast(day=jan(15), high=10.0, **other) -> dict:
    noon_epoch_seconds = (day - date(1970, 1, 1)).days * 86_400 + 43_200
    return {"dt": noon_epoch_seconds, "temp": {"max": high, "min": 0.0}, **other}


def forecasts(days, fetched=FETCHED_AT, batch=1, lat=35.5, lon=139.5) -> dict:
    return response(
        {"daily": days} if isinstance(days, list) else days,
        fetched,
        batch_id=batch,
        lat=lat,
        lon=lon,
    )


def quote(name="일본 옌", value="9.0") -> dict:
    return {"cur_nm": name, "deal_bas_r": value}


def catalog_page(endpoint: str, *records: dict, offset=0) -> dict:
    return response(
        {"pagination": {"total": 3}, "data": records},
        endpoint=endpoint,
        page_offset=offset,
    )


def csv_file(kind: str, lines: list[str], day=jan(15)) -> list[dict]:
    """Build the landing rows for one CSV file: a header followed by ``lines``."""
    file_metadata = {"file_id": next(_ids), "kind": kind, "load_date": day}
    return [
        {**file_metadata, "line_id": next(_ids), "line_no": line_no, "line": line}
        for line_no, line in enumerate(["header", *lines], start=1)
    ]
