"""Build the marts from the raw tables. Each build returns the stored mart; a failed build leaves the old one intact."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from farewind.execution import materialized, run_concurrently
from farewind.operators.constraints import (
    build_violation_predicates,
    first_violated_rule,
)
from farewind.plans.lookups import join_location_city
from farewind.plans.marts import destinations, flights
from farewind.schemas import (
    CITY_CODES,
    FARES,
    FLIGHTS,
    LOCATIONS,
    RATE_VERSIONS,
    WEATHER_VERSIONS,
    TableSpec,
)
from farewind.warehouse import Warehouse

CITY_COORDINATES = TableSpec("analytics", "city_coordinates")
LATEST_FX = TableSpec("analytics", "latest_fx")
DAY_SCHEDULE = TableSpec("analytics", "day_schedule")
ROUTE_MAP = TableSpec("analytics", "route_map")
PRICED_DEPARTURES = TableSpec("analytics", "priced_departures")
PRICED_DEPARTURES_BY_DAY = TableSpec(
    "analytics", "priced_departures_by_day", day_from="departure_datetime"
)

_WEATHER_COLUMNS = {
    "date": "date",
    "country_code": "string",
    "city_code": "string",
    "weather_condition": "string",
    "max_temp": "double",
    "min_temp": "double",
    "rain_amount": "double",
}
CITY_WEATHER = TableSpec(
    "analytics",
    "city_weather",
    _WEATHER_COLUMNS,
    required=tuple(_WEATHER_COLUMNS),
    max_lengths={"country_code": 2, "city_code": 3, "weather_condition": 32},
)
CITY_WEATHER_BY_DAY = replace(CITY_WEATHER, name="city_weather_by_day", day_from="date")

AMBIGUOUS_ORIGINS = TableSpec("reports", "ambiguous_origins")
CITY_WEATHER_VIOLATIONS = TableSpec(
    "reports", "city_weather_violations", key=tuple(_WEATHER_COLUMNS), day_from="date"
)


def build_city_coordinates(warehouse: Warehouse, rebuild: bool = False) -> DataFrame:
    """Create the coordinates mart if it does not exist, or overwrite it if ``rebuild`` is set."""
    coordinates = join_location_city(
        warehouse.read(LOCATIONS), warehouse.read(CITY_CODES)
    )
    write_fn = warehouse.replace_table if rebuild else warehouse.create_table_once
    return write_fn(CITY_COORDINATES, coordinates)


def build_latest_fx(warehouse: Warehouse) -> DataFrame:
    """Overwrite the exchange rate mart. If the rates are partitioned by day, only the latest partition is read."""
    days = warehouse.table(RATE_VERSIONS).days()
    quotes = destinations.get_current_rates(
        warehouse.read(RATE_VERSIONS, [max(days)] if days else None)
    )
    return warehouse.replace_table(
        LATEST_FX, destinations.join_fx_country(quotes, warehouse.read(CITY_CODES))
    )


def build_city_weather(
    warehouse: Warehouse, spec: TableSpec, days: Collection[date] | None
) -> DataFrame:
    """Write the forecasts for ``days`` to a weather mart.

    Rows that violate its constraints are quarantined, never truncated. If the mart is partitioned by day, its other
    partitions are preserved.
    """
    table = warehouse.ensure_table(spec)
    forecasts = destinations.city_weather(
        warehouse.read(WEATHER_VERSIONS, days), warehouse.read(CITY_CODES)
    )
    with materialized(
        forecasts.withColumn(
            "reason", first_violated_rule(build_violation_predicates(spec))
        )
    ) as checked:
        run_concurrently(
            warehouse.spark,
            lambda: table.replace(
                checked.filter("reason IS NULL"), days if spec.day_from else None
            ),
            lambda: warehouse.quarantine(
                CITY_WEATHER_VIOLATIONS, checked.filter("reason IS NOT NULL")
            ),
        )
    return table.read()


def read_schedule(warehouse: Warehouse, days: Collection[date] | None) -> DataFrame:
    """Return the formatted schedule for ``days``, or for all days if ``days`` is None."""
    return flights.day_schedule(
        warehouse.read(FLIGHTS, days), warehouse.read(CITY_CODES)
    )


def build_route_map(warehouse: Warehouse, schedule: DataFrame) -> DataFrame:
    """Overwrite the route map mart using the current city code mapping and locations, and report ambiguous origins."""
    coordinates = join_location_city(
        warehouse.read(LOCATIONS), warehouse.read(CITY_CODES)
    )
    mart, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_table(
            ROUTE_MAP, flights.route_map(schedule, coordinates)
        ),
        lambda: warehouse.replace_table(
            AMBIGUOUS_ORIGINS, flights.find_ambiguous_origins(schedule, coordinates)
        ),
    )
    return mart


def build_priced_departures(
    warehouse: Warehouse, schedule: DataFrame, day: date
) -> DataFrame:
    """Overwrite the priced departures mart from the schedule for ``day``, reading only that day's fares."""
    return warehouse.replace_table(
        PRICED_DEPARTURES,
        flights.priced_departures(schedule, warehouse.read(FARES, [day])),
    )


def build_flight_marts(
    warehouse: Warehouse, day: date
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the schedule for ``day``, build the route map and priced departures marts from it, and return all three."""
    schedule = warehouse.replace_table(DAY_SCHEDULE, read_schedule(warehouse, [day]))
    route_mart, priced_mart = run_concurrently(
        warehouse.spark,
        lambda: build_route_map(warehouse, schedule),
        lambda: build_priced_departures(warehouse, schedule, day),
    )
    return schedule, route_mart, priced_mart
