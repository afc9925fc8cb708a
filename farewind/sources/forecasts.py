"""Parse the weather feed, which returns one multi-day forecast per coordinate pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from farewind.functions.payloads import get_nested_first
from farewind.functions.times import epoch_to_date
from farewind.operators.columns import apply_defaults
from farewind.operators.constraints import (
    build_violation_predicates,
    first_violated_rule,
)
from farewind.operators.joins import anti_join_existing
from farewind.schemas import WEATHER
from farewind.sources.responses import (
    decode,
    explode_items,
    build_provenance,
    find_unreadable_responses,
)

_DAY = "struct<dt: double, weather: array<struct<main: string>>, temp: struct<max: double, min: double>, rain: double>"


def decode_forecasts(responses: DataFrame) -> DataFrame:
    """Decode landed forecast responses."""
    return decode(responses, "daily", _DAY)


def join_forecast_locations(locations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join forecasts to locations on their coordinates to add country and city. Unmatched forecasts are dropped."""
    return forecasts.join(locations, ["lat", "lon"])


def flatten_forecasts(
    decoded: DataFrame, locations: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Return one row per location and forecast day, with dates in time zone ``zone``.

    A missing weather condition defaults to an empty string, and missing rainfall defaults to 0.
    """
    day = col("item")
    daily_forecasts = explode_items(decoded, "day_position").withColumns(
        {
            "weather_date": epoch_to_date(day["dt"], zone),
            "weather_condition": coalesce(
                get_nested_first(day, "weather")["main"], lit("")
            ),
            "max_temp": day["temp"]["max"],
            "min_temp": day["temp"]["min"],
            "rain_amount": coalesce(day["rain"], lit(0.0)),
        }
    )
    return join_forecast_locations(locations, daily_forecasts.drop("item"))


def find_invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the flattened forecasts that violate a weather table constraint, with the first violation as ``reason``."""
    return forecasts.withColumn(
        "reason", first_violated_rule(build_violation_predicates(WEATHER))
    ).filter("reason IS NOT NULL")


def build_weather_rows(forecasts: DataFrame, refuse_by: str) -> DataFrame:
    """Project flattened forecasts to the weather table schema, with provenance.

    One invalid row rejects every row that shares its ``refuse_by`` column, either ``batch_id`` or ``response_id``.
    """
    accepted = anti_join_existing(
        forecasts, find_invalid_forecasts(forecasts), [refuse_by]
    )
    with_defaults = apply_defaults(accepted, {"created_date": col("fetched_at")})
    return with_defaults.select(*WEATHER.columns, build_provenance("day_position"))


def refused_forecasts(decoded: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return unreadable or invalid responses with their batch and coordinates, one row per response and ``reason``."""
    unreadable = find_unreadable_responses(decoded)
    return unreadable.unionByName(
        find_invalid_forecasts(forecasts).select(*unreadable.columns).distinct()
    )
