"""Deduplicate history tables to one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from farewind.schemas import FLIGHT_KEY, FLIGHTS, VERSION_ORDER, WEATHER


def compact_flights(flights: DataFrame) -> DataFrame:
    """Return one row per flight, with its row count (``stored_rows``) and distinct version count (``versions``).

    The table does not record load order, so versions are sorted by their values, nulls last, and the first is kept.
    Its ``provenance`` is preserved because streams use it to identify the rows they inserted.
    """
    value_cols = [name for name in FLIGHTS.columns if name not in FLIGHT_KEY]
    nulls_last_key = struct(
        *(expr for name in value_cols for expr in (col(name).isNull(), col(name))),
        "provenance",
    )
    versions = flights.groupBy(*FLIGHTS.columns).agg(
        count("*").alias("copies"), F.min("provenance").alias("provenance")
    )
    deduplicated = versions.groupBy(*FLIGHT_KEY).agg(
        F.min(nulls_last_key).alias("kept"),
        F.sum("copies").alias("stored_rows"),
        count("*").alias("versions"),
    )
    return deduplicated.select(
        *FLIGHT_KEY,
        *(f"kept.{name}" for name in value_cols),
        "stored_rows",
        "versions",
        "kept.provenance",
    )


def compact_weather(weather: DataFrame) -> DataFrame:
    """Return the latest fetched forecast per date and place, with its version count (``versions``)."""
    value_cols = [
        name for name in weather.columns if name not in (*WEATHER.key, *VERSION_ORDER)
    ]
    deduplicated = weather.groupBy("city", "country", "weather_date").agg(
        F.max(struct(*VERSION_ORDER, *value_cols)).alias("kept"),
        count("*").alias("versions"),
    )
    return deduplicated.select(*WEATHER.key, "kept.*", "versions").drop("row_id")
