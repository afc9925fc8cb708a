"""Transformations for the weather and exchange rate marts."""

from pyspark.sql import DataFrame

from farewind.operators.filters import filter_latest_date
from farewind.plans.lookups import (
    PLACE_KEY,
    get_latest_forecasts,
    get_latest_rates,
    with_place_key,
)

FORECAST_VALUE_COLUMNS = ("weather_condition", "max_temp", "min_temp", "rain_amount")


def join_weather_city(forecasts: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Join each forecast to every matching row of the city code mapping, on country and city."""
    joined = forecasts.withColumnRenamed("weather_date", "date").join(
        with_place_key(city_codes), list(PLACE_KEY)
    )
    return joined.select("date", "country_code", "city_code", *FORECAST_VALUE_COLUMNS)


def city_weather(weather: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Return the latest forecast for each date in ``weather``, per row of the city code mapping."""
    return join_weather_city(get_latest_forecasts(weather), city_codes)


def distinct_countries(city_codes: DataFrame) -> DataFrame:
    """Return the distinct pairs of country code and Korean name, so that joining rates does not fan out per city."""
    return city_codes.select("country_code", "country_kor").distinct()


def get_current_rates(rates: DataFrame) -> DataFrame:
    """Return each country's latest rate on the most recent quote date, keyed by ``country_kor``.

    Countries with no quote on that date are omitted.
    """
    return get_latest_rates(
        filter_latest_date(rates, "exchange_date")
    ).withColumnRenamed("country", "country_kor")


def join_fx_country(quotes: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Join each quote to every matching country code, on the Korean country name."""
    joined = quotes.withColumnRenamed("exchange_date", "date").join(
        distinct_countries(city_codes), "country_kor"
    )
    return joined.select(
        "date", "country_code", "country_kor", "exchange_rate", "currency_unit"
    )
