"""Transformations over the versioned forecast history."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    first,
    lit,
    mode,
    nullif,
    sort_array,
    sqrt,
    struct,
    to_date,
    when,
)

from farewind.functions.numbers import all_finite
from farewind.functions.times import epoch_hours
from farewind.operators.joins import asof_join, lookup_join
from farewind.operators.keyed import latest_per_key
from farewind.operators.runs import run_length_encode
from farewind.plans.lookups import (
    PLACE_KEY,
    get_airport_places,
    get_latest_forecasts,
    filter_routed_flights,
)
from farewind.schemas import FLIGHT_KEY, LOAD_ORDER, VERSION_ORDER, WEATHER

# A forecast covers its fetch date plus this many days.
MAX_LEAD_DAYS = 7


def city_weather_outlook(weather: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Summarize the latest forecasts for each airport code. ``weather`` should cover only a few days."""
    latest_forecasts = get_latest_forecasts(
        weather.filter(all_finite("max_temp", "min_temp", "rain_amount"))
    )
    sorted_conditions = sort_array(
        collect_list(struct("weather_date", "weather_condition"))
    )
    place_summaries = latest_forecasts.groupBy(*PLACE_KEY).agg(
        count("*").alias("forecast_days"),
        count_if(col("rain_amount") > 0).alias("wet_days"),
        F.max("max_temp").alias("high_temp"),
        F.min("min_temp").alias("low_temp"),
        F.sum("rain_amount").alias("total_rain"),
        sorted_conditions["weather_condition"].alias("conditions"),
        mode(nullif("weather_condition", lit("")), deterministic=True).alias(
            "main_condition"
        ),
    )
    outlooks = lookup_join(get_airport_places(city_codes), place_summaries, PLACE_KEY)
    return outlooks.withColumnRenamed("country", "country_code").drop("city")


def deduplicate_forecast_versions(
    weather: DataFrame, *partition_columns: str
) -> DataFrame:
    """Keep the last loaded forecast for each date, place and fetch time.

    ``partition_columns`` names columns derived from those keys by which ``weather`` is already partitioned.
    """
    return latest_per_key(
        weather, [*WEATHER.key, *partition_columns, "created_date"], LOAD_ORDER
    ).drop(*LOAD_ORDER)


def forecast_revisions(weather: DataFrame) -> DataFrame:
    """Build validity periods of the forecast condition for each date and place. The last period is open-ended."""
    by_hour = weather.withColumn("hour", epoch_hours(col("created_date"))).repartition(
        *WEATHER.key, "hour"
    )
    versions = deduplicate_forecast_versions(by_hour, "hour")
    return run_length_encode(
        versions,
        WEATHER.key,
        col("created_date"),
        col("weather_condition"),
        col("hour"),
    ).select(
        *WEATHER.key,
        col("start").alias("valid_from"),
        col("end").alias("valid_to"),
        col("value").alias("weather_condition"),
        col("length").alias("versions"),
    )


def join_forecast_outcomes(weather: DataFrame, *measures: str) -> DataFrame:
    """Return the latest forecast for each date, place and ``lead_days``, with an ``outcome`` column.

    ``outcome`` holds the same-day forecast's ``measures``, or null if there is none. The same-day forecast is the
    feed's best proxy for an observation.
    """
    lead_days = datediff("weather_date", to_date("created_date"))
    valid_forecasts = weather.filter(all_finite(*measures)).withColumn(
        "lead_days", lead_days
    )
    in_range = valid_forecasts.filter(col("lead_days").between(0, MAX_LEAD_DAYS))
    latest_per_lead = latest_per_key(
        in_range, [*WEATHER.key, "lead_days"], VERSION_ORDER
    ).drop(*VERSION_ORDER)
    same_day = when(col("lead_days") == 0, struct(*measures))
    outcome = first(same_day, ignorenulls=True).over(
        Window.partitionBy("city", "country", "weather_date")
    )
    return latest_per_lead.withColumn("outcome", outcome).filter("lead_days > 0")


def forecast_error_by_lead(weather: DataFrame) -> DataFrame:
    """Compute the maximum temperature error and the rain forecast accuracy per country and lead time."""
    with_outcomes = join_forecast_outcomes(weather, "max_temp", "rain_amount")
    error = col("max_temp") - col("outcome.max_temp")
    rain_matches = (col("rain_amount") > 0) == (col("outcome.rain_amount") > 0)
    return (
        with_outcomes.filter("outcome IS NOT NULL")
        .groupBy("country", "lead_days")
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
            avg(rain_matches.cast("double")).alias("rain_agreement"),
        )
    )


def forecast_before_departure(
    flights: DataFrame, city_codes: DataFrame, weather: DataFrame, lead_time: timedelta
) -> DataFrame:
    """Join each flight to its destination's forecast for the departure day, as of ``lead_time`` before departure."""
    places = get_airport_places(city_codes)
    trips = (
        lookup_join(filter_routed_flights(flights), places, ["city_code"])
        .select(*FLIGHT_KEY, "city_code")
        .distinct()
    )
    departure = col("departure_sched_time")
    with_cutoff = trips.withColumns(
        {"weather_date": to_date(departure), "cutoff": departure - lit(lead_time)}
    )
    candidates = weather.filter(
        to_date(col("created_date") + lit(lead_time)) <= col("weather_date")
    )
    versions = lookup_join(
        deduplicate_forecast_versions(candidates), places, PLACE_KEY
    ).drop(*PLACE_KEY, "min_temp")
    return asof_join(
        with_cutoff,
        versions,
        ["city_code", "weather_date"],
        at="cutoff",
        since="created_date",
    ).select(
        *FLIGHT_KEY,
        "city_code",
        col("created_date").alias("forecast_at"),
        "weather_condition",
        "max_temp",
        "rain_amount",
    )
