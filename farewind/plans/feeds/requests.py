"""Reconcile expected fare and forecast requests with the responses received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    format_string,
    lit,
    to_date,
)

from farewind.functions.payloads import payload_length
from farewind.operators.joins import lookup_join
from farewind.sources.offers import REQUEST_KEY


def format_forecast_query(lat: Column, lon: Column) -> Column:
    """Build the forecast query string for a coordinate. The fetch function adds the API key."""
    return format_string("lat=%.5f&lon=%.5f&units=metric", lat, lon)


def forecast_requests(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the request, attempt count and success flag for every location and every date the feed was polled."""
    run_date = to_date("fetched_at")
    has_daily_forecast = coalesce(payload_length(col("body"), "daily") > 0, lit(False))
    response_stats = responses.groupBy(run_date.alias("run_date"), "lat", "lon").agg(
        count("*").alias("attempts"), bool_or(has_daily_forecast).alias("answered")
    )
    # The collected set stays small: at most one entry per calendar day.
    run_dates = responses.select(collect_set(run_date)).scalar()
    expected = (
        locations.distinct()
        .withColumn("run_dates", run_dates)
        .withColumn("run_date", explode("run_dates"))
    )
    return lookup_join(
        expected, response_stats, ["run_date", "lat", "lon"], "left"
    ).select(
        "run_date",
        *locations.columns,
        format_forecast_query(col("lat"), col("lon")).alias("request"),
        coalesce("attempts", lit(0)).alias("attempts"),
        coalesce("answered", lit(False)).alias("answered"),
    )


def summarize_fare_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each planned fare request with its ``attempts`` and ``offers`` counts and whether any response parsed."""
    response_stats = (
        responses.withColumn("offers", payload_length(col("body"), "data"))
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("attempts"),
            (count("offers") > 0).alias("answered"),
            F.sum("offers").alias("offers"),
        )
    )
    joined = requests.select(*REQUEST_KEY).join(
        response_stats, list(REQUEST_KEY), "left"
    )
    return joined.fillna({"attempts": 0, "answered": False, "offers": 0})
