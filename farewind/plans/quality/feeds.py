"""Data-quality checks for raw feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    to_date,
    when,
)

from farewind.functions.payloads import is_json, payload_length
from farewind.operators.constraints import build_violation_predicates
from farewind.schemas import WEATHER
from farewind.settings import PAGE_SIZE
from farewind.sources.schedule import RUN_KEY, is_page_start

# Maps each column of the violation report to the weather table constraint it counts.
_FORECAST_RULES = {
    "no_date": "no_weather_date",
    "no_max_temp": "no_max_temp",
    "no_min_temp": "no_min_temp",
    "long_country": "long_country",
    "long_city": "long_city",
    "long_condition": "long_weather_condition",
}


def schedule_page_audit(page_index: DataFrame) -> DataFrame:
    """Count unreadable responses and used, unused (``stray_pages``) and missing pages for each schedule run."""
    is_used = col("is_used")
    end_offset = coalesce(F.max("last_offset"), F.max("page_offset"))
    expected_pages = greatest(floor(end_offset / PAGE_SIZE) + 1, lit(0))
    run_stats = page_index.groupBy(*RUN_KEY).agg(
        F.sum("responses").alias("responses"),
        F.sum("unreadable").alias("unreadable"),
        F.max("last_offset").alias("last_offset"),
        count_if(is_used).alias("used_pages"),
        count_if(col("item_count").isNotNull() & ~is_used).alias("stray_pages"),
        (expected_pages - count_if(is_used & is_page_start())).alias("missing_pages"),
        F.sum(when(is_used, col("item_count")).otherwise(0)).alias("item_count"),
    )
    return run_stats.withColumn(
        "complete", col("last_offset").isNotNull() & (col("missing_pages") == 0)
    )


def response_quality(responses: DataFrame, array_field: str | None) -> DataFrame:
    """Count one feed's responses and records by fetch date and parse status."""
    body = col("body")
    record_count = col("records")
    # Match valid bodies first so that only the few invalid ones are parsed a second time.
    status = (
        when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .when(body.isNull() | (body == ""), "no_body")
        .when(is_json(body), "no_array")
        .otherwise("not_json")
    )
    return (
        responses.withColumn("records", payload_length(body, array_field))
        .groupBy(to_date("fetched_at").alias("fetch_date"), status.alias("status"))
        .agg(
            count("*").alias("responses"),
            coalesce(F.sum(record_count), lit(0)).alias("records"),
        )
    )


def forecast_violations(responses: DataFrame, forecasts: DataFrame) -> DataFrame:
    """For each batch in ``responses``, count the flattened ``forecasts`` that violate each weather table constraint."""
    predicates = build_violation_predicates(WEATHER)
    violation_counts = forecasts.groupBy("batch_id").agg(
        count("*").alias("candidate_rows"),
        *(
            count_if(predicates[rule]).alias(name)
            for name, rule in _FORECAST_RULES.items()
        ),
    )
    batches = (
        responses.select("batch_id")
        .distinct()
        .join(violation_counts, "batch_id", "left")
        .fillna(0)
    )
    return batches.withColumn("passed", greatest(*_FORECAST_RULES) == 0)
