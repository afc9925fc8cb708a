"""Data-quality checks for the bridge table, where missing mappings silently drop rows from the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when

from farewind.execution import materialize
from farewind.operators.columns import union_with_label
from farewind.operators.joins import lookup_join
from farewind.plans.lookups import (
    PLACE_KEY,
    departure_date,
    join_location_city,
    min_price_per_flight,
    filter_routed_flights,
    with_place_key,
)
from farewind.schemas import FLIGHT_KEY, FLIGHTS, LOCATIONS, RATES, WEATHER


def unmatched_places(
    city_codes: DataFrame,
    flights: DataFrame,
    weather: DataFrame,
    rates: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Return the places in each source table that have no match in the bridge table, with their row counts."""
    bridge_places = with_place_key(city_codes).select(*PLACE_KEY)
    column_renames = {"country": "country_code", "city": "place"}
    unmatched_by_table = {
        FLIGHTS.name: _count_unmatched(
            flights.select(col("arrival_city").alias("place")),
            city_codes.select("city_code"),
        ),
        WEATHER.name: _count_unmatched(
            weather.select(*PLACE_KEY), bridge_places
        ).withColumnsRenamed(column_renames),
        LOCATIONS.name: _count_unmatched(
            locations.select(*PLACE_KEY), bridge_places
        ).withColumnsRenamed(column_renames),
        RATES.name: _count_unmatched(
            rates.select(col("country").alias("place")),
            city_codes.select("country_kor"),
        ),
    }
    return union_with_label("source_table", unmatched_by_table).select(
        "source_table", "country_code", "place", "lost_rows"
    )


def dashboard_coverage(
    city_codes: DataFrame,
    flights: DataFrame,
    fares: DataFrame,
    weather: DataFrame,
    rates: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Count flights per departure date and how many match each lookup. A flight counts once per destination."""
    arrivals = flights.select(
        *FLIGHT_KEY, col("arrival_city").alias("city_code")
    ).distinct()
    daily_counts = (
        arrivals.join(min_price_per_flight(fares), list(FLIGHT_KEY), "left")
        .groupBy(departure_date(), "city_code")
        .agg(count("*").alias("flights"), count("price").alias("priced"))
    )
    forecast_days = weather.select(
        col("weather_date").alias("departure_date"), *PLACE_KEY
    ).distinct()
    lookups = {
        "named": city_codes.select("city_code"),
        "mapped": join_location_city(locations, city_codes).select("city_code"),
        "with_weather": forecast_days.join(
            with_place_key(city_codes), list(PLACE_KEY)
        ).select("departure_date", "city_code"),
    }
    for name, lookup_df in lookups.items():
        daily_counts = lookup_join(
            daily_counts,
            lookup_df.distinct().withColumn(name, lit(True)),
            lookup_df.columns,
            "left",
        )
    first_quote_by_country = rates.groupBy(col("country").alias("country_kor")).agg(
        F.min("exchange_date").alias("since")
    )
    first_quote_by_city = (
        city_codes.join(first_quote_by_country, "country_kor")
        .groupBy("city_code")
        .agg(F.min("since").alias("since"))
    )
    coverage = lookup_join(
        daily_counts, first_quote_by_city, ["city_code"], "left"
    ).withColumn("with_rate", expr("since <= departure_date"))
    matched_counts = (
        F.sum(when(col(name), col("flights")).otherwise(0)).alias(name)
        for name in (*lookups, "with_rate")
    )
    totals = (F.sum(name).alias(name) for name in ("flights", "priced"))
    return coverage.groupBy("departure_date").agg(*totals, *matched_counts)


def bridge_changes(
    old_df: DataFrame, new_df: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return airport codes whose distinct bridge rows differ between ``old_df`` and ``new_df``, with flight counts.

    Nulls and empty strings are treated as equal because an upload cannot distinguish them.
    """
    combined = union_with_label("side", {"old": old_df, "new": new_df}).fillna("")
    row_presence = combined.groupBy(*old_df.columns).agg(
        bool_or(col("side") == "old").alias("in_old"),
        bool_or(col("side") == "new").alias("in_new"),
    )
    code_diffs = row_presence.groupBy("city_code").agg(
        count_if("in_old").alias("old_rows"),
        count_if("in_new").alias("new_rows"),
        bool_or(col("in_old") != col("in_new")).alias("differs"),
    )
    changed_codes = materialize(code_diffs.filter("differs"))
    affected_flights = (
        filter_routed_flights(flights)
        .join(changed_codes, "city_code", "left_semi")
        .select("city_code", *FLIGHT_KEY)
    )
    flight_counts = (
        affected_flights.distinct()
        .groupBy("city_code")
        .agg(count("*").alias("flights"))
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return (
        changed_codes.join(flight_counts, "city_code", "left")
        .select(
            "city_code",
            change_type.alias("change_type"),
            "old_rows",
            "new_rows",
            "flights",
        )
        .fillna({"flights": 0})
    )


def _count_unmatched(source_keys: DataFrame, bridge_keys: DataFrame) -> DataFrame:
    key_counts = source_keys.groupBy(*source_keys.columns).agg(
        count("*").alias("lost_rows")
    )
    return key_counts.join(
        bridge_keys.toDF(*source_keys.columns), source_keys.columns, "left_anti"
    )
