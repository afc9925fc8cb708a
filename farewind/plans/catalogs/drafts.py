"""Draft rows for airports that appear in flights but are missing from the bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, desc, explode, lit

from farewind.operators.joins import lookup_join
from farewind.operators.keyed import first_per_key
from farewind.schemas import FLIGHT_KEY

# Columns of a bridge table upload. The fifth, currency, is not loaded and is only there for the draft's reviewer.
UPLOAD_FIELDS = (
    "country_code",
    "city_name",
    "city_code",
    "country_name",
    "currency",
    "weather_city",
    "country_kor",
)


def draft_bridge_rows(
    flights_df: DataFrame,
    directory_df: DataFrame,
    city_codes_df: DataFrame,
    locations_df: DataFrame,
) -> DataFrame:
    """Return each unmapped code with its catalog entry, location, most common Korean country name and flight count."""
    endpoints_df = flights_df.select(
        explode(array("origin", "arrival_city")).alias("city_code"), *FLIGHT_KEY
    )
    unmapped_df = endpoints_df.filter("city_code IS NOT NULL").join(
        city_codes_df.select("city_code"), "city_code", "left_anti"
    )
    flight_counts_df = (
        unmapped_df.distinct().groupBy("city_code").agg(count("*").alias("flights"))
    )

    weather_cities_df = locations_df.selectExpr(
        "country AS country_code", "city AS city_name", "city AS weather_city"
    ).distinct()
    korean_names_df = (
        city_codes_df.select("country_code", "country_kor", "city_code")
        .dropna()
        .distinct()
    )
    name_counts_df = korean_names_df.groupBy("country_code", "country_kor").count()
    most_common_names_df = first_per_key(
        name_counts_df, ["country_code"], [desc("count"), "country_kor"]
    )

    catalog_df = directory_df.withColumn("in_catalog", lit(True))
    with_catalog_df = flight_counts_df.join(catalog_df, "city_code", "left").fillna(
        {"in_catalog": False}
    )
    with_location_df = lookup_join(
        with_catalog_df, weather_cities_df, ["country_code", "city_name"], "left"
    )
    return lookup_join(
        with_location_df, most_common_names_df, ["country_code"], "left"
    ).select(
        "city_code",
        "in_catalog",
        *(name for name in UPLOAD_FIELDS if name != "city_code"),
        "flights"
    )
