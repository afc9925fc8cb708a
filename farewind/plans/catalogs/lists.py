"""Directories and value lists built from catalog records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from farewind.functions.text import strip_newlines
from farewind.operators.joins import lookup_join
from farewind.operators.keyed import first_per_key
from farewind.sources.catalogs import CATALOG_FIELDS, RECORD_ORDER, scan_catalog_pages


def deduplicate_by_code(records_df: DataFrame, code_column: str) -> DataFrame:
    """Keep the first record in catalog order for each ``code_column`` value, dropping records with a null code."""
    return first_per_key(
        records_df.dropna(subset=[code_column]), [code_column], RECORD_ORDER
    ).drop(*RECORD_ORDER)


def join_city_country(cities_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add country name and currency to each city. Unmatched countries get empty strings; matched ones keep nulls."""
    joined_df = lookup_join(
        cities_df,
        countries_df.withColumn("is_known", lit(True)),
        ["country_iso2"],
        "left",
    )
    return joined_df.select(
        col("iata_code").alias("city_code"),
        "city_name",
        col("country_iso2").alias("country_code"),
        when(col("is_known"), col("country_name")).otherwise("").alias("country_name"),
        when(col("is_known"), col("currency_name")).otherwise("").alias("currency"),
    )


def city_directory(pages_df: DataFrame) -> DataFrame:
    """Return one row per city in the landed catalog pages, with its country's name and currency."""
    cities_df = deduplicate_by_code(scan_catalog_pages(pages_df, "cities"), "iata_code")
    return join_city_country(
        cities_df,
        deduplicate_by_code(scan_catalog_pages(pages_df, "countries"), "country_iso2"),
    )


def count_catalog_values(airports_df: DataFrame) -> DataFrame:
    """Count airport records per field and value. Country names are stripped of newlines and excluded when null."""
    cleaned_df = airports_df.withColumn(
        "country_name", strip_newlines(col("country_name"))
    )
    unpivoted_df = cleaned_df.unpivot(
        [], list(CATALOG_FIELDS["airports"]), "field_name", "field_value"
    )
    filtered_df = unpivoted_df.filter(
        col("field_value").isNotNull() | (col("field_name") != "country_name")
    )
    return filtered_df.groupBy("field_name", "field_value").agg(
        count("*").alias("records")
    )
