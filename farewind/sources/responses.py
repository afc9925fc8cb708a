"""Response parsing helpers shared by all JSON feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer, struct

from farewind.functions.payloads import payload_array
from farewind.schemas import RESPONSE_ORDER


def decode(responses: DataFrame, field: str | None, item_schema: str) -> DataFrame:
    """Replace ``body`` with ``items``, the array parsed from its top-level ``field``, or null if the body is unreadable."""
    return responses.withColumn(
        "items", payload_array(col("body"), field, item_schema)
    ).drop("body")


def explode_items(decoded: DataFrame, position_col: str) -> DataFrame:
    """Explode each readable response into one row per ``item``, with its array index in ``position_col``."""
    # With a non-outer explode, the optimizer infers a filter on the array size, which parses every body two more times.
    exploded = decoded.select(
        "*", posexplode_outer("items").alias(position_col, "item")
    ).drop("items")
    return exploded.filter(col(position_col).isNotNull())


def build_provenance(position_col: str) -> Column:
    """Build the ``provenance`` struct from a row's response ordering columns and its array index in ``position_col``."""
    return struct(*RESPONSE_ORDER, col(position_col).alias("position")).alias(
        "provenance"
    )


def is_unreadable() -> Column:
    """Return a predicate that matches decoded responses whose body was not valid JSON with the expected array."""
    return col("items").isNull()


def find_unreadable_responses(decoded: DataFrame) -> DataFrame:
    """Return the request keys of unreadable responses, with a ``reason``, so that the requests can be retried."""
    return (
        decoded.filter(is_unreadable())
        .drop("items")
        .withColumn("reason", lit("unreadable"))
    )
