"""Reader for the catalog feed: paginated downloads of airports, cities and countries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, posexplode, struct, when

from farewind.functions.payloads import parse_payload
from farewind.schemas import RESPONSE_ORDER
from farewind.settings import PAGE_SIZE

RECORD_ORDER = ("page_offset", "position")

# String fields to extract from each catalog's records.
CATALOG_FIELDS = {
    "airports": ("country_name", "airport_name", "city_iata_code"),
    "cities": ("iata_code", "city_name", "country_iso2"),
    "countries": ("country_iso2", "country_name", "currency_name"),
}


def scan_catalog_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """Return a catalog's records and their positions, using the latest complete response for each page offset.

    Pagination ends at the first offset that reaches the reported total, so any later pages are dropped.
    """
    record_fields = ", ".join(f"{name}: string" for name in CATALOG_FIELDS[endpoint])
    payload = parse_payload(
        col("body"),
        f"struct<pagination: struct<total: bigint>, data: array<struct<{record_fields}>>>",
    )
    page = col("page")
    is_complete = page["data"].isNotNull() & page["pagination"]["total"].isNotNull()
    return (
        pages.filter(col("endpoint") == endpoint)
        .withColumn("page", payload)
        .groupBy("page_offset")
        .agg(max_by(page, when(is_complete, struct(*RESPONSE_ORDER))).alias("page"))
        .filter(
            col("page_offset").cast("bigint") - PAGE_SIZE < page["pagination"]["total"]
        )
        .select("page_offset", posexplode(page["data"]).alias("position", "record"))
        .select(*RECORD_ORDER, "record.*")
    )
