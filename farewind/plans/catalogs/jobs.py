"""Jobs over the landed catalog pages."""

from pyspark.sql import DataFrame, SparkSession

from farewind.execution import materialize
from farewind.plans.catalogs import drafts, lists
from farewind.schemas import CATALOG_PAGES, CITY_CODES, FLIGHTS, LOCATIONS
from farewind.sinks.csv import export_csv
from farewind.sources.catalogs import scan_catalog_pages
from farewind.warehouse import Warehouse, read_tables


def city_directory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each catalog city with its country's name and currency, and overwrite the CSV export of that list."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    # CSV cannot distinguish empty strings from null, so the result is not read back from the export.
    directory_df = materialize(lists.city_directory(warehouse.read(CATALOG_PAGES)))
    export_csv(directory_df, warehouse.root, "city_directory")
    return directory_df


def draft_bridge_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Draft bridge rows for unmapped airports in stored flights, and export catalog matches in the upload format.

    The bridge table is not modified; the export must be reviewed and uploaded manually.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    read = warehouse.read
    directory_df = lists.city_directory(read(CATALOG_PAGES))
    draft_df = materialize(
        drafts.draft_bridge_rows(
            read(FLIGHTS), directory_df, read(CITY_CODES), read(LOCATIONS)
        )
    )
    export_csv(
        draft_df.filter("in_catalog").select(*drafts.UPLOAD_FIELDS),
        warehouse.root,
        "draft_bridge_rows",
    )
    return draft_df


def catalog_value_lists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the distinct country names, airport names and city codes of the airport catalog, with their counts."""
    (pages_df,) = read_tables(spark, data_dir, warehouse_dir, CATALOG_PAGES)
    return lists.count_catalog_values(scan_catalog_pages(pages_df, "airports"))
