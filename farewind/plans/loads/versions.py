"""Combine the forecast and exchange rate version logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from farewind.operators.columns import union_with_label
from farewind.operators.joins import lookup_join
from farewind.schemas import RATES, VERSION_ORDER, WEATHER, TableSpec


def build_version_log(forecasts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return every logged version with its source and whether it is the current version for its key."""
    provenance = col("provenance")
    return union_with_label(
        "feed",
        {
            "forecast": _flag_current_versions(forecasts, WEATHER),
            "rate": _flag_current_versions(rates, RATES),
        },
    ).select(
        "feed",
        when(provenance.isNull(), "stored").otherwise("landed").alias("source"),
        coalesce(provenance["response_id"], "row_id").alias("source_id"),
        provenance["position"].alias("item_position"),
        "country",
        "city",
        "business_date",
        "created_date",
        "weather_condition",
        "max_temp",
        "min_temp",
        "rain_amount",
        "exchange_rate",
        "currency_unit",
        "is_current",
    )


def _flag_current_versions(versions: DataFrame, spec: TableSpec) -> DataFrame:
    sort_key = struct(*VERSION_ORDER)
    latest = versions.groupBy(*spec.key).agg(F.max(sort_key).alias("newest"))
    flagged = lookup_join(versions, latest, spec.key, "left").withColumn(
        "is_current", sort_key.eqNullSafe(col("newest"))
    )
    return flagged.withColumnRenamed(spec.day_from, "business_date")
