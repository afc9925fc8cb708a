"""Reports on exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from farewind.plans.rates import series
from farewind.schemas import RATE_LOG, RATE_VERSIONS
from farewind.warehouse import read_tables


def fx_daily_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a daily rate series per country, forward-filling the last quote over weekends, holidays and gaps."""
    return series.fx_daily_series(
        *read_tables(spark, data_dir, warehouse_dir, RATE_VERSIONS)
    )


def fx_movements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize each country's polled rates per day, with the daily change and a five-quote moving average."""
    return series.fx_movements(*read_tables(spark, data_dir, warehouse_dir, RATE_LOG))


def fx_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    horizon_days: int = 7,
) -> DataFrame:
    """Fit a trend to each country's rate and project it forward, to show where travel is getting cheaper."""
    return series.fx_trend(
        *read_tables(spark, data_dir, warehouse_dir, RATE_VERSIONS), horizon_days
    )
