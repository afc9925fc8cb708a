"""Daily exchange rate series. Polls are aggregated by day first, so window partitions hold at most one row per date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    exp,
    explode,
    lag,
    lead,
    least,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
)

from farewind.functions.numbers import all_finite
from farewind.operators.filters import max_date
from farewind.operators.joins import lookup_join
from farewind.plans.lookups import get_latest_rates
from farewind.schemas import VERSION_ORDER


def filter_valid_rates(rates: DataFrame) -> DataFrame:
    """Keep rows whose rate is positive and finite, and therefore safe to use as a divisor."""
    return rates.filter((col("exchange_rate") > 0) & all_finite("exchange_rate"))


def fx_daily_series(rates: DataFrame) -> DataFrame:
    """Forward-fill each country's latest quote for every day from its first quote through the table's max date."""
    next_quote_date = lead("exchange_date").over(
        Window.partitionBy("country").orderBy("exchange_date")
    )
    quote_intervals = (
        get_latest_rates(rates)
        .withColumn("last_day", max_date(rates, "exchange_date"))
        .withColumn("last_day", coalesce(date_sub(next_quote_date, 1), "last_day"))
    )
    return quote_intervals.withColumn(
        "calendar_date", explode(sequence("exchange_date", "last_day"))
    ).select(
        "country",
        "calendar_date",
        col("exchange_date").alias("quote_date"),
        "exchange_rate",
        "currency_unit",
        datediff("calendar_date", "exchange_date").alias("age_days"),
    )


def join_rate_as_of(df: DataFrame, rates: DataFrame, as_of_date: Column) -> DataFrame:
    """Add ``quote_date``, ``exchange_rate`` and ``currency_unit`` for ``country_kor`` as of ``as_of_date``.

    Joining to the forward-filled daily series keeps this an equi-join with at most one match per row.
    """
    daily_rates = (
        fx_daily_series(rates)
        .withColumnRenamed("country", "country_kor")
        .drop("age_days")
    )
    with_lookup_date = df.withColumn(
        "calendar_date", least(as_of_date, max_date(rates, "exchange_date"))
    )
    return lookup_join(
        with_lookup_date, daily_rates, ["country_kor", "calendar_date"], "left"
    ).drop("calendar_date")


def fx_movements(rates: DataFrame) -> DataFrame:
    """Compute daily OHLC rates per country, with the ratio to the previous close and a five-close moving average."""
    poll_order = struct(*VERSION_ORDER)
    daily_ohlc = (
        filter_valid_rates(rates)
        .groupBy("country", "exchange_date")
        .agg(
            count("*").alias("polls"),
            min_by("exchange_rate", poll_order).alias("open_rate"),
            F.max("exchange_rate").alias("high_rate"),
            F.min("exchange_rate").alias("low_rate"),
            max_by("exchange_rate", poll_order).alias("close_rate"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("exchange_date")
    return daily_ohlc.withColumns(
        {
            "change_ratio": col("close_rate") / lag("close_rate").over(country_window),
            "avg_close_5": avg("close_rate").over(
                country_window.rowsBetween(-4, Window.currentRow)
            ),
        }
    )


def fx_trend(rates: DataFrame, horizon_days: int) -> DataFrame:
    """Fit a least-squares line to each country's log rate and evaluate it at the max date and ``horizon_days`` later."""
    valid_rates = filter_valid_rates(rates)
    log_rates = get_latest_rates(valid_rates).select(
        "country",
        datediff("exchange_date", max_date(valid_rates, "exchange_date")).alias("day"),
        log("exchange_rate").alias("log_rate"),
    )
    slope = regr_slope("log_rate", "day")
    intercept = regr_intercept("log_rate", "day")
    return log_rates.groupBy("country").agg(
        count("*").alias("quote_days"),
        exp(slope).alias("daily_factor"),
        exp(intercept).alias("fitted_rate"),
        exp(intercept + horizon_days * slope).alias("projected_rate"),
    )
