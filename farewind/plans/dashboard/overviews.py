"""Flight overviews and rollups, enriched with fares, destination weather and exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    grouping,
    lag,
    size,
    when,
)

from farewind.operators.joins import lookup_join
from farewind.operators.keyed import first_per_key, nulls_last
from farewind.plans.lookups import (
    PLACE_KEY,
    carrier_code,
    cheapest_fare_per_flight,
    departure_date,
    min_price_per_flight,
    get_latest_forecasts,
    filter_routed_flights,
    with_place_key,
)
from farewind.plans.marts.destinations import FORECAST_VALUE_COLUMNS, get_current_rates
from farewind.plans.rates.series import join_rate_as_of
from farewind.schemas import FLIGHT_KEY


def destination_overview(
    flights_df: DataFrame,
    fares_df: DataFrame,
    weather_df: DataFrame,
    rates_df: DataFrame,
    city_codes_df: DataFrame,
) -> DataFrame:
    """Return one day's distinct priced flights with the destination's forecast and current rate, where available."""
    codes_df = with_place_key(city_codes_df).drop("country_name")
    with_weather_df = lookup_join(
        codes_df, get_latest_forecasts(weather_df), PLACE_KEY, "left"
    )
    with_rate_df = lookup_join(
        with_weather_df, get_current_rates(rates_df), ["country_kor"], "left"
    )
    location_columns = ("city_code", "country_code", "city_name", "country_kor")
    enrichment_columns = (*FORECAST_VALUE_COLUMNS, "exchange_rate", "currency_unit")
    destinations_df = with_rate_df.select(
        *location_columns, *enrichment_columns
    ).distinct()

    departures_df = (
        filter_routed_flights(flights_df)
        .select(*FLIGHT_KEY, "origin", "city_code")
        .distinct()
    )
    priced_df = departures_df.join(cheapest_fare_per_flight(fares_df), list(FLIGHT_KEY))
    return lookup_join(priced_df, destinations_df, ["city_code"]).select(
        "flight_iata",
        col("departure_sched_time").alias("departure_datetime"),
        "origin",
        *location_columns,
        "price",
        "cabin",
        *enrichment_columns,
    )


def destination_daily_summary(
    flights_df: DataFrame,
    fares_df: DataFrame,
    weather_df: DataFrame,
    rates_df: DataFrame,
    city_codes_df: DataFrame,
) -> DataFrame:
    """Summarize flights and their lowest fares per day and mapped destination, with the forecast and as-of rate."""
    daily_stats_df = (
        _join_destination_prices(flights_df, fares_df)
        .groupBy(departure_date(), "city_code")
        .agg(
            count("*").alias("flights"),
            count("price").alias("priced_flights"),
            F.min("price").alias("min_price"),
            avg(col("price").cast("double")).alias("avg_price"),
        )
    )
    location_columns = ("country_code", "weather_city", "country_kor")
    codes_df = with_place_key(
        first_per_key(
            city_codes_df.select("city_code", *location_columns),
            ["city_code"],
            nulls_last(*location_columns),
        )
    )
    forecasts_df = get_latest_forecasts(weather_df)
    with_weather_df = lookup_join(
        lookup_join(daily_stats_df, codes_df, ["city_code"]),
        forecasts_df.withColumnRenamed("weather_date", "departure_date"),
        ["departure_date", *PLACE_KEY],
        "left",
    )
    return join_rate_as_of(with_weather_df, rates_df, col("departure_date")).select(
        "departure_date",
        "city_code",
        "country_code",
        "flights",
        "priced_flights",
        "min_price",
        "avg_price",
        "max_temp",
        "rain_amount",
        "exchange_rate",
    )


def dashboard_rollup(
    flights_df: DataFrame, fares_df: DataFrame, city_codes_df: DataFrame
) -> DataFrame:
    """Aggregate daily summary metrics per city, per country and overall.

    A flight stored with two destinations counts once in a total. Flagging its first row overall and in each country
    turns those distinct counts into sums, so the rollup runs over per-city subtotals rather than over flights. The
    collected sets hold only airline and airport codes, so they do not grow with the number of flights.
    """
    codes_df = city_codes_df.select("city_code", "country_code").distinct()
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("country_code", "city_code")
    previous_country = col("earlier_country")
    subtotals_df = (
        lookup_join(
            _join_destination_prices(flights_df, fares_df), codes_df, ["city_code"]
        )
        .withColumn("earlier_country", lag("country_code").over(flight_window))
        .groupBy(departure_date(), "country_code", "city_code")
        .agg(
            count("*").alias("city"),
            count_if(~previous_country.eqNullSafe(col("country_code"))).alias(
                "country"
            ),
            count_if(previous_country.isNull()).alias("all"),
            collect_set(carrier_code()).alias("carriers"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("destination", col("city_code"))
    )
    group_columns = ["departure_date", "country_code", "city_code"]
    is_city = grouping("city_code") == 0
    is_country = grouping("country_code") == 0
    totals_df = subtotals_df.groupingSets(
        [group_columns, group_columns[:2], group_columns[:1]], *group_columns
    ).agg(
        when(is_city, "city")
        .when(is_country, "country")
        .otherwise("all")
        .alias("rollup_level"),
        when(is_city, F.sum("city"))
        .when(is_country, F.sum("country"))
        .otherwise(F.sum("all"))
        .alias("flights"),
        size(collect_set("destination")).cast("bigint").alias("destinations"),
        size(array_distinct(flatten(collect_list("carriers"))))
        .cast("bigint")
        .alias("carriers"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    metric_columns = ("flights", "destinations", "carriers", "min_price", "max_price")
    return totals_df.select(
        "departure_date", "rollup_level", "country_code", "city_code", *metric_columns
    )


def _join_destination_prices(flights_df: DataFrame, fares_df: DataFrame) -> DataFrame:
    """Return one row per flight and destination with the flight's lowest ``price``, or null if it has none."""
    arrivals_df = (
        filter_routed_flights(flights_df).select(*FLIGHT_KEY, "city_code").distinct()
    )
    return arrivals_df.join(min_price_per_flight(fares_df), list(FLIGHT_KEY), "left")
