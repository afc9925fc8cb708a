"""Analysis of scheduled departure and arrival times."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lag,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from farewind.functions.times import MICROSECOND, epoch_hours
from farewind.operators.joins import lookup_join, disable_broadcast
from farewind.operators.runs import run_length_encode
from farewind.operators.timelines import sum_events_ahead
from farewind.plans.lookups import (
    ROUTE_KEY,
    departure_date,
    min_price_per_flight,
    count_flights_per_route_day,
    filter_routed_flights,
)
from farewind.schemas import FLIGHT_KEY, RESPONSE_ORDER


def schedule_changes(observations: DataFrame) -> DataFrame:
    """Return the feed observations whose destination or arrival time differs from the flight's previous observation."""
    order = struct(*RESPONSE_ORDER, "item_position")
    arrival = struct("arrival_city", "arrival_sched_time")
    runs = run_length_encode(
        observations, FLIGHT_KEY, order, arrival, epoch_hours(col("fetched_at"))
    )
    return runs.filter("previous IS NOT NULL").select(
        "start.response_id",
        "start.item_position",
        *FLIGHT_KEY,
        "start.fetched_at",
        col("previous.arrival_city").alias("old_city"),
        col("value.arrival_city").alias("new_city"),
        col("previous.arrival_sched_time").alias("old_arrival"),
        col("value.arrival_sched_time").alias("new_arrival"),
    )


def codeshare_groups(flights: DataFrame, fares: DataFrame) -> DataFrame:
    """Group flight numbers that share a route, departure time and arrival time, and find the cheapest in each group."""
    codeshare_key = [*ROUTE_KEY, "departure_sched_time", "arrival_sched_time"]
    flight_numbers = (
        filter_routed_flights(flights)
        .select(*codeshare_key, "flight_iata")
        .dropna()
        .distinct()
    )
    cheapest = F.min(when(col("price").isNotNull(), struct("price", "flight_iata")))
    groups = (
        flight_numbers.join(min_price_per_flight(fares), list(FLIGHT_KEY), "left")
        .groupBy(*codeshare_key)
        .agg(
            sort_array(collect_list("flight_iata")).alias("flight_numbers"),
            cheapest["flight_iata"].alias("cheapest_flight"),
            cheapest["price"].alias("min_price"),
        )
    )
    return groups.filter(size("flight_numbers") > 1)


def deduplicate_departures(flights: DataFrame) -> DataFrame:
    """Return one row per origin and flight key. Codeshares count as separate flights."""
    return flights.select("origin", *FLIGHT_KEY).distinct()


def peak_departure_windows(flights: DataFrame, duration: timedelta) -> DataFrame:
    """Find the window of ``duration`` with the most departures for each origin and day.

    Ties go to the earliest window. A window may extend past midnight.
    """
    departures = deduplicate_departures(flights)
    counts = departures.groupBy("origin", "departure_sched_time").agg(
        count("*").alias("departures")
    )
    windows = sum_events_ahead(
        counts, ["origin"], "departure_sched_time", "departures", duration - MICROSECOND
    )
    peak_order = struct(-col("events_ahead"), "departure_sched_time")
    return windows.groupBy("origin", departure_date()).agg(
        F.sum("departures").alias("day_flights"),
        min_by("departure_sched_time", peak_order).alias("window_start"),
        F.max("events_ahead").alias("peak_flights"),
    )


def onward_connections(
    flights: DataFrame, min_layover: timedelta, max_layover: timedelta
) -> DataFrame:
    """For each arrival, count the departures from that airport within the layover limits and find the earliest one.

    To avoid a range join between arrivals and departures, both are aggregated into a per-airport timeline, where
    running totals give the count at each timestamp.
    """
    inbound_flights = (
        filter_routed_flights(flights)
        .select(*FLIGHT_KEY, "city_code", "arrival_sched_time")
        .dropna()
    )
    earliest_departure = (col("arrival_sched_time") + lit(min_layover)).alias("instant")
    departures = deduplicate_departures(flights).select(
        "origin", "departure_sched_time", lit(1)
    )
    arrivals = inbound_flights.distinct().select("*", earliest_departure)
    events = arrivals.select("city_code", "instant", lit(0).alias("departures")).union(
        departures
    )
    timeline = events.groupBy("city_code", "instant").agg(
        F.sum("departures").alias("departures")
    )
    connections = sum_events_ahead(
        timeline, ["city_code"], "instant", "departures", max_layover - min_layover
    )
    return lookup_join(
        arrivals, disable_broadcast(connections), ["city_code", "instant"], "left"
    ).select(
        *inbound_flights.columns,
        coalesce("events_ahead", lit(0)).alias("connections"),
        col("first_ahead").alias("first_connection"),
    )


def route_service_spells(flights: DataFrame) -> DataFrame:
    """Find each route's periods of consecutive days with a departure, and the number of idle days before each."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    period_id = unix_date("departure_date") - row_number().over(
        Window.partitionBy(*ROUTE_KEY).orderBy("departure_date")
    )
    periods = (
        count_flights_per_route_day(flights)
        .withColumn("spell", period_id)
        .groupBy(*ROUTE_KEY, "spell")
        .agg(
            F.min("departure_date").alias("first_date"),
            F.max("departure_date").alias("last_date"),
            F.sum("flights").alias("flights"),
        )
    )
    previous_end = lag("last_date").over(
        Window.partitionBy(*ROUTE_KEY).orderBy("first_date")
    )
    return periods.withColumn(
        "idle_days_before", datediff("first_date", previous_end) - 1
    ).drop("spell")
