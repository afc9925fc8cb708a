"""Forecast daily flight counts."""

from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from farewind.execution import materialize
from farewind.functions.times import timestamp_literal
from farewind.plans.lookups import departure_date, filter_routed_flights
from farewind.schemas import FLIGHT_KEY

_WEEK = timedelta(days=7)


def forecast_departures(flights: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted and actual daily flight counts per destination for the week starting at ``cutoff``.

    Only days before ``cutoff`` are used for training. Schedules repeat weekly, so the prediction is the median for the
    same weekday in previous weeks, which is robust to a single incomplete or inflated load. Short lookback windows
    track schedule changes best, while long ones smooth out incomplete loads. Among windows up to the full history,
    the one with the lowest absolute error on the week before ``cutoff`` is selected.
    """
    daily_counts = materialize(_build_daily_flight_counts(flights, cutoff))
    history_start = daily_counts.agg(F.min("first_day")).first()[0] or cutoff
    actual = coalesce(try_element_at("calendar", "departure_date"), lit(0))

    def explode_week(start: date) -> DataFrame:
        return daily_counts.withColumn(
            "departure_date", explode(sequence(lit(start), date_add(lit(start), 6)))
        )

    windows = get_lookback_windows(ceil((cutoff - history_start) / _WEEK))
    errors = (
        coalesce(
            F.sum(F.abs(_expected_flight_count(weeks, history_start) - actual)),
            lit(0.0),
        )
        for weeks in windows
    )
    _, best_window = min(
        zip(explode_week(cutoff - _WEEK).agg(*errors).first(), windows)
    )
    predicted = _expected_flight_count(best_window, history_start).alias(
        "predicted_flights"
    )
    return explode_week(cutoff).select(
        "city_code", "departure_date", actual.alias("actual_flights"), predicted
    )


def get_lookback_windows(history_weeks: int) -> list[int]:
    """Return odd window lengths in weeks, starting at 3 and growing by about 1.5x until one covers the full history."""
    windows = [3]
    while windows[-1] < history_weeks:
        windows.append(windows[-1] * 3 // 2 | 1)
    return windows


def _build_daily_flight_counts(flights: DataFrame, cutoff: date) -> DataFrame:
    """Return each destination served before ``cutoff``, with its ``first_day`` and a date-to-count ``calendar`` map."""
    routed = filter_routed_flights(flights).filter(
        col("departure_sched_time") < timestamp_literal(cutoff + _WEEK)
    )
    counts = (
        routed.select("city_code", *FLIGHT_KEY)
        .distinct()
        .groupBy("city_code", departure_date())
        .count()
    )
    counts_by_date = map_from_entries(
        collect_list(struct("departure_date", "count"))
    ).alias("calendar")
    daily_counts = counts.groupBy("city_code").agg(
        F.min("departure_date").alias("first_day"), counts_by_date
    )
    return daily_counts.filter(col("first_day") < cutoff)


def _expected_flight_count(weeks: int, history_start: date) -> Column:
    """Return the median same-weekday count over the ``weeks`` before ``departure_date``, bounded by ``history_start``."""

    def is_same_weekday_in_window(day: Column, _: Column) -> Column:
        lag_days = datediff("departure_date", day)
        return lag_days.between(1, weeks * _WEEK.days) & (lag_days % _WEEK.days == 0)

    sample_size = least(
        lit(weeks), floor(datediff("departure_date", lit(history_start)) / _WEEK.days)
    )
    # Days with no flights are absent from the map. Sort descending so that those implicit zeros fall past the array end.
    counts = sort_array(
        map_values(map_filter("calendar", is_same_weekday_in_window)), asc=False
    )
    lower, upper = (
        coalesce(get(counts, round_fn((sample_size - 1) / 2).cast("int")), lit(0))
        for round_fn in (floor, F.ceil)
    )
    return (lower + upper) / 2
