"""Single-pass traffic metrics over a flight history with many duplicates, using bounded-size aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    trunc,
    when,
    xxhash64,
)

from farewind.plans.lookups import ROUTE_KEY, departure_date, filter_routed_flights
from farewind.schemas import FLIGHT_KEY

# HyperLogLog sketches of 2**14 buckets take 16 kB at most and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_distinct_flights(flights: DataFrame) -> DataFrame:
    """Count stored rows and estimate distinct flights and flight numbers per destination and month."""
    month_start = trunc(to_date("departure_sched_time"), "month").alias("month_start")
    return (
        filter_routed_flights(flights)
        .groupBy("city_code", month_start)
        .agg(
            count("*").alias("stored_rows"),
            hll_sketch_estimate(_hll_sketch(*FLIGHT_KEY)).alias("approx_flights"),
            hll_sketch_estimate(_hll_sketch("flight_iata")).alias(
                "approx_flight_numbers"
            ),
        )
    )


def build_daily_sketches(flights: DataFrame) -> DataFrame:
    """Count stored rows and build a mergeable HyperLogLog sketch of flight numbers per destination and day."""
    grouped = filter_routed_flights(flights).groupBy("city_code", departure_date())
    return grouped.agg(
        count("*").alias("day_rows"), _hll_sketch("flight_iata").alias("flight_numbers")
    )


def estimate_rolling_distinct_flights(
    sketches: DataFrame, window_days: int
) -> DataFrame:
    """Estimate distinct flight numbers over the ``window_days`` ending on each day.

    Uses only the output of :func:`build_daily_sketches`, without rescanning the flight history.
    """
    day_offset = explode(sequence(lit(0), lit(window_days - 1)))
    windows = (
        sketches.withColumn("age", day_offset)
        .groupBy("city_code", date_add("departure_date", "age").alias("departure_date"))
        .agg(
            F.sum(when(col("age") == 0, col("day_rows"))).alias("day_rows"),
            hll_sketch_estimate(hll_union_agg("flight_numbers")).alias(
                "approx_flight_numbers"
            ),
        )
    )
    return windows.filter("day_rows IS NOT NULL")


def frequent_routes(flights: DataFrame, min_share: float) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all rows with a route.

    Airport pairs have low cardinality, so each task can pre-aggregate all of them before the shuffle. This costs no
    more than a heavy-hitter sketch would, and ``approx_rows`` is exact.
    """
    counts = (
        filter_routed_flights(flights)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("approx_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("approx_rows")).scalar()
    )
    return with_total.filter(col("approx_rows") / col("total_rows") >= min_share)


def _hll_sketch(*columns: str) -> Column:
    return hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K)
