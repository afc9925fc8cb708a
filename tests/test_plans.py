"""Test physical plan properties that affect performance on large inputs."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from farewind.operators import runs
from farewind.operators.joins import lookup_join
from farewind.operators.keyed import latest_per_key, top_per_key
from farewind.operators.ranks import values_at_ranks
from farewind.plans.marts import builds, flights
from farewind.registry import JOBS
from farewind.schemas import FARES, OFFER_RESPONSES
from farewind.sources import offers
from farewind.warehouse import Warehouse
from tests.inputs import at, forecast, jan
from tests.support import assert_rows_equal, get_physical_plan, settings


def test_scans_push_down_date_filter_and_prune_columns(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    priced_df = flights.priced_departures(
        builds.read_schedule(warehouse, [jan(15)]), warehouse.read(FARES, [jan(15)])
    )
    plan = get_physical_plan(priced_df, "formatted")
    assert (
        len(
            re.findall(
                r"PushedFilters: .*LessThan\(departure_sched_time,2024-01-16", plan
            )
        )
        == 2
    )
    assert "created_date" not in plan and "departure_airport" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "flatten_flights",
        "flatten_forecasts",
        "clean_fx_quotes",
        "flatten_offers",
        "catalog_value_lists",
    ],
)
def test_response_json_is_parsed_once(spark, sample_dir, name):
    assert (
        get_physical_plan(JOBS[name](spark, sample_dir)).count(
            "from_json(StructField(pair"
        )
        == 1
    )


def test_filtering_offers_does_not_reparse_json(spark, sample_dir):
    decoded_df = offers.decode_offers(
        Warehouse(spark, sample_dir).read(OFFER_RESPONSES)
    )
    assert (
        get_physical_plan(offers.fare_rows(offers.flatten_offers(decoded_df))).count(
            "from_json(StructField(pair"
        )
        == 1
    )


def test_forecast_revisions_splits_hot_key_using_two_shuffles(
    spark, inputs, monkeypatch
):
    minutes = range(0, 3 * 24 * 60, 2)
    inputs.add(
        weather_history=[
            forecast(fetched=at(12) + timedelta(minutes=n), condition=str(n // 10))
            for n in minutes
        ]
    )
    max_group_sizes = []
    original_join_up = runs._join_up

    def record_max_group_size(partial_runs_df, keys):
        max_group_sizes.append(
            partial_runs_df.groupBy(*keys, "_chunk")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_join_up(partial_runs_df, keys)

    monkeypatch.setattr(runs, "_join_up", record_max_group_size)
    revisions_df = JOBS["forecast_revisions"](spark, inputs.data_dir)
    assert get_physical_plan(revisions_df).count("Exchange") == 2
    assert revisions_df.count() == len(minutes) / 5
    assert max_group_sizes == [30, 2 * 3 * 24]


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("cheapest_destinations", 2, 5),
        ("forecast_before_departure", 5, 8),
        ("onward_connections", 2, 6),
        ("schedule_changes", 1, 3),
    ],
)
def test_reports_stay_within_scan_and_shuffle_limits(
    spark, sample_dir, name, scans, shuffles
):
    report_df = JOBS[name](spark, sample_dir)
    report_df.collect()
    final_plan = get_physical_plan(report_df).partition("== Initial Plan ==")[0]
    assert 0 < final_plan.count("- FileScan ") <= scans
    assert 0 < final_plan.count("- Exchange ") <= shuffles


def test_values_at_ranks_shuffles_only_values_near_target_rank(spark):
    df = spark.range(9000).select(
        (col("id") % 3).alias("key"), "id", lit(1).alias("count")
    )
    medians_df = values_at_ranks(df, ["key"], "id", median=lambda size: size / 2)
    pre_shuffle_plan = get_physical_plan(medians_df).rpartition("- Exchange ")[2]
    assert "BroadcastHashJoin" in pre_shuffle_plan and "Range" in pre_shuffle_plan
    assert_rows_equal(medians_df, [(key, 3000, 3 * 1499 + key) for key in range(3)])


def test_window_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    assert (
        "WindowGroupLimit"
        in get_physical_plan(latest_per_key(df, ["key"], ["id"])).partition("Exchange")[
            2
        ]
    )
    assert (
        "WindowGroupLimit"
        in get_physical_plan(top_per_key(df, ["key"], ["id"], 5)).partition("Exchange")[
            2
        ]
    )


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"),
        xxhash64("id").alias("payload"),
    )
    lookup_df = spark.range(60_000).groupBy((col("id") % 30_000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], "left")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)
