"""Tests for the models: holdout accuracy, absence of data leakage, and valid output on edge-case input."""

from datetime import timedelta

import numpy as np
import pytest

from farewind.plans.models import jobs
from tests import inputs as make
from tests.awkward import generate_edge_case_tables
from tests.inputs import at, jan
from tests.support import assert_rows_equal, connect_duckdb, collect_sorted_rows

ECONOMY_PRICES_SQL = """
    SELECT flight_iata, departure_sched_time, min(price) FILTER (cabin = 'ECONOMY' AND price > 0) AS price
    FROM flight_history LEFT JOIN fare_history USING (flight_iata, departure_sched_time) GROUP BY ALL"""

RAIN_EXAMPLES_SQL = """
    WITH kept AS (
        SELECT *, weather_date - created_date::DATE AS lead FROM weather_history WHERE isfinite(rain_amount)
        QUALIFY row_number() OVER (
            PARTITION BY weather_date, country, city, lead ORDER BY created_date DESC, row_id DESC) = 1
    )
    SELECT weather_date, country, city, kept.lead, same_day.rain_amount > 0 AS rained
    FROM kept LEFT JOIN (FROM kept WHERE lead = 0) same_day USING (weather_date, country, city)
    WHERE kept.lead BETWEEN 1 AND 7"""

DAILY_FLIGHTS_SQL = """
    WITH counts AS (
        SELECT arrival_city, departure_sched_time::DATE AS day, count(DISTINCT (flight_iata, departure_sched_time)) AS n
        FROM flight_history WHERE arrival_city NOT NULL GROUP BY ALL
    )
    SELECT arrival_city, day, coalesce(n, 0) AS n, monthly_mean
    FROM (
        SELECT arrival_city, DATE '2024-01-09' + unnest(range(7))::INT AS day, monthly_mean
        FROM (
            SELECT arrival_city, sum(if(day >= DATE '2024-01-09' - 28, n, 0)) / 28 AS monthly_mean
            FROM counts WHERE day < '2024-01-09' GROUP BY ALL
        )
    )
    LEFT JOIN counts USING (arrival_city, day)"""


def run_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_fare_model_predicts_positive_fare_for_every_holdout_flight(spark, data_dir):
    predictions_df = jobs.fare_model(spark, data_dir)
    expected = run_query(
        data_dir,
        f"FROM ({ECONOMY_PRICES_SQL}) WHERE departure_sched_time >= '2024-01-09'",
    )
    assert_rows_equal(predictions_df.drop("predicted_price"), expected)
    assert all(
        0 < row[-1] < float("inf") for row in collect_sorted_rows(predictions_df)
    )


def test_fare_model_outperforms_median_baseline(spark, sample_dir):
    rows = collect_sorted_rows(jobs.fare_model(spark, sample_dir).dropna())
    actual, predicted = np.array([row[2:] for row in rows], dtype=float).T
    [(median,)] = run_query(
        sample_dir,
        f"SELECT median(price::DOUBLE) FROM ({ECONOMY_PRICES_SQL}) WHERE #2 < '2024-01-09'",
    )
    assert np.median(abs(predicted - actual) / actual) <= 0.2 * np.median(
        abs(median - actual) / actual
    )


def test_fare_model_falls_back_from_carrier_to_route_to_distance(spark, inputs):
    longitudes = {"ICN": 0.0, "NEAR": 5.0, "NEW": 20.0, "FAR": 80.0}
    inputs.add(
        city_codes=[make.bridge(code, weather_city=code) for code in longitudes],
        locations=[
            make.location(code, lat=0.0, lon=lon) for code, lon in longitudes.items()
        ],
        flight_history=[
            make.flight(flight_iata, to=destination)
            for flight_iata, destination in (
                ("YY1", "NEAR"),
                ("ZZ3", "NEW"),
                ("ZZ4", None),
            )
        ],
    )
    assert_rows_equal(
        jobs.fare_model(spark, inputs.data_dir).select("predicted_price"), [(None,)] * 3
    )

    inputs.add(
        flight_history=[
            make.flight("ZZ1", at(1), "NEAR"),
            make.flight("ZZ2", at(1), "FAR"),
        ],
        fare_history=[make.fare("ZZ1", at(1), 100), make.fare("ZZ2", at(1), 900)],
    )
    predicted = {
        row[0]: row[-1]
        for row in collect_sorted_rows(jobs.fare_model(spark, inputs.data_dir))
    }
    assert predicted == pytest.approx({"YY1": 100, "ZZ3": 300, "ZZ4": 300}, rel=0.01)


def test_rain_probability_scores_every_holdout_forecast(spark, data_dir):
    predictions_df = jobs.rain_probability(spark, data_dir)
    expected = run_query(
        data_dir, f"FROM ({RAIN_EXAMPLES_SQL}) WHERE weather_date >= '2024-01-01'"
    )
    assert_rows_equal(predictions_df.drop("rain_probability"), expected)
    assert all(0 <= row[-1] <= 1 for row in collect_sorted_rows(predictions_df))


def test_rain_probability_outperforms_base_rate(spark, sample_dir):
    rows = collect_sorted_rows(jobs.rain_probability(spark, sample_dir).dropna())
    rained, predicted = np.array([row[4:] for row in rows], dtype=float).T
    [(base_rate,)] = run_query(
        sample_dir,
        f"SELECT avg(rained::INT) FROM ({RAIN_EXAMPLES_SQL}) WHERE weather_date < '2024-01-01'",
    )
    assert np.mean((predicted - rained) ** 2) <= 0.6 * np.mean(
        (base_rate - rained) ** 2
    )


def test_departure_forecast_covers_one_week_per_known_destination(spark, data_dir):
    predictions_df = jobs.departure_forecast(spark, data_dir)
    assert_rows_equal(
        predictions_df.drop("predicted_flights"),
        [row[:3] for row in run_query(data_dir, DAILY_FLIGHTS_SQL)],
    )
    assert all(
        0 <= row[-1] < float("inf") for row in collect_sorted_rows(predictions_df)
    )


def test_departure_forecast_outperforms_monthly_mean_baseline(spark, sample_dir):
    errors = [
        abs(predicted - actual)
        for *_, actual, predicted in collect_sorted_rows(
            jobs.departure_forecast(spark, sample_dir)
        )
    ]
    baseline_errors = [
        abs(mean - actual)
        for *_, actual, mean in run_query(sample_dir, DAILY_FLIGHTS_SQL)
    ]
    assert np.mean(errors) <= 0.5 * np.mean(baseline_errors)


def test_departure_forecast_does_not_zero_fill_weeks_before_history_starts(
    spark, inputs
):
    inputs.add(
        flight_history=[
            make.flight(flight_iata, at(2)) for flight_iata in ("ZZ1", "ZZ2")
        ]
    )
    forecast_df = jobs.departure_forecast(spark, inputs.data_dir).filter(
        "predicted_flights > 0"
    )
    assert_rows_equal(forecast_df, [("NRT", jan(9), 0, 2.0)])


def test_departure_forecast_is_robust_to_long_outage_given_older_history(spark, inputs):
    served_weeks = [1, *range(9, 21)]
    inputs.add(
        flight_history=[
            make.flight(departs=at(9) - timedelta(weeks=weeks_ago))
            for weeks_ago in served_weeks
        ]
    )
    forecast_df = jobs.departure_forecast(spark, inputs.data_dir).filter(
        "predicted_flights > 0"
    )
    assert_rows_equal(forecast_df, [("NRT", jan(9), 0, 1.0)])


def test_holdout_rows_do_not_leak_into_predictions(spark, inputs):
    def get_predictions():
        return (
            jobs.fare_model(spark, inputs.data_dir).drop("actual_price"),
            jobs.rain_probability(spark, inputs.data_dir).drop("rained"),
        )

    tables = generate_edge_case_tables(seed=3)
    inputs.add(**tables)
    initial_predictions = [collect_sorted_rows(df) for df in get_predictions()]
    holdout_flights = [
        row for row in tables["flight_history"] if row["departure_sched_time"] >= at(9)
    ]
    holdout_weather = [
        row
        for row in tables["weather_history"]
        if jan(1) <= row["weather_date"] <= jan(31)
    ]
    inputs.add(
        fare_history=[
            make.fare(row["flight_iata"], row["departure_sched_time"], 1)
            for row in holdout_flights
        ],
        weather_history=[
            row
            | {
                "row_id": -row["row_id"],
                "created_date": at(row["weather_date"].day, "23:59"),
                "rain_amount": 9.0,
            }
            for row in holdout_weather
        ],
    )
    for df, rows in zip(get_predictions(), initial_predictions):
        assert_rows_equal(df, rows)

    initial_forecast = collect_sorted_rows(
        jobs.departure_forecast(spark, inputs.data_dir).drop("actual_flights")
    )
    inputs.add(
        flight_history=[
            make.flight("XX1", at(9) + timedelta(hours=hour), "AAA")
            for hour in range(200)
        ]
    )
    assert_rows_equal(
        jobs.departure_forecast(spark, inputs.data_dir).drop("actual_flights"),
        initial_forecast,
    )


def test_climate_clusters_have_low_inertia_and_assign_nearest_centroid(
    spark, sample_dir
):
    rows = collect_sorted_rows(jobs.climate_clusters(spark, sample_dir))
    features = np.array([row[2:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([z_scores[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((z_scores[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert ((z_scores - centroids[labels]) ** 2).sum() <= 0.25 * (z_scores**2).sum()


def test_climate_features_are_means_of_latest_finite_forecasts(spark, data_dir):
    means_sql = """
        SELECT country, city, avg(max_temp), avg(min_temp), avg(rain_amount)
        FROM (
            FROM weather_history WHERE isfinite(max_temp) AND isfinite(min_temp) AND isfinite(rain_amount)
            QUALIFY row_number() OVER (
                PARTITION BY weather_date, country, city ORDER BY created_date DESC, row_id DESC) = 1
        )
        GROUP BY ALL"""
    assert_rows_equal(
        jobs.climate_clusters(spark, data_dir).drop("cluster_id"),
        run_query(data_dir, means_sql),
    )


@pytest.mark.parametrize("cities", [["only"], ["same", "alike"]])
def test_cities_with_identical_features_share_one_cluster(spark, inputs, cities):
    inputs.add(weather_history=[make.forecast(city=city) for city in cities])
    clusters_df = jobs.climate_clusters(spark, inputs.data_dir)
    assert_rows_equal(
        clusters_df.select("city", "cluster_id"), [(city, 0) for city in cities]
    )
