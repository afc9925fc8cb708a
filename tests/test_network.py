"""Tests for graph jobs against single-machine reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from farewind.plans.network import jobs
from tests import inputs as make
from tests.inputs import at
from tests.support import assert_rows_equal, connect_duckdb, collect_sorted_rows

HOUR = timedelta(hours=1)


def relax_edges(source_label, edges, extend_label):
    """Run Bellman-Ford edge relaxation from ICN until no airport's label improves, and return the labels."""
    labels, improved = {"ICN": source_label}, True
    while improved:
        improved = False
        for origin, destination, *edge_attrs in edges:
            candidate = (
                extend_label(labels[origin], origin, *edge_attrs)
                if origin in labels
                else None
            )
            if candidate is not None and (
                destination not in labels or candidate < labels[destination]
            ):
                labels[destination], improved = candidate, True
    return labels


def test_fewest_legs(spark, data_dir):
    routes = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT origin, arrival_city FROM flight_history WHERE arrival_city NOT NULL"
    )
    labels = relax_edges(
        (0, None), routes.fetchall(), lambda label, origin: (label[0] + 1, origin)
    )
    assert_rows_equal(
        jobs.fewest_legs(spark, data_dir),
        [(code, *label) for code, label in labels.items()],
    )


def test_cheapest_routes(spark, data_dir):
    costs_sql = """
        SELECT origin, arrival_city, min(price)
        FROM flight_history JOIN fare_history USING (flight_iata, departure_sched_time)
        WHERE arrival_city NOT NULL AND cabin NOT NULL AND price > 0 GROUP BY ALL"""
    routes = connect_duckdb(data_dir).sql(costs_sql).fetchall()
    labels = relax_edges(
        (0, 0), routes, lambda label, _, cost: (label[0] + cost, label[1] + 1)
    )
    direct_costs = {
        destination: cost
        for origin, destination, cost in routes
        if origin == "ICN" != destination
    }
    expected = [
        (code, *label, direct_costs.get(code)) for code, label in labels.items()
    ]
    assert_rows_equal(jobs.cheapest_routes(spark, data_dir), expected)


def test_earliest_arrivals(spark, data_dir):
    legs_sql = """
        SELECT origin, arrival_city, departure_sched_time, arrival_sched_time
        FROM flight_history WHERE arrival_city NOT NULL AND arrival_sched_time NOT NULL"""

    def extend_label(previous_arrival, _, departure_time, arrival_time):
        return arrival_time if departure_time >= previous_arrival + HOUR else None

    labels = relax_edges(
        at(1) - HOUR, connect_duckdb(data_dir).sql(legs_sql).fetchall(), extend_label
    )
    assert_rows_equal(
        jobs.earliest_arrivals(spark, data_dir),
        [item for item in labels.items() if item[0] != "ICN"],
    )


def test_negative_duration_flight_enables_earlier_connections(spark, inputs):
    day_before = at(1) - timedelta(days=1)
    legs = [
        make.flight("out", at(1), "AAA", arrives=day_before),
        make.flight("back", day_before + HOUR, "ICN", "AAA", day_before + 2 * HOUR),
        make.flight(
            "caught", day_before + 3 * HOUR, "BBB", arrives=day_before + 4 * HOUR
        ),
        make.flight(
            "missed", day_before + 3 * HOUR - timedelta(seconds=1), "CCC", arrives=at(2)
        ),
    ]
    arrivals_df = jobs.earliest_arrivals(
        spark, inputs.add(flight_history=legs).data_dir
    )
    assert_rows_equal(
        arrivals_df, [("AAA", day_before), ("BBB", day_before + 4 * HOUR)]
    )


def test_route_search_has_no_depth_limit(spark, inputs):
    stops = ["ICN", *(f"S{number:02d}" for number in range(1, 31))]
    inputs.add(
        flight_history=[
            make.flight(to=dst, origin=src) for src, dst in zip(stops, stops[1:])
        ]
    )
    assert_rows_equal(
        jobs.fewest_legs(spark, inputs.data_dir), zip(stops, range(31), [None, *stops])
    )


def assert_exact_ranks(spark, data_dir):
    weights_sql = """
        SELECT origin, arrival_city, count(DISTINCT (flight_iata, departure_sched_time))
        FROM flight_history WHERE arrival_city <> origin GROUP BY ALL"""
    routes = connect_duckdb(data_dir).sql(weights_sql).fetchall()
    codes = sorted({code for route in routes for code in route[:2]})
    adjacency = np.zeros((len(codes), len(codes)))
    for origin, destination, weight in routes:
        adjacency[codes.index(destination), codes.index(origin)] = weight
    transition_weights = np.where(adjacency.any(axis=0), adjacency, 1.0)
    num_nodes = len(codes)
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_weights / transition_weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    actual_codes, scores, inbound_flights = zip(
        *sorted(collect_sorted_rows(jobs.airport_rank(spark, data_dir)))
    )
    assert list(actual_codes) == codes
    assert scores == pytest.approx(expected_scores, rel=1e-4)
    assert sum(scores) == pytest.approx(1, abs=1e-12)
    assert list(inbound_flights) == list(adjacency.sum(axis=1))


def test_airport_rank(spark, data_dir):
    assert_exact_ranks(spark, data_dir)


def test_airport_rank_on_closed_cycle_with_worst_case_convergence(spark, inputs):
    routes = [
        ("AAA", "BBB"),
        ("BBB", "AAA"),
        ("CCC", "AAA"),
        ("DDD", "AAA"),
        ("DDD", "EEE"),
        ("FFF", "FFF"),
    ]
    inputs.add(flight_history=[make.flight(to=dst, origin=src) for src, dst in routes])
    assert_exact_ranks(spark, inputs.data_dir)


def test_place_clusters(spark, data_dir):
    match_keys_sql = """
        SELECT city_code, ['weather', country_code, weather_city] FROM city_codes WHERE weather_city <> ''
        UNION SELECT city_code, ['name', country_code, city_name] FROM city_codes WHERE city_name <> ''
        UNION SELECT city_code, ['self', city_code] FROM city_codes
        UNION SELECT city_code, ['point', if(lat = 0, '0', lat::VARCHAR), lon::VARCHAR]
        FROM city_codes JOIN locations ON country = country_code AND city = weather_city AND city <> ''"""
    codes_by_key = defaultdict(set)
    for code, match_key in connect_duckdb(data_dir).sql(match_keys_sql).fetchall():
        codes_by_key[tuple(match_key)].add(code)
    clusters = {}
    for codes in codes_by_key.values():
        merged = set().union(*(clusters.get(code, {code}) for code in codes))
        clusters |= dict.fromkeys(merged, merged)
    assert_rows_equal(
        jobs.place_clusters(spark, data_dir),
        [(code, min(members), len(members)) for code, members in clusters.items()],
    )


def test_place_clusters_do_not_match_on_empty_names(spark, inputs):
    inputs.add(
        city_codes=[make.bridge(code, weather_city="") for code in "AB"],
        locations=[make.location("")],
    )
    assert_rows_equal(
        jobs.place_clusters(spark, inputs.data_dir), [("A", "A", 1), ("B", "B", 1)]
    )


def test_long_chain_of_transitive_name_matches_forms_one_cluster(spark, inputs):
    rows = [
        make.bridge(
            f"C{n:03d}", weather_city=f"W{n // 2}", city_name=f"N{(n + 1) // 2}"
        )
        for n in range(500)
    ]
    random.Random(3).shuffle(rows)
    clusters_df = jobs.place_clusters(spark, inputs.add(city_codes=rows).data_dir)
    assert_rows_equal(clusters_df, [(row["city_code"], "C000", 500) for row in rows])
