"""Test the data quality reports that have no reference SQL query."""

import random
import unicodedata

from farewind.plans.quality import jobs
from tests import inputs as make
from tests.support import assert_rows_equal, connect_duckdb


def normalize_name(name):
    return "".join(
        char for char in unicodedata.normalize("NFD", name).lower() if char.isalnum()
    )


def edit_distance(source, target):
    costs = range(len(target) + 1)
    for row, source_char in enumerate(source, 1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[column + 1] + 1,
                    previous_costs[column] + (source_char != target_char),
                )
            )
    return costs[-1]


def assert_closest_names(spark, data_dir):
    unmatched_query = """
        SELECT DISTINCT country_code, weather_city, (SELECT list(city) FROM locations WHERE country = country_code)
        FROM city_codes ANTI JOIN locations ON country = country_code AND city = weather_city
        WHERE weather_city NOT NULL"""
    expected = []
    for country, name, candidates in (
        connect_duckdb(data_dir).sql(unmatched_query).fetchall()
    ):
        distances = [
            (edit_distance(normalize_name(name), normalize_name(candidate)), candidate)
            for candidate in candidates or []
        ]
        expected.append(
            (country, name, *reversed(min(distances, default=(None, None))))
        )
    assert_rows_equal(jobs.weather_city_suggestions(spark, data_dir), expected)


def test_suggestions_minimize_edit_distance(spark, data_dir):
    assert_closest_names(spark, data_dir)


def test_suggestions_minimize_edit_distance_with_many_near_ties(spark, inputs):
    rng = random.Random(8)

    def random_name():
        return "".join(rng.choices("abcÁ -한\U00020000", k=rng.randrange(12)))

    bridge_rows = [
        make.bridge(
            weather_city=random_name(),
            country_code=rng.choice(["JP", "JP", "JP", "XX"]),
        )
        for _ in range(200)
    ]
    inputs.add(
        city_codes=bridge_rows,
        locations=[make.location(random_name()) for _ in range(120)],
    )
    assert_closest_names(spark, inputs.data_dir)


def test_check_constraints_reports_violations_in_stored_tables(spark, inputs):
    inputs.add(weather_history=[make.forecast()]).add(
        weather_history=[
            make.forecast(country="JPN"),
            make.forecast(country="JPN", condition="x" * 33),
        ],
        locations=[make.location(lat=None)],
    )
    expected = [
        ("weather_history", "long_country", 2),
        ("weather_history", "long_weather_condition", 1),
        ("locations", "no_lat", 1),
    ]
    assert_rows_equal(
        jobs.check_constraints(spark, inputs.data_dir).filter("violations > 0"),
        expected,
    )
