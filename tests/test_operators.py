"""Test the generic operators against brute-force implementations, using random data with one hot key."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import ceil, col, floor, lit

from farewind.operators.columns import add_missing_columns, apply_defaults
from farewind.operators.constraints import ConstraintError, check_constraints
from farewind.operators.joins import anti_join_existing, asof_join, lookup_join
from farewind.operators.keyed import first_per_key, latest_per_key, nulls_last
from farewind.operators.neighbours import nearest_neighbours
from farewind.operators.ranks import values_at_ranks
from farewind.operators.runs import run_length_encode
from farewind.operators.timelines import sum_events_ahead, add_nearest_event
from farewind.schemas import WEATHER
from farewind.warehouse import Warehouse
from tests.inputs import at, forecast
from tests.support import assert_rows_equal

KEYS = ["hot"] * 4 + ["a", "b", "c", ""]


@pytest.fixture
def draw():
    return random.Random(5)


@pytest.fixture
def marks(draw):
    """Return (key, timestamp, event count) rows on a half-hour grid over three days, with up to 1 microsecond of jitter."""

    def random_timestamp():
        return at(14) + timedelta(
            minutes=30 * draw.randrange(144), microseconds=draw.choice([0, 0, 0, 1, -1])
        )

    event_counts = {
        (draw.choice(KEYS), random_timestamp()): draw.randrange(3) for _ in range(400)
    }
    return [(*key_and_time, count) for key_and_time, count in event_counts.items()]


def test_deduplication_never_mixes_columns_from_different_rows(spark):
    versions = [(None, None, "x"), (None, 1, None), (None, 2, "z")]
    df = spark.createDataFrame(versions, "key string, rank int, value string")
    assert_rows_equal(first_per_key(df, ["key"], ["rank"]), [(None, None, "x")])
    assert_rows_equal(first_per_key(df, ["key"], nulls_last("rank")), [(None, 1, None)])
    assert_rows_equal(latest_per_key(df, ["key"], ["rank"]), [(None, 2, "z")])


def test_null_keys_match_in_anti_join_but_not_in_lookup_join(spark):
    left_df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    right_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert_rows_equal(
        lookup_join(left_df, right_df, ["key"], "left"),
        [("a", 1), ("b", None), (None, None)],
    )
    assert_rows_equal(anti_join_existing(left_df, right_df, ["key"]), [("b",)])


def test_defaults_fill_missing_columns_only(spark):
    df = spark.createDataFrame([(None,)], "rain double")
    filled_df = apply_defaults(df, {"rain": lit(0.0), "source": lit("feed")})
    assert_rows_equal(
        add_missing_columns(filled_df, {"source": "string", "price": "int"}),
        [(None, "feed", None)],
    )


def test_check_constraints_counts_violations_per_constraint(spark, inputs):
    inputs.add(
        weather_history=[
            forecast(country="KOR"),
            forecast(high=None),
            forecast(city="\U0001f334" * 32),
        ]
    )
    with pytest.raises(
        ConstraintError, match=r"\{'no_max_temp': 1, 'long_country': 1\}"
    ):
        check_constraints(Warehouse(spark, inputs.data_dir).read(WEATHER), WEATHER)


def test_asof_join(spark, draw):
    left_rows = [
        (draw.choice([*KEYS, None]), draw.choice([*range(50), None]))
        for _ in range(300)
    ]
    versions = {
        (draw.choice([*KEYS[:-1], None]), draw.randrange(5, 50)): draw.choice(
            [1, 2, None]
        )
        for _ in range(60)
    }

    def get_version_asof(key, time):
        start_times = [
            since
            for version_key, since in versions
            if None not in (key, time) and version_key == key and since <= time
        ]
        return (
            (max(start_times), versions[key, max(start_times)])
            if start_times
            else (None, None)
        )

    left_df = spark.createDataFrame(left_rows, "key string, time int")
    version_rows = [(*key, value) for key, value in versions.items()]
    versions_df = spark.createDataFrame(
        version_rows, "key string, since int, value int"
    )
    assert_rows_equal(
        asof_join(left_df, versions_df, ["key"], "time", "since"),
        [(*row, *get_version_asof(*row)) for row in left_rows],
    )


@pytest.mark.parametrize(
    "span", [timedelta(0), timedelta(hours=5), timedelta(hours=30)]
)
def test_sum_events_ahead(spark, marks, span):
    def aggregate_window(key, time, _):
        in_window = [
            (ts, count)
            for event_key, ts, count in marks
            if event_key == key and time <= ts <= time + span
        ]
        return sum(count for _, count in in_window), min(
            (ts for ts, count in in_window if count), default=None
        )

    df = spark.createDataFrame(marks, "key string, time timestamp_ntz, events int")
    assert_rows_equal(
        sum_events_ahead(df, ["key"], "time", "events", span),
        [(*row, *aggregate_window(*row)) for row in marks],
    )


def test_add_nearest_event(spark, marks):
    tolerance = timedelta(hours=1)

    def find_nearest(key, time, _):
        candidates = [
            ts
            for event_key, ts, count in marks
            if event_key == key and count and abs(ts - time) <= tolerance
        ]
        return min(candidates, key=lambda ts: (abs(ts - time), ts), default=None)

    df = spark.createDataFrame(marks, "key string, time timestamp_ntz, events int")
    result_df = add_nearest_event(df, ["key"], "time", col("events") > 0, tolerance)
    assert_rows_equal(result_df, [(*row, find_nearest(*row)) for row in marks])


@pytest.mark.parametrize("chunk_size", [1, 17, 1000])
def test_run_length_encode_is_independent_of_chunk_size(spark, draw, chunk_size):
    rows = [(draw.choice(KEYS), step, draw.choice("xxxxyz")) for step in range(500)]
    expected = []
    for key in set(KEYS):
        key_rows = [(value, step) for row_key, step, value in rows if row_key == key]
        runs = [
            (value, [step for _, step in run])
            for value, run in groupby(key_rows, lambda pair: pair[0])
        ]
        padded_runs = [(None, [None]), *runs, (None, [None])]
        for (previous_value, _), (value, run), (_, next_run) in zip(
            padded_runs, runs, padded_runs[2:]
        ):
            expected.append((key, value, run[0], len(run), previous_value, next_run[0]))

    df = spark.createDataFrame(rows, "key string, step int, state string")
    runs = run_length_encode(
        df, ["key"], col("step"), col("state"), floor(col("step") / chunk_size)
    )
    assert_rows_equal(
        runs.select("key", "value", "start", "length", "previous", "end"), expected
    )


def test_values_at_ranks(spark, draw):
    rows = [
        (draw.choice(KEYS), draw.choice([0, 7, 7, draw.randint(-99, 99), 10**18 + n]))
        for n in range(800)
    ]
    values_by_key = defaultdict(list)
    for key, value in sorted([*rows, ("single", 4)]):
        values_by_key[key].append(value)

    df = spark.createDataFrame([*rows, ("single", 4)], "key string, value bigint")
    ranks = {
        "least": lambda size: lit(1),
        "middle": lambda size: ceil(size / 2),
        "most": lambda size: size,
    }
    expected = [
        (key, len(values), values[0], values[(len(values) - 1) // 2], values[-1])
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(
        values_at_ranks(df.groupBy("key", "value").count(), ["key"], "value", **ranks),
        expected,
    )


def test_nearest_neighbours_handles_dense_clusters_pole_and_antimeridian(spark, draw):
    coords = [(10.0, 10.0)] * 40
    coords += [(draw.gauss(10, 1e-4), draw.gauss(10, 1e-4)) for _ in range(80)]
    coords += [(draw.uniform(85, 90), draw.uniform(-180, 180)) for _ in range(30)]
    coords += [
        (draw.uniform(-8, 8), draw.choice([1, -1]) * draw.uniform(177, 180))
        for _ in range(30)
    ]
    coords += [(draw.uniform(0, 30), draw.uniform(0, 30)) for _ in range(60)]
    points = {f"P{index:03d}": coord for index, coord in enumerate(coords)}

    def haversine_km(origin, destination):
        lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
        haversine = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return 2 * 6371 * math.asin(math.sqrt(haversine))

    expected = []
    for code, coord in points.items():
        nearest = sorted(
            (haversine_km(coord, other_coord), other_code)
            for other_code, other_coord in points.items()
            if other_code != code
        )[:3]
        expected += [
            (code, rank, other_code, distance)
            for rank, (distance, other_code) in enumerate(nearest, 1)
            if distance <= 300
        ]

    df = spark.createDataFrame(
        [(code, *coord) for code, coord in points.items()], ["code", "lat", "lon"]
    )
    assert_rows_equal(nearest_neighbours(df, "code", 3, 300.0), expected)
