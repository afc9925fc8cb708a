"""Column expressions at their boundaries. The damaged text is made up for the tests."""

import json
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from farewind.functions import geo, numbers, payloads, text, times
from farewind.schemas import MONEY_TYPE, TIMESTAMP
from farewind.sources.schedule import decode_schedule
from tests.inputs import at, jan, schedule_item
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Assert that a column function maps each key of ``cases`` to its value, with ANSI mode on and off."""

    def assert_maps(column_fn, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect()) == cases
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_maps


def test_iso_prefix_keeps_local_time_and_rejects_invalid_timestamps(check):
    valid = {
        "2024-01-15T09:05:00+09:00": at(15, "09:05"),
        "2024-01-15T09:05:00.9Z": at(15, "09:05"),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29T09:00:00",
        "2024-01-15T24:00:00",
        "2024-01-15 09:00:00",
        " 2024-01-15T09:00:00",
        "",
        None,
    ]
    check(times.iso_prefix, valid | dict.fromkeys(invalid))


def test_time_text_ignores_daylight_saving(check):
    check(
        times.time_text,
        {datetime(2024, 3, 10, 2, 30, 5, 999_999): "02:30:05", None: None},
        TIMESTAMP,
    )


def test_service_day_rolls_over_at_midnight_in_seoul(check):
    cases = {at(14, "14:59:59"): jan(14), at(14, "15:00"): jan(15)}
    check(times.service_date, cases, TIMESTAMP)
    assert {ts: times.service_day(ts) for ts in cases} == cases
    assert times.service_day(
        at(14, "10:00").replace(tzinfo=timezone(timedelta(hours=-5)))
    ) == jan(15)


def test_epoch_to_date(check):
    check(
        times.epoch_to_date,
        {1705287600.0: jan(15), -0.5: date(1969, 12, 31), 1e30: None, None: None},
        "double",
    )
    check(
        lambda seconds: times.epoch_to_date(seconds, "America/Chicago"),
        {1705287600.0: jan(14)},
        "double",
    )


def test_epoch_micros_is_exact(check):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime.max,
    ]
    check(
        times.epoch_micros,
        {ts: (ts - times.EPOCH) // times.MICROSECOND for ts in timestamps},
        TIMESTAMP,
    )


def test_parse_plain_decimal_rounds_half_away_from_zero(check):
    valid = {"1234.50": 1235, "-0.5": -1, "0.4" + "9" * 60: 0, "9" * 30 + ".5": 10**30}
    invalid = ["1e3", "1,000", " 1", "1\n", "+1", ".5", "5.", "NaN", "9" * 31, "", None]
    check(
        lambda value: numbers.parse_plain_decimal(value, MONEY_TYPE),
        valid | dict.fromkeys(invalid),
    )


def test_split_token_splits_on_unicode_whitespace(check):
    check(
        lambda name: text.split_token(name, 1),
        {" 일본\u3000옌 100": "옌", "유로\u00a0": None, "": None, None: None},
    )


def test_plain_form_strips_accents_spaces_and_punctuation(check):
    check(
        text.plain_form,
        {
            "São-Paulo 2": "saopaulo2",
            "Zoe\u0308": "zoe",
            "Ørsta": "ørsta",
            "?!": "",
            None: None,
        },
    )


def test_payload_length_is_null_for_malformed_json_or_missing_array(check):
    valid_body = '{"data": [1, {"a": []}, null]}'
    malformed = [
        valid_body[:-1],
        valid_body + "}",
        valid_body + "]",
        valid_body + " x",
        valid_body * 2,
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
    ]
    without_array = [
        '{"Data": []}',
        '{"data": null}',
        '{"data": "[]"}',
        "{'data': []}",
        "null",
        "",
        None,
    ]
    cases = {valid_body: 3, f"\n{valid_body} ": 3, '{"data": []}': 0} | dict.fromkeys(
        malformed + without_array
    )
    check(lambda body: payloads.payload_length(body, "data"), cases)


def test_payload_validation_matches_strict_json_parser(spark):
    def is_valid_payload(body):
        try:
            return isinstance(json.loads(body).get("data"), list)
        except ValueError:
            return False

    valid_body = json.dumps(
        {
            "meta": [1.5, {"a": None}],
            "data": [schedule_item(), schedule_item(to='"é"')],
            "end": True,
        }
    )
    mutations = [
        ("", len(valid_body)),
        ("", 1),
        *((char, skip) for char in '"\\,:{}[]x0\n' for skip in (0, 1)),
    ]
    bodies = {
        valid_body[:pos] + char + valid_body[pos + skip :]
        for pos in range(len(valid_body) + 1)
        for char, skip in mutations
    }
    pages_df = spark.createDataFrame(
        [(body, body) for body in bodies], "text string, body string"
    )
    decoded_df = decode_schedule(pages_df).filter("items IS NOT NULL")
    with_length_df = pages_df.filter(
        payloads.payload_length(col("body"), "data").isNotNull()
    )
    for valid_df in (decoded_df, with_length_df):
        assert {row.text for row in valid_df.collect()} == set(
            filter(is_valid_payload, bodies)
        )


def test_is_json_accepts_any_single_value(check):
    check(
        payloads.is_json,
        {
            "null": True,
            "7": True,
            '"a"': True,
            "7 7": False,
            " ": False,
            "NaN": False,
            None: False,
        },
    )


@pytest.mark.parametrize(
    ("ends", "degrees"),
    [((10, 20, 10, 20), 0), ((0, 179.5, 0, -179.5), 1), ((-45, 10, 45, -170), 180)],
)
def test_great_circle_distance(spark, ends, degrees):
    distance = spark.range(1).select(geo.great_circle_km(*map(lit, ends))).first()[0]
    assert distance == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_KM)
