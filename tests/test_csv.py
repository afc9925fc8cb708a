"""CSV reads and writes preserve arbitrary text. The test data is randomly generated."""

import random

from farewind.plans.loads import jobs
from tests import inputs as make
from tests.support import assert_rows_equal

ALPHABET = '"", \t\\\'#a한\U0001f334\x00\x1a\ufeff\uffff\r\n'


def generate_random_texts(count):
    rng = random.Random(4)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(6))) for _ in range(count)]


def test_staged_csv_round_trips_text(spark, inputs):
    texts = generate_random_texts(9000)
    rows = list(zip(texts[0::3], texts[1::3], texts[2::3]))
    inputs.add(
        flight_history=[
            make.flight(flight_number, to=destination, origin=origin)
            for flight_number, destination, origin in rows
        ]
    )
    staged_df = jobs.stage_daily_csv(spark, *inputs.dirs).select(
        "flight_iata", "arrival_city", "origin"
    )
    assert_rows_equal(staged_df, [[text or None for text in row] for row in rows])


def test_uploaded_csv_fields_are_parsed_losslessly(spark, inputs):
    def format_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if {'"', ","} & set(text) or len(text) == 2
            else text
        )

    texts = generate_random_texts(14_000)
    rows = [texts[start : start + 7] for start in range(0, len(texts), 7)]
    inputs.add(
        csv_lines=make.csv_file(
            "city_codes", [",".join(map(format_field, row)) for row in rows]
        )
    )
    assert_rows_equal(
        jobs.load_city_codes(spark, *inputs.dirs),
        [[row[i] for i in (0, 2, 3, 1, 5, 6)] for row in rows],
    )
