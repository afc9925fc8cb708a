"""Parse landed CSV files, stored as one row per line so that files of any size can be parsed in parallel.

Each scan returns the lines of one file kind with two extra columns: ``record``, the typed fields, and ``reason``,
the rejection reason, which is null for valid lines. Headers and empty lines are skipped.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    from_csv,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from farewind.functions.numbers import parse_plain_decimal
from farewind.functions.times import iso_prefix
from farewind.operators.constraints import first_violated_rule
from farewind.schemas import (
    CITY_CODES,
    CSV_LINES,
    FARES,
    FLIGHTS,
    LOCATIONS,
    MONEY_TYPE,
    TIMESTAMP,
    TableSpec,
    to_ddl,
)

FILE_KEY = ("load_date", "file_id")

# Daily staged files have the same columns as their target table, in the same order.
STAGED_KINDS = {"flights": FLIGHTS, "fares": FARES}

# Field order of an uploaded city code (bridge table) file.
CITY_CODE_FIELDS = (
    "country_code",
    "city_name",
    "city_code",
    "country_name",
    "unused",
    "weather_city",
    "country_kor",
)

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_BAD_VALUE_REASONS = {
    TIMESTAMP: "bad_time",
    MONEY_TYPE: "bad_price",
    "double": "bad_number",
}


def is_skipped() -> Column:
    """Return a predicate that matches header lines and empty lines."""
    return (col("line_no") == 1) | (col("line") == "")


def scan_staged_csv(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the staged ``flights`` or ``fares`` files. Empty fields become null."""
    spec = STAGED_KINDS[kind]
    return _parse_lines(lines, kind, list(spec.columns), spec, empty_text=None)


def scan_city_codes(lines: DataFrame) -> DataFrame:
    """Parse uploads of the city code bridge table. Empty fields become empty strings."""
    return _parse_lines(
        lines, "city_codes", CITY_CODE_FIELDS, CITY_CODES, empty_text=""
    )


def scan_locations(lines: DataFrame) -> DataFrame:
    """Parse forecast location uploads. Empty names become empty strings, and both coordinates are required."""
    return _parse_lines(
        lines, "locations", list(LOCATIONS.columns), LOCATIONS, empty_text=""
    )


def select_accepted_records(scanned: DataFrame) -> DataFrame:
    """Return the typed fields of each valid line, with its file key and line number."""
    return scanned.filter("reason IS NULL").select(*FILE_KEY, "line_no", "record.*")


def rejected_lines(scanned: DataFrame) -> DataFrame:
    """Return the invalid lines, unchanged, with their rejection ``reason``."""
    return scanned.filter("reason IS NOT NULL").drop("record")


def get_latest_valid_upload(scanned: DataFrame) -> DataFrame | None:
    """Return the records of the latest non-empty file with no invalid lines, or ``None`` if there is no such file."""
    valid_files = (
        scanned.groupBy(*FILE_KEY)
        .agg(count("reason").alias("bad_lines"))
        .filter("bad_lines = 0")
    )
    latest_file = valid_files.orderBy(*map(desc, FILE_KEY)).first()
    if latest_file is None:
        return None
    in_latest_file = (col("load_date") == latest_file.load_date) & (
        col("file_id") == latest_file.file_id
    )
    return scanned.filter(in_latest_file).select("record.*")


def try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a CSV field to the SQL type ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return text
    return (
        iso_prefix(text)
        if data_type == TIMESTAMP
        else parse_plain_decimal(text, data_type)
    )


def _split_line(field_names: Sequence[str]) -> Column:
    """Split a line into a struct of strings named by ``field_names``, or null if the field count or quoting is invalid."""
    line = col("line")
    # Spark's CSV parser silently repairs malformed quoting, so validate the line's structure separately.
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(field_names) - 1}}}\z"
    )
    csv_fields = from_csv(
        line, to_ddl(dict.fromkeys(field_names, "string")), {"escape": '"'}
    )

    def unquote(tokens: Column) -> Column:
        unquoted = (
            regexp_replace(tokens[i], r'\A"|"\z|(")"', "$1").alias(name)
            for i, name in enumerate(field_names)
        )
        return struct(*unquoted)

    # The parser also treats a few characters as line terminators, even inside quotes, so those rare lines fall back to
    # a regex split. A higher-order function keeps that branch out of codegen, which would exceed the JIT size limit.
    regex_fields = transform(
        array(regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))),
        unquote,
    )[0]
    return when(
        is_well_formed,
        when(line.rlike(r"[\r\x00\uFFFF]"), regex_fields).otherwise(csv_fields),
    )


def _parse_lines(
    lines: DataFrame,
    kind: str,
    field_names: Sequence[str],
    spec: TableSpec,
    empty_text: str | None,
) -> DataFrame:
    # The explode blocks predicate pushdown, so downstream filters on ``reason`` cannot trigger a second parse.
    split_lines = lines.filter((col("kind") == kind) & ~is_skipped()).select(
        *CSV_LINES.columns, explode(array(_split_line(field_names))).alias("fields")
    )

    fields = {name: col("fields")[name] for name in spec.columns}
    raw_values = {
        name: when(field != "", field).otherwise(empty_text)
        for name, field in fields.items()
    }
    typed_values = {
        name: try_cast_field(raw_values[name], type_name)
        for name, type_name in spec.columns.items()
    }
    violations = {
        "field_count": col("fields").isNull(),
        "missing_key": reduce(
            or_, (raw_values[name].isNull() for name in spec.required)
        ),
    }
    for name, type_name in spec.columns.items():
        if reason := _BAD_VALUE_REASONS.get(type_name):
            violations[reason] = violations.get(reason, lit(False)) | (
                raw_values[name].isNotNull() & typed_values[name].isNull()
            )
    record = struct(*(value.alias(name) for name, value in typed_values.items()))
    return split_lines.select(
        *CSV_LINES.columns,
        record.alias("record"),
        first_violated_rule(violations).alias("reason"),
    )
