"""Functions for parsing numeric strings and validating numeric values."""

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    greatest,
    least,
    lit,
    replace,
    signum,
    when,
)

_PLAIN_DECIMAL = r"\A-?[0-9]{1,30}(\.[0-9]+)?\z"


def parse_plain_decimal(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, or return null unless it is digits with an optional minus sign and fraction.

    A plain cast would also accept exponents, padding and ``NaN``. Decimal types round half away from zero.
    """
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast(data_type))


def strip_thousands(text: Column) -> Column:
    """Remove comma thousands separators."""
    return replace(text, lit(","))


def sign_of_sum(*terms: tuple[int, Column]) -> Column:
    """Return the exact sign of a sum of 38-digit integers with small integer coefficients, even if it would overflow.

    High- and low-order digits are summed separately. A large high sum is clamped, as the low sum cannot flip its sign.
    """
    base = lit(Decimal(10**20))
    clamp_limit = lit(Decimal(10**12))
    high_sum = sum(
        coeff * call_function("div", value, base).cast("decimal(19,0)")
        for coeff, value in terms
    )
    low_sum = sum(coeff * (value % base) for coeff, value in terms)
    return signum(
        greatest(least(high_sum, clamp_limit), -clamp_limit).cast("decimal(13,0)")
        * base
        + low_sum
    )


def all_finite(*col_names: str) -> Column:
    """Return whether all the given double columns are finite. NaN fails too, as Spark orders it above infinity."""
    return reduce(and_, (F.abs(name) < float("inf") for name in col_names))
