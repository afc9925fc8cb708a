"""Strict parsing of JSON response bodies.

``from_json`` stops after the first value and ignores trailing content. To detect it, a body is wrapped as the pair
``[body,null]`` and accepted only if the parser reaches the null sentinel and that null did not come from the body.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    sha2,
    size,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# The random name stops a body from injecting a second pair. To close the first early, it must contain its own null.
_PAIR_FIELD = f"pair_{uuid.uuid4().hex}"
_TRAILING_NULL_PATTERN = r"null\s*\]"


def parse_payload(body: Column, data_type: str) -> Column:
    """Parse ``body`` as SQL type ``data_type``, or return null unless it is exactly one JSON value of that type."""
    wrapped = concat(lit(f'{{"{_PAIR_FIELD}":['), body, lit(",null]}"))
    parsed = from_json(
        wrapped, f"{_PAIR_FIELD} array<{data_type}>, flaw string", _STRICT_JSON
    )

    # Spark keeps parsing after a malformed field. Revalidate only in that case, or if the body may have closed the pair.
    def is_valid(result: Column) -> Column:
        parsed_cleanly = result["flaw"].isNull() & ~body.rlike(_TRAILING_NULL_PATTERN)
        return _ends_with_sentinel(result[_PAIR_FIELD], lit(None)) & (
            parsed_cleanly | is_json(body)
        )

    return get(_keep_if(parsed, is_valid)[_PAIR_FIELD], 0)


def is_json(body: Column) -> Column:
    """Return whether ``body`` is exactly one valid JSON value. The sentinel is its hash, which it cannot contain."""
    sentinel = sha2(body, 256)
    pair = from_json(
        concat(lit("["), body, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return _keep_if(
        pair, lambda parsed: _ends_with_sentinel(parsed, sentinel)
    ).isNotNull()


def payload_array(body: Column, field: str | None, element_type: str) -> Column:
    """Parse the array in top-level ``field``, or the whole body if ``field`` is ``None``. Return null if absent."""
    if field is None:
        return parse_payload(body, f"array<{element_type}>")
    return parse_payload(body, f"struct<{field}:array<{element_type}>>")[field]


def payload_length(body: Column, field: str | None) -> Column:
    """Count the elements of :func:`payload_array`, regardless of their type."""
    return array_size(payload_array(body, field, "string"))


def get_nested_first(value: Column, *array_fields: str) -> Column:
    """Take the first element of each nested array field in turn. Return null if any array is empty or missing."""
    for name in array_fields:
        value = get(value[name], 0)
    return value


def _ends_with_sentinel(pair: Column, sentinel: Column) -> Column:
    return (size(pair) == 2) & get(pair, 1).eqNullSafe(sentinel)


def _keep_if(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, otherwise null.

    Unlike ``when``, a higher-order function evaluates ``value`` only once, wherever the optimizer moves it.
    """
    return get(F.filter(array(value), predicate), 0)
