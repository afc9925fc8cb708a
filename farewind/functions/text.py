"""String tokenization and normalization functions."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)


def split_token(text: Column, index: int) -> Column:
    """Split on Unicode whitespace and return the token at zero-based ``index``, or null if out of range."""
    return get(regexp_extract_all(text, lit(r"(?U)\S+"), 0), index)


def strip_newlines(text: Column) -> Column:
    """Remove every carriage return and line feed."""
    return translate(text, "\r\n", "")


def plain_form(name: Column) -> Column:
    """Normalize a name to lowercase letters and digits, removing accents, whitespace and punctuation."""

    # Spark has no Unicode normalization. A nested UDF is pickled by value, so executors do not need this package.
    @arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return regexp_replace(lower(normalize_nfd(name)), r"[^\p{L}\p{Nd}]", "")
