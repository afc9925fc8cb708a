"""NOT NULL and maximum length constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when

from farewind.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate the constraints of their target table."""


def build_violation_predicates(spec: TableSpec) -> dict[str, Column]:
    """Build one predicate per constraint, named ``no_<column>`` or ``long_<column>``, that is true on violation."""
    null_checks = {f"no_{name}": col(name).isNull() for name in spec.required}
    length_checks = {
        f"long_{name}": length(name) > limit for name, limit in spec.max_lengths.items()
    }
    return null_checks | length_checks


def first_violated_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first violated rule, or null if there is none."""
    return coalesce(
        *(when(is_violated, name) for name, is_violated in rules.items()),
        lit(None).cast("string"),
    )


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per ``rule`` with its number of ``violations`` in ``df``, computed in a single pass."""
    rules = build_violation_predicates(spec)
    counts_df = df.agg(
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    return counts_df.unpivot([], list(rules), "rule", "violations")


def check_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`ConstraintError` if any row in ``df`` violates a table constraint."""
    if build_violation_predicates(spec) and (
        violations := dict(
            count_violations(df, spec).filter("violations > 0").collect()
        )
    ):
        raise ConstraintError(
            f"rows for {spec.name} break its constraints: {violations}"
        )


def drop_null_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop rows with a null in any required key column, since they cannot identify a record."""
    return df.dropna(subset=[name for name in spec.key if name in spec.required])
