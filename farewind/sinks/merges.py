"""Keyed merges of a batch into a table partitioned by day.

The day is part of every key, so a merge reads and rewrites only the partitions that the batch touches. Its cost
scales with the batch rather than the history. Each merge is a single atomic write and is idempotent.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    every,
    lit,
    struct,
    to_date,
    when,
)

from farewind.execution import materialized
from farewind.operators.columns import union_with_label
from farewind.operators.constraints import (
    build_violation_predicates,
    check_constraints,
    first_violated_rule,
)
from farewind.operators.filters import collect_distinct_days, filter_service_days
from farewind.operators.joins import anti_join_existing
from farewind.operators.keyed import Ordering, first_per_key, latest_per_key
from farewind.schemas import TableSpec
from farewind.sinks.table import Table


def validate_and_collect_days(df: DataFrame, spec: TableSpec) -> set[date]:
    """Return the partition days present in ``df``, validating the table's constraints in the same pass."""
    violated_rule = first_violated_rule(build_violation_predicates(spec))
    days, violation_count = df.agg(
        collect_set(to_date(spec.day_from)), count(violated_rule)
    ).first()
    if violation_count:
        check_constraints(df, spec)
    return set(days)


def union_history_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union stored and incoming rows by name, keeping duplicates and filling missing columns with null."""
    return history.unionByName(batch, allowMissingColumns=True)


def merge_day_partitions(
    table: Table,
    batch: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    increments: Mapping[str, int] | None = None,
) -> set[date]:
    """Overwrite each partition that ``batch`` touches with ``merge_fn`` applied to its stored and incoming rows.

    Return the affected days.
    """
    with materialized(batch) as incoming:
        days = collect_distinct_days(incoming, table.spec.day_from)
        table.replace(
            merge_fn(union_history_batch(table.read(days), incoming)), days, increments
        )
    return days


def replace_rows(
    table: Table, stored: DataFrame, desired: DataFrame, increments: Mapping[str, int]
) -> None:
    """Replace ``stored``, a subset of the table's rows, with ``desired``. Neither may contain duplicates.

    New rows are appended. A partition is rewritten only if a row is deleted from it.
    """
    columns = list(table.spec.columns)
    grouped = union_with_label("side", {"stored": stored, "wanted": desired}).groupBy(
        *columns
    )
    compared = grouped.agg(
        count("*").alias("sides"), every(col("side") == "wanted").alias("is_new")
    )
    with materialized(compared.filter("sides = 1")) as changes:
        deletes = changes.filter("NOT is_new")
        days = collect_distinct_days(deletes, table.spec.day_from)
        retained = anti_join_existing(table.read(days), deletes, columns)
        table.replace(
            union_history_batch(retained, changes.filter("is_new")), days, increments
        )


def append_missing(table: Table, df: DataFrame, days: set[date]) -> None:
    """Append the rows whose key is not in the table. ``df`` must have unique keys and fall within ``days``."""
    table.append(
        anti_join_existing(df, table.read(days), table.spec.key, table.spec.required)
    )


def insert_new_keys(table: Table, batch: DataFrame, order: Ordering) -> None:
    """Insert the first row by ``order`` for each key that is not in the table. Existing rows are never updated."""
    with materialized(first_per_key(batch, table.spec.key, order)) as deduplicated:
        append_missing(
            table, deduplicated, validate_and_collect_days(deduplicated, table.spec)
        )


def upsert_earliest(table: Table, batch: DataFrame) -> None:
    """Upsert ``batch``, keeping the row with the earliest ``provenance`` for each key.

    Unlike :func:`insert_new_keys`, a late-arriving row with an earlier provenance replaces the stored row. Rows stored
    without provenance are never updated. New keys are appended, and a partition is rewritten only if one of its rows
    is replaced.
    """
    spec = table.spec
    key = struct(*spec.key)
    with materialized(first_per_key(batch, spec.key, ["provenance"])) as deduplicated:
        stored = table.read(validate_and_collect_days(deduplicated, spec))
        min_provenance = when(every(col("provenance").isNotNull()), F.min("provenance"))
        stored_keys = stored.groupBy(*spec.key).agg(min_provenance.alias("held_since"))
        joined = deduplicated.join(
            stored_keys.select(key.alias("held_key"), "held_since"),
            key == col("held_key"),
            "left",
        )
        is_new = col("held_key").isNull()
        with materialized(
            joined.filter(is_new | (col("provenance") < col("held_since")))
        ) as upserts:
            updates = upserts.filter(~is_new)
            days = collect_distinct_days(updates, spec.day_from)
            retained = anti_join_existing(
                table.read_written(days), updates, spec.key, spec.required
            )
            table.replace(union_history_batch(retained, upserts), days)


def upsert_latest(table: Table, batch: DataFrame, history: DataFrame) -> None:
    """Upsert ``batch``, keeping the latest version of each key by ``created_date``, then by feed position.

    If the table does not exist, it is seeded from ``history``, which may hold many versions per key in ``row_id``
    order. After that, only partitions with inserted or updated rows are rewritten. ``batch`` is read several times.
    """
    spec = table.spec
    order = ["created_date", "provenance"]

    def merge_latest(days: set[date]) -> DataFrame:
        stored = table.read(days).withColumn("is_stored", lit(True))
        combined = union_history_batch(
            stored, filter_service_days(batch, spec.day_from, days)
        )
        return latest_per_key(combined, spec.key, [*order, "is_stored"])

    batch_days = validate_and_collect_days(batch, spec)
    if table.exists():
        changed_days = collect_distinct_days(
            merge_latest(batch_days).filter("is_stored IS NULL"), spec.day_from
        )
        table.replace(merge_latest(changed_days), changed_days)
    else:
        table.replace(
            latest_per_key(
                union_history_batch(history, batch), spec.key, [*order, "row_id"]
            )
        )
